"""Jobs that apply one column rule over a whole table.

Each job reads its table from ``tables_dir`` and returns the key columns, the
raw value and the rule's result, so that a rule can be audited row by row.
They are single projections: no shuffle, and the parquet scan reads only the
columns named here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import address, dates, numbers, text
from ..session import read_table
from .sql_fragments import CLEAN_DESCRIPTION, CLEAN_TEXT, INT, NUM, STRIP, ZFILL, fill


def format_text_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text rule on demand markets: surrounding whitespace removed."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "market", text.format_text("market").alias("market_text"))


def lowercase_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chained lowercase keyword on demand markets."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "market", text.lowercase("market").alias("market_lower"))


def format_need_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short date rule on need-by dates, printed MM/dd/yyyy."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "need_by_date", dates.format_short_date("need_by_date").alias("need_by"))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole number rule on quantities: commas dropped, truncated, 0 default."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "quantity", numbers.parse_whole_number("quantity").alias("quantity_value"))


def coerce_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chained whole number keyword: a comma makes a quantity unreadable."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "quantity", numbers.coerce_whole_number("quantity").alias("quantity_value"))


def parse_unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price rule on unit costs."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "unit_cost", numbers.parse_price("unit_cost").alias("unit_cost_value"))


def model_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-number key of demand models."""
    d = read_table(spark, tables_dir, "demand_lines")
    return d.select("line_id", "mfg_model", text.model_key("mfg_model").alias("model_key"))


def manufacturer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manufacturer key of catalog maker names."""
    c = read_table(spark, tables_dir, "catalog_items")
    return c.select("row_ord", "manufacturer_name",
                    text.manufacturer_key("manufacturer_name").alias("manufacturer_key"))


def pad_cifa_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pad9 rule on catalog item ids."""
    c = read_table(spark, tables_dir, "catalog_items")
    return c.select("row_ord", "cifa_number", numbers.pad_numeric_id("cifa_number").alias("cifa_pad9"))


def pad_cross_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chained pad-to-9 keyword on cross-references (text, unparsed)."""
    c = read_table(spark, tables_dir, "catalog_items")
    return c.select("row_ord", "cross_reference",
                    numbers.pad_text_id("cross_reference").alias("cross_reference_pad"))


def strip_alternate_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tono rule on alternate ids."""
    u = read_table(spark, tables_dir, "unmapped_items")
    return u.select("row_ord", "primary_alternate_cifa",
                    numbers.strip_float_suffix("primary_alternate_cifa").alias("alternate_tono"))


def keep_alnum_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chained alnum keyword on price-list item ids."""
    p = read_table(spark, tables_dir, "price_list")
    return p.select("item_id", text.keep_alnum("item_id").alias("item_alnum"))


def clean_request_part_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested part numbers cleaned for matching."""
    r = read_table(spark, tables_dir, "part_requests")
    return r.select("request_id", "mfg_part_number",
                    text.clean_part_number("mfg_part_number").alias("part_clean"))


def clean_request_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested descriptions cleaned, stop words removed."""
    r = read_table(spark, tables_dir, "part_requests")
    return r.select("request_id", "item_description",
                    text.clean_description("item_description").alias("description_clean"))


def composite_index_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-rule index: model key, a line break, the nine-digit padded id."""
    c = read_table(spark, tables_dir, "catalog_items")
    index = F.concat(text.model_key("mfg_part_number"), F.lit("\n"),
                     numbers.pad_numeric_id("cifa_number"))
    return c.select("row_ord", index.alias("INDEX"))


def chained_index_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained index: alphanumeric lower-case part number, '|', padded id text."""
    c = read_table(spark, tables_dir, "catalog_items")
    index = F.concat_ws("|", text.lowercase(text.keep_alnum("mfg_part_number")),
                        numbers.pad_text_id("cifa_number"))
    both = F.col("mfg_part_number").isNotNull() & F.col("cifa_number").isNotNull()
    return c.select("row_ord", F.when(both, index).alias("index"))


def extract_site_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street, city, state and ZIP of each site address, by first-match patterns."""
    s = read_table(spark, tables_dir, "site_addresses")
    return s.select("site_id", *[col.alias(name) for name, col in address.address_parts("address").items()])


def site_demand_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery state and ZIP of every demand line, from its site's address.

    The parts are extracted once per site, then joined to the lines; the site
    table is far smaller than demand, so AQE broadcasts it when its measured
    size allows and shuffles otherwise.
    """
    d = read_table(spark, tables_dir, "demand_lines").select("line_id", "site_id")
    s = read_table(spark, tables_dir, "site_addresses")
    parts = s.select(F.col("site_id").alias("__site"), address.state("address").alias("state"),
                     address.zip_code("address").alias("zip_code"))
    return (d.join(parts, d.site_id == parts["__site"], "left")
            .select("line_id", "site_id", "state", "zip_code"))


# Demand-line columns and the upload-report headers they were read from.
DEMAND_SOURCES = {"mfg_model": "Mfg Model", "quantity": "Qty", "unit_cost": "Unit Cost (USD)",
                  "need_by_date": "Need By", "market": "Market", "item_description": "Item Description",
                  "cifa_id": "CIFA ID"}


def bind_report_rules(rules: DataFrame, report_name: str) -> dict[str, tuple[str, str | None]]:
    """``{folded source name: (target, rule)}`` for one report's column rules.

    Rows of other reports, new fields and targets named 'not used' (any
    case) are left out; for a repeated source the highest ``rule_id`` wins.
    The rule table is small and fixed, so its rows are read on the driver.
    """
    from ..operators import reports as rep

    rows = (rules.where(F.lower("report_name") == report_name.lower())
            .select("rule_id", "original_column_name", "desired_standard_name", "rule", "is_new_field")
            .collect())
    bound: dict[str, tuple[str, str | None]] = {}
    for r in sorted(rows, key=lambda r: r["rule_id"]):
        target = r["desired_standard_name"]
        if r["original_column_name"] is None or (target is not None and target.lower() == "not used"):
            continue
        if (r["is_new_field"] or "").strip().lower() == "yes":
            continue
        bound[rep.fold_text(r["original_column_name"])] = (target, r["rule"].lower() if r["rule"] else None)
    return bound


def normalize_columns(df: DataFrame, rules: DataFrame, sources: dict[str, str],
                      report_name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply one report's rules to the columns of ``df`` in one projection.

    ``sources`` maps each column of ``df`` to the report header it holds.
    The report's rules (see :func:`bind_report_rules`) bind to headers by
    folded name; each bound column becomes its target, with
    ``<target>_Clean`` beside ``modelno`` and ``mfgname`` targets.
    """
    from ..operators import reports as rep

    bound = bind_report_rules(rules, report_name)
    out = [F.col(c) for c in keep]
    for column, header in sources.items():
        if column not in df.columns or rep.fold_text(header) not in bound:
            continue
        target, rule = bound[rep.fold_text(header)]
        if rule not in rep.EXACT_RULES:
            continue
        value = F.col(column).cast("string")
        out.append(rep.EXACT_RULES[rule](value).alias(target))
        if rule in rep.COMPANION_RULES:
            out.append(rep.COMPANION_RULES[rule](value).alias(target + rep.COMPANION_SUFFIX))
    return df.select(*out)


def normalize_demand_lines(spark: SparkSession, tables_dir: str, report_name: str = "DCA Upload") -> DataFrame:
    """Demand lines under the upload report's rules: model key, quantity,
    price and need-by date, keyed by line and source row."""
    d = read_table(spark, tables_dir, "demand_lines")
    rules = read_table(spark, tables_dir, "column_rules")
    return normalize_columns(d, rules, DEMAND_SOURCES, report_name,
                             keep=("line_id", "source_file", "sheet_row"))


# --- reference SQL (DuckDB), each stating one job's result ---------------------

_PAD9 = "coalesce(" + fill(ZFILL, "replace(CAST(" + INT + " AS VARCHAR), '-', '')") + ", '')"
_MODEL_KEY = "regexp_replace(lower({x}), '[^a-z0-9+=]', '', 'g')"
_KEEP_ALNUM = "regexp_replace({x}, '[^A-Za-z0-9+=]', '', 'g')"
_ACCOUNTING = r"\(\$?[0-9,]+\.[0-9]{2}\)"

FORMAT_TEXT_MARKET_SQL = ("SELECT line_id, market, " + fill(STRIP, "CAST(market AS VARCHAR)")
                          + " AS market_text FROM demand_lines")
LOWERCASE_MARKETS_SQL = "SELECT line_id, market, lower(market) AS market_lower FROM demand_lines"
PARSE_QUANTITY_SQL = ("SELECT line_id, quantity, coalesce(" + fill(INT, "replace(quantity, ',', '')")
                      + ", 0) AS quantity_value FROM demand_lines")
COERCE_QUANTITY_SQL = ("SELECT line_id, quantity, coalesce(" + fill(INT, "quantity")
                       + ", 0) AS quantity_value FROM demand_lines")
PARSE_UNIT_COST_SQL = (
    "SELECT line_id, unit_cost, coalesce(CAST(round_even(" + fill(NUM, "replace(replace(neg, '$', ''), ',', '')")
    + ", 2) AS DOUBLE), 0.0) AS unit_cost_value FROM (SELECT line_id, unit_cost, CASE WHEN regexp_full_match(s, '"
    + _ACCOUNTING + "') THEN '-' || regexp_replace(s, '^\\(|\\)$', '', 'g') ELSE s END AS neg "
    "FROM (SELECT line_id, unit_cost, " + fill(STRIP, "unit_cost") + " AS s FROM demand_lines))")
MODEL_KEYS_SQL = "SELECT line_id, mfg_model, " + fill(_MODEL_KEY, "mfg_model") + " AS model_key FROM demand_lines"
MANUFACTURER_KEYS_SQL = ("SELECT row_ord, manufacturer_name, lower(regexp_replace(manufacturer_name, "
                         "'[^A-Za-z0-9]', '', 'g')) AS manufacturer_key FROM catalog_items")
PAD_CIFA_NUMBERS_SQL = "SELECT row_ord, cifa_number, " + fill(_PAD9, "cifa_number") + " AS cifa_pad9 FROM catalog_items"
PAD_CROSS_REFERENCES_SQL = ("SELECT row_ord, cross_reference, " + fill(ZFILL, "cross_reference")
                            + " AS cross_reference_pad FROM catalog_items")
STRIP_ALTERNATE_SUFFIX_SQL = (
    "SELECT row_ord, primary_alternate_cifa, CASE WHEN s IS NULL OR lower(s) = 'nan' THEN '' "
    "ELSE regexp_replace(s, '^(\\p{Nd}+)\\.0$', '\\1') END AS alternate_tono "
    "FROM (SELECT row_ord, primary_alternate_cifa, " + fill(STRIP, "primary_alternate_cifa") + " AS s FROM unmapped_items)")
KEEP_ALNUM_ITEM_IDS_SQL = "SELECT item_id, " + fill(_KEEP_ALNUM, "item_id") + " AS item_alnum FROM price_list"
CLEAN_REQUEST_PART_NUMBERS_SQL = ("SELECT request_id, mfg_part_number, " + fill(CLEAN_TEXT, "mfg_part_number")
                                  + " AS part_clean FROM part_requests")
CLEAN_REQUEST_DESCRIPTIONS_SQL = ("SELECT request_id, item_description, " + fill(CLEAN_DESCRIPTION, "item_description")
                                  + " AS description_clean FROM part_requests")
COMPOSITE_INDEX_CATALOG_SQL = (
    "SELECT row_ord, CASE WHEN mfg_part_number IS NULL THEN NULL ELSE " + fill(_MODEL_KEY, "mfg_part_number")
    + " || chr(10) || " + fill(_PAD9, "cifa_number") + " END AS \"INDEX\" FROM catalog_items")
CHAINED_INDEX_CATALOG_SQL = (
    "SELECT row_ord, CASE WHEN mfg_part_number IS NULL OR cifa_number IS NULL THEN NULL ELSE lower("
    + fill(_KEEP_ALNUM, "mfg_part_number") + ") || '|' || " + fill(ZFILL, "cifa_number")
    + " END AS \"index\" FROM catalog_items")

# Dates: each accepted form's year, month and day, in trial order.
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_DATE_FORMS = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "y1", "m2", "d3"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "y3", "m1", "d2"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "yy3", "m1", "d2"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "y1", "m2", "d3"),
    (r"^(\d{4})(\d{2})(\d{2})$", "y1", "m2", "d3"),
    (r"^(?i)(\d{1,2})-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-(\d{4})$", "y3", "mon2", "d1"),
    (r"^(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) (\d{1,2}), (\d{4})$", "y3", "mon1", "d2"),
)


def _date_part(pattern: str, spec: str) -> str:
    kind, group = spec[:-1], spec[-1]
    g = f"regexp_extract(t, '{pattern}', {group})"
    if kind == "mon":
        return f"list_position({_MONTHS}, lower({g}))"
    if kind == "yy":
        return f"(CASE WHEN TRY_CAST({g} AS INT) >= 69 THEN 1900 ELSE 2000 END + TRY_CAST({g} AS INT))"
    return f"TRY_CAST({g} AS INT)"


def _date_candidate(pattern: str, y: str, m: str, d: str) -> str:
    yy, mm, dd = _date_part(pattern, y), _date_part(pattern, m), _date_part(pattern, d)
    return (f"CASE WHEN regexp_matches(t, '{pattern}') THEN CASE WHEN {mm} BETWEEN 1 AND 12 AND {dd} >= 1 "
            f"THEN CASE WHEN {dd} <= day(last_day(make_date({yy}, {mm}, 1))) THEN make_date({yy}, {mm}, {dd}) "
            f"END END END")


FORMAT_NEED_BY_DATE_SQL = (
    "SELECT line_id, need_by_date, strftime(coalesce("
    + ", ".join(_date_candidate(*f) for f in _DATE_FORMS)
    + "), '%m/%d/%Y') AS need_by FROM (SELECT line_id, need_by_date, regexp_replace("
    + fill(STRIP, "need_by_date")
    + ", '(?i) [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?( ?[AP]M)?$', '') AS t FROM demand_lines)")

# Address parts; a word character is a letter, mark, decimal digit, letter
# number, connector or joiner, as for Unicode word boundaries.
_W = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]"
_NW = r"[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]"
_WS1 = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_STATES = ("AL|AK|AZ|AR|CA|CO|CT|DE|FL|GA|HI|ID|IL|IN|IA|KS|KY|LA|ME|MD|MA|MI|MN|MS|MO|MT|NE|NV|NH|NJ|NM|NY|"
           "NC|ND|OH|OK|OR|PA|RI|SC|SD|TN|TX|UT|VT|VA|WA|WV|WI|WY|DC")
_STREET_RE = r"\p{Nd}+" + _WS1 + "[A-Z][a-z]+" + _WS1 + "[A-Z][a-z]+"
_CITY_RE = "[A-Z][a-z]+(?:" + _WS1 + "[A-Z][a-z]+)*"
_STATE_RE = "(?:^|" + _NW + ")(" + _STATES + ")(?:$|" + _NW + ")"
_ZIP_RE = "(?:^|" + _NW + r")(\p{Nd}{5}(?:-\p{Nd}{4})?)(?:$|" + _NW + ")"


def _first(pattern: str, group: int, x: str = "address") -> str:
    return f"CASE WHEN regexp_matches({x}, '{pattern}') THEN regexp_extract({x}, '{pattern}', {group}) END"


EXTRACT_SITE_ADDRESSES_SQL = (
    "SELECT site_id, " + _first(_STREET_RE, 0) + " AS street, " + _first(_CITY_RE, 0) + " AS city, "
    + _first(_STATE_RE, 1) + " AS state, " + _first(_ZIP_RE, 1) + " AS zip_code FROM site_addresses")
SITE_DEMAND_ADDRESSES_SQL = (
    "SELECT d.line_id, d.site_id, s.state, s.zip_code FROM demand_lines d LEFT JOIN (SELECT site_id, "
    + _first(_STATE_RE, 1) + " AS state, " + _first(_ZIP_RE, 1) + " AS zip_code FROM site_addresses) s "
    "ON d.site_id = s.site_id")
