"""Demand by item and by place: which catalog item each line means, and totals over items and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import delivery_city, delivery_state
from ..functions.numbers import parse_price, parse_whole_number
from ..functions.similarity import token_sort_key
from ..functions.text import clean_part_number, strip
from ..operators.catalog import drop_inactive
from ..operators.hierarchy import resolve_roots
from ..operators.similarity_join import ratio_pairs
from ..session import cut_lineage, large, read_table
from .matching import THRESHOLD
from .resolution import catalog_parent_mapping


def items_of_models(models: DataFrame, catalog: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``mfg_model, match_way, catalog_row_ord, cifa_number`` of the models that name an active item.

    ``models`` has distinct ``mfg_model``.  A model's candidates are the items
    with the same part number (``exact``), else those with the same cleaned
    part number (``clean``), else those with the highest token sort score
    between cleaned part numbers, if it reaches ``threshold`` (``similar``).  Of
    several, the one updated last counts, then the lowest ``row_ord``.
    Models that are blank once cleaned name nothing.

    Each way first reduces the catalog to one best item per text, so that a
    part number with many items adds one row to the join.
    """
    items = drop_inactive(catalog).where("cifa_number IS NOT NULL AND mfg_part_number IS NOT NULL")
    items = items.select("mfg_part_number", clean_part_number("mfg_part_number").alias("clean"),
                         F.struct("item_last_update", (-F.col("row_ord")).alias("minus_ord"), "cifa_number").alias("item"))
    items = cut_lineage(items.withColumn("sorted", token_sort_key("clean")))

    def best_of(column: str) -> DataFrame:
        return items.groupBy(F.col(column).alias(f"{column}_key")).agg(F.max("item").alias(f"{column}_item"))

    named = models.withColumn("clean", clean_part_number("mfg_model")).where(strip(F.col("clean")) != "")
    exact, clean, similar = best_of("mfg_part_number"), best_of("clean"), best_of("sorted")
    found = cut_lineage(named.join(large(exact), F.col("mfg_model") == F.col("mfg_part_number_key"), "left")
                        .join(large(clean), F.col("clean") == F.col("clean_key"), "left")
                        .select("mfg_model", token_sort_key("clean").alias("a"),
                                F.when(F.col("mfg_part_number_item").isNotNull(), "exact").when(F.col("clean_item").isNotNull(), "clean")
                                .alias("match_way"), F.coalesce("mfg_part_number_item", "clean_item").alias("item")))
    left = found.where("item IS NULL").select("mfg_model", "a")
    pairs = ratio_pairs(left.select("a").distinct(), similar.select(F.col("sorted_key").alias("b")), threshold)
    closest = (pairs.join(large(similar), F.col("b") == F.col("sorted_key"))
               .groupBy("a").agg(F.max(F.struct("score", F.col("sorted_item").alias("item"))).alias("best")))
    alike = left.join(large(closest), "a").select("mfg_model", F.lit("similar").alias("match_way"), "best.item")
    return (found.where("item IS NOT NULL").select("mfg_model", "match_way", "item").unionByName(alike)
            .select("mfg_model", "match_way", (-F.col("item.minus_ord")).alias("catalog_row_ord"), "item.cifa_number"))


def identify_items(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``lines`` with ``match_way, catalog_row_ord, cifa_number``; ``match_way`` is ``none`` without an item."""
    models = lines.where("mfg_model IS NOT NULL").select("mfg_model").distinct()
    matched = cut_lineage(items_of_models(models, catalog))
    return lines.join(large(matched), "mfg_model", "left").select(
        *lines.columns, F.coalesce("match_way", F.lit("none")).alias("match_way"), "catalog_row_ord", "cifa_number")


def identify_demand_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one active catalog item that each demand line refers to, and how it was found."""
    lines = read_table(spark, tables_dir, "demand_lines").select("line_id", "mfg_model")
    return identify_items(lines, read_table(spark, tables_dir, "catalog_items"))


def totals_by_parent(lines: DataFrame, parents: DataFrame) -> DataFrame:
    """Totals of identified ``lines`` per item that stands for all its duplicates.

    ``parents`` maps ``child`` to ``parent``; the item is the one where these
    links end.  Lines without an item are kept under null.
    """
    quantity = parse_whole_number("quantity")
    per_item = (lines.select("cifa_number", quantity.cast("decimal(28,0)").alias("quantity"),
                             (quantity * parse_price("unit_cost")).alias("cost"))
                .groupBy("cifa_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("cost").alias("cost")))
    roots = (resolve_roots(parents.withColumn("nth", F.lit(1)), "child", "parent", "nth")
             .select(F.col("cifa").alias("cifa_number"), "root_cifa"))
    return (per_item.join(large(roots), "cifa_number", "left")
            .groupBy(F.coalesce("root_cifa", "cifa_number").alias("parent_item"))
            .agg(F.sum("lines").alias("line_count"), F.count("cifa_number").alias("item_count"),
                 F.sum("quantity").cast("decimal(38,0)").alias("total_quantity"), F.sum("cost").alias("total_cost")))


def demand_by_parent_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, items, quantity and cost per item after duplicate items are resolved; re-uploaded lines count once."""
    lines = read_table(spark, tables_dir, "demand_lines").select("line_id", "mfg_model", "quantity", "unit_cost")
    identified = identify_items(lines.dropDuplicates(["line_id"]), read_table(spark, tables_dir, "catalog_items"))
    return totals_by_parent(identified, cut_lineage(catalog_parent_mapping(spark, tables_dir)))


def totals_by_city(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """``state, city, line_count, site_count, total_quantity``; rows with equal ``line_id`` count once.

    Lines are added up per site before addresses are looked up, so a busy
    site is one row in the join.
    """
    per_site = (lines.dropDuplicates(["line_id"]).groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum(parse_whole_number("quantity").cast("decimal(28,0)")).alias("quantity")))
    places = sites.select("site_id", delivery_state("address").alias("state"), delivery_city("address").alias("city"))
    return (per_site.join(places, "site_id", "left").groupBy("state", "city")
            .agg(F.sum("lines").alias("line_count"), F.count("site_id").alias("site_count"),
                 F.sum("quantity").cast("decimal(38,0)").alias("total_quantity")))


def demand_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, sites and quantity per delivery city."""
    return totals_by_city(read_table(spark, tables_dir, "demand_lines").select("line_id", "site_id", "quantity"),
                          read_table(spark, tables_dir, "site_addresses"))


# --- reference SQL (DuckDB) ------------------------------------------------------

DEMAND_BY_CITY_SQL = r"""
WITH lines AS (
    SELECT any_value(site_id) AS site_id, trim(replace(any_value(quantity), ',', ''), E' \t\n\r') AS q
    FROM demand_lines GROUP BY line_id
), amounts AS (
    SELECT site_id, CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN coalesce(TRY_CAST(trunc(TRY_CAST(q AS DECIMAL(38,10))) AS BIGINT), 0) ELSE 0 END AS quantity
    FROM lines
), trimmed AS (
    SELECT site_id, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address,
           '\b(AL|AK|AZ|AR|CA|CO|CT|DE|FL|GA|HI|ID|IL|IN|IA|KS|KY|LA|ME|MD|MA|MI|MN|MS|MO|MT|NE|NV|NH|NJ|NM|NY|NC|ND|OH|OK|OR'
           || '|PA|RI|SC|SD|TN|TX|UT|VT|VA|WA|WV|WI|WY|DC)\s+[0-9]{5}(-[0-9]{4})?$' AS ending
    FROM site_addresses
), parts AS (
    SELECT site_id, nullif(regexp_extract(address, ending, 1), '') AS state,
           regexp_replace(regexp_replace(address, ending, ''), '[,\s]+$', '') AS rest FROM trimmed
), places AS (
    SELECT site_id, state, upper(trim(regexp_replace(regexp_extract(rest, '[,\n\r]([^,\n\r]*)$', 1), '\s+', ' ', 'g'))) AS city
    FROM parts
)
SELECT state, CASE WHEN city <> '' AND NOT regexp_matches(city, '[0-9]') THEN city END AS city, count(*) AS line_count,
       count(DISTINCT a.site_id) AS site_count, CAST(sum(quantity) AS DECIMAL(38,0)) AS total_quantity
FROM amounts a LEFT JOIN places USING (site_id) GROUP BY ALL
"""
