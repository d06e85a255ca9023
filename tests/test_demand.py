"""Demand by item and place against plain versions."""

from collections import defaultdict

import pytest
from brute_force import token_sort
from compare import diff, duckdb_rows, spark_rows
from conftest import values

from partsmith.functions.address import delivery_city, delivery_state
from partsmith.functions.text import clean_part_number
from partsmith.plans import demand
from partsmith.session import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_totals_equal_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert diff(spark_rows(demand.demand_by_city(spark, tables)), duckdb_rows(demand.DEMAND_BY_CITY_SQL, tables)) is None


def test_city_is_behind_the_street(spark):
    texts = ["12 Oak Road, Suite 3, Red Oak, TX 75154", "1 Elm St\n St.  Paul MN 55101-1234 ", "unknown", "5 Elm, Unit 7, CO 80202",
             "5 Elm St, 75001 Paris", None, "Box 9, austin , tx 73301", "1 Elm, Reno, XNV 89501"]
    assert values(spark, delivery_state, texts) == ["TX", "MN", None, "CO", None, None, None, None]
    assert values(spark, delivery_city, texts) == ["RED OAK", "ST. PAUL", None, None, None, None, None, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_items_equal_a_plain_search(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    catalog = read_table(spark, tables, "catalog_items").select(
        "*", clean_part_number("mfg_part_number").alias("clean")).where("cifa_number IS NOT NULL AND clean IS NOT NULL").collect()
    active = [r for r in catalog if r.inventory_item_status_code != "Inactive"]
    lines = read_table(spark, tables, "demand_lines").select("line_id", "mfg_model", clean_part_number("mfg_model").alias("clean"))

    def best(found):
        dated = [r for r in found if r.item_last_update] or found
        return min(dated, key=lambda r: (-r.item_last_update.timestamp() if r.item_last_update else 0, r.row_ord))

    def search(model, clean):
        if not (clean or "").strip():
            return "none", None, None
        scores = defaultdict(list)
        for r in active:
            scores[3 if r.mfg_part_number == model else 2 if r.clean == clean else 0].append(r)
        way = max(scores, default=0)
        if not way:
            close = defaultdict(list)
            for r in active:
                close[token_sort(clean, r.clean)].append(r)
            if max(close, default=0) < 90:
                return "none", None, None
            found = best(close[max(close)])
        else:
            found = best(scores[way])
        return {3: "exact", 2: "clean", 0: "similar"}[way], found.row_ord, found.cifa_number

    rows, known = lines.collect(), {}
    for r in rows:
        if r.mfg_model not in known:
            known[r.mfg_model] = search(r.mfg_model, r.clean)
    want = sorted(((r.line_id, r.mfg_model, *known[r.mfg_model]) for r in rows), key=str)
    assert sorted(map(tuple, demand.identify_demand_items(spark, tables).collect()), key=str) == want


def test_totals_follow_parents(spark):
    rows = [("a", "2", "1.50"), ("a", "1", None), ("b", "1,000", "2"), ("c", "x", "1"), ("d", "5", "1"), (None, "7", "1")]
    lines = spark.createDataFrame(rows, "cifa_number string, quantity string, unit_cost string")
    parents = spark.createDataFrame([("a", "b"), ("b", "c")], "child string, parent string")
    got = {r.parent_item: tuple(r)[1:] for r in demand.totals_by_parent(lines, parents).collect()}
    assert got == {"c": (4, 3, 1003, 2003.0), "d": (1, 1, 5, 5.0), None: (1, 0, 7, 7.0)}


def test_parent_totals_cover_all_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    totals = demand.demand_by_parent_item(spark, tables).collect()
    assert sum(r.line_count for r in totals) == read_table(spark, tables, "demand_lines").select("line_id").distinct().count()


def test_items_are_joined_without_broadcasts(spark, small_tables, capsys):
    models = read_table(spark, small_tables, "demand_lines").where("mfg_model IS NOT NULL").select("mfg_model").distinct()
    demand.items_of_models(models, read_table(spark, small_tables, "catalog_items")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
