"""Labelling, parent election, parent mapping and cross-reference rewrite."""

from partsmith.operators import resolution as res

CAT = ("row_ord long, cifa_number string, cross_reference string, cross_reference_type string, "
       "item_last_update timestamp, mfg_part_number string")


def test_combine_labels_and_quarantines(spark):
    mapped = spark.createDataFrame([(1, "000000001", None, None, None, "a")], CAT)
    unmapped = spark.createDataFrame(
        [(2, "2", "old", "manual", None, "b", "123.9"), (3, "3", None, None, None, "c", None),
         (4, "4", None, None, None, "d", "12a"), (5, "5", None, None, None, "e", " -7 "),
         (6, "6", None, None, None, "f", "1.2e5"), (7, "7", None, None, None, "g", "")],
        CAT + ", primary_alternate_cifa string")
    combined, quarantine = res.combine_mapped_unmapped(mapped, unmapped)
    got = {r.row_ord: (r.mapped_source, r.cross_reference, r.cross_reference_type, r.primary_alternate_cifa)
           for r in combined.collect()}
    assert got == {1: ("cross_reference", None, None, None),
                   2: ("description", "000000123", "description", "000000123"),
                   3: ("unmapped", None, None, None),
                   5: ("description", "-00000007", "description", "-00000007"),
                   6: ("description", "000120000", "description", "000120000")}
    assert sorted(r.row_ord for r in quarantine.collect()) == [4, 7]


def test_elect_parent_prefers_eligible_newest_then_lowest_order(spark):
    rows = [(1, "A", None, None, "2024-01-01", "cross_reference"),
            (2, "B", "X", None, "2025-01-01", "cross_reference"),       # not eligible: has a reference
            (3, "C", None, None, "2024-01-01", "cross_reference"),       # ties with A: lower order wins
            (4, "D", None, None, "2026-01-01", "description"),           # not eligible: description source
            (5, "E", None, None, None, "unmapped")]
    data = spark.createDataFrame(rows, "row_ord long, cifa_number string, cross_reference string, "
                                       "cross_reference_type string, item_last_update string, mapped_source string")
    data = data.withColumn("item_last_update", data.item_last_update.cast("timestamp"))
    groups = spark.createDataFrame([(10, m) for m in "ABCDE"] + [(11, "B"), (11, "D")],
                                   "group_ord long, member_id string")
    parents = {r.group_ord: r.parent_id for r in res.elect_parent(data, groups).collect()}
    assert parents == {10: "A", 11: "D"}
    mapping = {r.child: r.parent for r in res.parent_mapping(groups, res.elect_parent(data, groups)).collect()}
    # B belongs to both groups; the later group (11) decides.
    assert mapping == {"B": "D", "C": "A", "D": "A", "E": "A"}


def test_apply_cross_references_clears_rows_outside_mapping(spark):
    data = spark.createDataFrame([(1, "A", "old"), (2, "B", "old"), (3, None, "x")],
                                 "row_ord long, cifa_number string, cross_reference string")
    mapping = spark.createDataFrame([("B", "A")], "child string, parent string")
    got = {r.row_ord: r.cross_reference for r in res.apply_cross_references(data, mapping).collect()}
    assert got == {1: None, 2: "A", 3: None}
    kept = {r.row_ord: r.cross_reference
            for r in res.apply_cross_references(data, mapping, keep_existing=True).collect()}
    assert kept == {1: "old", 2: "A", 3: "x"}
