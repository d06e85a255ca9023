"""Hierarchy roots, conflicts, family models and indexes on small made-up links."""

import pytest

from partsmith.operators import hierarchy as hier

SCHEMA = "row_id long, cifa string, model string, parent_cifa string, parent_model string"


def _brute_roots(rows):
    link = {}
    for row_id, cifa, _m, parent, _pm in sorted(rows):
        if cifa is not None:
            link[cifa] = parent
    out = {}
    for start in link:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = link.get(cur)
            if nxt is None or nxt == "" or nxt == cur:
                out[start] = (cur, depth, False)
                break
            if nxt in seen:
                out[start] = (None, None, True)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
            if cur not in link:
                out[start] = (cur, depth, False)
                break
    return out


def test_resolve_roots_deep_chains_and_cycles(spark):
    rows = [(i, f"c{i}", f"m{i}", f"c{i + 1}", None) for i in range(40)]       # chain of depth 40
    rows += [(100, "x", "mx", "y", None), (101, "y", "my", "z", None), (102, "z", "mz", "x", None)]  # cycle
    rows += [(103, "w", "mw", "x", None)]                                      # leads into the cycle
    rows += [(104, "s", "ms", "s", None), (105, "e", "me", "", None), (106, None, "mn", "c3", None)]
    rows += [(107, "d", "md1", "c0", None), (108, "d", "md2", None, None)]     # later row wins: no link
    h = spark.createDataFrame(rows, SCHEMA)
    got = {r.cifa: (r.root_cifa, r.depth, r.on_cycle) for r in hier.resolve_roots(h).collect()}
    assert got == _brute_roots(rows)
    assert got["c0"] == ("c40", 40, False)
    assert got["w"] == (None, None, True)


def test_family_index_refuses_conflicts(spark):
    h = spark.createDataFrame([(1, "a", "m1", "b", "pm"), (2, "b", "m2", None, None)], SCHEMA)
    with pytest.raises(hier.HierarchyConflictError):
        hier.family_index(h)


def test_family_index_and_models(spark):
    rows = [(1, "a", "m2", "P", "pm"), (2, "b", "m1", "P", None), (3, "c", "m1", "", None),
            (4, None, "m9", "P", None), (5, "a", "m3", "P", "pm")]
    h = spark.createDataFrame(rows, SCHEMA)
    got = {r.row_id: r.Generated_Index for r in hier.family_index(h).collect()}
    assert got == {1: "P.m1_m2_m3_m9_pm", 2: "P.m1_m2_m3_m9_pm", 3: "c.m1", 4: "", 5: "P.m1_m2_m3_m9_pm"}
    models = {r.root_cifa: r.models for r in hier.family_models_of_parents(h).collect()}
    assert models == {"P": ["m1", "m2", "m3", "m9", "pm"]}


def test_ids_that_lead_into_a_cycle_have_the_last_new_id_as_root(spark):
    rows = [(i, f"t{i}", None, f"t{i + 1}" if i < 9 else "x", None) for i in range(10)]
    rows += [(20, "x", None, "y", None), (21, "y", None, "z", None), (22, "z", None, "x", None), (23, "v", None, "z", None),
             (24, "p", None, "q", None), (25, "q", None, "p", None), (26, "end", None, None, None)]
    got = {r.cifa: r.root_cifa for r in hier.family_index_deep(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {f"t{i}": "z" for i in range(10)} | {"v": "y", "end": "end"} | dict.fromkeys("xyzpq")
