"""Clusters of likely duplicate parts against a plain all-pairs comparison."""

import re

from brute_force import token_sort
from partsmith.plans.resolution import cluster_duplicate_parts
from partsmith.session import read_table


def _clusters(rows):
    keyed = {}
    for row in rows:
        maker = re.sub("[^a-z0-9]", "", re.sub("[^A-Za-z0-9]", "", row["manufacturer_name"] or "").lower())
        part = re.sub(r"[^\w\s]", "", " ".join((row["mfg_part_number"] or "").split())).lower()
        if maker and part.split():
            keyed.setdefault((maker, part), []).append(row["row_ord"])
    above = {row["row_ord"]: row["row_ord"] for row in rows}

    def top(node):
        while above[node] != node:
            node = above[node]
        return node

    def link(a, b):
        low, high = sorted((top(a), top(b)))
        above[high] = low

    keys = sorted(keyed)
    for i, (maker, part) in enumerate(keys):
        for row in keyed[maker, part]:
            link(row, keyed[maker, part][0])
        for other_maker, other in keys[i + 1:]:
            if other_maker == maker and token_sort(part, other) >= 90:
                link(keyed[maker, part][0], keyed[maker, other][0])
    tops = [top(row["row_ord"]) for row in rows]
    return {(row["row_ord"], t, tops.count(t)) for row, t in zip(rows, tops)}


def test_clusters_equal_all_pairs(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "catalog_items").collect()
    assert len(rows) > 100
    got = cluster_duplicate_parts(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _clusters(rows)
