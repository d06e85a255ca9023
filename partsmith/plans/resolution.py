"""The duplicate-resolution chain over the combined catalog.

Steps: drop inactive items and clean text, label mapped and unmapped items,
find similar records by token set on part number and description, elect one
parent per similarity group, map the other members to it and rewrite
cross-references.  The similarity groups are written to the output folder,
which cuts the lineage of the expensive join before election reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..functions.similarity import token_sort_key
from ..functions.text import clean_part_number, manufacturer_key
from ..operators import resolution as res
from ..operators.components import connected_components
from ..operators.similarity_join import ratio_pairs
from ..session import cut_lineage, new_output_path, read_table
from ..sinks.tables import write_table
from .matching import THRESHOLD, similar_records


def combined_catalog(spark: SparkSession, tables_dir: str, *, clean: bool = True,
                     active_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(mapped and unmapped items, labelled; unmapped items whose alternate id is not a number)."""
    c, u = read_table(spark, tables_dir, "catalog_items"), read_table(spark, tables_dir, "unmapped_items")
    if active_only:
        c, u = cat.drop_inactive(c), cat.drop_inactive(u)
    if clean:
        c, u = cat.clean_catalog(c), cat.clean_catalog(u)
    return res.combine_mapped_unmapped(c, u)


def similarity_groups(combined: DataFrame) -> DataFrame:
    """``(group_ord, member_id, score)``: one group per row, its similar ids."""
    sims = similar_records(combined)
    return sims.select(F.col("row_ord").alias("group_ord"),
                       F.col("match_cifa_number").alias("member_id"), "score")


def parent_mapping_of(combined: DataFrame) -> DataFrame:
    """``(child, parent)`` for the combined catalog."""
    groups = cut_lineage(similarity_groups(combined))
    parents = res.elect_parent(combined, groups)
    return res.parent_mapping(groups, parents)


def catalog_parent_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-parent member of a similarity group mapped to its group's parent."""
    return parent_mapping_of(combined_catalog(spark, tables_dir)[0])


def apply_cross_references(spark: SparkSession, tables_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """The whole catalog with cross-references rewritten to elected parents.

    Matching runs on cleaned text; the written table keeps the items' own
    text.  Rows outside the mapping get a null cross-reference.  Unmapped
    items whose alternate id is not a number take no part in the matching;
    they are written too, with null ``mapped_source`` and the ``reason``.
    """
    combined, refused = combined_catalog(spark, tables_dir, clean=False)
    raw = cut_lineage(combined)
    mapping = parent_mapping_of(cat.clean_catalog(raw))
    out = res.apply_cross_references(raw, mapping).unionByName(
        refused.withColumn("cross_reference", F.lit(None).cast("string")), allowMissingColumns=True)
    return write_table(out, out_path or new_output_path(spark, "apply_cross_references"))


def resolve_duplicate_parts(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """The full chain over active items, returning the cleaned, labelled and re-referenced catalog.

    Items whose alternate id is not a number are written, with the reason, to
    a table beside the result, at the same path with the ending ``-quarantine``.
    """
    path = out_path or new_output_path(spark, "resolve_duplicate_parts")
    combined, refused = combined_catalog(spark, tables_dir, active_only=True)
    write_table(refused, f"{path}-quarantine")
    combined = cut_lineage(combined)
    mapping = parent_mapping_of(combined)
    return write_table(res.apply_cross_references(combined, mapping), path)


def duplicate_clusters(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(row_ord, cluster_id, cluster_size)`` of likely duplicates.

    Rows of one maker are linked when their cleaned part numbers score at
    least ``threshold`` by token sort; linked rows, over any number of links,
    form a cluster named by its lowest ``row_ord``.  A row without maker or
    part number stands alone.  Rows with equal makers and part numbers are
    one node, so repeated parts add no links.
    """
    rows = cut_lineage(items.select(
        "row_ord", F.nullif(manufacturer_key("manufacturer_name"), F.lit("")).alias("maker"),
        F.nullif(token_sort_key(clean_part_number("mfg_part_number")), F.lit("")).alias("part")))
    nodes = cut_lineage(rows.where("maker IS NOT NULL AND part IS NOT NULL")
                        .groupBy("maker", "part").agg(F.min("row_ord").alias("node")))
    parts = nodes.select("part").distinct()
    pairs = ratio_pairs(parts.select(F.col("part").alias("a")), parts.select(F.col("part").alias("b")), threshold)
    links = (pairs.where("a < b")
             .join(nodes.select(F.col("part").alias("a"), "maker", F.col("node").alias("node_a")), "a")
             .join(nodes.select(F.col("part").alias("b"), "maker", F.col("node").alias("node_b")), ["b", "maker"])
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    clustered = cut_lineage(
        rows.join(nodes, ["maker", "part"], "left").join(connected_components(links), "node", "left")
        .select("row_ord", F.coalesce("component", "node", "row_ord").alias("cluster_id")))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("row_ord", "cluster_id", "cluster_size")


def cluster_duplicate_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of one maker's catalog rows with similar part numbers."""
    return duplicate_clusters(read_table(spark, tables_dir, "catalog_items"))
