"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_path
from ..sinks.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two bigint columns ``a, b``; direction, repeated links and
    links of a node to itself don't matter.  Returns ``node, component`` for
    each linked node but the smallest of each component.

    A round hangs every node's larger neighbours, then the rest, below its
    smallest neighbour.  Rounds grow with the logarithm of the longest path.
    Only minima are gathered per node, so a node with very many links stays
    spread over tasks.  Each round's links are written to shared storage.
    """
    def written(pairs: DataFrame) -> DataFrame:
        return write_table(pairs, new_output_path(pairs.sparkSession, "component_links"))

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    current, mark = written(pairs), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        current = written(small)
        last, mark = mark, current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
