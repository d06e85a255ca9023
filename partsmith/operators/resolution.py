"""Duplicate resolution: label mapped and unmapped items, elect a parent per
similarity group, map members to parents and rewrite cross-references.

Parent election never gathers a group into one task: each id is first reduced
to its best row with a partial aggregation, and each group then takes the
maximum of its members' ranks, so a hot id or a large group costs no more
than a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import whole_part, zero_pad
from ..session import large

MAPPED = "cross_reference"
UNMAPPED = "unmapped"
DESCRIPTION = "description"


def combine_mapped_unmapped(mapped: DataFrame, unmapped: DataFrame, *,
                            alternate_col: str = "primary_alternate_cifa",
                            ) -> tuple[DataFrame, DataFrame]:
    """Union mapped and unmapped items with a ``mapped_source`` label.

    Mapped rows get ``cross_reference`` as source.  An unmapped row with an
    alternate id gets ``description`` as source and cross-reference type, and
    the id, truncated to an integer and zero-padded to nine characters, as
    both alternate id and cross-reference.  Without an alternate id the row
    is ``unmapped`` and unchanged.  Returns ``(combined, quarantine)``:
    unmapped rows whose alternate id is not a number go to quarantine with
    the value and a reason, and are not combined.
    """
    padded = zero_pad(whole_part(alternate_col))
    staged = unmapped.withColumn("__padded", padded)
    quarantine = (staged.where(F.col(alternate_col).isNotNull() & F.col("__padded").isNull())
                  .drop("__padded")
                  .withColumn("reason", F.lit("alternate id is not a number")))
    has_alt = F.col(alternate_col).isNotNull()
    labelled = (staged.where(~has_alt | F.col("__padded").isNotNull())
                .withColumn("mapped_source", F.when(has_alt, F.lit(DESCRIPTION)).otherwise(F.lit(UNMAPPED)))
                .withColumn("cross_reference", F.when(has_alt, F.col("__padded"))
                            .otherwise(F.col("cross_reference")))
                .withColumn("cross_reference_type", F.when(has_alt, F.lit(DESCRIPTION))
                            .otherwise(F.col("cross_reference_type")))
                .withColumn(alternate_col, F.when(has_alt, F.col("__padded")))
                .drop("__padded"))
    mapped_rows = (mapped.withColumn("mapped_source", F.lit(MAPPED))
                   .withColumn(alternate_col, F.lit(None).cast("string")))
    return mapped_rows.unionByName(labelled, allowMissingColumns=True), quarantine


def _eligible(df: DataFrame) -> F.Column:
    """Eligible parents: no cross-reference and a source other than 'description'."""
    return (F.col("cross_reference").isNull()
            & ~F.col("mapped_source").eqNullSafe(F.lit(DESCRIPTION)))


def elect_parent(data: DataFrame, groups: DataFrame, *, id_col: str = "cifa_number",
                 order_col: str = "row_ord", date_col: str | None = "item_last_update",
                 group_col: str = "group_ord", member_col: str = "member_id") -> DataFrame:
    """One parent id per non-empty group.

    ``groups`` holds ``(group_col, member_col)`` edges.  Among all rows whose
    id is a member, the parent is the eligible row with the newest date, else
    the newest row; dates are compared as typed with nulls last, and ties go
    to the lowest ``order_col``.  Without a date column, the lowest order wins
    within each eligibility class.  Returns ``(group_col, parent_id)``.
    """
    date = F.col(date_col) if date_col and date_col in data.columns else F.lit(None)
    rank = F.struct(_eligible(data).cast("int").alias("eligible"),
                    date.alias("date"), (-F.col(order_col)).alias("neg_ord"))
    best_per_id = (data.groupBy(F.col(id_col).alias("__id"))
                   .agg(F.max(rank).alias("__rank")))
    members = groups.select(group_col, F.col(member_col).alias("__member")).distinct()
    ranked = members.join(large(best_per_id), members["__member"].eqNullSafe(best_per_id["__id"]))
    return (ranked.groupBy(group_col)
            .agg(F.max_by("__id", "__rank").alias("parent_id")))


def parent_mapping(groups: DataFrame, parents: DataFrame, *, group_col: str = "group_ord",
                   member_col: str = "member_id") -> DataFrame:
    """Map every member other than its group's parent to that parent.

    A member of several groups takes the parent of the latest group (highest
    ``group_col``).  Chains are not flattened.  Returns ``(child, parent)``.
    """
    edges = (groups.select(group_col, member_col).distinct()
             .join(large(parents), group_col)
             .where(~F.col(member_col).eqNullSafe(F.col("parent_id"))))
    return (edges.groupBy(F.col(member_col).alias("child"))
            .agg(F.max_by("parent_id", group_col).alias("parent")))


def apply_cross_references(data: DataFrame, mapping: DataFrame, *, id_col: str = "cifa_number",
                           keep_existing: bool = False) -> DataFrame:
    """Set ``cross_reference`` to each row's mapped parent.

    Rows outside the mapping get null, erasing an earlier value, unless
    ``keep_existing`` is set.
    """
    m = mapping.select(F.col("child").alias("__child"), F.col("parent").alias("__parent"))
    joined = data.join(large(m), data[id_col].eqNullSafe(m["__child"]), "left")
    new_ref = (F.coalesce(F.col("__parent"), F.col("cross_reference")) if keep_existing
               else F.col("__parent"))
    return joined.withColumn("cross_reference", new_ref).drop("__child", "__parent")
