"""Part hierarchies: conflicts, root resolution and family indexes.

A hierarchy row says item ``cifa`` has parent ``parent_cifa``.  The link of
an id is the parent of its highest-``row_id`` row.  Roots are resolved by
pointer doubling: each round joins every unresolved pointer with the current
table, so a chain of depth D resolves in about log2(D) rounds, and only
unresolved rows (long chains and cycles) are carried into later rounds.  The
table is checkpointed each round so lineage stays short and lost executors
recompute one round at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


class HierarchyConflictError(ValueError):
    """Raised when an id is both an item with its own row and another row's parent."""


def hierarchy_conflicts(h: DataFrame, id_col: str = "cifa",
                        parent_col: str = "parent_cifa") -> DataFrame:
    """Distinct ids that occur both as a non-null item id and a non-null parent."""
    items = h.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("cifa"))
    parents = h.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("cifa"))
    return items.intersect(parents)


def links(h: DataFrame, id_col: str = "cifa", parent_col: str = "parent_cifa",
          order_col: str = "row_id") -> DataFrame:
    """``(cifa, link)``: each non-null id's parent, taken from its latest row."""
    return (h.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("cifa"))
            .agg(F.max_by(parent_col, order_col).alias("link")))


def _usable(link: F.Column, current: F.Column) -> F.Column:
    return link.isNotNull() & (link != "") & (link != current)


def resolve_roots(h: DataFrame, id_col: str = "cifa", parent_col: str = "parent_cifa",
                  order_col: str = "row_id", max_rounds: int | None = None) -> DataFrame:
    """Root, depth and cycle flag of every distinct non-null id.

    Follows links while they are non-null, non-empty and differ from the
    current id; a link to an id without a row ends there.  A walk that
    revisits an id gives ``root_cifa`` null and ``on_cycle`` true.  Returns
    ``(cifa, root_cifa, depth, on_cycle)``.
    """
    lk = links(h, id_col, parent_col, order_col)
    ids = lk.select(F.col("cifa").alias("id"))
    # A pointer is (target, distance, done); done means the target is a root.
    first = (lk.withColumn("usable", _usable(F.col("link"), F.col("cifa")))
             .join(ids.withColumn("has_row", F.lit(True)),
                   F.col("link") == F.col("id"), "left")
             .select("cifa",
                     F.when(F.col("usable"), F.col("link")).otherwise(F.col("cifa")).alias("target"),
                     F.when(F.col("usable"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
                     (~F.col("usable") | F.col("has_row").isNull()).alias("done")))
    state = cut_lineage(first)
    n_ids = state.count()
    rounds = max_rounds if max_rounds is not None else max(1, math.ceil(math.log2(n_ids + 1)) + 1)
    done_parts = [state.where("done")]
    pending = cut_lineage(state.where("NOT done"))
    # The table every pointer jumps through stays the full state of this round.
    for _ in range(rounds):
        if pending.isEmpty():
            break
        hop = state.select(F.col("cifa").alias("t_id"), F.col("target").alias("t_target"),
                           F.col("dist").alias("t_dist"), F.col("done").alias("t_done"))
        jumped = (pending.join(hop, pending.target == hop.t_id)
                  .select("cifa", F.col("t_target").alias("target"),
                          (F.col("dist") + F.col("t_dist")).alias("dist"),
                          F.col("t_done").alias("done")))
        jumped = cut_lineage(jumped)
        if jumped.where("done").isEmpty():
            break  # a chain ending in a root has ids at every depth, so only cycles are left
        done_parts.append(jumped.where("done"))
        pending = cut_lineage(jumped.where("NOT done"))
        state = cut_lineage(_union_all(done_parts).unionByName(pending))
    resolved = _union_all(done_parts).select(
        "cifa", F.col("target").alias("root_cifa"), F.col("dist").cast("int").alias("depth"),
        F.lit(False).alias("on_cycle"))
    cycles = pending.select("cifa", F.lit(None).cast("string").alias("root_cifa"),
                            F.lit(None).cast("int").alias("depth"), F.lit(True).alias("on_cycle"))
    return resolved.unionByName(cycles)


def cycle_roots(unresolved: DataFrame) -> DataFrame:
    """``(cifa, last)``: the last new id on the walk of each id that only leads into a cycle.

    ``unresolved`` has ``cifa, link`` of all ids whose walks don't end.  Ids on
    a cycle give no row.
    """
    links_left = cut_lineage(unresolved)
    hop = links_left.select("cifa", F.col("link").alias("target"))
    count = hop.select("target").distinct().count()
    while True:  # after enough steps every walk is on its cycle, and each id there is reached
        hop = cut_lineage(hop.join(hop.select(F.col("cifa").alias("target"), F.col("target").alias("next")), "target")
                          .select("cifa", F.col("next").alias("target")))
        reached = hop.select("target").distinct().count()
        if reached == count:
            break
        count = reached
    cycle = cut_lineage(hop.select(F.col("target").alias("cifa")).distinct())
    tails = links_left.join(cycle, "cifa", "left_anti").withColumn("nth", F.lit(1))
    entries = resolve_roots(tails, "cifa", "link", "nth").select("cifa", F.col("root_cifa").alias("link"))
    before = links_left.join(cycle, "cifa", "left_semi").select("link", F.col("cifa").alias("last"))
    return entries.join(before, "link").select("cifa", "last")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def family_model_values(h: DataFrame, id_col: str = "cifa", parent_col: str = "parent_cifa",
                        model_col: str = "model", parent_model_col: str = "parent_model") -> DataFrame:
    """``(root, model)`` pairs: the models that belong to each id's family."""
    as_parent = h.select(F.col(parent_col).alias("root"), F.col(parent_model_col).alias("model"))
    child_models = h.select(F.col(parent_col).alias("root"), F.col(model_col).alias("model"))
    own = h.select(F.col(id_col).alias("root"), F.col(model_col).alias("model"))
    return (as_parent.unionByName(child_models).unionByName(own)
            .where(F.col("root").isNotNull() & F.col("model").isNotNull()))


def family_models(h: DataFrame, **cols) -> DataFrame:
    """Sorted distinct models per id; ``(root_cifa, models)``.

    ``collect_set`` aggregates partially on each partition, so a parent with
    a large share of rows is never gathered into one task beyond its distinct
    models.
    """
    return (family_model_values(h, **cols)
            .groupBy(F.col("root").alias("root_cifa"))
            .agg(F.array_sort(F.collect_set("model")).alias("models")))


def family_models_of_parents(h: DataFrame, parent_col: str = "parent_cifa") -> DataFrame:
    """``family_models`` for each distinct non-null, non-empty parent id."""
    parents = (h.where(F.col(parent_col).isNotNull() & (F.col(parent_col) != ""))
               .select(F.col(parent_col).alias("root_cifa")).distinct())
    joined = parents.join(family_models(h), "root_cifa", "left")
    return joined.withColumn("models", F.coalesce("models", F.array().cast("array<string>")))


def _index_text(root: F.Column, models: F.Column) -> F.Column:
    return F.concat(root, F.lit("."), F.coalesce(F.array_join(models, "_"), F.lit("")))


def family_index(h: DataFrame, *, check_conflicts: bool = True, id_col: str = "cifa",
                 parent_col: str = "parent_cifa", order_col: str = "row_id") -> DataFrame:
    """Add ``Generated_Index``: the root, a dot and its sorted family models.

    The root is the row's one-hop link when that is non-null and non-empty,
    else the row's own id.  A null id gives ''.  With ``check_conflicts`` the
    job raises :class:`HierarchyConflictError` if any id is both an item and
    a parent.
    """
    if check_conflicts:
        bad = hierarchy_conflicts(h, id_col, parent_col).limit(5).collect()
        if bad:
            raise HierarchyConflictError(
                "ids that are both items and parents: " + ", ".join(repr(r.cifa) for r in bad))
    lk = links(h, id_col, parent_col, order_col)
    roots = lk.select(F.col("cifa").alias("__id"),
                      F.when(F.col("link").isNotNull() & (F.col("link") != ""), F.col("link"))
                      .otherwise(F.col("cifa")).alias("__root"))
    models = family_models(h).withColumnRenamed("root_cifa", "__root")
    out = (h.join(roots, h[id_col] == roots["__id"], "left")
           .join(models, "__root", "left"))
    return (out.withColumn("Generated_Index",
                           F.when(F.col(id_col).isNull(), F.lit(""))
                           .otherwise(_index_text(F.col("__root"), F.col("models"))))
            .drop("__id", "__root", "models"))


def family_index_deep(h: DataFrame, *, id_col: str = "cifa", parent_col: str = "parent_cifa",
                      order_col: str = "row_id") -> DataFrame:
    """Add ``root_cifa`` (any depth) and ``Generated_Index``; no conflict check.

    Ids on a cycle have a null root and an empty index.  An id that leads into
    a cycle has the last new id on its walk as root.
    """
    resolved = resolve_roots(h, id_col, parent_col, order_col)
    unresolved = links(h, id_col, parent_col, order_col).join(resolved.where("on_cycle"), "cifa", "left_semi")
    roots = (resolved.join(cycle_roots(unresolved), "cifa", "left")
             .select(F.col("cifa").alias("__id"), F.coalesce("root_cifa", "last").alias("root_cifa")))
    models = family_models(h).withColumnRenamed("root_cifa", "__root")
    out = (h.join(roots, h[id_col] == roots["__id"], "left")
           .join(models, F.col("root_cifa") == models["__root"], "left"))
    return (out.withColumn("Generated_Index",
                           F.when(F.col(id_col).isNull() | F.col("root_cifa").isNull(), F.lit(""))
                           .otherwise(_index_text(F.col("root_cifa"), F.col("models"))))
            .drop("__id", "__root", "models"))
