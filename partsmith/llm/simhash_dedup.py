"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A fingerprint is cut into a ring of equal segments.  If two fingerprints
differ in at most ``max_bits`` bits, then some start on the ring has a chain
of segments whose differences, summed from the start, stay within the same
share of the budget at every length.  Near the start that share is below one
bit, so those segments are equal; for the next few segments it is below two,
so all but one of them are equal.  These equal bits are the bucket keys.  In
a bucket, chains are followed further before the full distance is checked.

Only distinct fingerprints take part, so exact copies cost nothing, and a
bucket yields the links of a spanning forest, never all of its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from partsmith.llm.tables import drop_rows, materialize, row_place, whole_text
from partsmith.operators.components import connected_components
from partsmith.session import read_table

BITS = 64
SEGMENTS = 8
HASH_SEED = 42

#: A bucket is linked in one task up to this many distinct fingerprints (16 bytes each).
BUCKET_ROWS = 1_000_000


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 if it has no words.

    ASCII letters are lower-cased and words are split at ASCII white space.
    A bit is set if more than half of the shingles' hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.frombuffer(b"".join([xxh64_digest(s, HASH_SEED) for s in shingles]), np.uint8)
    bits = np.unpackbits(hashes).reshape(-1, BITS)
    ones = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, more: Sequence[Column] = ()) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) and ``more`` columns of every whole text; null text counts as empty."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), fingerprint(whole_text()).alias("fingerprint"),
                       *more)


def _segment_mask(segments: range) -> int:
    """The bits of the given ring segments, as an unsigned number."""
    width = BITS // SEGMENTS
    return sum((2 ** width - 1) << (s % SEGMENTS * width) for s in segments)


def _budget(length: int, max_bits: int) -> int:
    """The most bits in which a chain of ``length`` segments may differ."""
    return length * max_bits // SEGMENTS


def _signed(mask: int) -> int:
    return mask - 2 ** BITS if mask >= 2 ** (BITS - 1) else mask


def bucket_masks(max_bits: int) -> list[tuple[int, int]]:
    """(chain start, mask of the equal bits) for every bucket key of a fingerprint."""
    lengths = range(1, SEGMENTS + 1)
    equal = max((n for n in lengths if _budget(n, max_bits) == 0), default=0)
    nearly = max((n for n in lengths if _budget(n, max_bits) <= 1), default=0)
    masks = []
    for start in range(SEGMENTS):
        head, tail = _segment_mask(range(start, start + equal)), range(start + equal, start + nearly)
        if len(tail) < 2:
            masks.append((start, head))
        masks += [(start, head | (_segment_mask(tail) & ~_segment_mask(range(s, s + 1)))) for s in tail if len(tail) > 1]
    return masks


def _chains(start: int, max_bits: int) -> list[tuple[np.uint64, int]]:
    """(mask, most differing bits) of the chains to test: for each budget, the longest chain that has it."""
    longest = {_budget(n, max_bits): n for n in range(1, SEGMENTS + 1)}
    return [(np.uint64(_segment_mask(range(start, start + n))), budget) for budget, n in sorted(longest.items())]


def _spanning_links(prints: np.ndarray, ids: np.ndarray,
                    chains: list[tuple[np.uint64, int]]) -> list[tuple[int, int]]:
    """Links of a spanning forest over a bucket's fingerprints that are within the distance of each other."""
    links, left, queue = [], np.arange(1, len(prints)), [0]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near, differing = np.arange(len(left)), prints[left] ^ prints[at]
        for mask, budget in chains:
            within = np.bitwise_count(differing & mask) <= budget
            near, differing = near[within], differing[within]
        if len(near):
            found = left[near]
            links += [(ids[at], other) for other in ids[found]]
            queue += found.tolist()
            left = np.delete(left, near)
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all ids whose fingerprints are within ``max_bits`` bits.

    ``prints`` has distinct ``fingerprint`` values, each with one ``id``.
    Fingerprints of buckets with more than ``bucket_rows`` members are linked
    by masking instead: two of them are within the distance exactly if they
    are equal after clearing some ``max_bits`` bits.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
                                        .alias("part")) for i, (_, mask) in enumerate(bucket_masks(max_bits)))))
    buckets = (prints.select("fingerprint", "id", keys.alias("key")).select("key.slot", "key.part", "fingerprint", "id")
               .repartition("slot", "part").sortWithinPartitions("slot", "part", "fingerprint"))
    chains = [_chains(start, max_bits) for start, _ in bucket_masks(max_bits)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, members, ids, crowded in _buckets(batches, bucket_rows):
            if crowded:
                yield pa.record_batch([ids, pa.nulls(len(ids), pa.int64()), members.view(np.int64)], LINK_COLUMNS)
            elif found := _spanning_links(members, ids, chains[slot]):
                a, b = np.array(found).T
                yield pa.record_batch([a, b, pa.nulls(len(a), pa.int64())], LINK_COLUMNS)

    found = materialize(buckets.mapInArrow(link, "a bigint, b bigint, crowded bigint"), "simhash_links")
    links, crowded = found.where("b is not null").select("a", "b"), found.where("b is null")
    if crowded.isEmpty():
        return links
    return links.unionByName(_masked_links(crowded.select(F.col("a").alias("id"), "crowded").distinct(), max_bits))


LINK_COLUMNS = ["a", "b", "crowded"]


def _buckets(batches: Iterator[pa.RecordBatch],
             most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """(slot, fingerprints, ids, crowded) of each bucket with two rows or more, from rows sorted by bucket.

    A bucket with more than ``most`` rows comes in several parts, marked as crowded.
    """
    held, crowded = None, None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            columns = [batch.column(n).to_numpy() for n in ("slot", "part", "fingerprint", "id")]
            held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        if held is None or not len(held[0]):
            continue
        slot, part, prints, ids = held
        bounds = np.flatnonzero((slot[1:] != slot[:-1]) | (part[1:] != part[:-1])) + 1
        bounds = np.concatenate(([0], bounds, [len(slot)]))
        # The last bucket may go on in the next batch, unless it is already too long.
        ended = len(bounds) - 1 if batch is None or len(slot) - bounds[-2] > most else len(bounds) - 2
        sizes = np.diff(bounds[:ended + 1])
        for at in np.flatnonzero((sizes > 1) | (np.arange(ended) == 0) & (crowded == (slot[0], part[0]))):
            low, high = bounds[at], bounds[at + 1]
            if high - low > most:
                crowded = (slot[low], part[low])
            yield int(slot[low]), prints[low:high].view(np.uint64), ids[low:high], crowded == (slot[low], part[low])
        held = [c[bounds[ended]:] for c in held]


def _masked_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links of crowded fingerprints (``id, crowded``): each is linked to the smallest id that a cleared mask shares."""
    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.array([_signed(2 ** BITS - 1 - sum(1 << b for b in cleared))
                          for cleared in itertools.combinations(range(BITS), max_bits)])
        for batch in batches:
            for node, value in zip(batch.column("id").to_pylist(), batch.column("crowded").to_pylist(), strict=True):
                yield pa.record_batch([np.full(len(masks), node), masks, masks & value], ["id", "mask", "rest"])

    cleared = crowded.mapInArrow(clear, "id bigint, mask bigint, rest bigint")
    lowest = F.min("id").over(Window.partitionBy("mask", "rest"))  # 2 ** max_bits fingerprints at most
    return cleared.select(F.col("id").alias("a"), lowest.alias("b")).where("a <> b").distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, group``: the smallest fingerprint that each one is linked to, directly or through others."""
    distinct = prints.select("fingerprint").distinct()
    linked = connected_components(link_fingerprints(distinct.withColumn("id", F.col("fingerprint")), max_bits))
    return distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits, directly or through other documents.

    Returns one row per input row: ``doc_id, fingerprint`` (bigint) and
    ``component_id``, the smallest id of the group.  Null and empty texts have
    fingerprint zero and are grouped like any other.  ``component_id`` is null
    if all ids of the group are.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash_fingerprints")
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = materialize(_groups(prints, max_bits).join(lowest, "fingerprint"), "simhash_groups")
    # Only groups of several fingerprints need to look up their smallest id.
    shared = materialize(groups.groupBy("group").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("prints"))
                         .where("prints > 1").select("group", "least"), "simhash_group_ids")
    named = groups.join(shared, "group", "left").select(
        "fingerprint", F.when(shared["group"].isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row left of every near-duplicate group, that of the smallest id; all columns stay."""
    prints = materialize(fingerprints(docs, shingle_words, row_place(docs)), "simhash_fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_file", "_row"))
    kept = (prints.join(_groups(prints, max_bits), "fingerprint").groupBy("group").agg(first.alias("first"))
            .select("first._file", "first._row"))
    # Almost all rows are kept, too many to send to every task.
    return drop_rows(docs, prints.join(kept.hint("merge"), ["_file", "_row"], "left_anti"), "near_duplicates")


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
