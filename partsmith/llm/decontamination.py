"""Finding benchmark items inside documents.

A window as long as the item slides over every document, and each window gets
a SimHash of its word shingles.  A window is a candidate if its fingerprint
is within a radius of the item's.  Fingerprints are cut into blocks: within
the radius, some block differs in no more than its share of the bits, so a
table of such block values misses no fingerprint.  Windows end with their
text; a text shorter than the window is one by itself.  Candidates are then
compared by their actual shingles, weighted by how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.tables import drop_rows, row_place, whole_text
from partsmith.llm.word_hashes import run_hashes
from partsmith.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Most differing bits of a candidate.  At a similarity of 0.8, about 10 of 64 bits are expected to differ.
RADIUS = 15

BLOCKS = 4

#: Items of similar length share a window whose length is off by this share at most.
WINDOW_SLACK = 0.08

#: Shingles looked at together, and characters of benchmark text searched for in one pass over the documents.
STRETCH = 1 << 14
PASS_CHARS = 8_000_000


@dataclass
class WindowIndex:
    """The items that are searched with windows of one length (in shingles)."""

    length: int
    items: list[int]
    prints: np.ndarray
    near_blocks: np.ndarray  # [block, value]: within the block's share of the radius for some item


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's word shingles in order; a text of fewer words has none."""
    return run_hashes(text.encode().lower().split(), SHINGLE_WORDS)


def _bit_counts(hashes: np.ndarray, kind: type) -> np.ndarray:
    """Running counts of the 64 bits, with a leading row of zeros.

    Several counters of type ``kind`` share a 64-bit number.  They run over
    into each other, but that cancels in the difference of two rows, as long
    as the difference itself fits the type.
    """
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(kind, copy=False).view(np.uint64)
    counts = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=counts[1:])
    return counts


def _window_prints(counts: np.ndarray, length: int, kind: type) -> np.ndarray:
    """SimHash of every window of ``length`` shingles."""
    ones = (counts[length:] - counts[:-length]).reshape(-1).view(kind)
    return np.packbits(ones > length // 2).view(np.uint64)


def _last_windows(bounds: np.ndarray, shortest: int, length: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of windows below ``length`` that end with their text, down to the shortest item.

    A text that is shorter still is a window as a whole, unless it is too short to be similar to any item.
    """
    low, high = bounds[:-1], bounds[1:]
    enough = high - low + 1 > similarity * shortest
    sizes = np.arange(shortest, max(length, shortest + 1))
    starts = np.maximum(high[enough, None] - sizes, low[enough, None])
    return starts.reshape(-1), np.repeat(high[enough], len(sizes))


def _prints_between(counts: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: type) -> np.ndarray:
    """SimHash of the shingles from each start to its end."""
    ones = (counts[ends] - counts[starts]).view(kind)
    return np.packbits(ones > ((ends - starts) // 2)[:, None]).view(np.uint64)


def _count_type(length: int) -> type:
    return np.uint8 if length < 2 ** 8 else np.uint32


def build_index(items: list[np.ndarray], radius: int = RADIUS) -> list[WindowIndex]:
    """Group items (their shingle hashes) by window length and index their fingerprints."""
    groups: list[list[int]] = []
    for at in sorted((i for i, s in enumerate(items) if len(s)), key=lambda i: len(items[i])):
        if groups and len(items[at]) * (1 - WINDOW_SLACK) <= len(items[groups[-1][0]]) * (1 + WINDOW_SLACK):
            groups[-1].append(at)
        else:
            groups.append([at])
    index = []
    values = np.arange(2 ** (64 // BLOCKS), dtype=np.uint16)
    for group in groups:
        prints = np.concatenate([_window_prints(_bit_counts(items[i], np.uint32), len(items[i]), np.uint32) for i in group])
        near = np.zeros((BLOCKS, len(values)), bool)
        for block in range(BLOCKS):
            for value in np.unique(prints.view(np.uint16).reshape(-1, BLOCKS)[:, block]):
                near[block] |= np.bitwise_count(values ^ value) <= radius // BLOCKS
        length = (len(items[group[0]]) + len(items[group[-1]])) // 2
        index.append(WindowIndex(length, group, prints, near))
    return index


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two shingle collections, each shingle weighing as often as it occurs."""
    values, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    in_a, in_b = (np.bincount(x, minlength=len(values)) for x in (at[:len(a)], at[len(a):]))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


def _best_window(text: np.ndarray, item: np.ndarray, low: int, high: int) -> tuple[float, int]:
    """(similarity, start) of the item-sized window starting from ``low`` to ``high`` that shares most with the item."""
    low, high = max(0, low), min(high, len(text) - 1)
    shared = np.concatenate(([0], np.cumsum(np.isin(text[low:high + len(item)], item))))
    starts = np.arange(max(1, min(high + 1, len(text) - len(item) + 1) - low))
    start = low + int(np.argmax(shared[np.minimum(starts + len(item), len(shared) - 1)] - shared[starts]))
    return weighted_similarity(text[start:start + len(item)], item), start


def find_items(texts: list[np.ndarray], items: list[np.ndarray], index: list[WindowIndex], similarity: float = SIMILARITY,
               radius: int = RADIUS) -> Iterator[tuple[int, int, float, int]]:
    """(text, item, similarity, first word) of each item found in a text; texts and items are shingle hashes."""
    if not texts or not index:
        return
    every, bounds = np.concatenate(texts), np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    longest = max(w.length for w in index)
    kind = _count_type(longest)
    spots: dict[tuple[int, int], list[int]] = {}
    last = [_last_windows(bounds, min(len(items[i]) for i in w.items), w.length, similarity) for w in index]
    for begin in range(0, len(every), STRETCH):
        counts = _bit_counts(every[begin:begin + STRETCH + longest - 1], kind)
        for window, (starts, ends) in zip(index, last, strict=True):
            here = (starts >= begin) & (starts < begin + STRETCH)
            starts, ends = starts[here] - begin, ends[here] - begin
            prints = _window_prints(counts, window.length, kind)[:STRETCH]
            whole = len(prints)
            prints = np.concatenate((prints, _prints_between(counts, starts, ends, kind)))
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            near = window.near_blocks[0][blocks[:, 0]]
            for block in range(1, BLOCKS):
                near |= window.near_blocks[block][blocks[:, block]]
            maybe = np.flatnonzero(near)
            prints = prints[maybe]
            for item, own in zip(window.items, window.prints, strict=True):
                found = maybe[np.bitwise_count(prints ^ own) <= radius]
                if not len(found):
                    continue
                at = begin + np.concatenate((found[found < whole], starts[found[found >= whole] - whole]))
                text = np.searchsorted(bounds, at, "right") - 1
                inside = (found >= whole) | (at + window.length <= bounds[text + 1])
                for spot, own_text in zip(at[inside].tolist(), text[inside].tolist(), strict=True):
                    spots.setdefault((own_text, item), []).append(spot)
    for (text, item), found in spots.items():
        at = np.unique(found)
        slack = 2 + int(2 * WINDOW_SLACK * len(items[item]))
        best = (0.0, 0)
        runs = np.split(at, np.flatnonzero(np.diff(at) > 2 * slack) + 1)
        for run in runs:
            best = max(best, _best_window(texts[text], items[item], int(run[0] - bounds[text]) - slack,
                                          int(run[-1] - bounds[text]) + slack))
        if best[0] >= similarity:
            yield text, item, *best


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                       radius: int = RADIUS) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id, item_id, similarity, first_word, n_words``.

    One row per document and item, for its most similar window.  Null, empty
    and short texts (below five words) have no shingles and match nothing.
    Repeated items are each reported.  A large benchmark is searched for in
    several passes, so that a pass never holds more than a bounded part of it.
    """
    return _find(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")), benchmark,
                 similarity, radius)


def _find(texts: DataFrame, benchmark: DataFrame, similarity: float, radius: int) -> DataFrame:
    """Items that occur in ``texts``, whose last column is the text and whose others name the row."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), whole_text().alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    found = [_search(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).collect(), similarity, radius)
             for part in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(rows: DataFrame, items: list, similarity: float, radius: int) -> DataFrame:
    names = rows.columns[:-1]
    ids, hashes = [r["item_id"] for r in items], [shingles(r["text"]) for r in items]
    known = rows.sparkSession.sparkContext.broadcast((hashes, build_index(hashes, radius)))  # bounded by PASS_CHARS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_hashes, index = known.value
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                texts = [shingles(t) for t in part.column(len(names)).to_pylist()]
                found = list(find_items(texts, item_hashes, index, similarity, radius))
                if found:
                    text, item, score, word = zip(*found, strict=True)
                    yield pa.record_batch([*(part.column(n).take(pa.array(text)) for n in range(len(names))),
                                           pa.array([ids[i] for i in item], pa.int64()),
                                           pa.array(score), pa.array(word, pa.int64()),
                                           pa.array([len(item_hashes[i]) + SHINGLE_WORDS - 1 for i in item], pa.int64())],
                                          [*names, "item_id", "similarity", "first_word", "n_words"])

    kept = "".join(f"{name} {rows.schema[name].dataType.simpleString()}, " for name in names)
    return rows.mapInArrow(
        search, f"{kept}item_id bigint, similarity double, first_word bigint, n_words bigint")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    texts = docs.select(*row_place(docs), whole_text().alias("text"))
    return drop_rows(docs, _find(texts, benchmark, SIMILARITY, RADIUS), "contaminated")


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
