"""Packing tokenized documents into sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so how many pieces have each
length says all that matters for packing.  Those few counts are planned on
the driver: pieces above a third of the capacity go at most two to a
sequence and are matched greedily, the largest with the largest that still
fits; smaller ones go, longest first, into the tightest gap that holds them.
Each piece then finds its place from its number among the pieces of its
length.  The corpus is packed as one whole, without moving a text.
"""

from __future__ import annotations

import functools
import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmith.llm.bpe import ChunkMemo, chunks, load_encoding, split_special, tokenizer_file
from partsmith.llm.tables import materialize, whole_text
from partsmith.session import read_table

CAPACITY = 2048

#: Token that ends every document.
END_TOKEN = 0


@functools.lru_cache(maxsize=2)
def _id_memo(path: str) -> ChunkMemo:
    encode = load_encoding(path).encode_ordinary
    return ChunkMemo(lambda chunk: np.array(encode(chunk), "<u4").tobytes())


def token_bytes(text: str, path: str) -> bytes:
    """The text's token ids as little-endian unsigned 32-bit numbers."""
    memo, out = _id_memo(path), []
    for ordinary, token in split_special(text, load_encoding(path)._special_tokens):
        out += map(memo.__getitem__, chunks(ordinary))
        if token is not None:
            out.append(token.to_bytes(4, "little"))
    return b"".join(out)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, end each with the end token, and cut those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, block, nth, token_ids``.  All pieces
    of a cut document are full but the first.  ``block`` is the task that cut
    the piece and ``nth`` its number among the pieces of its length there;
    ``token_ids`` holds little-endian unsigned 32-bit numbers.  Null and empty
    texts give a piece of the end token alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, block, seen = tokenizer_file(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                part = batch.slice(low, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = token_bytes(text, path) + END_TOKEN.to_bytes(4, "little")
                    total = len(ids) // 4
                    ends = range((total - 1) % capacity + 1, total + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        rows.append((doc_id, piece, start, end - start, block, seen[end - start], ids[4 * start:4 * end]))
                        seen[end - start] += 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["doc_id", "piece", "start", "length", "block", "nth", "token_ids"])
        _id_memo(path).clear()  # an idle worker must not hold on to it

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return (docs.select(F.col("doc_id").cast("bigint"), whole_text())
            .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, block int, nth bigint, "
                              "token_ids binary"))


@dataclass
class Placement:
    """Where pieces ``first``, ``first + 1``, ... of one length go.

    ``stack`` of them follow each other in a sequence from ``offset`` on, then
    the next sequence takes over.
    """

    length: int
    first: int
    sequence: int
    offset: int
    stack: int


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Place ``counts[length]`` pieces of every length into as few sequences as the method finds."""
    left, used, plan = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    sequences = 0

    def place(length: int, pieces: int, sequence: int, offset: int, stack: int = 1) -> None:
        plan.append(Placement(length, used[length], sequence, offset, stack))
        used[length] += pieces
        left[length] -= pieces

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            other = next((n for n in large if n <= min(length, capacity - length)
                          and left[n] > (n == length)), None)
            if other is None:
                pairs = left[length]
            else:
                pairs = left[length] // 2 if other == length else min(left[length], left[other])
                place(other, pairs, sequences, length)
            place(length, pairs, sequences, 0)
            gaps[capacity - length - (other or 0)].append((sequences, pairs))
            sequences += pairs

    open_gaps = list(gaps)
    heapq.heapify(open_gaps)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        fitting = sorted(g for g, runs in gaps.items() if g >= length and runs)
        while left[length]:
            if fitting and not gaps[fitting[0]]:
                fitting.pop(0)
                continue
            gap = fitting[0] if fitting else capacity
            stack = gap // length
            needed = -(-left[length] // stack)
            if fitting:
                first, free = gaps[gap].pop()
            else:
                first, free = sequences, needed
                sequences += needed
            taken = min(free, needed)
            if free > taken:
                gaps[gap].append((first + taken, free - taken))
            pieces = min(left[length], taken * stack)
            place(length, pieces, first, capacity - gap, stack)
            last = pieces - (taken - 1) * stack  # pieces in the last of these sequences
            if taken > 1:
                gaps[gap - stack * length].append((first, taken - 1))
            gaps[gap - last * length].append((first + taken - 1, 1))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece from ``token_pieces`` its ``sequence_id`` and ``offset``, which replace ``block`` and ``nth``.

    The pieces are written once, so that their numbers hold.
    """
    numbered = materialize(pieces, "token_pieces")
    per_block = numbered.groupBy("block", "length").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(per_block.select("block", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))
                                          .alias("before")), "pieces_before")
    # At most one count for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    plan = sorted(plan_sequences(counts, capacity), key=lambda p: (p.length, p.first))
    length, first, sequence, offset, stack = (np.array([getattr(p, f) for p in plan], np.int64)
                                              for f in ("length", "first", "sequence", "offset", "stack"))
    shift = np.int64(2 ** 48)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def find_place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(length * shift + first, lengths.to_numpy() * shift + numbers.to_numpy(), "right") - 1
        nth = numbers.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // stack[at],
                             "offset": offset[at] + nth % stack[at] * lengths.to_numpy()})

    placed = numbered.join(before, ["block", "length"]).withColumn("place", find_place("length", F.col("before") + F.col("nth")))
    return placed.select(*(c for c in pieces.columns if c not in ("block", "nth")), "place.sequence_id", "place.offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, token_ids, doc_ids`` in order of their places."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("parts")).select(
        "sequence_id", F.aggregate("parts.token_ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its token ids and place."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in the packed sequences, with a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, tables_dir, "documents"))


def pack_with_checksums(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Like ``pack_documents``, but with ``ids_crc32`` in place of the token ids."""
    pieces = token_pieces(docs, tokenizer)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", "block", "nth",
                                     F.crc32("token_ids").alias("ids_crc32")))
