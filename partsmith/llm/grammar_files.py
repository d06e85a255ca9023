"""Token ids of a corpus as grammar-compressed files with random access.

Each shard of documents is compressed by Re-Pair (Larsson and Moffat, 1999):
pairs of neighbouring ids that recur are replaced by a new id, again and again,
and a rule remembers the pair.  One round replaces all frequent pairs; where
two overlap, the more frequent one counts.  No pair crosses the end of a
document, so each document has symbols of its own and is decoded alone.

The files are a Parquet table with one row per shard: its documents with
their tokens and symbols, the rules, how many ids each rule stands for, and
the symbols.  Ids and symbols are little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmith.llm.bpe import tokenizer_file
from partsmith.llm.id_arrays import chunk_ids, encode_texts, text_blocks
from partsmith.llm.tables import materialize, whole_text
from partsmith.session import read_table

#: Token that ends every document.
END_TOKEN = 0

#: A shard is closed once it holds this many ids; a document is never split.
SHARD_TOKENS = 1 << 20

#: A pair gets a rule if that replaces it so often.
LEAST_USES = 8

#: Stands between the last symbol of a document and the next one.
NO_PAIR = np.uint64(2 ** 64 - 1)
RARE = np.int32(2 ** 31 - 1)

#: Binary digits of a cell's number in the table of frequent pairs.
CELL_BITS = 16

#: Compression ends with a round that saves less than this share of the symbols.
LEAST_SAVING = 0.01

SHARD_SCHEMA = ("block int, shard int, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
                "doc_symbols array<bigint>, first_rule bigint, rules binary, rule_lengths binary, symbols binary")
_SHARD_ARROW = pa.schema([
    ("block", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int64())), ("first_rule", pa.int64()),
    ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())])


class Grammar(NamedTuple):
    """Compressed ids: ``symbols`` from ``first_rule`` on stand for the pair in ``rules`` at that number."""

    first_rule: int
    rules: np.ndarray
    symbols: np.ndarray
    per_document: np.ndarray


def _cells(pairs: np.ndarray) -> np.ndarray:
    """A table cell for each pair."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELL_BITS)


def _frequent_pairs(pairs: np.ndarray, least: int) -> np.ndarray:
    """For each pair its place among the frequent ones, the most frequent first, or ``RARE``.

    Of frequent pairs that share a table cell, the less frequent ones wait for
    a later round.
    """
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero((counts >= least) & (ordered[starts] != NO_PAIR))
    known = ordered[starts[often[np.argsort(-counts[often], kind="stable")]]]
    table = np.full(1 << CELL_BITS, len(known), np.int32)
    table[_cells(known)[::-1]] = np.arange(len(known), dtype=np.int32)[::-1]
    places = table[_cells(pairs)]
    return np.where((np.append(known, NO_PAIR)[places] == pairs) & (pairs != NO_PAIR), places, RARE)


def compress(ids: np.ndarray, per_document: np.ndarray, least: int = LEAST_USES) -> Grammar:
    """Replace frequent pairs inside documents by rules until that saves little."""
    symbols = ids.astype(np.uint64)
    ends = np.zeros(len(ids), bool)
    ends[np.cumsum(per_document)[per_document > 0] - 1] = True
    first_rule = following = int(ids.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.uint32)]
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        pairs[ends[:-1]] = NO_PAIR
        ranks = _frequent_pairs(pairs, least)
        chosen = np.flatnonzero((ranks < np.append(RARE, ranks[:-1])) & (ranks <= np.append(ranks[1:], RARE)))
        uses = np.bincount(ranks[chosen])
        chosen = chosen[uses[ranks[chosen]] >= least]
        if len(chosen) < max(1, LEAST_SAVING * len(symbols)):
            break
        kept = np.flatnonzero(uses >= least)
        number = np.zeros(len(uses), np.uint64)
        number[kept] = following + np.arange(len(kept), dtype=np.uint64)
        named = number[ranks[chosen]]
        rule = np.empty((len(kept), 2), np.uint32)
        rule[(named - np.uint64(following)).astype(np.int64)] = np.stack((symbols[chosen], symbols[chosen + 1]), 1)
        rules.append(rule)
        following += len(kept)
        symbols[chosen] = named
        ends[chosen] = ends[chosen + 1]
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, ends = symbols[left], ends[left]
    lengths = np.zeros(len(per_document), np.int64)
    lengths[per_document > 0] = np.diff(np.concatenate(([0], np.flatnonzero(ends) + 1)))
    return Grammar(first_rule, np.concatenate(rules), symbols.astype(np.uint32), lengths)


def rule_lengths(first_rule: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule uses earlier ones only."""
    lengths = np.zeros(len(rules), np.uint32)
    while (lengths == 0).any():
        parts = np.where(rules < first_rule, 1, lengths[np.maximum(rules.astype(np.int64) - first_rule, 0)])
        lengths = np.where((parts > 0).all(1), parts.sum(1), 0).astype(np.uint32)
    return lengths


def _gather(values: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[first:first + count]`` of all runs in a row."""
    ends = np.cumsum(counts)
    return values[np.repeat(firsts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


class Decoder:
    """Expands symbols of one shard, any part of them alone."""

    def __init__(self, first_rule: int, rules: np.ndarray, lengths: np.ndarray) -> None:
        self.first_rule = first_rule
        ids = rules.reshape(-1)
        while len(ids) and ids.max() >= first_rule:
            nested = ids >= first_rule
            parts = np.where(nested, 2, 1)
            starts = np.cumsum(parts) - parts
            flat = np.empty(parts.sum(), np.uint32)
            flat[starts] = np.where(nested, rules[np.where(nested, ids - np.uint32(first_rule), 0), 0], ids)
            flat[starts[nested] + 1] = rules[ids[nested] - np.uint32(first_rule), 1]
            ids = flat
        counts = lengths.astype(np.int64)
        firsts = np.cumsum(counts) - counts
        terminals = np.arange(first_rule)
        self.ids = np.concatenate((terminals.astype(np.uint32), ids))
        self.firsts = np.concatenate((terminals, firsts + first_rule))
        self.counts = np.concatenate((np.ones(first_rule, np.int64), counts))

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        return _gather(self.ids, self.firsts[symbols], self.counts[symbols])

    def expand_range(self, symbols: np.ndarray, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start`` on, expanding only the symbols that hold them."""
        ends = np.cumsum(self.counts[symbols])
        low, high = np.searchsorted(ends, [start, start + length - 1], "right")
        begin = int(ends[low - 1]) if low else 0
        return self.expand(symbols[low:high + 1])[start - begin:start - begin + length]


def _encoded_blocks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Document ids, token ids and tokens per document of a few texts at a time, end tokens included."""
    for batch in batches:
        doc_ids, texts = batch.columns
        for first, end in text_blocks(texts):
            ids, counts = encode_texts(texts[first:end], chunk_ids(path))
            yield doc_ids[first:end].to_pylist(), np.insert(ids, np.cumsum(counts), END_TOKEN), counts + 1


def write_token_files(docs: DataFrame, tokenizer: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the documents' token ids as compressed shards in ascending ``doc_id`` order; returns the files' table.

    Null and empty texts hold the end token alone.  Null ids come first;
    rows that share an id follow each other in a fixed order.  Blocks and
    the shards in them are numbered in the order of their documents.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, shard, path = TaskContext.get().partitionId(), 0, tokenizer_file(tokenizer)
        doc_ids, ids, counts = [], [], []

        def closed() -> pa.RecordBatch:
            tokens = np.concatenate(counts)
            grammar = compress(np.concatenate(ids), tokens)
            lengths = rule_lengths(grammar.first_rule, grammar.rules)
            row = [block, shard, int(tokens.sum()), [i for part in doc_ids for i in part], tokens, grammar.per_document,
                   grammar.first_rule, grammar.rules.tobytes(), lengths.tobytes(), grammar.symbols.tobytes()]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _SHARD_ARROW, strict=True)], schema=_SHARD_ARROW)

        for part in _encoded_blocks(batches, path):
            for kept, new in zip((doc_ids, ids, counts), part, strict=True):
                kept.append(new)
            if sum(map(len, ids)) >= shard_tokens:
                yield closed()
                shard += 1
                doc_ids, ids, counts = [], [], []
        if ids:
            yield closed()
        chunk_ids.cache_clear()  # an idle worker must not hold on to it

    # Equal ids are spread by their texts, so that no id can fill one task.
    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    shards = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, SHARD_SCHEMA)
    return materialize(shards, "token_files")


def _decoder(row: dict) -> tuple[Decoder, np.ndarray]:
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return (Decoder(row["first_rule"], rules, np.frombuffer(row["rule_lengths"], "<u4")),
            np.frombuffer(row["symbols"], "<u4"))


def read_token_files(files: DataFrame, checksums_only: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of every document in the files.

    ``start`` counts the ids of all documents before it.  With
    ``checksums_only`` the ids give way to ``ids_crc32``, their checksum.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                decoder, symbols = _decoder(row)
                ends, tokens = np.cumsum(row["doc_symbols"]), np.array(row["doc_tokens"])
                starts = np.cumsum(tokens) - tokens
                low = 0
                while low < len(ends):  # about a million symbols at a time
                    begin = int(ends[low - 1]) if low else 0
                    high = max(low + 1, int(np.searchsorted(ends, begin + (1 << 20), "right")))
                    ids = decoder.expand(symbols[begin:ends[high - 1]]).astype("<u4").tobytes()
                    parts = [ids[4 * s:4 * (s + n)] for s, n in zip((starts[low:high] - starts[low]).tolist(),
                                                                    tokens[low:high].tolist(), strict=True)]
                    values = pa.array(map(zlib.crc32, parts), pa.int64()) if checksums_only else pa.array(parts, pa.binary())
                    yield pa.record_batch(
                        [pa.array([row["block"]] * len(parts), pa.int32()), pa.array([row["shard"]] * len(parts), pa.int32()),
                         pa.array(row["doc_ids"][low:high], pa.int64()), pa.array(starts[low:high]),
                         pa.array(tokens[low:high]), values], ["block", "shard", "doc_id", "inside", "n_tokens", name])
                    low = high

    name, kind = ("ids_crc32", "bigint") if checksums_only else ("token_ids", "binary")
    decoded = files.mapInArrow(read, f"block int, shard int, doc_id bigint, inside bigint, n_tokens bigint, {name} {kind}")

    def earlier(*keys: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per task in the first window, one per shard of a task in the second.
    blocks = files.groupBy("block").agg(F.sum("n_tokens").alias("n")).select("block", earlier("block").alias("blocks_before"))
    shards = (files.select("block", "shard", F.col("n_tokens").alias("n"))
              .select("block", "shard", earlier("block", "shard").alias("shards_before")).join(blocks, "block"))
    return (decoded.join(shards, ["block", "shard"])
            .select("doc_id", (F.col("blocks_before") + F.col("shards_before") + F.col("inside")).alias("start"),
                    "n_tokens", name))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read back each document's place and checksum."""
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents")), checksums_only=True)
