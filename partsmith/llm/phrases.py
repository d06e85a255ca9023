"""Phrases whose words stand together more often than apart, found over all texts.

A phrase can only be frequent if all its parts are.  So candidates grow from
frequent words over pairs of them to longer runs all of whose pairs are
frequent.  At each step tasks count the runs' hashes, and what they are told of
the step before is a table of bits of fixed size: a bit set in error lets a run
through to be counted, and no frequent run is lost.

The candidates are laid into double-array tries.  All places of a text walk
through them together, letter by letter, and the counts of the strings they
end on are added up.  These counts are exact and decide.

Texts are lower-cased (A to Z) and cut into pieces at punctuation and line
breaks; words lie between spaces and tabs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmith.llm import double_array
from partsmith.llm.tables import materialize, whole_text
from partsmith.llm.word_hashes import BASE, INVERSE
from partsmith.session import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000

#: Language of documents that name none.
NO_LANGUAGE = "und"

#: Binary digits of a bit's number in the table of frequent runs.
TABLE_BITS = 26

#: Binary digits of the hashes by which runs are counted.  Runs that share them may pass as frequent, but none is lost.
COUNTED_BITS = 36

#: The first binary digits of a hash name its share; each share is added up by itself.
SHARE_BITS = 12

#: One of so many texts is searched first for the candidates; the others add what is missing.
FIRST_TEXTS = 16

#: Runs that a task counts together before it passes the counts on.
RUNS_AT_ONCE = 1 << 22

#: Candidates in the tries that the tasks hold at once; more are counted in further passes.
CANDIDATES_AT_ONCE = 2_000_000

#: Counts of neighbouring phrases that a task passes on together.
COUNTS_PER_ROW = 4096

#: Bytes of text looked at together; a longer text is taken whole.
BLOCK_BYTES = 1_000_000

_SPACE, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _SPACE
_KINDS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = _BREAK


class Words(NamedTuple):
    """The words of some texts: each is followed by a space, or by a line feed where a piece ends."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(text: bytes) -> Words:
    """The words of a text, in lower case."""
    data = np.frombuffer(text + b"\n", np.uint8)
    kinds = _KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.cumsum(kinds == _BREAK, dtype=np.int32)
    text_out = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    last = np.append(breaks[starts[1:]], breaks[-1]) if len(starts) else breaks[:0]
    text_out[ends] = np.where(last > breaks[starts], 10, 32)
    inside[ends] = True
    after = np.cumsum(ends - starts + 1)
    return Words(text_out[inside], after - (ends - starts + 1), after - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Language and words of a few texts of one language at a time."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            texts, waiting, size = batch.column(1).filter(pc.equal(batch.column(0), lang)), [], 0
            for text in texts:
                waiting.append(text.as_buffer())
                size += len(waiting[-1])
                if size >= BLOCK_BYTES:
                    yield lang, split_words(b"\n".join(waiting))
                    waiting, size = [], 0
            if waiting:
                yield lang, split_words(b"\n".join(waiting))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def run_hashes(lang: str, words: Words, most_words: int = MOST_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two, ... words: each run's hash by its first word, and whether it lies in one piece."""
    count, size = len(words.starts), len(words.text)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((words.text.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size), out=sums[1:])
    shifts, before = _powers(INVERSE, size)[words.starts], sums[words.starts]
    salt = np.uint64(int.from_bytes(lang.encode()[:8], "little"))
    pieces = np.cumsum(words.text[words.ends] == 10) - (words.text[words.ends] == 10)
    for length in range(1, most_words + 1):
        runs = max(0, count - length + 1)
        hashes = (sums[words.ends[length - 1:]] - before[:runs]) * shifts[:runs] ^ salt
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        yield hashes ^ (hashes >> np.uint64(29)), pieces[length - 1:] == pieces[:runs]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 with their lowest bytes first, then the next ones, so that the many zeros compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def pack_counts(hashes: np.ndarray, least: int) -> pa.RecordBatch:
    """How often each hash occurs, up to ``least``: a row per share of the hashes, with sorted hashes stored as gaps."""
    runs, counts = np.unique(hashes >> np.uint64(64 - COUNTED_BITS), return_counts=True)
    runs, inside = runs.astype(np.int64), COUNTED_BITS - SHARE_BITS
    share = runs >> inside
    first = np.flatnonzero(np.diff(share, prepend=-1))
    gaps = np.diff(runs, prepend=0)
    gaps[first] = runs[first] & ((1 << inside) - 1)
    counts, spans = np.minimum(counts, least), list(zip(first.tolist(), [*first[1:].tolist(), len(runs)], strict=True))
    return pa.record_batch([pa.array(share[first], pa.int32()), pa.array([_packed(gaps[i:j]) for i, j in spans], pa.binary()),
                            pa.array([_packed(counts[i:j]) for i, j in spans], pa.binary())], ["share", "gaps", "counts"])


def frequent_bits(counted: pa.Table, least: int) -> pa.Table:
    """``share, bits``: the part of the table of frequent runs that one share of the hashes fills."""
    runs = np.concatenate([np.cumsum(_unpacked(gaps)) for gaps in counted["gaps"].to_pylist()])
    runs, place = np.unique(runs, return_inverse=True)
    often = np.bincount(place, np.concatenate([_unpacked(counts) for counts in counted["counts"].to_pylist()])) >= least
    bits = np.zeros(1 << TABLE_BITS - SHARE_BITS, bool)
    bits[runs[often] >> COUNTED_BITS - TABLE_BITS] = True
    kept = slice(0, int(often.any()))
    return pa.table({"share": counted["share"][kept], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()][kept], pa.binary())})


class FrequentRuns:
    """A table of bits with one set for the hash of every frequent run of words."""

    def __init__(self, table: np.ndarray | None = None) -> None:
        self.table = np.zeros(1 << TABLE_BITS - 6, np.uint64) if table is None else table

    def with_bits(self, found: DataFrame) -> FrequentRuns:
        """The table with the ``share, bits`` of a DataFrame added; together they are no larger than the table."""
        table = self.table.copy()
        by_share = table.reshape(1 << SHARE_BITS, -1)
        for share, bits in found.toPandas().itertuples(index=False):
            by_share[share] |= np.frombuffer(bits, np.uint64)
        return FrequentRuns(table)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be that of a frequent run."""
        bit = hashes >> np.uint64(64 - TABLE_BITS)
        return (self.table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _safe_runs(lang: str, words: Words, frequent: FrequentRuns, known: int, most_words: int) -> Iterator[np.ndarray]:
    """For runs of one, two, ... words: their hashes and whether all their parts may be frequent.

    ``frequent`` holds runs of up to ``known`` words; those are tested themselves.
    """
    safe: np.ndarray | None = None
    for length, (hashes, whole) in enumerate(run_hashes(lang, words, most_words), 1):
        now = whole if safe is None else whole & safe[:-1] & safe[1:]  # parts without the last and the first word
        if length <= known:
            at = np.flatnonzero(now)
            now = np.zeros(len(now), bool)
            now[at] = frequent.may_hold(hashes[at])
        safe = now
        yield hashes, safe
        if not safe.any():
            return


def frequent_runs(texts: DataFrame, least: int, most_words: int) -> FrequentRuns:
    """All runs of up to ``most_words`` words that stand at least ``least`` times inside a piece."""
    frequent = FrequentRuns()
    for known, longest in ((0, 1), (1, 2), (2, most_words)):
        if longest <= known:
            break
        told = texts.sparkSession.sparkContext.broadcast(frequent.table)

        def count(batches: Iterator[pa.RecordBatch], told=told, known=known, longest=longest) -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0
            for lang, words in _blocks(batches):
                for length, (hashes, safe) in enumerate(_safe_runs(lang, words, FrequentRuns(told.value), known, longest), 1):
                    if length > known:
                        waiting.append(hashes[safe])
                        size += len(waiting[-1])
                if size >= RUNS_AT_ONCE:
                    yield pack_counts(np.concatenate(waiting), least)
                    waiting, size = [], 0
            if size:
                yield pack_counts(np.concatenate(waiting), least)

        counted = texts.mapInArrow(count, "share int, gaps binary, counts binary")
        frequent = frequent.with_bits(counted.groupBy("share").applyInArrow(lambda rows: frequent_bits(rows, least), "share int, bits binary"))
        told.destroy()
    return frequent


def _find_phrases(texts: DataFrame, frequent: Broadcast, most_words: int, known: np.ndarray) -> DataFrame:
    """``run, lang, phrase`` of the runs that may be frequent and whose hashes are not among the sorted ``known``."""
    told = texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.empty(0, np.uint64)
        for lang, words in _blocks(batches):
            runs, places, lengths = [], [], []
            for length, (hashes, safe) in enumerate(_safe_runs(lang, words, FrequentRuns(frequent.value), most_words, most_words), 1):
                found, first = np.unique(hashes[safe], return_index=True)
                fresh = np.searchsorted(told.value, found, "right") == np.searchsorted(told.value, found)
                runs.append(found[fresh])
                places.append(np.flatnonzero(safe)[first[fresh]])
                lengths.append(np.full(len(runs[-1]), length))
            run, at, length = map(np.concatenate, (runs, places, lengths))
            fresh = ~np.isin(run, sent)
            run, at, length = run[fresh], at[fresh], length[fresh]
            sent = np.concatenate((sent, run))
            text = words.text.tobytes()
            phrases = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + length - 1].tolist(), strict=True)]
            yield pa.record_batch([pa.array(run.view(np.int64)), pa.array([lang] * len(phrases), pa.string()),
                                   pa.array(phrases, pa.binary()).cast(pa.string())], ["run", "lang", "phrase"])

    return texts.mapInArrow(find, "run bigint, lang string, phrase string").distinct()


def candidate_phrases(texts: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """``lang, phrase`` of all phrases of up to ``most_words`` words that may stand ``least`` times in the texts.

    A frequent phrase is nearly always found in a few of the texts already.
    So these are searched first, and the tasks that then search all texts
    only send what is still missing, not each the same phrases.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_runs(texts, least, most_words).table)
    few = texts.where(F.pmod(F.xxhash64("text"), F.lit(FIRST_TEXTS)) == 0)
    first = materialize(_find_phrases(few, frequent, most_words, np.empty(0, np.uint64)), "first_phrases")
    known = np.sort(first.select("run").toPandas()["run"].to_numpy(np.int64).view(np.uint64))
    return first.unionByName(_find_phrases(texts, frequent, most_words, known)).select("lang", "phrase").distinct()


def count_phrases(texts: DataFrame, phrases: DataFrame, at_once: int = CANDIDATES_AT_ONCE) -> DataFrame:
    """``lang, phrase, n``: how often each of the distinct phrases stands inside a piece.

    Each language also has a row with a null phrase, which counts its words.
    The phrases are spread over as many passes as it takes for the tries of a
    pass to hold about ``at_once``.
    """
    phrases = materialize(phrases, "candidate_phrases")
    passes = 1 + phrases.count() // at_once
    context, counted = texts.sparkSession.sparkContext, []
    for number in range(passes):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == number)
        found = part.select("lang", F.col("phrase").cast("binary")).toArrow()
        by_lang = {lang: sorted(found["phrase"].filter(pc.equal(found["lang"], lang)).to_pylist()) for lang in found["lang"].unique().to_pylist()}
        tries = context.broadcast({lang: (strings, double_array.build(strings)) for lang, strings in by_lang.items()})

        def walk(batches: Iterator[pa.RecordBatch], tries=tries, first=number == 0) -> Iterator[pa.RecordBatch]:
            counts, words_in = {}, {}
            for lang, words in _blocks(batches):
                words_in[lang] = words_in.get(lang, 0) + len(words.starts)
                if lang in tries.value and len(words.starts):
                    strings, trie = tries.value[lang]
                    is_end = np.zeros(len(words.text), bool)
                    is_end[words.ends] = True
                    counts[lang] = counts.get(lang, 0) + trie.count(words.text, words.starts, is_end, len(strings))
            totals = {(lang, -1): np.array([n]) for lang, n in words_in.items() if first}
            shares = totals | {(lang, i): found[i * COUNTS_PER_ROW:][:COUNTS_PER_ROW] for lang, found in counts.items()
                               for i in range(-(-len(found) // COUNTS_PER_ROW))}
            if shares:
                langs, parts = zip(*shares, strict=True)
                yield pa.record_batch([pa.array(langs, pa.string()), pa.array(parts, pa.int32()),
                                       pa.array(map(_packed, shares.values()), pa.binary())], ["lang", "part", "counts"])

        def add_up(rows: pa.Table) -> pa.Table:
            lang, part = rows["lang"][0].as_py(), rows["part"][0].as_py()
            n = sum(_unpacked(counts) for counts in rows["counts"].to_pylist())
            at = np.flatnonzero(n) if part >= 0 else np.arange(1)
            found = [tries.value[lang][0][i].decode() if part >= 0 else None for i in (at + part * COUNTS_PER_ROW).tolist()]
            return pa.table([pa.array([lang] * len(at), pa.string()), pa.array(found, pa.string()), pa.array(n[at])], ["lang", "phrase", "n"])

        sums = (texts.mapInArrow(walk, "lang string, part int, counts binary")
                .groupBy("lang", "part").applyInArrow(add_up, "lang string, phrase string, n bigint"))
        counted.append(materialize(sums, "phrase_counts"))
        tries.destroy()
    return functools.reduce(DataFrame.unionByName, counted)


def _parts(least_words: int) -> str:
    """SQL for all shorter runs of at least so many of a phrase's ``words``."""
    return (f"flatten(transform(sequence({least_words}, size(words) - 1), "
            "k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")


def score_phrases(counts: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of frequent phrases that no longer phrase covers.

    A phrase is cut in two where the parts' counts make it least surprising:
    ``score`` is 1000 times its count ``a`` times the language's words ``n``, by
    the counts ``l`` and ``r`` of the parts, rounded down.  A phrase is covered
    if a longer one that holds it is as frequent.
    """
    counts = counts.withColumn("words", F.split("phrase", " "))
    frequent = counts.where((F.size("words") > 1) & (F.col("n") >= least)).withColumnRenamed("n", "a")
    part = counts.where("phrase IS NOT NULL").select("lang", "phrase", "n")
    cuts = (frequent.select("lang", "phrase", "a", F.expr("""inline(transform(sequence(1, size(words) - 1), k -> struct(k,
                array_join(slice(words, 1, k), ' ') AS first, array_join(slice(words, k + 1, size(words)), ' ') AS rest)))"""))
            .join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(counts.where("phrase IS NULL").select("lang", F.col("n")), "lang"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    scored = cuts.withColumn("score", F.call_function("div", F.lit(1000) * exact["a"] * exact["n"], exact["l"] * exact["r"]))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    covers = (frequent.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr(_parts(2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(lowest).join(covers, ["lang", "phrase"], "left")
            .where("longer IS NULL OR longer < a").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                      per_language: int = PHRASES_PER_LANGUAGE, at_once: int = CANDIDATES_AT_ONCE) -> DataFrame:
    """Each language's phrases of two to ``most_words`` words with the highest scores.

    Null texts have no words; a null ``lang`` counts as ``und``.  Repeated rows
    count again.  Returns ``lang, rank, phrase, a, l, r, n, score``; ties go to
    the more frequent phrase, then to the first in byte order.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), whole_text().alias("text"))
    scored = score_phrases(count_phrases(texts, candidate_phrases(texts, least, most_words), at_once), least)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
