"""Spelling variants: words one edit apart, each led to its most common form.

Words are compared with sorted lists of candidates.  Neighbours in a sorted
list share a prefix, and so the rows of the edit matrix up to there: a row is
computed once for all words that share the prefix, and the whole range is
skipped when the row already exceeds one edit.  Only the diagonal and the cells
beside it matter for one edit.

Lists stay short because two words one edit apart agree before or after the
edit: cut at the middle of the shorter one, they share the first or the last
half.  Words are listed by each half, and a crowded list is split again at the
middle of the part that may differ, down to a single letter.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.llm.tables import materialize, whole_text
from partsmith.operators.hierarchy import resolve_roots

#: Letters of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"

LEAST_LETTERS = 6
LEAST_USES = 5

#: A form is at least this many times as common as its variant.
FORM_RATIO = 5

#: Lists with more words are split.
CROWDED = 50_000

#: Words compared by one call, and how many of them at a time.
WORDS_PER_BUCKET = 100_000
WORDS_AT_ONCE = 10_000

_FAR = 2


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the whole texts, A to Z in lower case."""
    runs = F.regexp_extract_all(whole_text(), F.lit(LETTERS), F.lit(0))
    return (docs.select("doc_id", F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase)))


def _halves(low: Column, high: Column) -> Column:
    """The two parts of a word's letters ``low`` to ``high`` among which an edit lies."""
    middle = F.floor((low + high) / 2).cast("int")
    return F.inline(F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high"))))


def _with_list(members: DataFrame) -> DataFrame:
    """Add ``list``: equal for words of a size that agree outside letters ``low`` to ``high``."""
    longer = F.length("word") - F.col("size")
    return members.withColumn("list", F.xxhash64(
        "size", "low", "high", F.substring("word", F.lit(1), F.col("low")),
        F.substring("word", F.col("high") + longer + 1, F.length("word"))))


def listed_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``word, n, size, low, high, list``: every word in the lists where its neighbours are.

    ``size`` is the length of the shorter word of a pair, so a word counts
    with its own length and with one less.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    whole = words.select("word", "n", sizes).where("size > 0")
    members = _with_list(whole.select("word", "n", "size", _halves(F.lit(0), F.col("size"))))
    while True:
        full = members.where("high - low > 1").groupBy("list").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > crowded)
        full = materialize(full.select("list"), "crowded_word_lists")
        if full.isEmpty():
            return members
        split = members.join(full, "list", "left_semi").select("word", "n", "size", _halves(F.col("low"), F.col("high")))
        members = materialize(members.join(full, "list", "left_anti").unionByName(_with_list(split)), "listed_words")


def _letters(words: pa.Array, width: int) -> np.ndarray:
    """A row of code points for each word, zero after its end."""
    return np.array(words.to_pylist(), f"<U{width}").view(np.uint32).reshape(len(words), width)


def _shared_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differs = a != b
    return np.where(differs.any(1), differs.argmax(1), a.shape[1])


def one_edit_apart(letters: np.ndarray, lists: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, row)`` of words one edit apart in the same list.

    ``letters`` holds the words' code points, sorted within each list;
    ``queries`` are row numbers.  All queries go through their lists together,
    letter by letter.
    """
    count, width = letters.shape
    lengths = (letters != 0).sum(1)
    shared = np.concatenate(([-1], np.where(lists[1:] == lists[:-1], _shared_prefix(letters[1:], letters[:-1]), -1)))
    padded = np.pad(letters, ((0, 0), (1, 3)))  # a query's letter d is in column d + 1
    starts = np.flatnonzero(shared < 0)
    own = np.searchsorted(starts, queries, "right") - 1
    query, low, high = queries, starts[own], np.append(starts[1:], count)[own]
    # Edits between the list's prefix and a query prefix one letter shorter, equally long, one longer.
    rows = np.tile(np.array([_FAR, 0, 1], np.int8), (len(queries), 1))
    found = []
    for depth in range(width + 1):
        # Ranges with the same next letter; the end of a word counts as one.
        edges = np.flatnonzero(shared <= depth)
        first, last = np.searchsorted(edges, low), np.searchsorted(edges, high)
        parts = last - first
        parent = np.repeat(np.arange(len(query)), parts)
        at = np.repeat(first - (np.cumsum(parts) - parts), parts) + np.arange(len(parent))
        low, high = edges[at], np.append(edges[1:], count)[at]
        query, rows = query[parent], rows[parent]
        letter = letters[low, depth] if depth < width else np.zeros(len(low), np.uint32)
        over = lengths[query] - depth
        done = np.flatnonzero((letter == 0) & (np.abs(over) <= 1))
        done = done[rows[done, over[done] + 1] == 1]
        found.append((query[done], low[done]))
        goes_on = letter != 0
        query, low, high, rows, letter = query[goes_on], low[goes_on], high[goes_on], rows[goes_on], letter[goes_on]
        same = [padded[query, depth + k] == letter for k in range(3)]
        shorter = np.minimum(rows[:, 0] + ~same[0], rows[:, 1] + 1)
        equal = np.minimum(np.minimum(rows[:, 1] + ~same[1], rows[:, 2] + 1), shorter + 1)
        longer = np.minimum(rows[:, 2] + ~same[2], equal + 1)
        rows = np.minimum(np.stack((shorter, equal, longer), 1), _FAR).astype(np.int8)
        near = rows.min(1) < _FAR
        query, low, high, rows = query[near], low[near], high[near], rows[near]
    return np.concatenate([q for q, _ in found]), np.concatenate([r for _, r in found])


def _near_words(table: pa.Table) -> pa.Table:
    """Near words of all lists in the table, which have one size; each pair once in either direction."""
    table = table.sort_by([("list", "ascending"), ("word", "ascending")]).combine_chunks()
    words, counts, size = table["word"].chunk(0), table["n"].chunk(0), table["size"][0].as_py()
    letters, lists = _letters(words, size + 1), table["list"].to_numpy()
    windows = np.stack((table["low"].to_numpy(), table["high"].to_numpy()), 1)
    longer = letters[:, size] != 0
    short = np.flatnonzero(~longer)
    sides = [np.empty((2, 0), np.int64)]
    for first in range(0, len(short), WORDS_AT_ONCE):
        a, b = one_edit_apart(letters, lists, short[first:first + WORDS_AT_ONCE])
        # A pair may share several lists; it counts where its first different letter lies.
        edit, (low, high) = _shared_prefix(letters[a], letters[b]), windows[a].T
        here = (windows[a] == windows[b]).all(1) & (edit >= low) & ((edit < high) | (edit == size) & (high == size))
        a, b = a[here], b[here]
        sides += [np.stack((a, b)), np.stack((b, a))[:, longer[b]]]
    a, b = np.concatenate(sides, 1)
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)), "near_n": counts.take(pa.array(b))})


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``word, near, near_n`` for all pairs of different words one inserted, deleted or replaced letter apart.

    ``words`` has distinct, non-null, non-empty ``word`` and their count ``n``.
    """
    members = listed_words(words, crowded)
    buckets = 1 + members.count() // WORDS_PER_BUCKET
    return (members.withColumn("bucket", F.pmod("list", F.lit(buckets))).groupBy("size", "bucket")
            .applyInArrow(_near_words, "word string, near string, near_n bigint"))


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES,
                    ratio: int = FORM_RATIO) -> DataFrame:
    """Lead each word to its more common spelling.

    ``words`` has a row for every occurrence of a ``word``; null and short
    words and rare ones are left out.  ``form`` is the most common word one
    edit apart, the first in code-point order on ties, if it is ``ratio`` times
    as common, else null; ``root`` is where the forms end.  Returns ``word,
    form, root, n, n_near, form_n``.
    """
    counted = (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_uses))
    counted = materialize(counted, "word_counts")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = materialize(counted.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.minus_n")).alias("form_n")), "word_forms")
    roots = resolve_roots(formed.where("form IS NOT NULL"), "word", "form", "n").select(F.col("cifa").alias("word"), "root_cifa")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root_cifa", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``group_spellings`` over all words of the documents."""
    return group_spellings(document_words(docs))
