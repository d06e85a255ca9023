"""Finding licence notices in documents by diagonal voting.

All runs of two words of all documents are joined to their places in the
licence phrases.  Hits of one phrase that lie on the same diagonal (place in
the document minus place in the phrase) vote for one occurrence.  Neighbouring
diagonals are merged, so that an inserted or missing word doesn't break an
occurrence.  The words of each span are then compared with the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmith.llm.tables import materialize, whole_text
from partsmith.llm.word_hashes import run_hashes
from partsmith.session import read_table

RUN_WORDS = 2

#: Phrases that must stand word for word, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Notices that may differ in a few words, with their labels.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    ("this work is licensed under the gnu general public license version 2", "gpl-2.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("gnu lesser general public license", "lgpl"),
)

#: Words that tell a version from others; without them, a text says no more than the phrase inside the notice.
VERSION_WORDS = {"apache-2.0": "2", "gpl-3.0": "3", "gpl-2.0": "2", "cc-by-nc-4.0": "nc 4", "cc-by-sa-4.0": "sa 4"}

#: Labels of each phrase and of the notices that contain it.
_INSIDE = {(base, label) for phrase, base in PHRASES for notice, label in NOTICES if f" {phrase} " in f" {notice} "}

#: Share of a notice's words that must be found in order.
NOTICE_SIMILARITY = 0.8

#: Diagonals this close belong to one occurrence.
DIAGONAL_GAP = 2

#: Lower-cases A to Z and turns every ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.encode().translate(_WORD_BYTES).split()


def _templates() -> list[tuple[list[bytes], str, bool]]:
    """(words, label, whether it must stand word for word) of every phrase."""
    return [(words_of(p), label, True) for p, label in PHRASES] + [(words_of(p), label, False) for p, label in NOTICES]


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, place, hash`` of every run of two words in every text."""
    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                hashes = [run_hashes(words_of(t), RUN_WORDS) for t in part.column(1).to_pylist()]
                rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
                places = np.concatenate([np.arange(len(h)) for h in hashes])
                yield pa.record_batch([part.column(0).take(pa.array(rows)), places, np.concatenate(hashes).view(np.int64)],
                                      ["doc_id", "place", "hash"])

    return docs.select(F.col("doc_id").cast("bigint"), whole_text()).mapInArrow(
        roll, "doc_id bigint, place bigint, hash bigint")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, template, low, high``: diagonals of each phrase with enough votes, neighbours merged."""
    spark, templates = docs.sparkSession, _templates()
    places = [(int(h), t, at) for t, (words, _, _) in enumerate(templates)
              for at, h in enumerate(run_hashes(words, RUN_WORDS).view(np.int64))]
    index = F.broadcast(spark.createDataFrame(places, "hash bigint, template int, at bigint"))  # as long as the phrases
    needed = spark.createDataFrame(
        [(t, len(words) - 1 if exact else max(1, (len(words) - 1) // 2)) for t, (words, _, exact) in enumerate(templates)],
        "template int, votes bigint")
    votes = (word_runs(docs).join(index, "hash").groupBy("doc_id", "template", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("hits")))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    exact = F.col("template") < len(PHRASES)
    apart = exact | (F.col("diagonal") - F.lag("diagonal", 1, -10 ** 9).over(along) > DIAGONAL_GAP)
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(along))
              .groupBy("doc_id", "template", "group")
              .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.sum("hits").alias("hits")))
    return merged.join(F.broadcast(needed), "template").where("hits >= votes").select("doc_id", "template", "low", "high")


def _verify(words: list[bytes], phrase: list[bytes], label: str, exact: bool, low: int, high: int) -> tuple[int, float]:
    """(first word, share of the phrase's words found in order) of the best place in a span.

    The share is zero if a word is missing that tells the version.
    """
    if exact:
        return low, float(words[low:low + len(phrase)] == phrase)
    low = max(0, low)
    found = words[low:high + len(phrase) + DIAGONAL_GAP]
    blocks = SequenceMatcher(None, phrase, found, autojunk=False).get_matching_blocks()
    shared = [word for b in blocks for word in phrase[b.a:b.a + b.size]]
    versioned = set(words_of(VERSION_WORDS.get(label, ""))) <= set(shared)
    return low + blocks[0].b, versioned * len(shared) / len(phrase)


def _outdone(span: dict, others: list[dict]) -> bool:
    """Whether a span overlaps a more similar one, as one version of a notice does with another.

    A phrase that belongs to the notice's own words doesn't outdo it.
    """
    return any(o["similarity"] > span["similarity"] and not (o["exact"] and (o["label"], span["label"]) in _INSIDE)
               and o["first_word"] < span["first_word"] + span["n_words"]
               and span["first_word"] < o["first_word"] + o["n_words"] for o in others)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every document.

    Returns one row per input row: ``doc_id, n_words`` and ``spans``, an array
    of ``first_word, n_words, label, exact, similarity`` sorted by place.  Null
    text counts as empty; documents without a notice have an empty array.
    """
    spans = materialize(candidate_spans(docs), "license_spans")
    per_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("template", "low", "high")).alias("found"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))
    joined = rows.join(materialize(per_doc, "license_candidates").withColumnRenamed("doc_id", "_id"),
                       F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    templates = _templates()

    @F.pandas_udf("n_words bigint, spans array<struct<first_word: bigint, n_words: bigint, label: string, "
                  "exact: boolean, similarity: double>>")
    def check(texts: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        counts, spans = [], []
        for text, found in zip(texts, candidates, strict=True):
            words, kept = words_of(text), []
            for span in found if found is not None else ():
                phrase, label, exact = templates[span["template"]]
                first, similarity = _verify(words, phrase, label, exact, span["low"], span["high"])
                if similarity >= (1 if exact else NOTICE_SIMILARITY):
                    kept.append({"first_word": first, "n_words": len(phrase), "label": label, "exact": exact,
                                 "similarity": similarity})
            counts.append(len(words))
            spans.append(sorted((s for s in kept if not _outdone(s, kept)), key=lambda s: (s["first_word"], s["label"])))
        return pd.DataFrame({"n_words": counts, "spans": spans})

    return joined.select("doc_id", check("text", "found").alias("scan")).select("doc_id", "scan.n_words", "scan.spans")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and labels of licence notices in every document."""
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return scanned.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"))
