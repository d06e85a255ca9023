"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of abusive words, how often "you" stands near
them, and rates of capitals, punctuation and disguised letters.  A short list
of abusive words is given; further word beginnings are learned from the
labelled documents, since abuse differs by language and site.  Isotonic
regression turns the trees' output into a calibrated score.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.tables import materialize, whole_text
from partsmith.session import read_table

#: Labelled documents used for fitting, at most; chosen by a hash of their id.
FIT_DOCUMENTS = 12_000

#: Abusive words that need no learning.
ABUSIVE_WORDS = (
    "arschloch", "basura", "bastard", "clown", "connard", "disgusting", "dummkopf", "estúpido", "filth", "idiot",
    "imbecile", "imbécil", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)

SECOND_PERSON = re.compile(r"\b(?:you|your|yours|yourself|tu|toi|vous|votre|du|dich|dein|deine|usted|tú)\b")
NEAR_CHARACTERS = 40

#: Word beginnings that are tried as signs of abuse, by length.
STEM_LENGTHS = range(3, 9)

#: A learned stem must be this unlikely to meet only abusive documents by chance (natural logarithm).
STEM_EVIDENCE = 12.0
STEM_PRECISION = 0.9

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
DISGUISED = re.compile(r"[a-z][@$*0134578!]+[a-z]")
UNDISGUISE = str.maketrans("@$0134578!", "asoieastbi")


@functools.lru_cache(maxsize=4)
def _automaton(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem in stems:
        found.add_word(stem, len(stem))
    found.make_automaton()
    return found


def _hits(text: str, stems: tuple[str, ...]) -> list[int]:
    """Where words of a lower-case text begin with one of the stems."""
    if not stems:
        return []
    starts = {end - length + 1 for end, length in _automaton(stems).iter(text)}
    return [s for s in starts if not s or not text[s - 1].isalnum()]


def features(text: str, given: tuple[str, ...], learned: tuple[str, ...]) -> list[float]:
    """The dense features of one whole text; all are zero for an empty one."""
    lower, raw = text.lower(), text.encode()
    words = max(1, len(raw.split()))
    size = max(1, len(raw))
    disguised = len(DISGUISED.findall(lower))
    if disguised:
        lower = lower.translate(UNDISGUISE)
    hits, more = _hits(lower, given), _hits(lower, learned)
    both = {*hits, *more}
    near = sum(1 for s in both if SECOND_PERSON.search(lower, max(0, s - NEAR_CHARACTERS), s + NEAR_CHARACTERS))
    return [
        len(hits) / words, len(more) / words, math.log1p(len(hits)), math.log1p(len(more)), near / words,
        (size - len(raw.translate(None, CAPITALS))) / size, (size - len(raw.translate(None, PUNCTUATION))) / size,
        raw.count(b"!") / words, disguised / words,
    ]


def _features(learned: tuple[str, ...]) -> Column:
    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, ABUSIVE_WORDS, learned))

    return array_to_vector(dense(whole_text()))


def learn_stems(labelled: DataFrame) -> tuple[str, ...]:
    """Word beginnings that occur in toxic documents and hardly elsewhere.

    ``labelled`` has ``text`` and ``toxic``.  Counts are summed per task first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(re.findall(r"[^\W\d_]{3,}", text.lower()))
                seen[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
            stems = [*(seen[0] | seen[1])]
            yield pa.record_batch([pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()),
                                   pa.array([seen[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])

    sizes = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not sizes["toxic"] or sizes["toxic"] == sizes["n"]:
        return ()
    evidence = -math.log(sizes["toxic"] / sizes["n"])
    counts = labelled.select(whole_text(), F.col("toxic").cast("int")).mapInArrow(
        count, "stem string, toxic bigint, clean bigint").groupBy("stem").agg(F.sum("toxic").alias("toxic"),
                                                                              F.sum("clean").alias("clean"))
    telling = counts.where((F.col("toxic") * evidence >= STEM_EVIDENCE)
                           & (F.col("toxic") >= STEM_PRECISION * (F.col("toxic") + F.col("clean"))))
    # Bounded by the labelled sample.
    stems = sorted((r["stem"] for r in telling.select("stem").collect()), key=len)
    shortest: set[str] = set()
    for stem in stems:
        if not any(stem[:n] in shortest for n in STEM_LENGTHS if n < len(stem)):
            shortest.add(stem)
    return tuple(sorted(shortest))


@dataclass
class ToxicityModel:
    """Fitted stems and trees; without both kinds of labels, ``trees`` is None and every score is 0."""

    stems: tuple[str, ...]
    trees: PipelineModel | None


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``fit_documents`` labelled documents, a quarter of them for calibration.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(order, "doc_id").limit(fit_documents))
    sample = materialize(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id"),
                         "toxicity_sample")
    stems = learn_stems(sample)
    data = materialize(sample.select(vector_to_array(_features(stems)).alias("dense"),
                                     F.col("toxic").cast("double").alias("label"),
                                     (F.pmod(order, F.lit(4)) == 0).alias("calibrates")), "toxicity_features")
    data = data.select(array_to_vector("dense").alias("features"), "label", "calibrates").coalesce(4)
    fitting, calibrating = data.where("not calibrates"), data.where("calibrates")
    if fitting.select("label").distinct().count() < 2:
        return ToxicityModel(stems, None)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(fitting)
    if calibrating.isEmpty():
        calibrating = fitting
    scored = trees.transform(calibrating).select("label", "probability")
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score").fit(scored)
    return ToxicityModel(stems, PipelineModel([trees, isotonic]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``document`` (a struct of all columns of ``docs``) and ``score`` from 0 to 1 for every row.

    Null text counts as empty.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), whole_text().alias("text"))
    if model.trees is None:
        return rows.select("document", F.lit(0.0).alias("score"))
    return model.trees.transform(rows.select("document", _features(model.stems).alias("features"))).select(
        "document", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to test the scores with."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns stay."""
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).where(F.col("score") < threshold).select("document.*")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
