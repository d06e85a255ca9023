"""Document quality by co-training two classifiers on separate views.

One classifier sees the text, as frequencies of adjacent bytes; the other
sees only what is known about the page: source, language and length.  In each
round, either labels the unlabelled documents of which it is surest, and the
other learns from them.  At the end both are calibrated on labelled documents
that neither was fitted on, and combined.

All labelled and unlabelled documents take part.  Each fit is one pass over the
stored views, whose sums have a fixed size; the driver sees only those and
counts on a grid of the two classifiers' outputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.tables import materialize, whole_text
from partsmith.session import read_table

VIEWS = ("text", "page")
TEXT_FEATURES = 512
PAGE_FEATURES = 128

ROUNDS = 4

#: Share of the unlabelled documents that a classifier labels in the first round (twice as many in the second, and so
#: on), and how sure it must be.
SHARE_PER_ROUND = 0.1
CONFIDENCE = 0.9

#: Features are stored as whole numbers up to 127, which stands for a tenth of all byte pairs or more.
LEVELS = 127
LARGEST_SHARE = 0.1

PENALTY = 1.0

#: Outputs are counted to this step, up to this size; a label of 1 stands for an output of 1, a label of 0 for -1.
OUTPUT_STEP = 0.02
LARGEST_OUTPUT = 3.0

_log = logging.getLogger(__name__)


def text_features(text: str) -> np.ndarray:
    """Levels of the square roots of the frequencies of adjacent byte pairs, in hashed slots."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    slots = ((raw[:-1] * 256 + raw[1:]) * np.uint32(2654435761)) >> np.uint32(23)
    shares = np.bincount(slots, minlength=TEXT_FEATURES) / (max(1, len(slots)) * LARGEST_SHARE)
    return np.rint(LEVELS * np.sqrt(np.minimum(shares, 1))).astype(np.int8)


def _text_view() -> Column:
    @F.pandas_udf("array<tinyint>")
    def view(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    return view(whole_text())


def _page_view() -> Column:
    """Slots for the source, the language and the order of magnitude of the length."""
    size = F.when(F.col("n_chars") >= 1, F.least(F.lit(46), F.floor(2 * F.log2("n_chars"))) + 1).otherwise(0)
    slots = F.array(F.crc32(F.coalesce("source", F.lit(""))) % 64, 64 + F.crc32(F.coalesce("lang", F.lit(""))) % 16, 80 + size)
    return F.transform(F.sequence(F.lit(0), F.lit(PAGE_FEATURES - 1)),
                       lambda slot: F.when(F.array_contains(slots, slot.cast("bigint")), LEVELS).otherwise(0).cast("tinyint"))


def _with_views(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _text_view().alias("text_view"), _page_view().alias("page_view"))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Weights, the constant last, of a logistic regression by accelerated gradient descent.

    Row i stands for ``counts[i]`` cases, of which the share ``labels[i]`` is positive.
    """
    rows, counts = np.hstack([rows, np.ones((len(rows), 1))]), counts / counts.sum()
    weights = ahead = np.zeros(rows.shape[1])
    step = 4 / (rows ** 2).sum(axis=1).max()
    for at in range(steps):
        new = ahead - step * ((_probability(rows @ ahead) - labels) * counts @ rows + 1e-4 * ahead)
        ahead = new + at / (at + 3) * (new - weights)
        weights = new
    return weights


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _sql_probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass
class QualityModel:
    """A linear model per view, lines (slope, constant) that calibrate their outputs, and weights that combine both."""

    views: tuple[LinearRegressionModel, LinearRegressionModel]
    lines: tuple[np.ndarray, np.ndarray]
    combination: np.ndarray


def _with_outputs(views: DataFrame, models: tuple[LinearRegressionModel, ...]) -> DataFrame:
    """``views`` with the outputs ``text`` and ``page`` of both models, cut off at the largest counted one."""
    for name, model in zip(VIEWS, models, strict=True):
        views = model.transform(views.withColumn("features", array_to_vector(f"{name}_view"))).drop("features")
        limited = F.greatest(F.lit(-LARGEST_OUTPUT), F.least(F.lit(LARGEST_OUTPUT), "prediction"))
        views = views.withColumn(name, limited).drop("prediction")
    return views


def _fit_view(rows: DataFrame, name: str, target: Column) -> LinearRegressionModel:
    """Least squares on the rows that have a target."""
    data = rows.select(array_to_vector(f"{name}_view").alias("features"), target.cast("double").alias("label")).where("label IS NOT NULL")
    return LinearRegression(solver="normal", regParam=PENALTY, standardization=False).fit(data)


def _step_of(output: Column) -> Column:
    return F.round(output / OUTPUT_STEP).cast("int")


def _output_grid(scored: DataFrame) -> pd.DataFrame:
    """Calibrating and unlabelled documents by the steps of both outputs: a table of bounded size."""
    return scored.where("role <> 'fit'").groupBy("role", *(_step_of(F.col(v)).alias(v) for v in VIEWS)).agg(
        F.count(F.lit(1)).alias("n"), F.avg("quality").alias("good")).orderBy("role", *VIEWS).toPandas()


def _calibrations(grid: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    known = grid[grid["role"] == "calibrate"]
    good, n = known["good"].to_numpy(float), known["n"].to_numpy(float)
    return tuple(fit_logistic(known[[v]].to_numpy(float) * OUTPUT_STEP, good, n) for v in VIEWS)


def _least_certainty(grid: pd.DataFrame, view: str, line: np.ndarray, share: float) -> float:
    """How sure a view is of the last document among its surest ``share``, but at least ``CONFIDENCE``."""
    free = grid[grid["role"] == "free"]
    good = _probability(free[view].to_numpy(float) * OUTPUT_STEP * line[0] + line[1])
    certainty, n = np.maximum(good, 1 - good), free["n"].to_numpy()
    order = np.argsort(-certainty, kind="stable")
    last = np.searchsorted(np.cumsum(n[order]), share * n.sum())
    least = max(CONFIDENCE, certainty[order[min(last, len(order) - 1)]]) if len(order) else 1.0
    _log.info("the %s view labels %d of %d documents", view, n[certainty >= least].sum(), n.sum())
    return float(least)


def fit_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Co-train on all documents, a quarter of the labelled ones being left for calibration.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are
    left out, and of several labels of a document the lowest counts.  A
    pseudo-label is the probability that its teacher gives; documents as sure
    as the last one of a share go along with it.  Returns None if the labels
    for fitting or those for calibration aren't of both kinds.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    role = (F.when(F.col("quality").isNull(), "free").when(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0, "calibrate").otherwise("fit"))
    rows = materialize(_with_views(docs).join(known, "doc_id", "left").withColumn("role", role), "quality_views")
    kinds = rows.where("role <> 'free'").select("role", "quality").distinct().count()
    if kinds < 4:
        return None
    labelled = F.when(F.col("role") == "fit", 2 * F.col("quality") - 1)
    models = tuple(_fit_view(rows, v, labelled) for v in VIEWS)
    for number in range(1, rounds + 1):
        scored = _with_outputs(rows, models)
        grid = _output_grid(scored)
        taught = []
        for teacher, line in zip(VIEWS, _calibrations(grid), strict=True):
            least = _least_certainty(grid, teacher, line, number * SHARE_PER_ROUND)
            good = _sql_probability(_step_of(F.col(teacher)) * OUTPUT_STEP * float(line[0]) + float(line[1]))
            sure = (F.col("role") == "free") & (F.greatest(good, 1 - good) >= least - 1e-9)
            taught.append(F.coalesce(labelled, F.when(sure, 2 * good - 1)))
        models = tuple(_fit_view(scored, v, target) for v, target in zip(VIEWS, reversed(taught), strict=True))
    grid = _output_grid(_with_outputs(rows, models))
    lines = _calibrations(grid)
    known_grid = grid[grid["role"] == "calibrate"]
    margins = np.stack([known_grid[v] * OUTPUT_STEP * line[0] + line[1] for v, line in zip(VIEWS, lines, strict=True)], axis=1)
    return QualityModel(models, lines, fit_logistic(margins, known_grid["good"].to_numpy(float), known_grid["n"].to_numpy(float)))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, text_score, page_score, score`` for every row, from 0 (poor) to 1 (good).

    Null text counts as empty, as do null sources and languages.  Without a
    model every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", *(F.lit(0.5).alias(c) for c in ("text_score", "page_score", "score")))
    text, page = (F.col(v) * float(line[0]) + float(line[1]) for v, line in zip(VIEWS, model.lines, strict=True))
    of_text, of_page, constant = map(float, model.combination)
    return _with_outputs(_with_views(docs), model.views).select(
        "doc_id", _sql_probability(text).alias("text_score"), _sql_probability(page).alias("page_score"),
        _sql_probability(text * of_text + page * of_page + constant).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document; a fifth of the labels is held out from fitting."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_quality(docs, fit_quality(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "text_score", "page_score", "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
