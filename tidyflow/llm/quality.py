"""Quality grades for documents: ordinal regression on hashed text.

Raters give a document one of a few ordered grades. A cumulative-link model
explains them with one weight per hashed text feature, shared by all grades,
and one threshold between each pair of neighbouring grades:

    P(grade > k) = sigmoid(score(text) - threshold[k])

so a document gets an expected grade and the probability of reaching a wanted
grade. The model is fitted on a bounded sample of rated documents; scoring
reads every document whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

#: Words, numbers, and runs of other printable signs.
_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct hashed features of one text: words, word stems, shapes and repeats.

    A stem (the first five letters) lets inflected forms share a weight. An
    empty or missing text has one feature of its own.
    """
    tokens = _TOKEN.findall(text or "")
    if not tokens:
        return _hashed({"empty text"})
    distinct = set(tokens)
    names = {t.lower() for t in distinct}
    names |= {"stem " + t[:5] for t in names if len(t) > 5}
    if any(len(t) > 3 and t.isupper() for t in distinct):
        names.add("upper case word")
    if any(a == b == c for a, b, c in zip(tokens, tokens[1:], tokens[2:])):
        names.add("word three times in a row")
    return _hashed(names)


def _hashed(names: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((xxh32_intdigest(x.encode()) for x in names), np.int64))


@dataclass
class OrdinalModel:
    """Weights of the hashed features that matter, and ascending thresholds between grades 0, 1, 2, ..."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) for each text's features (row) and threshold k (column)."""
        scores = [self.weights[np.isin(self.features, f, assume_unique=True)].sum() for f in texts]
        return _sigmoid(np.array(scores, float).reshape(-1, 1) - self.thresholds)


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, min_texts: int = 5,
                steps: int = 200, rate: float = 0.1, sparsity: float = 1e-3) -> OrdinalModel:
    """Maximum-likelihood fit by full-batch gradient steps; the same rows give the same model.

    Features of fewer than ``min_texts`` texts are left out and ``sparsity``
    (an L1 penalty) sets weights without evidence to zero, so that a long
    document does not gather a score from ordinary words. Without any rated
    text, every grade is equally likely for every document.
    """
    thresholds = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1))
    features, at, counts = np.unique(np.concatenate([np.empty(0, np.int64), *texts]), return_inverse=True, return_counts=True)
    common = counts >= min_texts
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[common[at]]
    features, at = features[common], (np.cumsum(common) - 1)[at[common[at]]]
    weights = np.zeros(len(features))
    if not len(features):
        return OrdinalModel(features, weights, thresholds)
    moments = [np.zeros_like(x) for x in (weights, weights, thresholds, thresholds)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[at], len(texts))
        upper = _sigmoid(np.append(thresholds, np.inf)[grades] - score)
        lower = _sigmoid(np.insert(thresholds, 0, -np.inf)[grades] - score)
        p = np.maximum(upper - lower, 1e-9) * len(grades)
        up, low = upper * (1 - upper) / p, lower * (1 - lower) / p
        weights -= _adam(np.bincount(at, (up - low)[rows], len(weights)), moments[0], moments[1], step, rate)
        thresholds -= _adam(np.bincount(grades, -up, n_grades)[:-1] + np.bincount(grades, low, n_grades)[1:], moments[2], moments[3], step, rate)
        thresholds = np.maximum.accumulate(thresholds)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity / (np.sqrt(moments[1]) + sparsity), 0)
    used = weights != 0
    return OrdinalModel(features[used], weights[used], thresholds)


def _adam(gradient: np.ndarray, mean: np.ndarray, square: np.ndarray, step: int, rate: float) -> np.ndarray:
    mean += 0.1 * (gradient - mean)
    square += 0.01 * (gradient**2 - square)
    return rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_quality_model(documents: DataFrame, ratings: DataFrame, n_grades: int, sample_size: int = 10_000) -> OrdinalModel:
    """Fit on at most ``sample_size`` rated documents, chosen by the hash of their id.

    ``ratings`` has (doc_id, grade) with grades from 0 to ``n_grades`` - 1;
    rows with a null, or with a grade outside that range, take no part. Only
    the sample's hashed features reach Spark's driver.
    """
    rated = ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
    sample = rated.select("doc_id", F.col("grade").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_size)
    features = F.arrow_udf(lambda texts: pa.array([text_features(t) for t in texts.to_pylist()]), "array<bigint>")
    # At most sample_size rows of two numbers, so this side is safe to broadcast.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "grade", features("text").alias("features"))
    rows = rows.toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    return fit_ordinal([np.asarray(x.values) for x in rows["features"]], rows["grade"].to_numpy().astype(int), n_grades)


def grade_documents(documents: DataFrame, model: OrdinalModel, wanted: int) -> DataFrame:
    """Append ``expected_grade`` and ``tail_probability``, the chance of grade ``wanted`` or better.

    Every row is kept and read whole; a null text is graded as an empty one.
    Columns of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few thousand weights at most

    def grades(texts: pa.Array) -> pa.Array:
        tails = shared.value.tails([text_features(t) for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])], ["expected", "tail"])

    graded = F.arrow_udf(grades, "expected double, tail double").asNondeterministic()  # so that it runs once a row
    rows = documents.select(F.struct("*").alias("row"), graded("text").alias("grade"))
    row = F.col("row").withField("expected_grade", F.col("grade.expected")).withField("tail_probability", F.col("grade.tail"))
    return rows.select(row.alias("row")).select("row.*")


def select_by_quality(documents: DataFrame, labels: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Documents that are probably good, with their grade columns.

    ``labels`` marks some documents: toxic ones get grade 0, poor ones 1, good
    ones 2. A document is kept if grade 2 has at least ``min_probability``.
    """
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    model = fit_quality_model(documents, labels.select("doc_id", grade.alias("grade")), n_grades=3)
    return grade_documents(documents, model, wanted=2).where(F.col("tail_probability") >= min_probability)
