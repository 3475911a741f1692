"""Quality scores by kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features turn a Gaussian kernel over a few statistics of a text into a linear
model (Rahimi and Recht, 2007). Its normal equations are summed per partition of a bounded
labelled sample and solved once; an isotonic fit then maps raw scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.llm.samples import FIT_ROWS, fold, labelled_texts
from trackline.llm.words import hash_runs, hash_words, text_chunks

GOOD_SCORE = 0.3
FEATURES = 256
KERNEL_WIDTH = 2.0
RIDGE = 1e-2
_CLASSES = {
    "symbols": b"#*$%&<>@^~=_+/\\{}[]",
    "bars": b"|",
    "exclamations": b"!?",
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "lines": b"\n",
}
_MEMBERS = np.array([[b in members for b in range(256)] for members in _CLASSES.values()])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, word length, marks per word, and how much repeats."""
    found = []
    for first, end, raw, offsets in text_chunks(column):
        words, rows = hash_words(raw, offsets)
        runs = hash_runs(words, 4)
        n = np.diff(rows)
        at_least_one = np.maximum(n, 1)
        marks = [np.diff(np.concatenate(([0], np.cumsum(member[raw])))[offsets]) / at_least_one for member in _MEMBERS]
        distinct, fresh = np.ones(end - first), np.ones(end - first)
        for k in range(end - first):
            a, b = rows[k], rows[k + 1]
            if b > a:
                distinct[k] = len(np.unique(words[a:b])) / min(b - a, 1000)
            if b - a > 3:
                fresh[k] = len(np.unique(runs[a : b - 3])) / (b - a - 3)
        columns = [np.log1p(n), np.log1p(np.diff(offsets) / at_least_one), *(np.sqrt(m) for m in marks), np.minimum(distinct, 1.0), fresh]
        found.append(np.column_stack(columns))
    return np.concatenate(found) if found else np.zeros((0, len(_CLASSES) + 4))


@dataclass(frozen=True)
class KernelModel:
    """Scaling of the statistics, random frequencies and phases, ridge weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(waves))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.expand(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.raw_scores, self.probabilities), 0, 1)


def _sums(texts: DataFrame, rows_of) -> list[np.ndarray]:
    """Add up over all partitions the arrays that ``rows_of(text column, labels)`` gives per batch."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                arrays = rows_of(batch.column("text"), batch.column("label").to_numpy(zero_copy_only=False).astype(float))
                total = arrays if total is None else [a + b for a, b in zip(total, arrays)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[a.astype(float).tobytes() for a in total]], pa.list_(pa.binary()))], names=["sums"])

    parts = texts.mapInArrow(part, "sums array<binary>").collect()
    return [sum(np.frombuffer(p["sums"][k]) for p in parts) for k in range(len(parts[0]["sums"]))] if parts else []


def fit_quality(texts: DataFrame, features: int = FEATURES, seed: int = 7) -> KernelModel:
    """Fit on ``texts`` (text, label 0 or 1), a bounded sample. Without rows every text scores one half."""
    spark, width = texts.sparkSession, len(_CLASSES) + 4
    draw = np.random.default_rng(seed)
    frequencies, phases = draw.normal(0, 1 / KERNEL_WIDTH, (width, features)), draw.uniform(0, 2 * np.pi, features)

    def moments(column: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        s = text_statistics(column)
        return [np.array([len(s)]), s.sum(axis=0), (s**2).sum(axis=0)]

    sums = _sums(texts, moments)
    if not sums:
        return KernelModel(np.zeros(width), np.ones(width), frequencies, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    mean = sums[1] / sums[0]
    scale = np.sqrt(np.maximum(sums[2] / sums[0] - mean**2, 1e-6))
    model = KernelModel(mean, scale, frequencies, phases, np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(column: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        x = model.expand(text_statistics(column))
        return [(x.T @ x).ravel(), x.T @ labels]

    left, right = _sums(texts, equations)
    weights = np.linalg.solve(left.reshape(features + 1, -1) + RIDGE * np.eye(features + 1), right)
    model = KernelModel(mean, scale, frequencies, phases, weights, np.zeros(1), np.zeros(1))
    shared = spark.sparkContext.broadcast(model)

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = shared.value.raw(text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label").cast(pa.float64())], names=["raw", "label"])

    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(texts.mapInArrow(raw_scores, "raw double, label double"))
    return KernelModel(mean, scale, frequencies, phases, weights, curve.boundaries.toArray(), curve.predictions.toArray())


def score_quality(documents: DataFrame, model: KernelModel, out: str = "score") -> DataFrame:
    """``documents`` with a column ``out``: the probability (0 to 1) of being good, from the text alone.

    NULL counts as empty. Repeated rows score alike and an empty table gives an empty result.
    A column that already has the name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        return pd.Series(shared.value.score(text_statistics(pa.array(text, pa.large_string()))))

    return documents.withColumn(out, score("text"))


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Fit on the labelled documents outside one fold and score all: doc_id, held_out, score, predicted.

    ``labels`` is (doc_id, quality); at most ``fit_rows`` of them are used. ``predicted`` is 1
    from a score of 0.3 on.
    """
    sample = labelled_texts(documents, labels, "quality", fold(folds) != held_out_fold, fit_rows)
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(sample.frame))
    return scored.select("doc_id", (fold(folds) == held_out_fold).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
