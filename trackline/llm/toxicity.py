"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are the hashes of its distinct words, neighbouring word pairs and pairs one
word apart. Each coordinate has its own learning rate, and an L1 penalty keeps the weights of
all but the telling features at zero (McMahan et al., 2013), so the whole model is a short
list that every task gets.

Fitting reads a bounded sample of labelled texts. Its parts learn side by side from the same
state, and after every round of passes their states are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.llm.samples import FIT_ROWS, fold, labelled_texts
from trackline.llm.words import TERM_BYTES, hash_runs, hash_words, mix, text_chunks
from trackline.operators.joins import store

TOXIC_SCORE = 0.7
# A feature must be in this many texts of the sample to get a weight.
MIN_TEXTS = 8
# Rounds of averaging, and passes over its own rows that a part makes in each.
ROUNDS, PASSES = 4, 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1.5, 0.0
# Coordinates of the state that are averaged, and sent to the driver, together.
_SLICE = 1 << 14
_SKIP = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class LinearModel:
    """Weights of the features that have one, sorted by feature hash, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the words, word pairs and skip-pairs of every row, repeats included."""
    for first, end, raw, offsets in text_chunks(column):
        words, rows = hash_words(raw, offsets, TERM_BYTES)
        pairs = hash_runs(words, 2)
        skips = mix(words[:-2] * _SKIP + words[2:]) if len(words) > 2 else words[:0]
        for k in range(end - first):
            a, b = rows[k], rows[k + 1]
            yield np.concatenate((words[a:b], pairs[a : max(a, b - 1)], skips[a : max(a, b - 2)]))


def _places(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in sorted ``known`` of the distinct features that are there."""
    if not len(known):
        return np.zeros(0, np.int64)
    features = np.unique(features)
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return at[known[at] == features]


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    shrunk = np.sign(z) * L1 - z
    return np.where(np.abs(z) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _learn(z: np.ndarray, n: np.ndarray, examples: list[tuple[int, np.ndarray]]) -> None:
    """One pass of FTRL-proximal over the examples, changing the state in place; the last coordinate is the bias."""
    for label, places in examples:
        at = np.append(places, len(z) - 1)
        w = _weights(z[at], n[at])
        w[-1] = -z[-1] / ((BETA + np.sqrt(n[-1])) / ALPHA + L2)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
        z[at] += gradient - sigma * w
        n[at] += gradient**2


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.column("feature").to_numpy(zero_copy_only=False).tobytes()], pa.binary())], names=["features"])


def _average(parts: pa.Table) -> pa.Table:
    """One slice of the parts' states, averaged by the rows that each part learned from."""
    ordered = parts.sort_by([("rows", "ascending"), ("state", "ascending")])
    states = [np.frombuffer(state.as_buffer()) for state in ordered.column("state")]
    mean = np.average(states, axis=0, weights=ordered.column("rows").to_numpy())
    return parts.slice(0, 1).set_column(2, "state", pa.array([mean.tobytes()], pa.binary()))


def fit_toxicity(texts: DataFrame, rounds: int = ROUNDS, passes: int = PASSES) -> LinearModel:
    """Fit on ``texts`` (text, label 0 or 1), a bounded sample. Without rows the model has no weights."""
    spark = texts.sparkSession

    def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for features in text_features(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(features).view(np.int64))], names=["feature"])

    common = texts.select("text").mapInArrow(distinct_features, "feature long").groupBy("feature").count().where(F.col("count") >= MIN_TEXTS)
    packed = common.select("feature").mapInArrow(_pack_features, "features binary").collect()
    known = np.sort(np.frombuffer(b"".join(bytes(p["features"]) for p in packed), np.uint64))
    shared = spark.sparkContext.broadcast(known)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [_places(f, shared.value).astype(np.int32).tobytes() for f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(places, pa.binary())], names=["label", "places"])

    indexed = store(texts.mapInArrow(index, "label int, places binary"), "indexed-texts").frame
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for _ in range(rounds):
        state = spark.sparkContext.broadcast((z, n))

        def learn(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            own_z, own_n = (part.copy() for part in state.value)
            rows = [
                (label, np.frombuffer(places, np.int32))
                for batch in batches
                for label, places in zip(batch.column("label").to_pylist(), batch.column("places").to_pylist())
            ]
            if rows:
                for _ in range(passes):
                    _learn(own_z, own_n, rows)
                starts = range(0, len(own_z), _SLICE)
                slices = [np.stack((own_z[a : a + _SLICE], own_n[a : a + _SLICE])).tobytes() for a in starts]
                columns = [pa.array(starts, pa.int64()), pa.array([len(rows)] * len(slices), pa.int64()), pa.array(slices, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["start", "rows", "state"])

        kinds = "start long, rows long, state binary"
        parts = sorted(indexed.mapInArrow(learn, kinds).groupBy("start").applyInArrow(_average, kinds).collect())
        if not parts:
            break
        z, n = np.concatenate([np.frombuffer(p["state"]).reshape(2, -1) for p in parts], axis=1)
    weights = _weights(z, n)[:-1]
    used = np.flatnonzero(weights)
    return LinearModel(known[used], weights[used], float(-z[-1] / ((BETA + np.sqrt(n[-1])) / ALPHA + L2)))


def score_toxicity(documents: DataFrame, model: LinearModel, out: str = "score") -> DataFrame:
    """``documents`` with a column ``out``: the probability (0 to 1) of being toxic, from the text alone.

    A NULL or empty text scores the bias. Repeated rows score alike and an empty table gives
    an empty result. A column that already has the name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        m = shared.value
        sums = [m.weights[_matches(f, m.features)].sum() for f in text_features(text)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + m.bias, -30, 30))))

    return documents.withColumn(out, score("text"))


def _matches(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``known`` of the distinct features among ``features``, looked up from the shorter side."""
    if not len(known) or not len(features):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.isin(known, features))


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Fit on the labelled documents outside one fold and score all: doc_id, held_out, score, predicted.

    ``labels`` is (doc_id, toxic); at most ``fit_rows`` of them are used. ``predicted`` is 1
    from a score of 0.7 on. Without labels every text scores one half.
    """
    sample = labelled_texts(documents, labels, "toxic", fold(folds) != held_out_fold, fit_rows)
    scored = score_toxicity(documents.select("doc_id", "text"), fit_toxicity(sample.frame))
    return scored.select("doc_id", (fold(folds) == held_out_fold).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
