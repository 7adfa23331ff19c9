"""Quality classifier learned from trusted positives and unlabelled web text.

Only documents marked good are trusted; everything else is unlabelled and holds
both kinds. With the class prior ``p``, the risk over negatives is the risk of
calling unlabelled text negative minus ``p`` times that of calling positives
negative. That difference cannot truly be below zero, so training stops
lowering it there (the non-negative estimator), which keeps a flexible model
from fitting the positives by heart.

Features describe form, not topic: hashed lower-case words, hashed word
endings and a few measures of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.labelled import sample_documents, sample_labelled
from tripscope.llm.quality_rules import text_measures
from tripscope.llm.words import Chunk, chunks, map_texts

WORD_BUCKETS = 512
ENDING_BUCKETS = 384
N_MEASURES = 12
N_FEATURES = WORD_BUCKETS + ENDING_BUCKETS + N_MEASURES


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float


def text_features(chunk: Chunk) -> np.ndarray:
    """One row of ``N_FEATURES`` values per text; an empty text is all zeros."""
    data, n = chunk.data, np.maximum(chunk.n_words, 1)
    out = np.zeros((chunk.size, N_FEATURES), np.float32)
    if not len(chunk.words):
        return out
    last = data[chunk.end - 1].astype(np.int64)
    previous = np.where(chunk.end - chunk.start > 1, data[np.maximum(chunk.end - 2, 0)], 0)
    word = (chunk.words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    ending = WORD_BUCKETS + (last * 257 + previous) % ENDING_BUCKETS
    hashed = WORD_BUCKETS + ENDING_BUCKETS
    for bucket in (word, ending):
        counts = np.bincount(chunk.text * hashed + bucket, minlength=chunk.size * hashed)
        out[:, :hashed] += np.sqrt(counts.reshape(chunk.size, hashed) / n[:, None])
    measures = text_measures(chunk)
    letters = np.maximum(measures["word_chars"], 1)
    upper = chunk.sums((data >= ord("A")) & (data <= ord("Z")))
    digits = chunk.sums((data >= ord("0")) & (data <= ord("9")))
    marks = chunk.sums((data == ord("!")) | (data == ord("?")))
    lines = chunk.sums(data == 0x0A) + 1
    out[:, hashed:] = np.column_stack(
        [
            np.log1p(chunk.n_words) / 8,
            chunk.n_words < 20,
            chunk.n_words < 50,
            letters / n / 10,
            np.sqrt(measures["n_symbols"] / letters),
            measures["n_repeat_words"] / n,
            measures["n_dup_lines"] / lines,
            np.sqrt(upper / letters),
            np.sqrt(digits / letters),
            np.sqrt(marks / letters),
            np.log1p(n / lines) / 5,
            np.log1p(lines) / 5,
        ]
    )
    out[chunk.n_words == 0] = 0
    return out


def _feature_rows(documents: DataFrame) -> DataFrame:
    """The features of each text as half floats."""

    def work(batch, row, chunk):
        return {"features": pa.array([x.tobytes() for x in text_features(chunk).astype(np.float16)], pa.binary())}

    return map_texts(documents.select("text"), work, "features binary")


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    if not len(rows):
        return np.empty((0, N_FEATURES), np.float16)
    # The rows are equally long, so their common buffer is the matrix, without a copy.
    _, _, data = pa.concat_arrays(rows.chunks).buffers()
    return np.frombuffer(data, np.float16, len(rows) * N_FEATURES).reshape(-1, N_FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_nonnegative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 256, rate: float = 0.05
) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model under the sigmoid loss."""
    rng = np.random.default_rng(7)
    weights = np.zeros(unlabelled.shape[1] if len(unlabelled) else N_FEATURES)
    bias = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return QualityModel(weights.astype(np.float32), float(bias), prior)
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    average, negative_risk = np.zeros(len(weights) + 1), 0.0
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), batch)].astype(np.float32)
        u = unlabelled[rng.integers(0, len(unlabelled), batch)].astype(np.float32)
        at_p, at_u = _sigmoid(p @ weights + bias), _sigmoid(u @ weights + bias)
        # The sigmoid loss is bounded, so a slightly wrong prior can't outweigh the few negatives.
        slope_p, slope_u = at_p * (1 - at_p) / batch, at_u * (1 - at_u) / batch
        as_positive, as_negative = -prior * slope_p, (slope_u, -prior * slope_p)
        # One batch says little about the risk over all, so the sign of a running mean decides.
        batch_risk = at_u.mean() - prior * at_p.mean()
        negative_risk += (batch_risk - negative_risk) / min(step, 100)
        # Below zero the estimate is cut off, and only the positives' own risk has a slope.
        above = negative_risk >= 0
        on_p, on_u = as_positive + above * as_negative[1], above * as_negative[0]
        slope = np.append(p.T @ on_p + u.T @ on_u + 1e-5 * weights, on_p.sum() + on_u.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
        if step > steps // 2:
            average += np.append(weights, bias) / (steps - steps // 2)
    return QualityModel(average[:-1].astype(np.float32), float(average[-1]), prior)


def fit_quality_model(documents: DataFrame, labels: DataFrame, limit: int = 20_000) -> QualityModel:
    """Fit on at most about ``limit`` labelled and ``limit`` unlabelled documents.

    ``labels`` has ``doc_id`` and ``quality``. The share of label 1 among the
    drawn labelled rows estimates the class prior; rows with label 0 serve for
    nothing else. Without any positive row, every score is the prior.
    """
    drawn = sample_labelled(documents, labels, limit)
    counts = labels.where("quality is not null").agg(F.count("*"), F.sum(F.col("quality").cast("long"))).first()
    prior = ((counts[1] or 0) + 1) / (counts[0] + 2)
    positive = _feature_rows(drawn.where("quality = 1")).withColumn("positive", F.lit(True))
    unlabelled = _feature_rows(sample_documents(documents, limit)).withColumn("positive", F.lit(False))

    def fit(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        parts = [_matrix(rows.filter(pc.equal(rows["positive"], side))["features"]) for side in (True, False)]
        model = fit_nonnegative(*parts, prior)
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias}])

    # The sample is bounded, so one task holds it. Sorted, the model doesn't depend on the order in which tasks end.
    sample = positive.unionAll(unlabelled).repartition(1).sortWithinPartitions("features")
    fitted = sample.mapInArrow(fit, "weights binary, bias double").first()
    if fitted is None:
        nothing = np.empty((0, N_FEATURES), np.float16)
        return fit_nonnegative(nothing, nothing, prior)
    return QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row.

    The score lies between 0 and 1 and estimates the chance of good quality. A
    missing text scores like an empty one. Repeated rows are scored one by one;
    other columns are ignored.
    """

    def work(batch, row, chunk):
        score = _sigmoid(text_features(chunk) @ model.weights + model.bias)
        return {"doc_id": batch.column(0).slice(row, chunk.size), "score": score.astype(np.float64)}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: QualityModel, min_score: float) -> DataFrame:
    """The documents, with all their columns, that score at least ``min_score``."""
    at = documents.columns.index("text")

    def keep(batches):
        for batch in batches:
            for row, chunk in chunks(batch.column(at)):
                score = _sigmoid(text_features(chunk) @ model.weights + model.bias)
                yield batch.slice(row, chunk.size).filter(pa.array(score >= min_score))

    return documents.mapInArrow(keep, documents.schema)
