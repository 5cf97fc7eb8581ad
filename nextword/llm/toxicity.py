"""Toxicity scores from character n-grams.

A linear classifier over the n-grams that a text holds, each scaled by the log ratio of its
rates in toxic and other texts (Wang and Manning, 2012). The rates come from all labelled texts; the
weights are fitted on a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.llm.texts import each_text
from nextword.operators.ordering import broadcast_if_small
from nextword.session import checkpoint

GRAM_BYTES = (4, 5, 6)
FEATURE_BITS = 18
#: Labelled texts that the weights are fitted on; classes keep their shares. Costs about 10 kB each.
FIT_TEXTS = 6000
#: An n-gram held by fewer labelled texts says nothing.
MIN_TEXTS = 3
#: Least size of a log ratio; n-grams about as common in both kinds of text are left out.
MIN_RATIO = 1.5
_PENALTY = 1e-3
_ROUNDS = 120
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_features(text: str) -> np.ndarray:
    """Sorted distinct feature numbers of a text's n-grams, in lower case; none for very short texts."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    present = np.zeros(1 << FEATURE_BITS, bool)
    for at in range(0, len(data), 1 << 20):
        part = data[at : at + (1 << 20) + max(GRAM_BYTES) - 1].astype(np.uint64)
        keys = np.zeros(len(part), np.uint64)
        for length in range(1, max(GRAM_BYTES) + 1):
            keys = keys[: len(part) - length + 1] * _MULTIPLIER + part[length - 1 :] + np.uint64(1)
            if length in GRAM_BYTES:
                present[(keys * _MULTIPLIER) >> np.uint64(64 - FEATURE_BITS)] = True
    return np.flatnonzero(present)


def _gram_rates(labelled: DataFrame) -> DataFrame:
    """``(feature, toxic, other)``: labelled texts of either kind that hold each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(each_text(batch), batch.column("toxic").to_pylist()):
                held[int(toxic), gram_features(text)] += 1
        found = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(held[1, found]), pa.array(held[0, found])], names=["feature", "toxic", "other"]
        )

    counted = labelled.mapInArrow(run, "feature bigint, toxic bigint, other bigint")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _fit_weights(features: list[np.ndarray], labels: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by feature and the intercept of a penalised logistic regression (Adam on the full sample)."""
    ends = np.cumsum([len(x) for x in features])
    index = np.concatenate(features) if features else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(features)), [len(x) for x in features])
    weights, intercept = np.zeros(len(scale)), 0.0
    mean, spread = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    size = np.sqrt(np.maximum(np.diff(ends, prepend=0), 1))
    for step in range(1, _ROUNDS + 1):
        margin = np.bincount(text, (weights * scale)[index], len(features)) / size + intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(features)
        slope = np.bincount(index, (error / size)[text], len(scale)) * scale + _PENALTY * weights / len(features)
        slope = np.append(slope, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights * scale, float(intercept)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a row is kept from training: one in ``parts``, by the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 0


def train_weights(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> tuple[np.ndarray, float]:
    """Weights by feature and the intercept, learned from ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    All labelled texts count towards the n-gram ratios. The weights are fitted on ``fit_texts`` of them at most,
    those with the smallest hashes of their ids, so memory on the driver does not grow with the corpus.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    known = checkpoint(known)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rates = _gram_rates(texts.join(broadcast_if_small(known), "doc_id")).where(F.col("toxic") + F.col("other") >= MIN_TEXTS)
    held = np.zeros((2, 1 << FEATURE_BITS))
    for row in rates.collect():  # one row a feature, of which there are 2 ** FEATURE_BITS
        held[:, row["feature"]] = row["other"], row["toxic"]
    usual, toxic = (held + 1) / (held + 1).sum(1, keepdims=True)
    scale = np.where(held.any(0), np.log(toxic / usual), 0)
    scale[np.abs(scale) < MIN_RATIO] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[scale[x] != 0] for x in map(gram_features, each_text(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "features"]
            )

    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_texts)
    sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = sample.mapInArrow(run, "toxic bigint, features array<bigint>").collect()
    kinds = np.array([row["toxic"] for row in rows], float)
    if len(set(kinds.tolist())) < 2:
        return np.zeros(1 << FEATURE_BITS), 30.0 if kinds.any() else -30.0
    return _fit_weights([np.array(row["features"], np.int64) for row in rows], kinds, scale)


def score_toxicity(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``score`` is between 0 and 1, higher for texts likelier to be toxic, and ``predicted`` is 1 from 0.5 on.
    Null, empty and very short texts hold no n-gram and get the score of the intercept. Every row is scored
    by its text alone, so repeated rows score alike.
    """
    weights = weights.astype(np.float32)

    def score(text: str) -> float:
        own = weights[gram_features(text)]
        margin = own.sum(dtype=float) / np.sqrt(max(np.count_nonzero(own), 1)) + intercept
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(text) for text in each_text(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
