"""Toxicity scores from logistic regression learned by FTRL-proximal updates.

Features are hashed words, pairs of neighbouring words and pairs with one word
between them; a feature counts once per text. Every coordinate has its own
learning rate, and an L1 penalty keeps all but the telling features at zero,
so the fitted model is a short list of weights that every task can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import NOT_ALPHANUMERIC, Words, column, map_texts, text_slices

FEATURE_BITS = 20


@dataclass(frozen=True)
class FtrlRules:
    """Settings of the fit. ``most_texts`` bounds the labelled texts it learns from."""

    most_texts: int = 16_000
    passes: int = 6
    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 5.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the log-odds of the label before any feature is seen."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def _features(words: Words):
    """(feature, text) of every word, neighbouring pair and pair around one word."""
    text, h = words.text_of(), words.hash
    bits = np.uint64(64 - FEATURE_BITS)
    yield h >> bits, text
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        pairs = (h[:-gap] * np.uint64(factor) + h[gap:]) * np.uint64(0xD6E8FEB86659FD93)
        yield (pairs >> bits)[same], text[gap:][same]


def _fit(texts: list[np.ndarray], labels: np.ndarray, rules: FtrlRules) -> ToxicityModel:
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.0)))
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - rules.l1, 0)
        return -shrunk / ((rules.smoothing + np.sqrt(n)) / rules.rate + rules.l2)

    order = np.random.default_rng(0)
    for _ in range(rules.passes):
        for i in order.permutation(len(texts)):
            f = texts[i]
            old_z, old_n = z[f], n[f]
            w = weights(old_z, old_n)
            error = 1 / (1 + np.exp(-np.clip(base + w.sum(), -35, 35))) - labels[i]
            new_n = old_n + error * error
            z[f] = old_z + error - (np.sqrt(new_n) - np.sqrt(old_n)) / rules.rate * w
            n[f] = new_n
    kept = np.flatnonzero(np.abs(z) > rules.l1)
    return ToxicityModel(kept, weights(z[kept], n[kept]).astype(np.float32), base)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
    rules: FtrlRules = FtrlRules(),
) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``key`` has a 0/1 label in ``labels``.

    Rows without a key, label or text teach nothing; a key that is labelled
    more than once counts with its highest label. Beyond ``most_texts`` labelled keys,
    those with the lowest hashes are used, one task fits the model, and the
    corpus size does not matter. Without any labelled text every score is the
    neutral 1/3.
    """
    labels = labels.select(column(labels, key).alias("key"), column(labels, label).cast("int").alias("label"))
    labels = labels.filter("key IS NOT NULL AND label IN (0, 1)").groupBy("key").agg(F.max("label").alias("label"))
    chosen = labels.orderBy(F.xxhash64("key"), "key").limit(rules.most_texts)
    rows = docs.select(column(docs, key).alias("key"), column(docs, text).alias("text")).filter("text IS NOT NULL")
    rows = rows.join(F.broadcast(chosen), "key").select("text", "label")

    def fit(batches):
        texts, known = [], []
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(0)):
                found = [np.concatenate(x) for x in zip(*_features(Words(data, offsets, NOT_ALPHANUMERIC)))]
                pairs = np.unique(found[1].astype(np.int64) << FEATURE_BITS | found[0].astype(np.int64))
                bounds = np.searchsorted(pairs, np.arange(1, end - row) << FEATURE_BITS)
                features = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                texts += np.split(features, bounds)
            known.append(batch.column(1).to_numpy())
        model = _fit(texts, np.concatenate(known) if known else np.zeros(0), rules)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.features]), pa.array([model.weights]), pa.array([model.base])],
            names=["features", "weights", "base"],
        )

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label")
    fitted = ordered.mapInArrow(fit, "features array<long>, weights array<float>, base double").first()
    if fitted is None:
        return _fit([], np.zeros(0), rules)
    return ToxicityModel(np.array(fitted[0], np.int64), np.array(fitted[1], np.float32), fitted[2])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Per document: ``doc`` (the kept columns) and ``score``, the probability that its whole text is toxic.

    Every input row gives one output row. A null or empty text gets the base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tables: list[np.ndarray] = []

    def measure(data, offsets):
        if not tables:
            tables.append(shared.value.dense())
        pairs = [np.zeros(0, np.int64)]
        for feature, owner in _features(Words(data, offsets, NOT_ALPHANUMERIC)):
            telling = tables[0][feature] != 0
            pairs.append(owner[telling].astype(np.int64) << FEATURE_BITS | feature[telling].astype(np.int64))
        pairs = np.unique(np.concatenate(pairs))
        weight = tables[0][pairs & ((1 << FEATURE_BITS) - 1)]
        total = np.bincount(pairs >> FEATURE_BITS, weight, len(offsets) - 1) + shared.value.base
        return [1 / (1 + np.exp(-np.clip(total, -35, 35)))]

    return map_texts(docs, text, keep or docs.columns, measure, "score double")
