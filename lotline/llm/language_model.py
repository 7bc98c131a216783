"""A hashed maximum-entropy language model over words, trained and applied inside Spark tasks.

The probability of a word is that of its class, given the words before it, times that of the word
within its class. Classes are word endings, which carry both language and
grammar. A softmax over the classes adds up weights of three hashed features: the
word before, the word before that (a skip), and both together. Tasks improve the
weights by gradient steps over their own texts, and each round averages them.
Within a class a word's share follows its count in the whole training corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import WHITE_SPACE, Words, column, map_texts, mix, text_slices
from lotline.session import shared_location

CLASSES = 64
FEATURE_BITS = 11
#: Training passes over the corpus are split in so many rounds, each on its own share of the texts.
ROUNDS = 4
#: Counts of the most frequent words are sent to every task; those of the others are joined.
MOST_WORDS = 1 << 20

_END = np.uint64(0x5851F42D4C957F2D)  # the token after the last word of a text
_BATCH = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Class weights, and what scoring needs of the word counts (``table``: word, class, n)."""

    weights: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    words: np.ndarray
    logs: np.ndarray
    least: int
    table: DataFrame

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum())


def _tokens(data, offsets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text of every word and of the end behind each text."""
    words = Words(data, offsets, WHITE_SPACE)
    last = data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.begin > 1, data[np.maximum(words.end - 2, 0)], 0)
    ending = 1 + (mix((last << 8 | before).astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int64)
    ends = words.first[1:]
    text = np.insert(words.text_of(), ends, np.arange(len(ends)))
    return np.insert(words.hash, ends, _END), np.insert(ending, ends, 0), text


def _features(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Three rows of the weight table for every token."""
    one, two = np.zeros_like(hashes), np.zeros_like(hashes)
    one[1:] = np.where(text[1:] == text[:-1], hashes[:-1], 0)
    two[2:] = np.where(text[2:] == text[:-2], hashes[:-2], 0)
    shift, size = np.uint64(64 - FEATURE_BITS), 1 << FEATURE_BITS
    both = mix(one * np.uint64(0x9E3779B97F4A7C15) + two)
    return np.stack([(x >> shift).astype(np.int64) + k * size for k, x in enumerate((one, two, both))])


def _class_chances(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights[rows[0]] + weights[rows[1]] + weights[rows[2]] + prior
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _improve(weights, squares, prior, rows, classes, rate: float = 0.15) -> None:
    """One gradient step of every weight that the tokens touch, scaled by its past gradients."""
    error = _class_chances(weights, prior, rows)
    error[np.arange(len(classes)), classes] -= 1
    for feature in rows:
        order = np.argsort(feature, kind="stable")
        found = feature[order]
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        step = np.add.reduceat(error[order], starts, axis=0)
        touched = found[starts]
        squares[touched] += step * step
        weights[touched] -= rate * step / np.sqrt(squares[touched])


def _count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``class`` and ``n`` of every distinct token, added up in each task first."""

    def counted(held):
        words, where, n = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
        classes = np.concatenate([c for _, c in held])[where]
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(classes), pa.array(n)], names=["word", "class", "n"]
        )

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, classes, _ = _tokens(data, offsets)
                held.append((hashes, classes))
                count += len(hashes)
                if count >= 4 << 20:
                    yield counted(held)
                    held, count = [], 0
        if held:
            yield counted(held)

    counts = docs.select("text").mapInArrow(run, "word long, class long, n long")
    place = shared_location(docs.sparkSession, "word-counts")
    counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")).write.parquet(place)
    return docs.sparkSession.read.parquet(place)


def _train_round(docs: DataFrame, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weights after every task has learned from its texts, averaged by number of tokens."""
    start: Broadcast = docs.sparkSession.sparkContext.broadcast((weights, prior))

    def learn(batches):
        weights, prior = start.value
        weights, squares, seen = weights.copy(), np.full(weights.shape, 1e-2, np.float32), 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, classes, text = _tokens(data, offsets)
                rows = _features(hashes, text)
                for at in range(0, len(hashes), _BATCH):
                    _improve(weights, squares, prior, rows[:, at : at + _BATCH], classes[at : at + _BATCH])
                seen += len(hashes)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([weights.tobytes()])], names=["n", "weights"])

    def average(batches):
        total, seen = np.zeros(weights.shape), 0
        for batch in batches:
            for n, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                total += n * np.frombuffer(packed.as_buffer(), np.float32).reshape(total.shape)
                seen += n
        if seen:
            mean = (total / seen).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([mean])], names=["n", "weights"])

    learned = docs.select("text").mapInArrow(learn, "n long, weights binary")
    groups = max(1, round(docs.rdd.getNumPartitions() ** 0.5))
    found = learned.repartition(groups).mapInArrow(average, "n long, weights binary").collect()
    if not found:
        return weights
    total = sum(n * np.frombuffer(w, np.float32).reshape(weights.shape).astype(float) for n, w in found)
    return (total / sum(n for n, _ in found)).astype(np.float32)


def fit_language_model(docs: DataFrame, text: str = "text", most_words: int = MOST_WORDS) -> LanguageModel:
    """Count all words of the texts and train the class weights on all of them.

    A null text is empty: it teaches that a text may end at once.
    """
    docs = docs.select(F.coalesce(column(docs, text), F.lit("")).alias("text"))
    table = _count_words(docs)
    totals = np.zeros((2, CLASSES), np.int64)
    for name, tokens, words in table.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        totals[:, name] = tokens, words

    kept, least = 0, 1
    for n, words in table.groupBy("n").count().orderBy(F.desc("n")).limit(most_words).collect():
        if kept + words > most_words:
            least = n + 1
            break
        kept += words
    frequent = table.filter(F.col("n") >= least).select("word", "n").toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)

    prior = np.log((totals[0] + 1) / (totals[0].sum() + CLASSES)).astype(np.float32)
    weights = np.zeros((3 << FEATURE_BITS, CLASSES), np.float32)
    for number in range(ROUNDS):
        share = docs.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        weights = _train_round(share, weights, prior)
    logs = np.log10(frequent.column("n").to_numpy()[order] + 1.0)
    return LanguageModel(weights, totals[0], totals[1], words[order], logs, least, table)


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` from word
    frequencies alone, with one added to every count and one unknown word,
    ``score`` from the model. A null text is empty. Rows that are equal in key
    and text are returned once.
    """
    spark = docs.sparkSession
    prior = np.log((model.class_tokens + 1) / (model.tokens + CLASSES)).astype(np.float32)
    within = np.log10(model.class_tokens + model.class_words + 1.0)
    shared = spark.sparkContext.broadcast((model.weights, prior, within, model.words, model.logs))

    def measure(data, offsets):
        weights, prior, within, known, logs = shared.value
        hashes, classes, text = _tokens(data, offsets)
        rows, count = _features(hashes, text), len(offsets) - 1
        chance = np.empty(len(hashes))
        for at in range(0, len(hashes), _BATCH):
            some = slice(at, at + _BATCH)
            chance[some] = _class_chances(weights, prior, rows[:, some])[np.arange(len(classes[some])), classes[some]]
        chance = np.log10(np.maximum(chance, 1e-30)) - within[classes]
        if len(known):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = known[place] == hashes
            frequency = np.where(found, logs[place], 0)
        else:
            found, frequency = np.zeros(len(hashes), bool), np.zeros(len(hashes))
        rare = pa.array(hashes[~found].view(np.int64))
        bounds = np.searchsorted(text[~found], np.arange(count + 1)).astype(np.int32)
        return [
            np.bincount(text, minlength=count), np.bincount(text, found, count).astype(np.int64),
            np.bincount(text, frequency, count), np.bincount(text, chance, count),
            pa.ListArray.from_arrays(pa.array(bounds), rare),
        ]

    fields = "n_tokens long, n_known long, frequency double, chance double, rare array<long>"
    docs = docs.select(column(docs, key).alias("key"), column(docs, text).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    texts = map_texts(docs, "text", ["key", "digest"], measure, fields)
    first = F.col("place").isNull() | (F.col("place") == 0)
    parts = texts.select("doc.*", "n_tokens", "n_known", "frequency", "chance", F.posexplode_outer("rare").alias("place", "word"))
    parts = parts.select(
        "key", "digest", "word", first.cast("long").alias("rows"),
        *[F.when(first, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("n_tokens", "n_known", "frequency", "chance")],
    )
    if model.least > 1:
        counts = model.table.filter(F.col("n") < model.least).select("word", "n")
        parts = parts.join(counts, "word", "left")
    else:
        parts = parts.withColumn("n", F.lit(None).cast("long"))
    sums = parts.groupBy("key", "digest").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("n")).alias("n_known"), F.sum("chance").alias("chance"),
        (F.sum("frequency") + F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0))).alias("frequency"),
    )
    share = float(np.log10(model.tokens + model.distinct + 1))
    return sums.select(
        "key", (F.col("n_tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
        ((F.col("frequency") - F.col("n_tokens") * share) / F.col("rows")).alias("base_score"),
        ((F.col("frequency") + F.col("chance")) / F.col("rows")).alias("score"),
    )
