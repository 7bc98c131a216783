"""Find passages of benchmark items inside documents by Wu-Manber search over words.

A passage is ``window`` consecutive words of an item (the whole item, if it has
fewer). The search looks at the last two words of a possible occurrence. A
shift table tells how far it may move on when they end no passage; where the
shift is zero, the passages that end in those two words are taken from a
bucket and compared word by word, at last with the text itself. Most
positions are skipped, and every occurrence is found.

Texts are searched in many places at once: each slice of words is cut into
short stretches whose positions advance together as numpy arrays.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import NOT_ALPHANUMERIC, Words, column, map_texts

#: Bytes of benchmark text that one search pass holds in each task.
PASS_BYTES = 16 << 20

_TABLE_BITS = 18
_STRETCH = 128
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class PassageSet:
    """Passages of one length, ready to be searched."""

    def __init__(self, passages: list[bytes]) -> None:
        self.texts = passages
        data = np.frombuffer(b" ".join(passages), np.uint8)
        words = Words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC).hash
        self.words = words.reshape(len(passages), -1)
        self.length = self.words.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._slot(self._blocks(self.words, end)), self.length - 1 - end)
        suffixes = self._blocks(self.words, self.length - 1)
        self.order = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[self.order]

    def _blocks(self, words: np.ndarray, end) -> np.ndarray:
        last = words[..., end]
        return last if self.block == 1 else words[..., end - 1] * np.uint64(0x9E3779B97F4A7C15) ^ last

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, passage) of every occurrence."""
        ends = self._possible_ends(words.hash)
        starts = ends - self.length + 1
        text = np.searchsorted(words.first, ends, "right") - 1
        inside = starts >= words.first[text]
        starts, ends = starts[inside], ends[inside]
        suffixes = self._blocks(words.hash, ends)
        low = np.searchsorted(self.suffixes, suffixes, "left")
        size = np.searchsorted(self.suffixes, suffixes, "right") - low
        starts = np.repeat(starts, size)
        passage = self.order[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
        for k in range(self.length):
            same = words.hash[starts + k] == self.words[passage, k]
            starts, passage = starts[same], passage[same]
        confirmed = np.fromiter(
            (self._occurs(words, s, p) for s, p in zip(starts.tolist(), passage.tolist())), bool, len(starts)
        )
        return starts[confirmed], passage[confirmed]

    def _possible_ends(self, hashes: np.ndarray) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        at = np.arange(self.length - 1, len(hashes), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(hashes))
        while len(at):
            move = self.shift[self._slot(self._blocks(hashes, at))]
            found.append(at[move == 0])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found)

    def _occurs(self, words: Words, start: int, passage: int) -> bool:
        span = words.data[words.begin[start] : words.end[start + self.length - 1]].tobytes().lower()
        return b" ".join(_WORD.findall(span)) == self.texts[passage]


class PassageIndex:
    """All passages of some benchmark items, by length, with the items each one comes from."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = _WORD.findall((text or "").encode().lower())
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                owners[size][b" ".join(words[k : k + size])].add(item)
        self.sets = [(PassageSet(list(found)), list(found.values())) for _, found in sorted(owners.items())]

    def measure(self, data: np.ndarray, offsets: np.ndarray) -> list:
        """Number of words, spans of words inside passages, and items found, for each text."""
        words = Words(data, offsets, NOT_ALPHANUMERIC)
        edges = np.zeros(len(words.hash) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
        for passages, owners in self.sets:
            starts, found = passages.find(words)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + passages.length, -1)
            text = np.searchsorted(words.first, starts, "right") - 1
            for t, p in set(zip(text.tolist(), found.tolist())):
                items[t] |= owners[p]
        inside = np.zeros(len(words.hash) + 2, bool)
        inside[1:-1] = np.cumsum(edges)[:-1] > 0
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        heads = words.first[:-1][np.diff(words.first) > 0]
        begins[heads] = inside[heads + 1]
        ends[heads[heads > 0] - 1] = inside[heads[heads > 0]]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        text = np.searchsorted(words.first, begin, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(begin - words.first[text]), pa.array(end - words.first[text])], names=["begin", "end"]
        )
        bounds = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        return [
            np.diff(words.first).astype(np.int64),
            pa.ListArray.from_arrays(pa.array(bounds), spans),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Per document: ``doc`` (the kept columns), ``n_words``, ``spans`` and ``items``.

    Words are runs of digits, letters and non-ASCII characters, compared
    without regard to the case of A-Z. ``spans`` are the stretches of words
    covered by occurring passages, ``items`` the ids (as text) of their items.
    A null or empty text has no words and matches nothing, on either side;
    items that repeat count once; an item without an id is left out. Every
    input row gives one output row.

    The items are read in groups of about ``pass_bytes`` of text, each searched in a
    pass of its own over the documents, so that no task holds more, however
    large the benchmark is.
    """
    items = items.select(column(items, item_id).cast("string").alias("id"), column(items, item_text).alias("text"))
    items = items.filter("id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + total // pass_bytes
    keep = keep or docs.columns
    found = None
    for number in range(passes):
        group = items.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex([tuple(r) for r in group.collect()], window))

        def measure(data, offsets, index=index):
            return index.value.measure(data, offsets)

        fields = "n_words long, spans array<struct<begin: long, end: long>>, items array<string>"
        if found is None:
            found = map_texts(docs, text, keep if passes == 1 else docs.columns, measure, fields)
        else:
            found = _add_pass(found.checkpoint(), text, measure, fields)
    if passes > 1:
        found = found.withColumn("doc", F.struct(*[F.col("doc").getField(c) for c in keep]))
    return found


def _add_pass(found: DataFrame, text: str, measure, fields: str) -> DataFrame:
    """Search the same documents for another group of items and add what it finds."""
    before = found.select(F.col("doc").getField(text).alias("text"), F.struct("doc", "spans", "items").alias("before"))
    both = map_texts(before, "text", ["before"], measure, fields)
    merged = F.aggregate(
        F.array_sort(F.concat("doc.before.spans", "spans")),
        F.expr("CAST(array() AS array<struct<begin: long, end: long>>)"),
        _join_span,
    )
    return both.select(
        "doc.before.doc", "n_words", merged.alias("spans"),
        F.array_sort(F.array_union("doc.before.items", "items")).alias("items"),
    )


def _join_span(done, span):
    """Add a span to sorted, separate ones; it may only reach into the last."""
    last = F.try_element_at(done, F.lit(-1))
    longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
    before = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    return F.when(last["end"] >= span["begin"], F.concat(before, F.array(longer))).otherwise(
        F.concat(done, F.array(span))
    )


def words_hit():
    """The number of words inside the found spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
