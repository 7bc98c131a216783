"""Remove lines that repeat across documents, found through two Bloom filters.

A first pass notes the hash of every line in a filter of lines seen once, and of those met
again in a filter of lines seen twice. Most lines of a corpus are unique, and the second filter
tells so without moving them: only lines that it holds are counted exactly, by a 128-bit
digest. Lines found in very many documents are few, whatever the size of the corpus, and
are handed to all tasks; the rest are joined to the lines that may be them.

A line's key is the line without white space at both ends and without regard to the case of A-Z.
Every row is a document of its own, also where rows or ids repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.llm.texts import HIGHEST, WHITE_SPACE, Words, column, kept_bytes, map_texts, text_slices
from lotline.session import materialize

#: Bytes of each filter. One byte per different line keeps false suspects rare; with fewer, more lines are counted exactly.
FILTER_BYTES = 32 << 20
#: Most keys that are handed to all tasks; 24 bytes each.
SHARED_KEYS = 1 << 20

_PARTS = 64
_TWO_BITS = np.array([1 << a | 1 << b for b in range(8) for a in range(b)], np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Lines(Words):
    """The lines of consecutive texts, and the hashes of those that have a key.

    ``begin`` and ``end`` bound the keys, ``line`` tells the line and ``text`` the text of each.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_chars: int) -> None:
        self.data = data
        breaks = np.flatnonzero(data == 0x0A)
        self.first = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(breaks, offsets)))])
        self.starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        self.stops = np.sort(np.concatenate([offsets[1:], breaks]))
        solid = np.flatnonzero(~WHITE_SPACE[data])
        low, high = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.stops)
        self.line = np.flatnonzero(low < high)
        self.begin, self.end = solid[low[self.line]], solid[high[self.line] - 1] + 1
        if min_chars > 1:
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            long = np.searchsorted(heads, self.end) - np.searchsorted(heads, self.begin) >= min_chars
            self.line, self.begin, self.end = self.line[long], self.begin[long], self.end[long]
        self.text = np.searchsorted(self.first, self.line, "right") - 1
        self.hash = self._hashes()

    def once_a_text(self) -> np.ndarray:
        """Whether a key is the first of its kind in its text."""
        order = np.lexsort((self.hash, self.text))
        text, key = self.text[order], self.hash[order]
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
        out = np.zeros(len(order), bool)
        out[order[new]] = True
        return out

    def digests(self, which: np.ndarray) -> np.ndarray:
        """64 more bits for each of some keys, from a cryptographic digest."""
        small = _LOWER[self.data].tobytes() if len(which) else b""
        spans = zip(self.begin[which].tolist(), self.end[which].tolist())
        joined = b"".join(hashlib.blake2b(small[a:b], digest_size=8).digest() for a, b in spans)
        return np.frombuffer(joined, "<i8")


def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte of a filter that stands for each hash, and the two bits in it."""
    bits = size.bit_length() - 1
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), _TWO_BITS[hashes % np.uint64(len(_TWO_BITS))]


def holds(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each hash; never false for one that was put in."""
    place, bits = _places(hashes, len(filter_))
    return filter_[place] & bits == bits


def _put(filter_: np.ndarray, hashes: np.ndarray) -> None:
    if len(hashes):
        place, bits = _places(hashes, len(filter_))
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order], prepend=-1))
        filter_[place[order][starts]] |= np.bitwise_or.reduceat(bits[order], starts)


def seen_twice(docs: DataFrame, text: str, min_chars: int, size: int) -> np.ndarray:
    """A filter of ``size`` bytes (a power of two) that holds every key found in two documents or more.

    Each task fills both filters from its rows. A key met in two tasks has its bits in both
    filters of lines seen once, so their common bits join the lines seen twice.
    """
    part = size // _PARTS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                lines = Lines(data, offsets, min_chars)
                keys, count = np.unique(lines.hash[lines.once_a_text()], return_counts=True)
                _put(twice, keys[(count > 1) | holds(once, keys)])
                _put(once, keys)
        for k in range(_PARTS):
            used = np.flatnonzero(once[k * part : (k + 1) * part])
            if len(used):
                yield filled(k, used.astype("<u4"), once[k * part + used], twice[k * part + used])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, used, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = parts.setdefault(k, (np.zeros(part, np.uint8), np.zeros(part, np.uint8)))
                used, one, two = np.frombuffer(used, "<u4"), np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
                twice[used] |= two | once[used] & one
                once[used] |= one
        for k, (once, twice) in parts.items():
            used = np.flatnonzero(twice)
            yield filled(k, used.astype("<u4"), once[:0], twice[used])

    def filled(k: int, *arrays: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
            names=["part", "used", "once", "twice"],
        )

    schema = "part int, used binary, once binary, twice binary"
    texts = docs.select(column(docs, text).alias("text"))
    out = np.zeros(size, np.uint8)
    for k, used, _, two in texts.mapInArrow(fill, schema).repartition("part").mapInArrow(join, schema).collect():
        out[k * part + np.frombuffer(used, "<u4").astype(np.int64)] = np.frombuffer(two, np.uint8)
    return out


def repeated_keys(docs: DataFrame, suspects, text: str, order: str, min_chars: int, min_documents: int) -> DataFrame:
    """Every key found in enough documents: ``hash``, ``digest``, ``documents`` and the lowest ``first`` id."""

    def measure(data, offsets, ids):
        lines = Lines(data, offsets, min_chars)
        which = np.flatnonzero(lines.once_a_text() & holds(suspects.value, lines.hash))
        keys = pa.StructArray.from_arrays(
            [pa.array(lines.hash[which].view(np.int64)), pa.array(lines.digests(which)), pa.array(ids[lines.text[which]])],
            names=["hash", "digest", "id"],
        )
        ends = np.searchsorted(lines.text[which], np.arange(len(offsets))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), keys)]

    found = map_texts(docs, text, [order], measure, "keys array<struct<hash: long, digest: long, id: long>>", number=order)
    counted = found.select(F.inline("keys")).groupBy("hash", "digest").agg(
        F.count(F.lit(1)).alias("documents"), F.min("id").alias("first")
    )
    return counted.filter(F.col("documents") >= min_documents)


class SharedKeys:
    """Some repeated keys, ready to be looked up."""

    def __init__(self, keys: pa.Table) -> None:
        hashes, digests, first = (keys[c].to_numpy() for c in ("hash", "digest", "first"))
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        self.hash, self.digest, self.first = hashes.view(np.uint64)[order], digests[order], first[order]

    def find(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Which keys of the lines are among these, and the first id of each."""
        low = np.searchsorted(self.hash, lines.hash, "left")
        count = np.searchsorted(self.hash, lines.hash, "right") - low
        which = np.repeat(np.arange(len(low)), count)
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(which))
        same = self.digest[at] == lines.digests(which)
        return which[same], self.first[at[same]]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    text: str = "text",
    order: str = "doc_id",
    keep: list[str] | None = None,
    filter_bytes: int = FILTER_BYTES,
    shared_keys: int = SHARED_KEYS,
) -> DataFrame:
    """Per document: ``doc`` (the kept columns), ``n_lines``, ``n_dropped`` and ``kept``, the text that is left.

    Lines end at line breaks only; those whose key has at least ``min_chars`` characters and
    occurs in at least ``min_documents`` documents go. With ``keep_first`` the first of
    them stays, in the document with the lowest ``order`` (an integer column; rows without one come last, and rows that
    share the lowest one each keep theirs). A null or empty text is one empty line, which has no key.
    A text that loses all lines is empty. ``filter_bytes`` is a power of two, at least 64.
    """
    context = docs.sparkSession.sparkContext
    suspects = context.broadcast(seen_twice(docs, text, min_chars, filter_bytes))
    repeated = materialize(repeated_keys(docs, suspects, text, order, min_chars, min_documents))
    total, count = repeated.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = F.col("documents") * shared_keys >= total  # true for at most ``shared_keys`` keys, as they add up to the total
    shared = repeated.filter(frequent).select("hash", "digest", "first").toArrow()
    all_shared = count == len(shared)
    known = context.broadcast(SharedKeys(shared))

    def measure(data, offsets, ids):
        lines = Lines(data, offsets, min_chars)
        leading = lines.once_a_text()
        which, first = known.value.find(lines)
        stays = np.ones(len(lines.starts), bool)
        gone = ~(leading[which] & (first == ids[lines.text[which]])) if keep_first else np.ones(len(which), bool)
        stays[lines.line[which[gone]]] = False
        n_lines = np.diff(lines.first)
        left = np.add.reduceat(stays, lines.first[:-1], dtype=np.int64)
        out = [n_lines, n_lines - left, kept_bytes(data, offsets, _bytes_of(lines, stays, offsets))]
        return out if all_shared else [*out, open_lines(lines, leading, which, stays)]

    def open_lines(lines, leading, settled, stays):
        """Lines that stay so far, but may be among the less frequent keys."""
        possible = holds(suspects.value, lines.hash)
        possible[settled] = False
        which = np.flatnonzero(possible)
        number = np.cumsum(stays) - 1
        before = np.concatenate([[0], np.cumsum(stays)])[lines.first]
        rows = pa.StructArray.from_arrays(
            [
                pa.array((number[lines.line[which]] - before[lines.text[which]]).astype(np.int32)),
                pa.array(lines.hash[which].view(np.int64)), pa.array(lines.digests(which)), pa.array(leading[which]),
            ],
            names=["line", "hash", "digest", "leading"],
        )
        ends = np.searchsorted(lines.text[which], np.arange(len(before))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), rows)

    results = "n_lines long, n_dropped long, kept string"
    if all_shared:
        return map_texts(docs, text, keep or docs.columns, measure, results, number=order)
    results += ", open array<struct<line: int, hash: long, digest: long, leading: boolean>>"
    numbered = docs.select(F.struct(*[column(docs, c) for c in keep or docs.columns]).alias("doc"), column(docs, text).alias("text"),
                           F.coalesce(column(docs, order), F.lit(HIGHEST)).alias("id"))
    found = map_texts(numbered, "text", ["doc", "id"], measure, results, number="id")
    return _drop_rare(found, repeated.filter(~frequent), keep_first)


def _bytes_of(lines: Lines, stays: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes of the staying lines of every text and of one line break between each two."""
    text_end = np.repeat(offsets[1:], np.diff(lines.first))
    edges = np.zeros(len(lines.data) + 1, np.int64)
    np.add.at(edges, lines.starts[~stays], 1)
    np.add.at(edges, np.minimum(lines.stops + 1, text_end)[~stays], -1)
    keep = np.cumsum(edges)[:-1] == 0
    last = np.maximum.reduceat(np.where(stays, np.arange(len(stays)), -1), lines.first[:-1])
    keep[lines.stops[last[(last >= 0) & (last < lines.first[1:] - 1)]]] = False
    return keep


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    """The texts without the lines of the given numbers."""
    out = []
    for text, gone in zip(texts, numbers):
        if gone is not None:
            gone = set(gone)
            text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
        out.append(text)
    return pd.Series(out)


def _drop_rare(found: DataFrame, rare: DataFrame, keep_first: bool) -> DataFrame:
    """Drop the lines whose keys were too many to be handed to all tasks, by a join on the key.

    No such key is frequent, so that no task gets many rows of one.
    """
    rows = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    lines = rows.select("row", F.col("doc.id").alias("id"), F.inline("open"))
    hits = lines.join(rare.select("hash", "digest", "first"), ["hash", "digest"])
    if keep_first:
        hits = hits.filter(~(F.col("leading") & (F.col("id") == F.col("first"))))
    gone = hits.groupBy("row").agg(F.collect_list("line").alias("gone"))
    return rows.join(gone, "row", "left").select(
        "doc.doc", "n_lines", (F.col("n_dropped") + F.coalesce(F.array_size("gone"), F.lit(0))).alias("n_dropped"),
        _without("kept", "gone").alias("kept"),
    )
