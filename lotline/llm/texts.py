"""Words of whole texts as numpy arrays, a slice of Arrow rows at a time.

Operators that run Python inside Spark tasks read the UTF-8 bytes of a text
column in place. A word is a run of bytes outside a set of separator bytes, so
one pass finds every word of many texts; its identity is a 64-bit hash that
ignores the case of A-Z. Two different words of a corpus share a hash with a
chance of about one in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once: the working arrays stay within the CPU caches.
SLICE_BYTES = 1 << 20

#: Stands for a missing number: rows without one come last.
HIGHEST = (1 << 63) - 1

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte except digits and letters.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
EXACT_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = EXACT_BYTES.copy()
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of consecutive texts: hash, first and last byte of each, and where each text begins.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``. With ``EXACT_BYTES`` as
    ``byte_values``, words that differ in case differ in hash.
    """

    byte_values = _BYTE_VALUES

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, byte_values: np.ndarray = _BYTE_VALUES
    ) -> None:
        self.data, self.byte_values = data, byte_values
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = np.flatnonzero(np.diff(offsets))
        heads, tails = offsets[filled], offsets[filled + 1] - 1
        begins[heads] = inside[heads + 1]
        ends[tails] = inside[tails + 1]
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.begin), np.uint64)
        at = 0
        while at < len(out):
            low = self.begin[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + SLICE_BYTES, "right")))
            high = self.end[to - 1]
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.byte_values[self.data[low:high]] * _power_table(_INVERSE, high - low), out=sums[1:])
            begin = self.begin[at:to] - low
            out[at:to] = (sums[self.end[at:to] - low] - sums[begin]) * _power_table(_FACTOR, high - low)[begin]
            at = to
        return mix(out)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words inside one text, and the text of each.

        A text of fewer words has one run, its whole sequence; one without words has none.
        """
        counts = np.diff(self.first)
        n = len(self.hash)
        hashes = np.zeros(max(0, n - size + 1), np.uint64)
        for k in range(size):
            hashes = hashes * np.uint64(_FACTOR) + self.hash[k : k + len(hashes)]
        text = self.text_of()
        whole = text[: len(hashes)] == text[size - 1 :][: len(hashes)] if n >= size else np.zeros(0, bool)
        hashes, owner = mix(hashes[whole]), text[: len(hashes)][whole]
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            extra = np.array([self._sequence(self.hash[self.first[i] : self.first[i + 1]]) for i in short], np.uint64)
            order = np.argsort(np.concatenate([owner, short]), kind="stable")
            hashes, owner = np.concatenate([hashes, extra])[order], np.concatenate([owner, short])[order]
        return hashes, owner

    @staticmethod
    def _sequence(words: np.ndarray) -> int:
        value = len(words)
        for w in words.tolist():
            value = (value * _FACTOR + w) % (1 << 64)
        return int(mix(np.array([value], np.uint64))[0])


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of slices of whole texts; a null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def kept_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts with only those bytes whose place in ``keep`` is true."""
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[keep]))


def column(df: DataFrame, name: str):
    """A column by its exact name, dots and all."""
    return df["`" + name.replace("`", "``") + "`"]


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    measure: Callable[..., list],
    results: str,
    number: str | None = None,
) -> DataFrame:
    """One row per document: ``doc``, a struct of the columns in ``keep``, and the results of its text.

    ``measure`` gets the bytes and offsets of consecutive texts and returns an
    array with one value per text for each field of ``results`` (a DDL string). With
    ``number``, it also gets the values of that integer column; rows without one have the highest.
    Kept columns stay inside ``doc``, so that no name can clash with a result.
    """
    needed = list(dict.fromkeys([*keep, text, *([number] if number else [])]))
    rows = docs.select(F.struct(*[column(docs, c) for c in needed]).alias("doc"))
    kept = T.StructType([rows.schema["doc"].dataType[c] for c in keep])
    schema = T.StructType([T.StructField("doc", kept, False), *T.StructType.fromDDL(results)])

    def run(batches):
        for batch in batches:
            doc = batch.column(0)
            texts = doc.field(needed.index(text))
            also = [doc.field(needed.index(number)).cast(pa.int64()).fill_null(HIGHEST).to_numpy()] if number else []
            for row, end, data, offsets in text_slices(texts):
                part = [doc.field(needed.index(c)).slice(row, end - row) for c in keep]
                struct = pa.StructArray.from_arrays(part, fields=[doc.type[needed.index(c)] for c in keep])
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(data, offsets, *(a[row:end] for a in also))]
                yield pa.RecordBatch.from_arrays([struct, *found], names=schema.names)

    return rows.mapInArrow(run, schema)
