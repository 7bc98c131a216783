"""Pack tokenised documents into training sequences of several lengths.

Whole windows of the longest length are cut from long documents. What remains
of each document goes to the shortest tier that holds it. Tiers are packed from
the longest down: a document opens a window of its tier, and the gap behind it
is filled with the longest documents of shorter tiers that still fit, then with
the beginning of another. Each task thus leaves at most one window with a gap.
Windows of one length are dealt into step groups that hold equally many tokens.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotline.llm.texts import column

#: Window lengths, longest first; powers of two need no padding.
TIERS = (2048, 1024, 512, 256)
END_OF_TEXT = 1
#: Tokens that a task packs together, and tokens in a step group.
BLOCK_TOKENS, STEP_TOKENS = 2 << 20, 16 * 2048

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder fails on runs of white space somewhat longer than this.
_LONG_RUN = 1 << 18
_LONG_SPACE = re.compile(rf"\s{{{_LONG_RUN}}}")

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_group long"
)


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` whose ids follow the order of its merges.

    Its added tokens are special tokens of the encoding; those that take in the space around them, or match whole
    words only, are refused.
    """
    model = json.loads(Path(path).read_text())
    for token in model["added_tokens"]:
        if token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"added token {token['content']!r} does not match by its text alone")
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {chr(b): b for b in plain}
    symbols |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(Path(path).stem, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of texts: from the fast encoder, or from the tokenizer itself where white space runs on and on."""

    def __init__(self, path: str) -> None:
        self.encoding, self.model = load_encoding(path), Path(path).read_text()
        self.tokenizer: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        if len(text) < _LONG_RUN or not _LONG_SPACE.search(text):
            return self.encoding.encode(text, allowed_special="all")
        self.tokenizer = self.tokenizer or Tokenizer.from_str(self.model)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class Packer:
    """Packs blocks of documents, given as (document, first token, number of tokens)."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_sequence: int) -> None:
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.sequence = self.first = first_sequence
        self.windows: Counter[int] = Counter()

    def pack(self, lengths: list[int]) -> list[tuple[int, int, int, int, int, int, int]]:
        """Pieces as (document, start, length, sequence, offset, window, step group)."""
        pieces: list[tuple] = []
        longest = self.tiers[-1]
        rest: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
        for doc, n in enumerate(lengths):
            for start in range(0, n - longest + 1, longest):
                self._close(pieces, longest, [(longest, doc, start)])
            if n % longest:
                rest.append((n % longest, doc, n - n % longest))
        rest.sort()
        while rest:
            window = [rest.pop()]
            size = next(t for t in self.tiers if t >= window[0][0])
            gap = size - window[0][0]
            while gap and rest:
                fits = bisect_right(rest, (gap, len(lengths), 0))
                length, doc, start = rest.pop(max(0, fits - 1))
                if length > gap:
                    insort(rest, (length - gap, doc, start + gap))
                    length = gap
                window.append((length, doc, start))
                gap -= length
            self._close(pieces, size, window)
        return pieces

    def _close(self, pieces: list[tuple], size: int, window: list[tuple[int, int, int]]) -> None:
        step = self.windows[size] // max(1, self.step_tokens // size)
        group = self.first + step * len(self.tiers) + self.tiers.index(size)
        offset = 0
        for length, doc, start in window:
            pieces.append((doc, start, length, self.sequence, offset, size, group))
            offset += length
        self.sequence += 1
        self.windows[size] += 1


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
    tiers: tuple[int, ...] = TIERS, block_tokens: int = BLOCK_TOKENS, step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Every document's tokens, each in exactly one piece of one sequence.

    ``tokenizer`` is the path of a ``tokenizer.json``. A document is the ids of its text, then
    :data:`END_OF_TEXT`; a null text is empty. An added token of the tokenizer that stands in a text has its own id. Per piece: the document's
    ``doc_id`` and number of tokens, ``start`` in the document, ``length``, the
    ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset`` in
    it, the ``window`` length that the sequence is padded to, and its ``step_group``.

    Each input row is a document of its own, with whatever key it has. Tasks pack their own
    rows, ``block_tokens`` at a time, so no text is shuffled.
    """
    encoding = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer))
    rows = docs.select(column(docs, key).cast("long").alias("doc_id"), F.coalesce(column(docs, text), F.lit("")).alias("text"))
    names = [f.split()[0] for f in PIECES.split(", ")]

    def run(batches):
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 36)
        keys, tokens, held = [], [], 0
        encode = encoding.value.encode
        for batch in batches:
            for doc, body in zip(batch.column(0), batch.column(1)):
                ids = encode(body.as_py())
                ids.append(END_OF_TEXT)
                tokens.append(np.array(ids, "<u4"))
                keys.append(doc.as_py())
                held += len(ids)
                if held >= block_tokens:
                    yield from _pieces(packer, keys, tokens, names)
                    keys, tokens, held = [], [], 0
        if keys:
            yield from _pieces(packer, keys, tokens, names)

    return rows.mapInArrow(run, PIECES)


def _pieces(packer: Packer, keys: list, tokens: list[np.ndarray], names: list[str]):
    sizes = [len(t) for t in tokens]
    pieces = packer.pack(sizes)
    for at in range(0, len(pieces), 4096):
        doc, start, length, sequence, offset, window, group = map(list, zip(*pieces[at : at + 4096]))
        ids = [tokens[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)]
        columns = [
            pa.array([keys[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
            pa.array(ids, pa.binary()), pa.array([sizes[d] for d in doc], pa.int64()), pa.array(sequence, pa.int64()),
            pa.array(offset, pa.int64()), pa.array(window, pa.int32()), pa.array(group, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=names)
