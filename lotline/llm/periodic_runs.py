"""Find stretches of words that repeat with a period, such as looping text, and cut them to one round.

A run is a stretch whose words equal those ``period`` words further on, at least
``MIN_ROUNDS`` times over and as far as that holds on both sides.

Short periods are found by comparing all words with those a few words on. Longer ones are found at
several scales. At a scale of ``k`` words, windows choose the group of ``k`` words with the lowest hash.
Inside a run all that lies one period apart is equal, so windows one period apart choose equal groups. A
scale serves periods from half of ``k`` to ``k``: equal groups so long lie no closer than one period, so that each
chosen group and the one before it that equals it give the period. From such a pair the stretch is
extended word by word, once for all pairs inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import EXACT_BYTES, WHITE_SPACE, Words, kept_bytes, map_texts, mix

MIN_ROUNDS = 4
MIN_WORDS = 6
#: Periods up to here are found by direct comparison; a power of two.
SHORT = 8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64((1 << 64) - 1)


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end index of every stretch of true values."""
    edges = np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _sliding(values: np.ndarray, width: int, lowest: bool) -> np.ndarray:
    """The lowest or highest of every ``width`` consecutive values, in two sweeps over blocks of that width."""
    pick, rest = (np.minimum, _NEVER) if lowest else (np.maximum, np.uint64(0))
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, rest, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def _chosen(groups: np.ndarray, width: int) -> np.ndarray:
    """Where a group has the lowest hash of some window of ``width`` groups."""
    lowest = _sliding(groups, width, True)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((_sliding(padded, width, False) == groups) & (groups != _NEVER))


def _extend(words: np.ndarray, start: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around ``start``, within ``low`` and ``high``, whose words equal those a period on."""
    step, end = 64, start
    while end < high - period:
        stop = min(end + step, high - period)
        differ = np.flatnonzero(words[end:stop] != words[end + period : stop + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = stop, 2 * step
    step, begin = 64, start
    while begin > low:
        stop = max(begin - step, low)
        differ = np.flatnonzero(words[stop:begin] != words[stop + period : begin + period])
        if len(differ):
            begin = stop + int(differ[-1]) + 1
            break
        begin, step = stop, 2 * step
    return begin, end + period


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, by start, then period.

    ``words`` are the hashes of the words of consecutive texts, and ``first`` tells where each text begins.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT, len(words) // MIN_ROUNDS) + 1):
        begin, end = _stretches((words[:-period] == words[period:]) & (text[:-period] == text[period:]))
        found.append(np.stack([begin, end + period, np.full(len(begin), period)], axis=1))
    long = _long_runs(words, text, first)
    runs = np.concatenate([*found, np.array(long, np.int64).reshape(-1, 3)])
    size = runs[:, 1] - runs[:, 0]
    runs = runs[(size >= MIN_WORDS) & (size >= MIN_ROUNDS * runs[:, 2])]
    # The same stretch also repeats with multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _long_runs(words: np.ndarray, text: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    out: list[tuple[int, int, int]] = []
    group, size, sizes = words, 1, np.diff(first)
    longest = int(sizes.max(initial=0))
    while MIN_ROUNDS * (size + 1) <= longest:
        group = mix(group[: len(group) - size] * _FACTOR + group[size:])
        size *= 2
        if size <= SHORT:
            continue
        inside = text[: len(group)] == text[size - 1 :]
        at = _chosen(np.where(inside, group, _NEVER), size // 2)
        at = at[np.argsort(group[at], kind="stable")]
        period = at[1:] - at[:-1]
        pair = (group[at[1:]] == group[at[:-1]]) & (period > size // 2) & (period <= size)
        pair &= text[at[1:]] == text[at[:-1]]
        starts, periods = at[:-1][pair], period[pair]
        order = np.lexsort((starts, periods))
        last, done = 0, 0
        for start, step in zip(starts[order].tolist(), periods[order].tolist()):
            if step == last and start < done:
                continue
            number = text[start]
            begin, end = _extend(words, start, step, int(first[number]), int(first[number + 1]))
            out.append((begin, end, step))
            last, done = step, end - step
    return out


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per document: ``doc`` (the kept columns), its ``runs`` and ``collapsed``, the text with one round of each.

    Words are split by white space; case counts. ``runs`` tell the number of the first word (from 0), the length
    in words and the shortest period, ordered by start, then period. A word goes if it lies in any run after that
    run's first period; the others are joined by single spaces. A null text, or one
    without words, has no runs and collapses to an empty text. Every input row gives one output row.
    """

    def measure(data, offsets):
        words = Words(data, offsets, WHITE_SPACE, EXACT_BYTES)
        runs = find_runs(words.hash, words.first)
        edges = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        stays = np.cumsum(edges)[:-1] == 0
        owner = np.searchsorted(words.first, runs[:, 0], "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - words.first[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
            names=["start", "length", "period"],
        )
        ends = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), spans), _joined(words, stays, offsets)]

    results = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(docs, text, keep or docs.columns, measure, results)


def _joined(words: Words, stays: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The staying words of every text, joined by single spaces."""
    data, begin, end = words.data.copy(), words.begin[stays], words.end[stays]
    owner = words.text_of()[stays]
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    data[end[inner]] = 0x20
    edges = np.zeros(len(data) + 2, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, end, -1)
    keep = np.cumsum(edges)[: len(data)] > 0
    keep[end[inner]] = True
    return kept_bytes(data, offsets, keep)


def most_repeated(runs: Column) -> Column:
    """The run with the most rounds, compared exactly; of equal ones the first. Null without runs."""
    return F.aggregate(
        runs,
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
