"""Repeated lines, periodic runs and hash trees against plain-Python versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotline.llm import merkle, periodic_runs, repeated_lines

SCHEMA = "doc_id long, text string, doc string, kept string, n_lines string"
SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def pages():
    """Rows with very common, common and unique lines, repeated rows, and rows without text or id."""
    r = random.Random(3)
    common = [f"common line {k} é" for k in range(12)]
    texts = []
    for i in range(60):
        lines = [r.choice(["  Menu\t", "menu", "MENU ", ""]), f"own line {i}", *r.sample(common, i % 5)]
        lines += ["twice in one text"] * 2 if i == 7 else []
        r.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", " \x0b ", "menu", "menu\n", "x" * 200_000 + "\nmenu", "Ä", "ä", "i̇\nmenu\nmenu", texts[3], texts[3]]
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "menu\ncommon line 1 é", None, None, None), (None, "only without id\nmenu", None, None, None)]


def without_repeats(pages, min_documents, keep_first, min_chars):
    keys = [[lower(x.strip(SPACE)) for x in (t or "").split("\n")] for _, t, *_ in pages]
    count = Counter(k for row in keys for k in set(row))
    ids = [2**63 if row[0] is None else row[0] for row in pages]
    first = {}
    for i, row in zip(ids, keys):
        for k in row:
            first[k] = min(first.get(k, 2**63), i)
    out = []
    for (i, text, *_), order, row in zip(pages, ids, keys):
        left, met = [], set()
        for line, k in zip((text or "").split("\n"), row):
            goes = len(k) >= min_chars and count[k] >= min_documents
            if not goes or (keep_first and first[k] == order and k not in met):
                left.append(line)
            met.add(k)
        out.append((i, len(row), len(row) - len(left), "\n".join(left)))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_documents, keep_first, min_chars", [(10, False, 1), (2, True, 1), (3, False, 7)])
@pytest.mark.parametrize("filter_bytes, shared_keys", [(1 << 16, 1 << 20), (64, 3)])
def test_repeated_lines_equal_brute_force(spark, pages, min_documents, keep_first, min_chars, filter_bytes, shared_keys):
    """Also with filters far too small, and with nearly all keys left to the join."""
    docs = spark.createDataFrame(pages, SCHEMA).repartition(5)
    found = repeated_lines.drop_repeated_lines(
        docs, min_documents, keep_first, min_chars, filter_bytes=filter_bytes, shared_keys=shared_keys
    )
    got = sorted(((r["doc"]["doc_id"], r["n_lines"], r["n_dropped"], r["kept"]) for r in found.collect()), key=str)
    assert got == without_repeats(pages, min_documents, keep_first, min_chars)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - begin + period
            if at > begin and length >= max(6, 4 * period):
                found.setdefault((begin, length), period)
            at += at == begin
    return sorted((begin, length, period) for (begin, length), period in found.items())


def looping_texts(seed):
    r = random.Random(seed)
    texts = [None, "", " \n", "a", "a a a a a a", "A a A a A a A a", "a a a a a", "a b " * 4, "a b " * 3 + "a"]
    for _ in range(120):
        words = []
        while len(words) < r.choice([20, 200, 900]):
            part = [r.choice("abcdefgh" if r.random() < 0.5 else "ab") for _ in range(r.randint(1, 60))]
            words += part * r.choice([1, 1, 3, 4, 5, 9]) + part[: r.randint(0, len(part))]
        texts.append(r.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_periodic_runs_equal_brute_force(spark, seed):
    texts = looping_texts(seed)
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc"]["doc_id"]: r for r in periodic_runs.collapse_runs(table).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = plain_runs(words)
        gone = {k for begin, length, period in runs for k in range(begin + period, begin + length)}
        assert [tuple(run) for run in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert got[0]["doc"]["runs"] == "clash"


def test_a_long_loop_in_a_very_long_text(spark):
    r = random.Random(4)
    part = [str(r.random()) for _ in range(30_000)]
    table = spark.createDataFrame([(1, " ".join(["x", *part * 5, "y"]))], "doc_id long, text string")
    row = periodic_runs.collapse_runs(table).select("*", periodic_runs.most_repeated(F.col("runs")).alias("best")).first()
    assert [tuple(run) for run in row["runs"]] == [(1, 150_000, 30_000)] and tuple(row["best"]) == (1, 150_000, 30_000)
    assert row["collapsed"] == " ".join(["x", *part, "y"])


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The last node, and for every first node the siblings of each level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        cuts = range(0, len(nodes), 16)
        for at in cuts:
            run = nodes[at : at + 16]
            for k, leaves in enumerate(below[at : at + 16]):
                for i in leaves:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        below = [sum(below[at : at + 16], []) for at in cuts]
        nodes = [sha(*nodes[at : at + 16]) for at in cuts]
    return nodes[0], proofs


@pytest.mark.parametrize("groups", [[300], [1], [1, 16, 17, 257, 2], [1] * 20])
def test_sealed_rows_equal_a_plain_tree(spark, groups):
    names = [None, "é", "Z", "z", "ab", *(f"g{k:02d}" for k in range(20))]
    rows = [(g * 1000 + k // 2 if k else None, names[g], f"text {k}", "clash") for g, size in enumerate(groups) for k in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf string").repartition(3)
    table = table.withColumn("sealed", merkle.digest(F.col("doc_id"), F.col("source"), F.col("text")))
    sealed = merkle.seal_table(table, "sealed", "source", "doc_id", keep=["doc_id", "text", "leaf"])
    got = {(r["row"]["doc_id"], r["row"]["text"], r["subroot"]): r for r in sealed.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()}

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    order = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in order]
    trees = [plain_tree([leaf(r) for r in part]) for part in parts]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    assert len(got) == len(rows)
    for part, (subroot, proofs), top in zip(parts, trees, tops):
        for row, proof in zip(part, proofs):
            r = got[row[0], row[2], subroot]
            assert (r["leaf"], r["root"], r["folded"], r["row"]["leaf"]) == (leaf(row), root, root, "clash")
            assert [tuple(level) for level in r["proof"]] == proof + top


def test_a_changed_row_does_not_fold_to_the_root(spark):
    table = spark.range(40).select("id", F.lit("a").alias("g"), merkle.digest(F.col("id")).alias("digest"), merkle.digest(F.col("id") + 1).alias("other"))
    sealed = merkle.seal_table(table, "digest", "g", "id", keep=["other"])
    assert sealed.filter(merkle.fold(F.col("row.other"), F.col("proof")) == F.col("root")).isEmpty()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert repeated_lines.drop_repeated_lines(none).collect() == []
    assert periodic_runs.collapse_runs(none).collect() == []
    assert merkle.seal_table(none, "text", "source", "doc_id", keep=["doc_id"]).collect() == []
