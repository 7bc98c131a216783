"""Corpus operators against plain-Python versions, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import gzip
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotline.llm import chat, decontamination, fingerprints, language_model, licensing, packing, sharding
from lotline.llm import similarity_join, toxicity, warc
from lotline.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, score string, doc string"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghijké", k=r.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = words(1, 120)
    near, far = list(base), list(base)
    near[60] = "changed"
    far[10::12] = ["x"] * len(far[10::12])
    texts = [" ".join(base), " ".join(near).upper().replace("É", "é"), " ".join(far), None, "", "  \n", "two words",
             "Two  words", " ".join(words(2, 30_000)), " ".join(base), "a"]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def shingles(text):
    w = split(text)
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_equal_brute_force(docs, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = {r[0]: (r[1], r[2]) for r in similarity_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in sets}


def test_large_family_of_near_copies_is_one_component(spark):
    base = words(3, 90)
    family = []
    for i in range(60):
        copy = list(base)
        copy[(i * 7) % 90] = f"edit{i}"
        family.append((i, " ".join(copy), None, None))
    got = similarity_join.similar_documents(spark.createDataFrame(family, SCHEMA)).collect()
    sets = [shingles(t) for _, t, *_ in family]
    assert all(100 * len(sets[0] & s) >= 75 * len(sets[0] | s) for s in sets)
    assert {r["component_id"] for r in got} == {0}


def test_one_link_between_two_large_families_is_found(spark):
    """Each family is the larger one in the lists of half the words that both have."""
    both, texts = [f"core{k}" for k in range(86)], []
    for name, often_missing in (("a", both[:43]), ("b", both[43:])):
        whole = both + [f"{name}{k}" for k in range(14)]
        texts.append(whole)
        texts += [[w for w in whole if w not in often_missing[i::15]] for i in range(15)]
    sets = [set(t) for t in texts]
    links = {(i, j) for i in range(16) for j in range(16, 32) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert links == {(0, 16)}
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], SCHEMA)
    rules = similarity_join.JoinRules(shingle_words=1, short_list=8)
    assert {r["component_id"] for r in similarity_join.similar_documents(docs, rules=rules).collect()} == {0}


def test_unlike_families_with_common_words_are_not_paired(spark, monkeypatch):
    """Members of both share most of their prefixes, but differ too much for a link."""
    texts = []
    for name in "ab":
        whole = [f"core{k}" for k in range(70)] + [f"{name}{k}" for k in range(30)]
        texts += [" ".join(whole[: 6 * i] + whole[6 * i + 1 :]) for i in range(15)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    rules = similarity_join.JoinRules(shingle_words=1, short_list=8)
    family = {r["digest"]: r["doc_id"] // 15 for r in similarity_join._survey(docs, rules).filter("is_document").collect()}
    pairs_across, made = similarity_join._pairs_across, []

    def kept(*args):
        pairs = pairs_across(*args)
        made.append([(family[r["a"]], family[r["b"]]) for r in pairs.collect()])
        return pairs

    monkeypatch.setattr(similarity_join, "_pairs_across", kept)
    got = {r["doc_id"]: r["component_id"] for r in similarity_join.similar_documents(docs, rules=rules).collect()}
    assert got == {i: i // 15 * 15 for i in range(30)}
    assert len(made) == 1 and all(a == b for a, b in made[0])


def test_sketches_tell_large_unlike_sets_apart(spark):
    """Of long texts, only those that may be linked are compared word by word, also where their sketches differ in length."""
    texts = [range(2000), range(100, 2200), range(1000, 3100), range(5000, 7000)]
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in t), None, None) for i, t in enumerate(texts)], SCHEMA)
    rules = similarity_join.JoinRules(shingle_words=1)
    chosen = similarity_join._survey(docs.select("doc_id", "text"), rules).filter("is_document")
    digest = {r["doc_id"]: r["digest"] for r in chosen.collect()}
    pairs = spark.createDataFrame([(digest[a], digest[b]) for a in range(4) for b in range(a)], "a long, b long")
    assert {tuple(r) for r in similarity_join._alike(pairs, chosen, rules).collect()} == {(digest[1], digest[0])}


def test_empty_table_gives_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similarity_join.similar_documents(none).count() == 0
    assert decontamination.find_passages(none, none.select("doc_id", "text"), item_id="doc_id").count() == 0
    assert packing.pack(none, tokenizer_path()).count() == 0


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_passages_equal_brute_force(spark, docs, rows, pass_bytes):
    base = rows[0][1].split()
    items = [("i1", " ".join(base[20:45])), ("i2", "Two, words!"), ("i3", None), ("i4", ""), ("i5", " ".join(base[30:41])),
             (None, "a"), ("i6", " ".join(words(9, 50)))]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), pass_bytes=pass_bytes)
    got = {r["doc"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.withColumn("n_hit", decontamination.words_hit()).collect()}

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text, *_ in rows:
        w, hit, names = plain(text), set(), set()
        for name, item in items:
            p = plain(item)
            size = min(10, len(p))
            for k in range(len(p) - size + 1 if p and name else 0):
                for at in range(len(w) - size + 1):
                    if w[at : at + size] == p[k : k + size]:
                        hit |= set(range(at, at + size))
                        names.add(name)
        assert got[i] == (len(w), len(hit), sorted(names))


def test_packed_pieces_rebuild_every_document(docs, rows):
    encoding = packing.load_encoding(tokenizer_path())
    pieces = packing.pack(docs, tokenizer_path(), block_tokens=5000).collect()
    for i, text, *_ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = [int.from_bytes(p["ids"][k : k + 4], "little") for p in own for k in range(0, len(p["ids"]), 4)]
        assert ids == [*encoding.encode_ordinary(text or ""), packing.END_OF_TEXT]
    by = {}
    for p in pieces:
        by.setdefault((p["sequence_id"], p["window"]), []).append((p["offset"], p["length"]))
    for (_, window), spans in by.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= window


def test_added_tokens_in_a_text_get_the_ids_of_the_tokenizer(spark):
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a  <|endoftext|>  b\n<|endoftext|><|endoftext|>", "<|endoftext| >", "it's 12 é\u3000 x \n"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for piece in packing.pack(docs, tokenizer_path()).collect():
        ids = [int.from_bytes(piece["ids"][k : k + 4], "little") for k in range(0, len(piece["ids"]), 4)]
        right = tokenizer.encode(texts[piece["doc_id"]], add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert (ids, piece["doc_tokens"]) == (right, len(right))


@pytest.mark.parametrize("space", [" ", "\n", "\u3000 "])
def test_very_long_white_space_gets_the_ids_of_the_tokenizer(spark, space):
    text = "a" + space * 2_000_000 + "b<|endoftext|>"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_path()).collect()
    ids = b"".join(bytes(p["ids"]) for p in sorted(pieces, key=lambda p: p["start"]))
    right = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids + [packing.END_OF_TEXT]
    assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == right


def test_toxicity_is_learned_from_labels_only_where_given(spark):
    r = random.Random(5)
    texts = [(i, " ".join(words(i + 50, 40) + (["nasty", "vile"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    r.shuffle(texts)
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.filter("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).select("doc.*", "score").filter("doc_id >= 300").collect()
    assert all((x["score"] >= 0.5) == bool(x["toxic"]) for x in scored)


def test_shards_own_nearly_equal_shares_and_few_keys_move(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 10_007), sharding.fill_table(names[:-1], 10_007)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.3 * len(before)
    keys = spark.createDataFrame([(None, "x"), ("a", "y"), ("a", "z")], "key string, slot string")
    placed = {r["row"]["slot"]: r["shard"] for r in sharding.place(keys, "key", names, 10_007).collect()}
    assert len(placed) == 3 and placed["y"] == placed["z"]


def test_licence_texts_match_in_other_spelling(spark):
    known = licensing.known_licenses(spark)
    mit = next(r["text"] for r in known.collect() if r["license"] == "MIT")
    other = "MIT LICENCE\n" + mit.split("\n", 1)[1].replace("<year> <copyright holders>", "2020 A. Person").replace(",", " ,").upper()
    table = spark.createDataFrame(
        [(1, other), (2, "Text.\nreleased under the MIT licence\nMore."), (3, None), (4, "MIT")], "doc_id long, text string"
    )
    got = {r["key"]: (r["licenses"], r["entire"]) for r in licensing.scan_licenses(table, known).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False)}


def test_long_licences_are_known_as_entire_texts(spark):
    known = licensing.known_licenses(spark)
    long = [(r["license"], "  " + r["text"].replace("\n", "\n  ")) for r in known.collect() if len(r["text"]) > 5000]
    names = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    assert sorted({name for name, _ in long}) == names
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(long)], "doc_id long, text string")
    got = {r["key"]: r for r in licensing.scan_licenses(table, known).collect()}
    assert all(got[i]["entire"] and name in got[i]["licenses"] for i, (name, _) in enumerate(long))


@pytest.mark.parametrize("statement", ["Copyright (c) 2020, A. Person\nAll rights reserved.", "Copyright A. Person", "(c) 2020 A. Person"])
def test_short_licences_match_however_their_lines_are_wrapped(spark, statement):
    """The holder is made up."""
    folder, texts = Path(licensing.__file__).with_name("licenses"), []
    for name in ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"):
        body = (folder / f"{name}.txt").read_text().split("<copyright holders>\n")[1].replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")
        for width in range(50, 90):
            wrapped = "\n\n".join(textwrap.fill(p, width) for p in body.strip().split("\n\n"))
            texts.append((f"{name} {width}", f"{statement}\n\n{wrapped}\n"))
    table = spark.createDataFrame(texts, "doc_id string, text string")
    found = licensing.scan_licenses(table, licensing.known_licenses(spark)).collect()
    assert [r["key"] for r in found if not r["entire"] or r["licenses"] != [r["key"].split()[0]]] == []


def test_language_model_counts_and_chances(spark):
    train = spark.createDataFrame([("a b a",), ("b c",), (None,)], "text string")
    model = language_model.fit_language_model(train, most_words=2)
    assert (model.tokens, model.distinct) == (8, 4)
    table = spark.createDataFrame([(1, "A zzz"), (2, None), (3, "c")], "doc_id long, text string")
    got = {r["key"]: r for r in language_model.score_texts(table, model).collect()}
    assert [(got[i]["n_tokens"], got[i]["n_known"]) for i in (1, 2, 3)] == [(3, 2), (1, 1), (2, 2)]
    assert 10 ** got[1]["base_score"] == pytest.approx(3 * 1 * 4 / 13**3)
    assert all(r["score"] < 0 for r in got.values())


def test_archive_round_trip_with_a_payload_that_imitates_a_record(spark, tmp_path):
    payloads = [b"plain", b"", b"a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nb", b"WARC/1.0\r\n", bytes(range(256))]
    records = [(f"<r{i}>", "response", "u", "d", ["<q>"] if i == 0 else [], None, None, "HTTP/1.1 200 OK\r\n\r\n", bytearray(p)) for i, p in enumerate(payloads)]
    records += [("<q>", "request", "u", "d", [], None, None, "GET /\r\n\r\n", None), ("<m>", "metadata", "u", "d", ["<q>"], None, None, None, bytearray(b"k: v"))]
    warc.write_archives(spark.createDataFrame(records, warc.RECORDS).coalesce(1), f"{tmp_path}/archives")
    read = warc.read_archives(spark, f"{tmp_path}/archives")
    got = {r["record_id"]: bytes(r["payload"]) for r in read.collect()}
    assert [got[f"<r{i}>"] for i in range(len(payloads))] == payloads
    exchanges = {r["capture"]["record_id"]: r for r in warc.assemble(read).collect()}
    assert exchanges["<r0>"]["request"]["record_id"] == "<q>" and len(exchanges["<r0>"]["metadata"]) == 1
    assert len(exchanges) == len(payloads) and exchanges["<r1>"]["request"] is None


def test_archives_of_version_1_1_are_read(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\na WARC/1.\r\n\r\n"
    (tmp_path / "old.warc.gz").write_bytes(gzip.compress((record + record.replace("1.1", "1.0").replace("<a>", "<b>")).encode()))
    got = {r["record_id"]: bytes(r["payload"]) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"<a>": b"a WARC/1.", "<b>": b"a WARC/1."}


def test_large_payloads_that_repeat_are_revisits(spark):
    payloads = [b"x" * 999, b"x" * 999, b"y" * 1000, b"y" * 1000, b"y" * 1000, b"z" * 1000, None, b""]
    marked = warc.mark_revisits(spark.createDataFrame(list(enumerate(payloads)), "id long, payload binary"), "id")
    got = {r["id"]: (r["record_type"], r["first"]) for r in marked.collect()}
    assert got == {i: ("revisit", 4) if i in (2, 3) else ("response", None) for i in range(8)}


def test_events_fold_and_formatting_is_reversible(spark):
    odd = "\\<turn user></turn>\n\\l <"
    events = [
        (1, 1, 1, "user", "delta", odd), (1, 2, 2, "assistant", "delta", "dra"), (1, 3, 2, "assistant", "regenerate", None),
        (1, 4, 2, "assistant", "delta", "x" + odd), (1, 4, 2, "assistant", "delta", "x" + odd), (1, 5, 2, None, "delta", "y"),
        (1, 6, 3, "user", "delta", "old"), (1, 7, 3, "user", "edit", "new"), (None, 1, 1, None, "delta", None),
    ]
    log = spark.createDataFrame(events, "conversation long, sequence long, message long, role string, kind string, text string")
    done = chat.format_conversations(chat.fold_events(log))
    got = {
        r[0]: ([tuple(t) for t in r[1]], r[2])
        for r in done.select("conversation", chat.read_turns(F.col("formatted")), chat.read_loss(F.col("formatted"), F.col("loss"))).collect()
    }
    assert got == {1: ([("user", odd), ("assistant", "x" + odd + "y"), ("user", "new")], ["x" + odd + "y"]), None: ([("", "")], [])}


def test_fingerprints_estimate_likeness_and_containment(spark):
    a, b = words(11, 4000), words(12, 4000)
    table = spark.createDataFrame([(" ".join(a), " ".join(a[:2000] + b[:2000]), " ".join(a[:1000]), None)], "a string, b string, c string, d string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in "abcd"}
    near, inside, empty = table.select(
        fingerprints.similarity(f["a"], f["b"]), fingerprints.containment(f["c"], f["a"]), fingerprints.similarity(f["a"], f["d"])
    ).first()
    assert near == pytest.approx(1 / 3, abs=0.1) and inside > 0.9 and empty == 0


def test_fingerprints_of_short_texts_are_close_to_the_exact_similarity(spark):
    texts, r = [], random.Random(8)
    for seed in range(60):
        a = words(seed + 900, r.randint(40, 400))
        texts.append((" ".join(a), " ".join(a[: -len(a) // r.randint(2, 20)] + words(seed, r.randint(0, 60)))))
    prints = [fingerprints.fingerprint(F.col(c)) for c in "ab"]
    got = [row[0] for row in spark.createDataFrame(texts, "a string, b string").select(fingerprints.similarity(*prints)).collect()]
    exact = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in texts]
    off = [abs(x - y) for x, y in zip(got, exact)]
    assert sum(off) / len(off) < 0.03 and max(off) < 0.15
