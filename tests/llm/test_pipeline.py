"""The corpus pipeline from end to end, on small tables. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from lotline.llm.packing import END_OF_TEXT


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("abcdefghijklmno", k=r.randint(2, 7))) for _ in range(n))


def test_every_stage_takes_out_its_own_documents(spark, tmp_path):
    r = random.Random(1)
    passage, copied = sentence(r, 12), sentence(r, 80)
    docs = [(i, sentence(r, 60) + (" vile nasty" * 3 if i % 4 == 0 else "")) for i in range(400)]
    docs += [(1000, copied), (1001, copied + " more"), (1002, copied), (1003, sentence(r, 9) + " " + passage + " end"), (1004, ""), (1005, None)]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p["doc_id"] for p in pieces}
    assert kept & set(range(1000, 1006)) == {1000, 1004, 1005}
    assert {i for i in range(400) if i % 4} <= kept and not {i for i in range(0, 400, 4)} & kept
    empty = next(p for p in pieces if p["doc_id"] == 1005)
    assert bytes(empty["ids"]) == END_OF_TEXT.to_bytes(4, "little")
