"""Jobs over the corpus tables of a folder, each as a function of (spark, tables_dir).

``documents`` (doc_id, text, ...) is the corpus; ``benchmark`` (item_id, text)
holds test items that must stay out of it, and ``labels`` (doc_id, toxic)
marks some of its documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import decontamination, language_model, licensing, packing, repeated_lines, sharding, similarity_join, toxicity

#: Shards that the placement job spreads a corpus over.
SHARDS = [f"shard-{n:03d}" for n in range(64)]


def tokenizer_path() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(key: str, divisor: int):
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(divisor))


def license_scan(spark, tables_dir):
    """The licences and licence notices in every document."""
    found = licensing.scan_licenses(_table(spark, tables_dir, "documents"), licensing.known_licenses(spark))
    return found.withColumnRenamed("key", "doc_id")


def benchmark_passages(spark, tables_dir):
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    ).withColumn("n_hit", decontamination.words_hit())
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark, tables_dir):
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels.filter(_remainder("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc.doc_id", (_remainder("doc.doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def text_scores(spark, tables_dir):
    """Log-probability of every document under a language model learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 7) == 2
    model = language_model.fit_language_model(docs.filter(~held_out))
    scored = language_model.score_texts(docs, model).withColumnRenamed("key", "doc_id")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def packed_sequences(spark, tables_dir):
    """Every document's tokens packed into training sequences, one row per piece."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def shard_placement(spark, tables_dir):
    """The shard of every document."""
    placed = sharding.place(_table(spark, tables_dir, "documents").select("doc_id"), "doc_id", SHARDS)
    return placed.select("row.doc_id", "slot", "shard")


def similar_documents(spark, tables_dir):
    """Documents linked by near-equal text, each with the smallest id of its component."""
    return similarity_join.similar_documents(_table(spark, tables_dir, "documents"))


def text_without_repeated_lines(spark, tables_dir):
    """How many lines of every document occur in ten documents or more, and a digest of the text without them."""
    docs = _table(spark, tables_dir, "documents")
    left = repeated_lines.drop_repeated_lines(docs, min_documents=10, keep_first=False, keep=["doc_id"])
    return left.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
