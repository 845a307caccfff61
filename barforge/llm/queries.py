"""The operators applied to the tables of one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import (
    centroid_clusters,
    embedding_dedup,
    html_text,
    importance,
    jaccard_join,
    mixing,
    packing,
    passage_dedup,
    quality_rules,
    sharding,
    warc,
)
from barforge.sources.tables import table_path

#: Id that ends every text in packed sequences.
END_ID = 2
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def join_by_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90% of their three-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"), words=3, similarity=0.9)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    cut = passage_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.98 within their label."""
    return embedding_dedup.dedup_vectors(_table(spark, folder, "embeddings"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of all documents with small sources repeated up to one and a half times."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "epoch", "block_order", "text_order")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_json(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def resample_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Log importance weight of every document and whether the draw keeps it."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned quality rules."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *first, "rule", "n_flagged")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal numbers of bytes."""
    shards = sharding.shard_by_size(_table(spark, folder, "documents"), SHARDS)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after five moves of 40 centroids, with the inertia and a digest of the centroid."""
    assigned, clusters = centroid_clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    described = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    )
    named = assigned.join(F.broadcast(described), "cluster")
    return named.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size and digest of every page, and which page it repeats, read back from WARC archives."""
    read = warc.archive_pages(_table(spark, folder, "pages"))
    page_id, refers_to = (F.col(c).cast("long").alias(n) for c, n in (("record", "page_id"), ("refers_to", "refers_to")))
    return read.select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to)
