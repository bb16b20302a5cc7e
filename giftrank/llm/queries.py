"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank.llm import bpe, clustering, filter_audit, language, licenses, packing, quality, sharding, simhash, topk, urls, warc
from giftrank.session import checkpoint_dir

#: Host, path and verdict of the standing URL rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality.judge(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by the standing URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents that no language model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    read = bpe.decode(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return read.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages put in WARC archives beside the checkpoints and read back from there."""
    archive = f"{checkpoint_dir(spark).rstrip('/')}/pages-{uuid4().hex}"
    read = warc.read_pages(warc.write_archives(_table(spark, folder, "pages"), archive), archive, payload=False)
    return read.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each of their orders."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 40 clusters, from starting points drawn by a hash of their ids."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = clustering.k_means(_table(spark, folder, "embeddings"), first, k=40, rounds=5, scale=256, width=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
