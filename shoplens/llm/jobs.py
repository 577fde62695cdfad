"""The language-model data jobs: each applies one operator to a whole table.

Every job takes ``(spark, folder)`` with ``folder`` holding
``documents.parquet`` or ``pages.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (bpe, clustering, html_text, importance, mixing, packing, quality, search, sharding, simhash,
                          substrings, url_filter, weighted_fingerprint)
from shoplens.session import configure

#: Web addresses that are let through or kept out; a rule holds for subdomains too.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Tokens of a training sequence, and the token that ends a document.
SEQUENCE_TOKENS = 1024
END_TOKEN = 2

#: Target weights of the training mix among siblings; sources of a language weigh the same.
MIX_WEIGHTS = {
    "form": {"long": 0.4, "short": 0.6},
    "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15},
}
#: Texts from this many characters on are long-form.
LONG_FORM = 5000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; texts go to Python in batches of bounded size."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def weighted_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare it with the copy and the next document."""
    return weighted_fingerprint.compare_with_edits(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents into 16 shards with texts of about equal size; copies of a text stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = sharding.shard(docs, 16, F.col("size"), F.col("text_hash"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its address, or else by those of its aliases."""
    pages = url_filter.judge(read_table(spark, folder, "pages"), url_filter.rule_table(spark, URL_RULES))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the passages that an earlier document has already."""
    return substrings.remove_repeats(read_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those that are worded like the benchmark more often than others."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=25)


def encoded_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of both; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with how far their vectors lie from the centroids."""
    placed, centroids = clustering.cluster(read_table(spark, folder, "embeddings"), clusters=8, rounds=10, seed=3, width=64)
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    named = centroids.select("cluster", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return (placed.join(F.broadcast(spread), "cluster").join(F.broadcast(named), "cluster").join(F.broadcast(inertia))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack them into training sequences; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.pieces(docs, vocabulary, SEQUENCE_TOKENS, END_TOKEN), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the proportions of ``MIX_WEIGHTS``, as many tokens as they have, in two epochs at most."""
    levels = {"form": F.when(F.length("text") >= LONG_FORM, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIX_WEIGHTS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mix, one row for each epoch that reads them."""
    return mix_documents(read_table(spark, folder, "documents")).select("doc_id", "lang", "source", "n_chars", "epoch")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each twentieth document best."""
    return search.search_similar(read_table(spark, folder, "documents"), lambda doc: doc % 20 == 0, kind=F.col("lang"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their quality score and ``keep``, which is false for poor and for toxic ones; learned from ``labels``."""
    scored = quality.score(docs, quality.learn(docs, labels))
    scored = quality.score(scored, quality.learn_civil(docs, labels), score_col="_civil")
    return scored.withColumn("keep", (F.col("quality_score") >= 0.5) & (F.col("_civil") >= 0.5)).drop("_civil")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    scored = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "quality_score", "keep")
