"""The text operators over the tables ``documents``, ``pages``, ``embeddings`` and ``labels`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.llm import (
    bloom_model, bpe_chunks, html_text, jaccard_join, line_quality, packing, permutation_index, secret_scan,
    token_count, toxicity, url_filter,
)

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds an id belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096, with a checksum for each piece."""
    pieces = packing.pack(spark.read.parquet(f"{base}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its url."""
    judged = url_filter.filter_urls(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text figures and the verdict of line-first cleaning for every document."""
    judged = line_quality.clean_lines(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return judged.drop("text", "clean_text")


def score_language(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of every document by a model of those outside the held-out fifth."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    model = bloom_model.fit(docs.where(~held_out))
    return bloom_model.score(docs, model).withColumn("held_out", held_out)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return permutation_index.search(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    encoded = bpe_chunks.encode(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe_chunks.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(spark.read.parquet(f"{base}/pages.parquet")).select("page_id", "url", "text", "n_chars")


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, and whether it is over 4096."""
    counted = token_count.count_tokens(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity_model(spark: SparkSession, base: str) -> toxicity.FactorizationMachine:
    """Trained on labelled documents outside the held-out quarter."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(id_remainder(F.col("doc_id"), 4) != 2)
    return toxicity.fit(spark.read.parquet(f"{base}/documents.parquet"), labels)


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, base))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets of every document: how many of each form, and where all of them are."""
    found = secret_scan.find_secrets(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )
