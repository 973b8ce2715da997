"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    chat,
    chunks,
    contamination,
    divergence,
    interpolation,
    language,
    negatives,
    packing,
    quality,
    secrets,
    shards,
    simhash,
    urls,
)
from strata.llm.storage import table

#: Sites that are let in or kept out: host, beginning of the path, whether it is allowed.
SITE_RULES = [
    ("com", "/", True),
    ("example.com", "/en/", False),
    ("www.example.com", "/en/", True),
    ("net", "/es/", False),
    ("net", "/fr/", False),
]


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(table(spark, data_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with a checksum of each text as it arrived."""
    placed = shards.shard_documents(table(spark, data_dir, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page and every document, judged together.

    A page declares its language in its markup and has a host. A document has
    the language it was filed under, and its source in place of a host. Rows
    have either ``doc_id`` or ``page_id``; ``kept`` is false for texts in no
    known language.
    """
    pages = table(spark, data_dir, "pages").select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        F.regexp_replace("html", language.MARKUP, " ").alias("text"),
        F.regexp_extract("html", language.DECLARED, 1).alias("declared"),
        F.regexp_extract("url", language.HOST, 1).alias("host"),
    )
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )
    both = pages.union(docs)
    found = language.identify_languages(both, both["text"], both["declared"], both["host"])
    kept = F.col("language") != language.UNKNOWN
    return found.select("doc_id", "page_id", "declared", "host", "language", "language_probability", kept.alias("kept"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in ten-word windows of the benchmark, and of which items."""
    found = contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(table(spark, data_dir, "documents")).drop("text", "lang", "source", "n_chars")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has secrets: counts by kind, a digest of the known kinds and all spans."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != secrets.CANDIDATE.kind)
    return found.select(
        "doc_id",
        *(of(p.kind) for p in secrets.PATTERNS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, with a tenth of them, by a checksum of their id, held out of training."""
    docs = table(spark, data_dir, "documents")
    return interpolation.score_documents(docs, F.crc32(docs["doc_id"].cast("string")) % 10 == 0)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share, one row for each document that has one."""
    return chunks.repeated_passages(table(spark, data_dir, "documents"))


def reply_example_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the training examples of every conversation hold, read back from their text."""
    held = chat.read_back(chat.reply_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return held.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words lie from other sources of its language, and the terms that set it apart."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the positives of every hundredth vector, searched among all vectors."""
    return negatives.mine_hard_negatives(vectors, vectors["vec_id"] % 100 == 0)


def page_verdicts(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Every page with the site rule that fits its address and whether it is let in."""
    rules = pages.sparkSession.createDataFrame(SITE_RULES, "host string, path string, allow boolean")
    return urls.judge_pages(pages, rules, redirects).select("page_id", "host", "path", "rule", "verdict")
