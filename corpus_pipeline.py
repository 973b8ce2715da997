"""Preparing a corpus for training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before it kept and returns a table with the same columns; the last returns
packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import contamination, language, packing, secrets, simhash
from strata.llm.storage import saved, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language and file the others under the language found.

    A document without an id gets a negative one that follows from its text, so
    that later stages can tell such documents apart.
    """
    found = language.identify_languages(docs, docs["text"], docs["lang"], docs["source"])
    kept = found.where(F.col("language") != language.UNKNOWN)
    own = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63))))
    return kept.withColumns({"lang": F.col("language"), "doc_id": own}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    If several rows have that id, one of them stays. Documents without an id stay.
    """
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    # Only ids that need a change are joined with the texts: they are few beside the documents that stay.
    changed = groups.groupBy("doc_id").agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("n")).where("n <> 1")
    changed = saved(changed, "not_kept_as_is")
    as_is = docs.join(changed, "doc_id", "left_anti")
    repeated = docs.join(changed.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return as_is.unionByName(repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    found = contamination.find_contamination(docs, table(spark, data_dir, "benchmark"), 10)
    hit = saved(found.where("n_hit > 0").select("doc_id"), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    found = secrets.find_secrets(docs)
    masked = found.withColumn("text", secrets.masked(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
