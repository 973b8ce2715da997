"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.plans.workspace import shared_root


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    This cuts the lineage, so a lost executor costs at most the tasks that it
    ran, and a table that several steps read is computed once.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/strata_llm/{label}_{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
