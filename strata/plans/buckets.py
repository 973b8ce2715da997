"""Fact tables stored in buckets of a key, ready to be joined and grouped on it.

Two tables with the same buckets of the same key need no exchange to be joined
on it: every task reads one bucket of each. The exchange was paid once, when the
tables were written.

A key with very many rows makes its bucket as large, and a bucket is read by one
task. ``read_by_key`` therefore looks at the sizes first, and reads a lopsided
table as plain files, which Spark exchanges and splits as it does for any other.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from strata.plans.store import TableStore

#: Rows in a bucket of a new table, about.
BUCKET_ROWS = 1_000_000
#: Spark refuses tables with more than 100,000 buckets.
MOST_BUCKETS = 65_536
#: A bucket with more than this many times the mean is too large for one task, if it also has over ``BUCKET_ROWS``.
LOPSIDED = 4


def buckets_for(rows: int) -> int:
    """Buckets for a table of that many rows: a power of two."""
    return min(1 << max(-(-rows // BUCKET_ROWS) - 1, 0).bit_length(), MOST_BUCKETS)


def bucket_rows(table: DataFrame) -> DataFrame:
    """(bucket, n_rows) of a bucketed table. Only the files' row counts are read."""
    files = table.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("n"))
    bucket = F.regexp_extract("file", r"_([0-9]+)(?:\.c[0-9]+)?\.[^_]*$", 1).cast("int")
    return files.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n_rows"))


def read_by_key(store: TableStore, name: str) -> DataFrame:
    """A bucketed table, to be joined or grouped on its key: without an exchange unless one bucket is far too large."""
    table = store.read(name)
    found = bucket_rows(table).agg(F.max("n_rows"), F.sum("n_rows")).first()
    largest, rows = (n or 0 for n in found)
    if largest <= max(BUCKET_ROWS, LOPSIDED * rows / store.bucketing(name)[1]):
        return table
    about = store.spark.sql(f"DESCRIBE TABLE EXTENDED {store.qualified(name)}")
    return store.spark.read.schema(table.schema).parquet(about.where("col_name = 'Location'").first()["data_type"])
