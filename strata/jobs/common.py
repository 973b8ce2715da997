"""Shared setup for the jobs: sources, the visit model and a fresh store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.store import TableStore
from strata.plans.workspace import new_database

# The visit model: one row per visits row with the state normalised (lower
# case, outer spaces trimmed) and the calendar day of the visit added.
VISIT_MODEL_SQL = """
SELECT visit_id, account_id, lower(trim(state)) AS state, county, city, last_visit_date,
       CAST(last_visit_date AS DATE) AS visit_day, loaded_at, channel, amount, is_bot
FROM {visits}
"""

VISIT_COLUMNS = [
    "visit_id", "account_id", "state", "county", "city", "last_visit_date", "loaded_at",
    "channel", "amount", "pages", "is_bot", "tags", "referrer",
]

LEGACY_COLUMNS = ["visit_id", "account_id", "state", "county", "city", "last_visit_date", "amount"]

# The day the June correction loads start.
CORRECTIONS_FROM = _dt.datetime(2024, 6, 1)


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A timestamp-without-zone literal, independent of the session time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


class Project:
    """Source tables of one data folder plus a fresh table store."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.store = TableStore(spark, new_database(spark, label))

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """A source table as a DataFrame."""
        return self.spark.read.parquet(self.path(table))

    def read_by_day(self, table: str, day: str, columns: list[str] | None = None) -> DataFrame:
        """A source table stored by day, for jobs of many runs that each need a few days of it.

        ``day`` is a SQL expression over the table's columns; its value is in
        the partition column ``source_day``. The source is read once, and a run
        that filters on that column opens the files of its days alone.
        """
        rows = self.read(table).select(*(columns or ["*"]), F.expr(day).alias("source_day"))
        return self.store.build_table(f"{table}_by_day", rows, partition_by="source_day")

    def source(self, table: str) -> str:
        """Register a source table in the store's database; return its name."""
        if not self.store.exists(table):
            self.store.register_files(table, self.path(table))
        return self.store.qualified(table)

    def visit_model_sql(self) -> str:
        return VISIT_MODEL_SQL.format(visits=self.source("visits"))

    def visit_model(self) -> DataFrame:
        return self.spark.sql(self.visit_model_sql())

    def visits_before(self, ts: _dt.datetime) -> DataFrame:
        return self.read("visits").where(F.col("loaded_at") < ntz(ts))

    def visits_from(self, ts: _dt.datetime) -> DataFrame:
        return self.read("visits").where(F.col("loaded_at") >= ntz(ts))
