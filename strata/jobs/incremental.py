"""Incremental runs of the visit table: append, overwrite, delete+insert, merge."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import CORRECTIONS_FROM, VISIT_COLUMNS, Project, ntz
from strata.operators import incremental as ops
from strata.plans.incremental import check_rewritten, new_input, partition_files, run_incremental
from strata.plans.run_log import current_rows, high_water_mark, log_run
from strata.plans.schema import SchemaDriftError, changes_frame, schema_changes

TABLE = "visits_incremental"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("visit_day", F.col("last_visit_date").cast("date"))


def incremental_first_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build when the table is missing, then an append run of the newer loads."""
    p = Project(spark, data_dir, "incremental_first_build")
    run_incremental(p.store, TABLE, p.visits_before(CORRECTIONS_FROM))
    return run_incremental(p.store, TABLE, p.visits_from(CORRECTIONS_FROM), strategy="append")


def incremental_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows newer than the stored table's high-water mark on loaded_at."""
    p = Project(spark, data_dir, "incremental_new_rows")
    p.store.build_table(TABLE, p.visits_before(CORRECTIONS_FROM))
    return new_input(p.store, TABLE, p.read("visits"), "loaded_at")


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch; the unique key is given and ignored, duplicates are kept."""
    p = Project(spark, data_dir, "incremental_append")
    p.store.build_table(TABLE, p.visits_before(CORRECTIONS_FROM))
    return run_incremental(p.store, TABLE, p.visits_from(CORRECTIONS_FROM), strategy="append", unique_key="visit_id")


def insert_overwrite_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace exactly the day partitions the batch touches."""
    p = Project(spark, data_dir, "insert_overwrite_dynamic")
    p.store.build_table(TABLE, _with_day(p.visits_before(CORRECTIONS_FROM)), partition_by="visit_day")
    return run_incremental(p.store, TABLE, _with_day(p.visits_from(CORRECTIONS_FROM)), strategy="insert_overwrite")


def insert_overwrite_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the configured day partitions, then insert the whole batch."""
    p = Project(spark, data_dir, "insert_overwrite_static")
    p.store.build_table(TABLE, _with_day(p.visits_before(CORRECTIONS_FROM)), partition_by="visit_day")
    days = [{"visit_day": _dt.date(2024, 5, 30)}, {"visit_day": _dt.date(2024, 5, 31)}]
    return run_incremental(
        p.store, TABLE, _with_day(p.visits_from(CORRECTIONS_FROM)), strategy="insert_overwrite", partitions=days
    )


# Partitions removed by the drop_partitions job; the last one does not exist.
DROPPED_PARTITIONS = [
    {"visit_month": _dt.date(2024, 1, 1), "channel": "test"},
    {"visit_month": _dt.date(2024, 1, 1), "channel": "unknown"},
    {"visit_month": _dt.date(2024, 2, 1), "channel": None},
    {"visit_month": _dt.date(2024, 7, 1), "channel": "web"},
]


def drop_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listed (visit_month, channel) partitions; missing ones are ignored."""
    p = Project(spark, data_dir, "drop_partitions")
    table = p.read("visits").select(
        "visit_id", F.trunc("last_visit_date", "month").alias("visit_month"), "channel", "amount"
    )
    p.store.build_table("visits_by_month", table, partition_by=["visit_month", "channel"])
    p.store.drop_partitions("visits_by_month", DROPPED_PARTITIONS)
    return p.store.read("visits_by_month").select("visit_id", "visit_month", "channel", "amount")


def _delete_insert_job(spark, data_dir, label, unique_key, split=CORRECTIONS_FROM, predicates=None):
    p = Project(spark, data_dir, label)
    p.store.build_table(TABLE, p.visits_before(split))
    return run_incremental(
        p.store, TABLE, p.visits_from(split), strategy="delete+insert", unique_key=unique_key, predicates=predicates
    )


def delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target visits whose id is in the batch, then insert the whole batch."""
    return _delete_insert_job(spark, data_dir, "delete_insert", "visit_id")


def delete_insert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete+insert on (state, county, city), given as a list that repeats a name."""
    return _delete_insert_job(
        spark, data_dir, "delete_insert_composite", ["state", "county", "city", "state"], split=_dt.datetime(2024, 7, 1)
    )


def delete_insert_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete+insert where a predicate on the target narrows only the delete."""
    return _delete_insert_job(
        spark, data_dir, "delete_insert_predicates", "visit_id",
        predicates=[F.col("last_visit_date") >= ntz("2024-05-01 00:00:00")],
    )


def delete_insert_no_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete+insert with an empty key list, which only appends."""
    return _delete_insert_job(spark, data_dir, "delete_insert_no_key", [])


def drifted_batch(p: Project) -> DataFrame:
    """Newer loads with referrer removed, pages widened and session_ms added."""
    return (
        p.visits_from(CORRECTIONS_FROM)
        .drop("referrer")
        .withColumn("pages", F.col("pages").cast("bigint"))
        .withColumn("session_ms", F.col("pages").cast("bigint") * 1000)
    )


def schema_drift_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, removed or retyped in a refused batch; the target is unchanged."""
    p = Project(spark, data_dir, "schema_drift_guard")
    p.store.build_table(TABLE, p.visits_before(CORRECTIONS_FROM))
    batch = drifted_batch(p)
    try:
        run_incremental(p.store, TABLE, batch, strategy="append")
    except SchemaDriftError as err:
        return changes_frame(spark, err.changes)
    return changes_frame(spark, schema_changes(batch.schema, p.store.schema(TABLE)))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch whose columns come in reverse order, matched by name."""
    p = Project(spark, data_dir, "align_columns")
    p.store.build_table(TABLE, p.visits_before(CORRECTIONS_FROM).select(*VISIT_COLUMNS))
    batch = p.visits_from(CORRECTIONS_FROM).select(*reversed(VISIT_COLUMNS))
    return run_incremental(p.store, TABLE, batch, strategy="append")


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per visit_id of the newer loads into the older ones."""
    p = Project(spark, data_dir, "incremental_merge")
    p.store.build_table(TABLE, ops.latest_per_key(p.visits_before(CORRECTIONS_FROM), ["visit_id"], "loaded_at"))
    batch = ops.latest_per_key(p.visits_from(CORRECTIONS_FROM), ["visit_id"], "loaded_at")
    return run_incremental(p.store, TABLE, batch, strategy="merge", unique_key="visit_id")


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch that adds session_ms and lacks referrer, widening the target."""
    p = Project(spark, data_dir, "schema_evolve")
    p.store.build_table(TABLE, p.visits_before(CORRECTIONS_FROM))
    batch = p.visits_from(CORRECTIONS_FROM).drop("referrer").withColumn(
        "session_ms", F.col("pages").cast("bigint") * 1000
    )
    return run_incremental(p.store, TABLE, batch, strategy="append", on_schema_change="append_new_columns")


def rows_to_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows that a delete+insert batch on visit_id would replace."""
    p = Project(spark, data_dir, "rows_to_replace")
    target = p.store.build_table(TABLE, p.visits_before(CORRECTIONS_FROM))
    found = ops.rows_to_replace(target, p.visits_from(CORRECTIONS_FROM), "visit_id")
    return found.select("visit_id", "account_id", "last_visit_date", "loaded_at", "channel", "amount")


def distinct_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (visit_day, channel) pairs that the newer loads touch."""
    p = Project(spark, data_dir, "distinct_partitions")
    return _with_day(p.visits_from(CORRECTIONS_FROM)).select("visit_day", "channel").distinct()


def revenue_by_month_channel(table: DataFrame) -> DataFrame:
    """Visits and exact revenue per (visit_month, channel)."""
    return table.groupBy(F.trunc("last_visit_date", "month").alias("visit_month"), "channel").agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("amount").cast("decimal(22,2)").alias("revenue")
    )


def correction_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month and channel after the June corrections replace earlier versions."""
    table = _delete_insert_job(spark, data_dir, "correction_revenue_report", "visit_id")
    return revenue_by_month_channel(table)


def apply_redates(p: Project) -> DataFrame:
    """Replace visits whose time was corrected, in a table partitioned by the day of the visit.

    The corrections come in two batches. Each rewrites the days that its rows
    have and had, and no others, which is checked by the files of all days.
    """
    columns = ["visit_id", "account_id", "last_visit_date", "loaded_at", "channel", "amount"]
    redates = _with_day(p.read("visit_redates").select(*columns))
    second = F.col("loaded_at") >= ntz("2024-08-25 00:00:00")
    for number, batch in enumerate((redates.where(~second), redates.where(second))):
        replaced = ops.rows_to_replace(p.store.read(TABLE), batch, "visit_id")
        days = p.store.build_table(f"days_{number}", batch.select("visit_day").union(replaced.select("visit_day")).distinct())
        before = p.store.build_table(f"files_{number}", partition_files(p.store, TABLE))
        run_incremental(p.store, TABLE, batch, strategy="delete+insert", unique_key="visit_id")
        check_rewritten(before, partition_files(p.store, TABLE), days)
    return p.store.read(TABLE)


def incremental_partitioned_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visits by day, after two batches of corrected visit times."""
    p = Project(spark, data_dir, "incremental_partitioned_delete_insert")
    visits = p.read("visits").select("visit_id", "account_id", "last_visit_date", "loaded_at", "channel", "amount")
    p.store.build_table(TABLE, _with_day(visits), partition_by="visit_day", index_key="visit_id")
    return apply_redates(p)


def rebuild_recent_days(p: Project, source: DataFrame, first: _dt.datetime, last: _dt.datetime) -> None:
    """At each midnight from ``first`` to ``last``, replace the seven days before it by their rows loaded so far.

    ``source`` is stored by ``visit_day``, so a run reads those days alone.
    """
    run = first
    while run <= last:
        start = (run - _dt.timedelta(days=7)).date()
        batch = source.where(
            (F.col("visit_day") >= F.lit(start)) & (F.col("visit_day") < F.lit(run.date())) & (F.col("loaded_at") < ntz(run))
        )
        run_incremental(p.store, TABLE, batch, strategy="insert_overwrite", partition_by="visit_day")
        run += _dt.timedelta(days=1)


def late_rows_lookback_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the last seven visit days every midnight by dynamic partition overwrite.

    Runs at each midnight from 2024-01-02 to 2024-07-01; each takes the rows of
    the seven days before the run that were loaded before it.
    """
    p = Project(spark, data_dir, "late_rows_lookback_overwrite")
    cols = ["visit_id", "account_id", "last_visit_date", "loaded_at", "channel", "amount"]
    source = p.read_by_day("visits", "cast(last_visit_date as date)", cols).withColumnRenamed("source_day", "visit_day")
    rebuild_recent_days(p, source, _dt.datetime(2024, 1, 2), _dt.datetime(2024, 7, 1))
    return p.store.read(TABLE)


def daily_delete_insert_runs(p: Project, source: DataFrame, first: _dt.datetime, last: _dt.datetime) -> None:
    """One delete+insert run at each midnight from ``first`` to ``last``.

    Each run takes the rows loaded since the stored table's newest one;
    ``source`` is stored by the day of ``loaded_at``. All state lives in that
    table, so a restarted job resumes where it left.
    """
    run = first
    while run <= last:
        mark = high_water_mark(p.store, TABLE, "loaded_at")
        batch = source.where((F.col("loaded_at") < ntz(run)) & (F.col("source_day") <= F.lit(run.date())))
        if mark is not None:
            batch = batch.where((F.col("loaded_at") > ntz(mark)) & (F.col("source_day") >= F.lit(mark.date())))
        log_run(p.store, TABLE, batch.drop("source_day"), run)
        run += _dt.timedelta(days=1)


def incremental_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit table's incremental build run every midnight by delete+insert on visit_id.

    Runs at each midnight from 2024-01-02 to 2024-09-01, with the job stopped
    after the 2024-04-01 run and started again from the stored table.
    """
    p = Project(spark, data_dir, "incremental_daily_runs")
    source = p.read_by_day("visits", "cast(loaded_at as date)")
    daily_delete_insert_runs(p, source, _dt.datetime(2024, 1, 2), _dt.datetime(2024, 4, 1))
    daily_delete_insert_runs(p, source, _dt.datetime(2024, 4, 2), _dt.datetime(2024, 9, 1))
    return current_rows(p.store, TABLE, ["visit_id"]).select(*VISIT_COLUMNS)


# Reference SQL (DuckDB dialect, source tables as views under their own names)
# stating what the jobs above return.

ALL_VISITS_SQL = "SELECT * FROM visits"

ROWS_AFTER_MARK_SQL = """
SELECT * FROM visits
WHERE loaded_at > (SELECT max(loaded_at) FROM visits WHERE loaded_at < TIMESTAMP '2024-06-01')
"""

DAY_PARTITIONS_REPLACED_SQL = """
WITH t AS (SELECT *, CAST(last_visit_date AS DATE) AS visit_day FROM visits WHERE loaded_at < TIMESTAMP '2024-06-01'),
     b AS (SELECT *, CAST(last_visit_date AS DATE) AS visit_day FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
SELECT * FROM t WHERE visit_day NOT IN (SELECT visit_day FROM b)
UNION ALL SELECT * FROM b
"""

LISTED_DAYS_REPLACED_SQL = """
WITH t AS (SELECT *, CAST(last_visit_date AS DATE) AS visit_day FROM visits WHERE loaded_at < TIMESTAMP '2024-06-01'),
     b AS (SELECT *, CAST(last_visit_date AS DATE) AS visit_day FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
SELECT * FROM t WHERE visit_day NOT IN (DATE '2024-05-30', DATE '2024-05-31')
UNION ALL SELECT * FROM b
"""

MONTH_CHANNEL_PARTITIONS_KEPT_SQL = """
SELECT visit_id, CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month, channel, amount
FROM visits
WHERE NOT coalesce(
    (CAST(date_trunc('month', last_visit_date) AS DATE) = DATE '2024-01-01' AND channel IN ('test', 'unknown'))
    OR (CAST(date_trunc('month', last_visit_date) AS DATE) = DATE '2024-02-01' AND channel IS NULL), false)
"""

CORRECTED_VISITS_SQL = """
SELECT * FROM visits t WHERE loaded_at < TIMESTAMP '2024-06-01'
  AND visit_id NOT IN (SELECT visit_id FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
UNION ALL SELECT * FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01'
"""

PLACE_REPLACED_SQL = """
SELECT * FROM visits t WHERE loaded_at < TIMESTAMP '2024-07-01'
  AND NOT EXISTS (SELECT 1 FROM visits b WHERE b.loaded_at >= TIMESTAMP '2024-07-01'
                  AND b.state = t.state AND b.county = t.county AND b.city = t.city)
UNION ALL SELECT * FROM visits WHERE loaded_at >= TIMESTAMP '2024-07-01'
"""

SHIELDED_CORRECTIONS_SQL = """
SELECT * FROM visits t WHERE loaded_at < TIMESTAMP '2024-06-01'
  AND NOT (visit_id IN (SELECT visit_id FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
           AND last_visit_date >= TIMESTAMP '2024-05-01')
UNION ALL SELECT * FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01'
"""

DRIFTED_COLUMNS_SQL = """
SELECT * FROM (VALUES ('session_ms', 'added', 'bigint', NULL), ('referrer', 'removed', NULL, 'string'),
                      ('pages', 'retyped', 'bigint', 'int')) AS t(column_name, change, source_type, target_type)
"""

MERGED_LATEST_SQL = """
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) AS rn
                                       FROM visits WHERE loaded_at < TIMESTAMP '2024-06-01') WHERE rn = 1),
     b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) AS rn
                                       FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01') WHERE rn = 1)
SELECT * FROM t WHERE visit_id NOT IN (SELECT visit_id FROM b)
UNION ALL SELECT * FROM b
"""

WIDENED_APPEND_SQL = """
SELECT *, CAST(NULL AS BIGINT) AS session_ms FROM visits WHERE loaded_at < TIMESTAMP '2024-06-01'
UNION ALL
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS referrer), CAST(pages AS BIGINT) * 1000 AS session_ms
FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01'
"""

REPLACED_ROWS_SQL = """
SELECT visit_id, account_id, last_visit_date, loaded_at, channel, amount FROM visits
WHERE loaded_at < TIMESTAMP '2024-06-01'
  AND visit_id IN (SELECT visit_id FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
"""

BATCH_PARTITIONS_SQL = """
SELECT DISTINCT CAST(last_visit_date AS DATE) AS visit_day, channel FROM visits
WHERE loaded_at >= TIMESTAMP '2024-06-01'
"""

CORRECTED_REVENUE_SQL = """
SELECT CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month, channel, count(*) AS n_visits,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM (""" + CORRECTED_VISITS_SQL + """) GROUP BY 1, 2
"""

LOOKBACK_DAYS_SQL = """
SELECT visit_id, account_id, last_visit_date, loaded_at, channel, amount, CAST(last_visit_date AS DATE) AS visit_day
FROM visits
WHERE loaded_at < least(CAST(last_visit_date AS DATE) + INTERVAL 7 DAY, TIMESTAMP '2024-07-01')
  AND CAST(last_visit_date AS DATE) < DATE '2024-07-01'
"""

LATEST_LOAD_DAY_SQL = """
SELECT * EXCLUDE (last_day) FROM (
  SELECT *, max(CAST(loaded_at AS DATE)) OVER (PARTITION BY visit_id) AS last_day FROM visits
  WHERE loaded_at < TIMESTAMP '2024-09-01')
WHERE CAST(loaded_at AS DATE) = last_day
"""

REDATED_VISITS_SQL = """
WITH r AS (SELECT *, loaded_at >= TIMESTAMP '2024-08-25' AS second FROM visit_redates),
     t AS (SELECT visit_id, account_id, last_visit_date, loaded_at, channel, amount FROM visits
           WHERE visit_id NOT IN (SELECT visit_id FROM r)
           UNION ALL
           SELECT visit_id, account_id, last_visit_date, loaded_at, channel, amount FROM r
           WHERE second OR visit_id NOT IN (SELECT visit_id FROM r WHERE second))
SELECT *, CAST(last_visit_date AS DATE) AS visit_day FROM t
"""
