"""User sessions kept current as each day's events load."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import Project, ntz
from strata.operators.sessions import END, joined_spans, slots
from strata.plans.incremental import in_partitions, replace_partitions
from strata.plans.store import partition_values

PAUSE_MINUTES = 120
SESSIONS = "user_sessions"
FIRST_BATCH = _dt.date(2024, 1, 8)


def _sessions(events: DataFrame) -> DataFrame:
    counts = {"n_events": F.count("*"), "n_purchases": F.count_if(F.col("event_type") == "purchase")}
    return slots(events.distinct(), "user_id", "ts", PAUSE_MINUTES, counts)


def event_sessions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of all users, built once and then extended by one day of events at a time.

    The table is partitioned by the day on which a session ended. A day's events
    can only extend sessions of the day before, so a run rewrites that partition
    and its own.
    """
    p = Project(spark, data_dir, "event_sessions_incremental")
    events = p.read("events").where("ts is not null and user_id is not null")
    end_day = F.col(END).cast("date")
    first = joined_spans(_sessions(events.where(F.col("ts") < ntz(FIRST_BATCH))), "user_id", PAUSE_MINUTES)
    p.store.build_table(SESSIONS, first.withColumn("end_day", end_day), partition_by="end_day")

    later = events.where(F.col("ts") >= ntz(FIRST_BATCH)).select(F.col("ts").cast("date").alias("day")).distinct()
    for (day,) in later.orderBy("day").collect():
        arrived = events.where((F.col("ts") >= ntz(day)) & (F.col("ts") < ntz(day + _dt.timedelta(days=1))))
        open_days = [{"end_day": day - _dt.timedelta(days=1)}, {"end_day": day}]
        stored = p.store.read(SESSIONS).where(in_partitions(["end_day"], open_days))
        spans = stored.drop("end_day").unionByName(_sessions(arrived))
        extended = joined_spans(spans, "user_id", PAUSE_MINUTES).withColumn("end_day", end_day)
        replace_partitions(p.store, SESSIONS, open_days, extended)
    return p.store.read(SESSIONS).drop("end_day")


# Reference SQL (DuckDB dialect, source tables as views under their own names).

ALL_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
     b AS (SELECT *, CASE WHEN ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 2 HOUR THEN 1 ELSE 0 END AS begins FROM e),
     s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS nth FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM s GROUP BY user_id, nth
"""
