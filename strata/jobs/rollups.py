"""Summaries, sketches, lookups and aggregates over the visit tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import functions as sf
from strata.jobs.common import Project, ntz
from strata.operators import incremental as ops
from strata.operators import lookup as lk
from strata.operators import rollup as ru
from strata.plans.incremental import run_incremental

SUMMARY = "visits_daily_summary"
SUMMARY_KEYS = ["visit_day", "channel"]


def visit_day():
    """The calendar day of a visit."""
    return F.col("last_visit_date").cast("date")


def daily_summary(df: DataFrame) -> DataFrame:
    """Visits per (visit_day, channel): counts, exact total, min and max amount."""
    return ru.rollup(df, [visit_day().alias("visit_day"), "channel"], ru.daily_channel_measures())


def rollup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summary of visits by day and channel as a table."""
    p = Project(spark, data_dir, "rollup_build")
    return p.store.build_table(SUMMARY, daily_summary(p.read("visits")))


def rollup_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of all visits."""
    p = Project(spark, data_dir, "rollup_global")
    measures = {
        "n_visits": F.count(F.lit(1)),
        "n_accounts": F.count_distinct("account_id"),
        "total_amount": F.sum("amount").cast("decimal(22,2)"),
        "first_visit": F.min("last_visit_date"),
        "last_visit": F.max("last_visit_date"),
    }
    return p.store.build_table("visits_global_summary", ru.rollup(p.read("visits"), [], measures))


def rollup_maintain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily summary current through an append and then a delete+insert.

    The append merges the new rows' summary into the stored one. The
    delete+insert recomputes only the groups it touches: those of the rows it
    replaces and those of the batch.
    """
    p = Project(spark, data_dir, "rollup_maintain")
    table, visits = "visits_fact", p.read("visits")
    may, june = ntz(_dt.datetime(2024, 5, 1)), ntz(_dt.datetime(2024, 6, 1))
    p.store.build_table(table, visits.where(F.col("loaded_at") < may))
    p.store.build_table(SUMMARY, daily_summary(p.store.read(table)))

    appended = visits.where((F.col("loaded_at") >= may) & (F.col("loaded_at") < june))
    run_incremental(p.store, table, appended, strategy="append")
    merged = ru.merge_summaries(p.store.read(SUMMARY), daily_summary(appended), SUMMARY_KEYS, ru.MERGE_RULES)
    p.store.build_table(SUMMARY, merged)

    batch = visits.where(F.col("loaded_at") >= june)
    replaced = ops.rows_to_replace(p.store.read(table), batch, "visit_id")
    touched = replaced.select(visit_day().alias("visit_day"), "channel").unionByName(
        batch.select(visit_day().alias("visit_day"), "channel")
    )
    staged_name, staged = p.store.stage(ru.group_keys(touched, SUMMARY_KEYS), "touched")
    run_incremental(p.store, table, batch, strategy="delete+insert", unique_key="visit_id")
    fresh = ru.recompute_groups(
        p.store.read(SUMMARY), p.store.read(table), staged, SUMMARY_KEYS, ru.daily_channel_measures(), {"visit_day": visit_day()}
    )
    out = p.store.build_table(SUMMARY, fresh)
    p.store.drop(staged_name)
    return out


def distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per day from stored, mergeable HLL sketches.

    The daily sketches are stored; the whole-span estimate merges them and is
    reported as an extra row with a NULL visit_day.
    """
    p = Project(spark, data_dir, "distinct_accounts_approx")
    sketches = ru.distinct_sketches(p.read("visits"), [visit_day().alias("visit_day")], "account_id")
    stored = p.store.build_table("visit_day_account_sketches", sketches)
    daily = stored.select("visit_day", ru.estimate().alias("approx_accounts"))
    total = ru.merged_estimate(stored).select(F.lit(None).cast("date").alias("visit_day"), F.col("approx").alias("approx_accounts"))
    return daily.unionByName(total)


def rollup_distinct_maintain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per day, kept current by merging each load's sketches into the stored ones.

    A load's rows are read once, when they arrive.
    """
    p = Project(spark, data_dir, "rollup_distinct_maintain")
    name, starts = "visit_day_account_sketches", [_dt.datetime(2024, m, 1) for m in (5, 6, 7)]

    def sketched(rows: DataFrame) -> DataFrame:
        return ru.distinct_sketches(rows, [visit_day().alias("visit_day")], "account_id")

    p.store.build_table(name, sketched(p.visits_before(starts[0])))
    for start, end in zip(starts, [*starts[1:], None]):
        load = p.visits_from(start) if end is None else p.visits_from(start).where(F.col("loaded_at") < ntz(end))
        p.store.rewrite(name, ru.merge_sketches(p.store.read(name), sketched(load), ["visit_day"]))
    return p.store.read(name).select("visit_day", ru.estimate().alias("approx_accounts"))


def load_delay_hours() -> F.Column:
    micros = sf.elapsed_micros("last_visit_date", "loaded_at")
    return micros / F.lit(3_600_000_000.0)


def late_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of load delay in hours per channel."""
    v = Project(spark, data_dir, "late_arrival_quantiles").read("visits")
    q = F.percentile_approx(load_delay_hours(), [0.5, 0.9, 0.99], 10000)
    return v.groupBy("channel").agg(q.alias("q")).select(
        "channel", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours")
    )


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with its account's segment, tier and home state."""
    p = Project(spark, data_dir, "join_lookup")
    lookup = lk.build_lookup(
        p.store, "account_lookup", p.read("accounts"), ["account_id"],
        {"segment": "segment", "tier": "tier", "state": "account_state"},
    )
    facts = p.read("visits").select("visit_id", "account_id", "last_visit_date", "amount")
    return lk.enrich(facts, lookup, ["account_id"]).select(
        "visit_id", "account_id", "last_visit_date", "amount", "segment", "tier", "account_state"
    )


def bool_or_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: any bot visit, any refund."""
    v = Project(spark, data_dir, "bool_or_flags").read("visits")
    return v.groupBy("account_id").agg(
        sf.bool_or("is_bot").alias("any_bot"), sf.bool_or(F.col("amount") < 0).alias("any_refund")
    )


def distinct_places(v: DataFrame) -> DataFrame:
    """Distinct (state, county, city) with a city; state lower-cased and trimmed."""
    return (
        v.where(F.col("city").isNotNull())
        .select(F.lower(F.trim("state")).alias("state"), "county", "city")
        .distinct()
    )


def listagg_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities of each state and county joined into one string."""
    v = Project(spark, data_dir, "listagg_cities").read("visits")
    return distinct_places(v).groupBy("state", "county").agg(
        sf.listagg("city", ", ").alias("cities"), F.count(F.lit(1)).alias("n_cities")
    )


def listagg_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most three distinct cities of each state and county, joined."""
    v = Project(spark, data_dir, "listagg_limit").read("visits")
    top = ru.first_n_joined(distinct_places(v), ["state", "county"], "city", 3, ", ")
    return top.select("state", "county", F.col("joined").alias("some_cities"), "n_listed")


def listagg_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities of each state and county joined in binary order."""
    v = Project(spark, data_dir, "listagg_ordered").read("visits")
    return distinct_places(v).groupBy("state", "county").agg(
        F.expr("listagg(city, ', ') WITHIN GROUP (ORDER BY city)").alias("cities")
    )


def any_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit id, any one of its account ids and its row count."""
    v = Project(spark, data_dir, "any_value").read("visits")
    return v.groupBy("visit_id").agg(sf.any_value("account_id").alias("some_account_id"), F.count(F.lit(1)).alias("n_rows"))


# Reference SQL (DuckDB dialect, source tables as views under their own names)
# stating what the jobs above return.

DAILY_SUMMARY_SQL = """
SELECT CAST(last_visit_date AS DATE) AS visit_day, channel, count(*) AS n_visits, count(amount) AS n_amount,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM visits GROUP BY 1, 2
"""

GLOBAL_SUMMARY_SQL = """
SELECT count(*) AS n_visits, count(DISTINCT account_id) AS n_accounts, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       min(last_visit_date) AS first_visit, max(last_visit_date) AS last_visit
FROM visits
"""

MAINTAINED_SUMMARY_SQL = """
WITH t AS (SELECT * FROM visits WHERE loaded_at < TIMESTAMP '2024-06-01'
           AND visit_id NOT IN (SELECT visit_id FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
           UNION ALL SELECT * FROM visits WHERE loaded_at >= TIMESTAMP '2024-06-01')
SELECT CAST(last_visit_date AS DATE) AS visit_day, channel, count(*) AS n_visits, count(amount) AS n_amount,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM t GROUP BY 1, 2
"""

ENRICHED_VISITS_SQL = """
SELECT v.visit_id, v.account_id, v.last_visit_date, v.amount, a.segment, a.tier, a.state AS account_state
FROM visits v LEFT JOIN accounts a ON v.account_id = a.account_id
"""

ACCOUNT_FLAGS_SQL = """
SELECT account_id, bool_or(is_bot) AS any_bot, bool_or(amount < 0) AS any_refund FROM visits GROUP BY 1
"""

ANY_ACCOUNT_SQL = """
SELECT visit_id, min(account_id) AS some_account_id, count(*) AS n_rows FROM visits GROUP BY 1
"""

ORDERED_CITIES_SQL = """
SELECT state, county, string_agg(city, ', ' ORDER BY city) AS cities
FROM (SELECT DISTINCT lower(trim(state)) AS state, county, city FROM visits WHERE city IS NOT NULL)
GROUP BY 1, 2
"""
