"""Accounts over time: retention by cohort and monthly statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import CORRECTIONS_FROM, Project
from strata.plans.incremental import run_incremental

STATEMENTS = "account_months"


def _month_index(day: Column) -> Column:
    """Months since year 0, so that differences count months."""
    return F.year(day) * 12 + F.month(day)


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts first seen in a month visited again in each later month, zeros included.

    Each account is reduced to its set of months before anything is counted, so an account with very many
    visits costs no more than others after the first aggregation.
    """
    visits = Project(spark, data_dir, "account_retention").read("visits")
    newest = F.lit(str(visits.agg(F.max("last_visit_date")).first()[0])).try_cast("timestamp_ntz")
    months = visits.groupBy("account_id").agg(F.collect_set(F.trunc("last_visit_date", "month")).alias("months"))
    seen = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).alias("month_number")
    counts = seen.groupBy("cohort_month", number).agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.where("month_number = 0").select("cohort_month", F.col("n").alias("cohort_size"))
    numbers = F.sequence(F.lit(0), _month_index(newest) - _month_index(F.col("cohort_month")))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(numbers).alias("month_number"))
    return grid.join(counts, ["cohort_month", "month_number"], "left").select(
        "cohort_month",
        "month_number",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_accounts"),
        "cohort_size",
        (F.coalesce("n", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def account_months(visits: DataFrame) -> DataFrame:
    """One row for each account and calendar month with visits, with the month as ``visit_month``."""
    return visits.groupBy("account_id", F.trunc("last_visit_date", "month").alias("visit_month")).agg(
        F.min("last_visit_date").alias("first_visit"),
        F.max("last_visit_date").alias("last_visit"),
        F.count(F.lit(1)).alias("n_visits"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    )


def account_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly account statements, brought up to date after new loads.

    The months that the new rows touch are computed anew and replace their old
    statements by delete+insert. No column holds the month, so the key is an
    expression on the first visit.
    """
    p = Project(spark, data_dir, "account_month_refresh")
    p.store.build_table(STATEMENTS, account_months(p.visits_before(CORRECTIONS_FROM)).drop("visit_month"))
    touched = p.visits_from(CORRECTIONS_FROM).select("account_id", F.trunc("last_visit_date", "month").alias("visit_month"))
    fresh = account_months(p.read("visits")).join(touched.distinct(), ["account_id", "visit_month"], "left_semi")
    return run_incremental(
        p.store, STATEMENTS, fresh.drop("visit_month"), strategy="delete+insert",
        unique_key=["account_id", "trunc(first_visit, 'month')"],
    )


# Reference SQL (DuckDB dialect, source tables as views under their own names).

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT account_id, CAST(date_trunc('month', last_visit_date) AS DATE) AS month FROM visits),
     c AS (SELECT account_id, min(month) AS cohort_month FROM m GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
     e AS (SELECT max(month) AS last_month FROM m),
     g AS (SELECT cohort_month, cohort_size, CAST(unnest(range(
             date_diff('month', cohort_month, last_month) + 1)) AS INT) AS month_number FROM s, e)
SELECT g.cohort_month, month_number, count(m.account_id) AS n_accounts, cohort_size, count(m.account_id) / cohort_size AS retention
FROM g JOIN c USING (cohort_month)
LEFT JOIN m ON m.account_id = c.account_id AND date_diff('month', g.cohort_month, m.month) = month_number
GROUP BY g.cohort_month, month_number, cohort_size
"""

ACCOUNT_MONTHS_SQL = """
SELECT account_id, min(last_visit_date) AS first_visit, max(last_visit_date) AS last_visit, count(*) AS n_visits,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM visits GROUP BY account_id, date_trunc('month', last_visit_date)
"""
