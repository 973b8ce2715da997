"""Reports that take several models: seeds, cleaned visits and a summary of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import Project
from strata.jobs.history import KEY, TRACKED
from strata.jobs.seeds import seed_dialect, seed_lines
from strata.operators import history as h
from strata.operators.incremental import latest_per_key
from strata.plans.buckets import buckets_for, read_by_key
from strata.sources.seeds import load_seed


def _name(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def seed_lookup(p: Project, seed: str, version: int, name: str, value: str) -> DataFrame:
    """Load a seed and return (``seed_name``, ``value``), the names without outer spaces and in lower case.

    A name that occurs twice is an error, since it would double the rows that are joined to it.
    """
    table = load_seed(p.store, seed, seed_lines(p, seed, version), seed_dialect(seed))
    lookup = table.select(_name(name).alias("seed_name"), value).where("seed_name is not null")
    repeated = lookup.groupBy("seed_name").count().where("count > 1").select("seed_name").orderBy("seed_name").collect()
    if repeated:
        raise ValueError(f"seed {seed} repeats {name}: {', '.join(r[0] for r in repeated)}")
    return lookup


def region_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly visits, accounts and revenue by region and by paid or unpaid channel.

    Only the latest version of each visit counts. Visits of unknown states or
    channels form groups of their own, with NULL for the region or ``is_paid``.
    """
    p = Project(spark, data_dir, "region_revenue_mart")
    regions = seed_lookup(p, "state_regions", 2, "state_name", "region")
    channels = seed_lookup(p, "channel_map", 1, "channel", "is_paid")
    columns = ["visit_id", "account_id", "state", "last_visit_date", "loaded_at", "channel", "amount"]
    latest = p.store.build_table("latest_visits", latest_per_key(p.read("visits").select(*columns), ["visit_id"], "loaded_at"))
    placed = latest.join(regions, _name("state") == regions["seed_name"], "left").drop("seed_name")
    placed = placed.join(channels, _name("channel") == channels["seed_name"], "left")
    report = placed.groupBy(F.trunc("last_visit_date", "month").alias("visit_month"), "region", "is_paid").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    )
    return p.store.build_table("region_revenue", report)


def account_profile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: master data, current e-mail address and visit totals.

    Visits and member versions are stored in equal buckets of the account, so
    totals and current versions meet without moving visits again.
    """
    p = Project(spark, data_dir, "account_profile_mart")
    visits = p.read("visits").select("visit_id", "account_id", "last_visit_date", "loaded_at", "amount")
    log = h.latest_rows(p.read("member_changes").where("updated_at is not null"), [*KEY, "updated_at"], ["ingested_at"])
    grouped = {"bucket_by": "account_id", "buckets": buckets_for(visits.count())}
    p.store.build_table("latest_visits", latest_per_key(visits, ["visit_id"], "loaded_at"), **grouped)
    p.store.build_table("member_versions", h.change_versions(log, KEY, TRACKED), **grouped)
    accounts = p.store.build_table("account_dimension", p.read("accounts"), table_type="dimension")

    totals = read_by_key(p.store, "latest_visits").groupBy("account_id").agg(
        F.count("*").alias("n_visits"),
        F.min("last_visit_date").alias("first_visit"),
        F.max("last_visit_date").alias("last_visit"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    )
    current = read_by_key(p.store, "member_versions").where("valid_to is null").select("account_id", "email")
    known = accounts.select("account_id", "account_name", "segment", "tier", F.lit(True).alias("is_known"))
    mart = totals.join(current, "account_id", "full").join(known, "account_id", "full")
    columns = ["account_id", "account_name", "segment", "tier", "email", "n_visits", "first_visit", "last_visit", "revenue"]
    mart = mart.where("is_known or n_visits is not null").fillna(0, "n_visits")
    return p.store.build_table("account_profiles", mart.select(*columns))


# Reference SQL (DuckDB dialect, source tables as views under their own names).

REGION_REVENUE_SQL = """
WITH s AS (SELECT lower(trim(split_part(line, ',', 2))) AS name, split_part(line, ',', 3) AS region FROM seed_files
           WHERE seed_name = 'state_regions' AND version = 2 AND line_no > 1),
     c AS (SELECT lower(trim(split_part(line, ';', 1))) AS name, CAST(split_part(line, ';', 3) AS BOOLEAN) AS is_paid FROM seed_files
           WHERE seed_name = 'channel_map' AND version = 1 AND line_no > 1),
     v AS (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) AS rn FROM visits)
SELECT CAST(date_trunc('month', last_visit_date) AS DATE) AS visit_month, region, is_paid, count(*) AS n_visits,
       count(DISTINCT account_id) AS n_accounts, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM v LEFT JOIN s ON lower(trim(v.state)) = s.name LEFT JOIN c ON lower(trim(v.channel)) = c.name
WHERE rn = 1 GROUP BY 1, 2, 3
"""

ACCOUNT_PROFILES_SQL = """
WITH v AS (SELECT account_id, count(*) AS n, min(last_visit_date) AS first, max(last_visit_date) AS last, sum(amount) AS revenue
           FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) AS rn FROM visits) WHERE rn = 1 GROUP BY 1),
     m AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
           FROM member_changes WHERE updated_at IS NOT NULL),
     k AS (SELECT account_id FROM accounts UNION SELECT account_id FROM v)
SELECT k.account_id, a.account_name, a.segment, a.tier, m.email, coalesce(v.n, 0) AS n_visits, v.first AS first_visit,
       v.last AS last_visit, CAST(v.revenue AS DECIMAL(22,2)) AS revenue
FROM k LEFT JOIN accounts a USING (account_id) LEFT JOIN v USING (account_id)
LEFT JOIN m ON m.account_id = k.account_id AND m.rn = 1 AND m.op != 'delete'
"""
