"""Data tests, constraint reports, diffs and freshness checks on the visit tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import elapsed_micros
from strata.jobs.common import CORRECTIONS_FROM, LEGACY_COLUMNS, Project
from strata.operators import quality as q
from strata.plans.repair import key_ranges, repair_copy, store_copy

# The channel values a visit may carry.
ACCEPTED_CHANNELS = ["web", "app", "email", "partner"]

LATE_AFTER_SECONDS = 7 * 24 * 3600


def test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """not_null test on visits.amount, reduced to a count and two flags."""
    p = Project(spark, data_dir, "test_summary")
    failing = q.not_null_failures(p.read("visits"), "amount")
    return q.test_summary(failing, "count(*)", "!= 0", "> 1000")


def test_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The not_null test on amount with failing rows capped at 50 before counting."""
    p = Project(spark, data_dir, "test_limit")
    failing = q.not_null_failures(p.read("visits"), "amount")
    return q.test_summary(failing, "count(*)", "!= 0", "> 3", limit=50)


def late_arrivals(model: DataFrame) -> DataFrame:
    """Visits loaded more than seven days after they happened."""
    delay = elapsed_micros("last_visit_date", "loaded_at")
    return model.where(delay > LATE_AFTER_SECONDS * 1_000_000)


def test_singular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-written test over the inlined visit model: late-loaded visits."""
    p = Project(spark, data_dir, "test_singular")
    return q.test_summary(late_arrivals(p.visit_model()), "count(*)", "!= 0", "!= 0")


def test_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel values outside the accepted list, with their row counts."""
    p = Project(spark, data_dir, "test_accepted_values")
    return q.accepted_values_report(p.read("visits"), "channel", ACCEPTED_CHANNELS)


def constraint_unique_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids occurring more than once; the declaring write still goes ahead."""
    p = Project(spark, data_dir, "constraint_unique_report")
    p.store.build_table("visits_unique_declared", p.read("visits"))
    return q.unique_report(p.store.read("visits_unique_declared"), "visit_id")


def store_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of the accepted-values test on channel, kept as a table beside one with the test's summary."""
    p = Project(spark, data_dir, "store_failures")
    cols = ["visit_id", "account_id", "last_visit_date", "loaded_at", "channel", "amount"]
    failing = q.accepted_values_failures(p.read("visits"), "channel", ACCEPTED_CHANNELS).select(*cols)
    stored = p.store.build_table("accepted_values_visits_channel", failing)
    p.store.build_table("accepted_values_visits_channel__summary", q.test_summary(stored))
    return stored


def legacy_pair(p: Project) -> tuple[DataFrame, DataFrame]:
    """Visits loaded before the corrections, and the legacy export, on seven columns."""
    a = p.visits_before(CORRECTIONS_FROM).select(*LEGACY_COLUMNS)
    b = p.read("legacy_visits").select(*LEGACY_COLUMNS)
    return a, b


def relation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visits with the legacy export: count difference and unmatched rows."""
    p = Project(spark, data_dir, "relation_diff")
    a, b = legacy_pair(p)
    return q.relation_diff(a, b, LEGACY_COLUMNS)


def relation_diff_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between visits and the legacy export, per visit day."""
    p = Project(spark, data_dir, "relation_diff_by_day")
    a, b = legacy_pair(p)
    return q.relation_diff_by(a, b, F.col("last_visit_date").cast("date"), "visit_day", LEGACY_COLUMNS)


def legacy_copy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row changes that bring the legacy export in line with visits, applied to a stored copy of it."""
    p = Project(spark, data_dir, "legacy_copy_repair")
    a, b = legacy_pair(p)
    part = key_ranges(b, "visit_id")
    store_copy(p.store, "legacy_copy", b, part)
    return repair_copy(p.store, "legacy_copy", a, part, "legacy_changes").drop("copies_after")


FRESHNESS_AS_OF = _dt.datetime(2024, 9, 1)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each source's newest load against warn (7 days) and error (21 days)."""
    p = Project(spark, data_dir, "source_freshness")
    warn, err = _dt.timedelta(days=7), _dt.timedelta(days=21)
    visits = q.freshness(p.read("visits"), "visits", "loaded_at", FRESHNESS_AS_OF, warn, err)
    members = q.freshness(p.read("member_changes"), "member_changes", "ingested_at", FRESHNESS_AS_OF, warn, err)
    return visits.unionByName(members)


AMOUNT_LIMIT = 100000


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows violating the primary key, foreign key and check constraints of visits."""
    p = Project(spark, data_dir, "constraint_checks")
    visits = p.read("visits")
    amount = F.col("amount")
    checks = {
        "pk_visit_id": q.duplicate_key_rows(visits, ["visit_id"]),
        "fk_account_id": q.relationship_failures(visits, "account_id", p.read("accounts"), "account_id"),
        "ck_amount_range": visits.where((amount < -AMOUNT_LIMIT) | (amount > AMOUNT_LIMIT)),
    }
    return q.count_violations(checks)


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the visit model's data tests together, one summary row per test.

    Each test's failing rows are stored as a table named after the test.
    """
    p = Project(spark, data_dir, "data_test_suite")
    visits = p.read("visits")
    tests = {
        "not_null_visit_id": q.not_null_failures(visits, "visit_id"),
        "not_null_amount": q.not_null_failures(visits, "amount"),
        "unique_visit_id": q.unique_report(visits, "visit_id"),
        "accepted_values_channel": q.accepted_values_failures(visits, "channel", ACCEPTED_CHANNELS)
        .select("channel").distinct(),
        "relationships_account_id": q.relationship_failures(visits, "account_id", p.read("accounts"), "account_id"),
        "late_arrivals": late_arrivals(p.visit_model()),
    }
    summaries = []
    for name, failing in tests.items():
        stored = p.store.build_table(name, failing)
        summaries.append(q.test_summary(stored).select(F.lit(name).alias("test_name"), "*"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# Reference SQL (DuckDB dialect, source tables as views under their own names)
# stating what the jobs above return.

NULL_AMOUNT_TEST_SQL = """
SELECT count(*) AS failures, CASE WHEN count(*) != 0 THEN 'true' ELSE 'false' END AS should_warn,
       CASE WHEN count(*) > 1000 THEN 'true' ELSE 'false' END AS should_error
FROM visits WHERE amount IS NULL
"""

CAPPED_NULL_AMOUNT_TEST_SQL = """
SELECT count(*) AS failures, CASE WHEN count(*) != 0 THEN 'true' ELSE 'false' END AS should_warn,
       CASE WHEN count(*) > 3 THEN 'true' ELSE 'false' END AS should_error
FROM (SELECT * FROM visits WHERE amount IS NULL LIMIT 50)
"""

LATE_ARRIVAL_TEST_SQL = """
SELECT count(*) AS failures, CASE WHEN count(*) != 0 THEN 'true' ELSE 'false' END AS should_warn,
       CASE WHEN count(*) != 0 THEN 'true' ELSE 'false' END AS should_error
FROM visits WHERE epoch_us(loaded_at) - epoch_us(last_visit_date) > 604800000000
"""

UNACCEPTED_CHANNELS_SQL = """
SELECT channel AS value_field, count(*) AS n_records FROM visits
WHERE channel IS NOT NULL AND channel NOT IN ('web', 'app', 'email', 'partner') GROUP BY 1
"""

REPEATED_VISIT_IDS_SQL = """
SELECT visit_id, count(*) AS n_records FROM visits GROUP BY 1 HAVING count(*) > 1
"""

UNACCEPTED_CHANNEL_ROWS_SQL = """
SELECT visit_id, account_id, last_visit_date, loaded_at, channel, amount FROM visits
WHERE channel IS NOT NULL AND channel NOT IN ('web', 'app', 'email', 'partner')
"""

_LEGACY_NO_MATCH = """
NOT EXISTS (SELECT 1 FROM {other} o WHERE o.visit_id IS NOT DISTINCT FROM s.visit_id
  AND o.account_id IS NOT DISTINCT FROM s.account_id AND o.state IS NOT DISTINCT FROM s.state
  AND o.county IS NOT DISTINCT FROM s.county AND o.city IS NOT DISTINCT FROM s.city
  AND o.last_visit_date IS NOT DISTINCT FROM s.last_visit_date AND o.amount IS NOT DISTINCT FROM s.amount)
"""

_LEGACY_SIDES = """
WITH a AS (SELECT visit_id, account_id, state, county, city, last_visit_date, amount FROM visits
           WHERE loaded_at < TIMESTAMP '2024-06-01'),
     b AS (SELECT visit_id, account_id, state, county, city, last_visit_date, amount FROM legacy_visits)
"""

LEGACY_RECONCILIATION_SQL = _LEGACY_SIDES + """
SELECT (SELECT count(*) FROM a) - (SELECT count(*) FROM b) AS row_count_difference,
       (SELECT count(*) FROM a s WHERE """ + _LEGACY_NO_MATCH.format(other="b") + """)
     + (SELECT count(*) FROM b s WHERE """ + _LEGACY_NO_MATCH.format(other="a") + """) AS num_mismatched
"""

LEGACY_RECONCILIATION_BY_DAY_SQL = _LEGACY_SIDES + """,
     da AS (SELECT CAST(last_visit_date AS DATE) AS d, count(*) AS n,
                   count(*) FILTER (WHERE """ + _LEGACY_NO_MATCH.format(other="b") + """) AS only
            FROM a s GROUP BY 1),
     db AS (SELECT CAST(last_visit_date AS DATE) AS d, count(*) AS n,
                   count(*) FILTER (WHERE """ + _LEGACY_NO_MATCH.format(other="a") + """) AS only
            FROM b s GROUP BY 1)
SELECT coalesce(da.d, db.d) AS visit_day, coalesce(da.n, 0) AS rows_a, coalesce(db.n, 0) AS rows_b,
       coalesce(da.only, 0) AS only_a, coalesce(db.only, 0) AS only_b
FROM da FULL OUTER JOIN db ON da.d = db.d
"""

LEGACY_CHANGES_SQL = _LEGACY_SIDES + """,
     t AS (SELECT *, 1 AS n FROM a UNION ALL SELECT *, -1 FROM b),
     g AS (SELECT * EXCLUDE (n), sum(n) AS n FROM t GROUP BY ALL)
SELECT * EXCLUDE (n), CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS change, CAST(abs(n) AS BIGINT) AS copies
FROM g WHERE n != 0
"""

SOURCE_AGES_SQL = """
WITH m AS (SELECT 'visits' AS source_name, max(loaded_at) AS max_loaded_at FROM visits
           UNION ALL SELECT 'member_changes', max(ingested_at) FROM member_changes),
     g AS (SELECT *, CAST(floor((epoch_us(TIMESTAMP '2024-09-01') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT)
                     AS age_seconds FROM m)
SELECT source_name, max_loaded_at, age_seconds,
       CASE WHEN age_seconds > 21 * 86400 THEN 'error' WHEN age_seconds > 7 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM g
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'pk_visit_id' AS constraint_name, count(*) AS violations FROM visits
WHERE visit_id IS NULL OR visit_id IN (SELECT visit_id FROM visits GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'fk_account_id', count(*) FROM visits
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT 'ck_amount_range', count(*) FROM visits WHERE amount < -100000 OR amount > 100000
"""

TEST_SUITE_SQL = """
WITH c AS (
  SELECT 'not_null_visit_id' AS test_name, (SELECT count(*) FROM visits WHERE visit_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_amount', (SELECT count(*) FROM visits WHERE amount IS NULL)
  UNION ALL SELECT 'unique_visit_id', (SELECT count(*) FROM (SELECT visit_id FROM visits GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_values_channel', (SELECT count(DISTINCT channel) FROM visits
                                               WHERE channel NOT IN ('web', 'app', 'email', 'partner'))
  UNION ALL SELECT 'relationships_account_id', (SELECT count(*) FROM visits WHERE account_id IS NOT NULL
                                                AND account_id NOT IN (SELECT account_id FROM accounts))
  UNION ALL SELECT 'late_arrivals', (SELECT count(*) FROM visits
                                     WHERE epoch_us(loaded_at) - epoch_us(last_visit_date) > 604800000000))
SELECT test_name, failures, CASE WHEN failures != 0 THEN 'true' ELSE 'false' END AS should_warn,
       CASE WHEN failures != 0 THEN 'true' ELSE 'false' END AS should_error FROM c
"""
