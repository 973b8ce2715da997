"""Type-2 member history from the member change feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import Project, ntz
from strata.operators import history as h
from strata.plans.change_history import apply_changes, bucket_count
from strata.plans.incremental import run_incremental
from strata.plans.run_log import last_run
from strata.plans.snapshot import apply_change_set, run_snapshot, snapshot_change_set

HISTORY = "member_history"
KEY = ["account_id"]
TRACKED = ["account_id", "first_name", "last_name", "email", "ip_address", "birthday", "tier", "state"]
CHECKED = ["email", "tier", "state"]
MONTHLY_RUNS = [_dt.datetime(2024, m, 1) for m in range(2, 8)]


def members_at(changes: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Members present at ``run_ts``: each account's latest known change, unless a delete.

    Only rows with an updated_at, updated and ingested by the run time count;
    the latest is the greatest updated_at, ties going to the greatest
    ingested_at.
    """
    # One piece of text, as a job of many runs would spend much of its time on building plans.
    known = f"updated_at <= timestamp_ntz'{run_ts}' AND ingested_at <= timestamp_ntz'{run_ts}'"
    fields = ", ".join(["updated_at", "ingested_at", "op", *TRACKED])
    latest = f"SELECT max(struct({fields})) AS r FROM {{changes}} WHERE {known} GROUP BY account_id"
    columns = ", ".join(f"r.{c}" for c in [*TRACKED, "updated_at"])
    return changes.sparkSession.sql(f"SELECT {columns} FROM ({latest}) WHERE r.op != 'delete'", changes=changes)


def _runs(p: Project, runs, **options) -> DataFrame:
    changes = p.read("member_changes")
    out = None
    for run in runs:
        out = run_snapshot(p.store, HISTORY, members_at(changes, run), KEY, TRACKED, run, **options)
    return out


def snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly timestamp-strategy snapshots of member records, February to July 2024."""
    return _runs(Project(spark, data_dir, "snapshot_timestamp"), MONTHLY_RUNS, strategy="timestamp")


def snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly check-strategy snapshots on email, tier and state, stamped with the run time."""
    return _runs(Project(spark, data_dir, "snapshot_check"), MONTHLY_RUNS, strategy="check", check_cols=CHECKED)


def snapshot_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly timestamp snapshots that also close versions of members who left."""
    return _runs(Project(spark, data_dir, "snapshot_hard_delete"), MONTHLY_RUNS, strategy="timestamp", hard_deletes=True)


def snapshot_check_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly check-strategy snapshots that also close versions of members who left."""
    return _runs(
        Project(spark, data_dir, "snapshot_check_hard_delete"), MONTHLY_RUNS, strategy="check", check_cols=CHECKED, hard_deletes=True
    )


def visits_member_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with the tier and state that its member had when it happened."""
    p = Project(spark, data_dir, "visits_member_as_of")
    log = h.latest_rows(p.read("member_changes").where("updated_at is not null"), [*KEY, "updated_at"], ["ingested_at"])
    visits = p.read("visits").select("visit_id", "loaded_at", "account_id", "last_visit_date", "amount")
    picked = {"member_tier": "tier", "member_state": "state", "version_from": "valid_from"}
    return h.version_at(visits, h.change_versions(log, KEY, TRACKED), KEY, "last_visit_date", picked)


REPORT_TIMES = [_dt.datetime(2024, m, 1) for m in range(1, 8)]


def _members_on(changes: DataFrame, times: list[_dt.datetime]) -> DataFrame:
    """(report_date, account_id, tier) of the members at each time, by the change that held just before it."""
    held = lambda t: (F.col("updated_at") < t) & F.coalesce(F.col("valid_to") >= t, F.lit(True))
    dates = F.transform(F.filter(F.array(*map(ntz, times)), held), lambda t: t.cast("date"))
    return changes.where("op = 'upsert'").select(F.explode(dates).alias("report_date"), "account_id", "tier")


def member_counts_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per tier at each month's start as first known, and as known after late changes.

    Each month's run puts the changes that have arrived into the stored history
    and keeps the members as it sees them. Changes that arrive later move the
    history, not those figures.
    """
    p = Project(spark, data_dir, "member_counts_restated")
    feed = p.read("member_changes").select("account_id", "updated_at", "ingested_at", "op", "tier")
    buckets, since = bucket_count(feed), ntz("0001-01-01")
    for at in [*REPORT_TIMES, None]:
        arrived = (F.col("ingested_at") >= since) & (F.col("ingested_at") < ntz(at) if at else F.lit(True))
        changes = apply_changes(p.store, "member_changes_kept", feed.where(arrived), KEY, "updated_at", "ingested_at", buckets)
        if at:
            since = ntz(at)
            run_incremental(
                p.store, "members_first_known", _members_on(changes, [at]), strategy="insert_overwrite", partition_by="report_date"
            )
    first = p.store.read("members_first_known").withColumn("first", F.lit(1))
    final = _members_on(changes, REPORT_TIMES).withColumn("final", F.lit(1))
    both = first.join(final, ["report_date", "account_id", "tier"], "full")
    return both.groupBy("report_date", "tier").agg(
        F.count("first").alias("n_first"),
        F.count("final").alias("n_final"),
        F.count_if(F.col("first").isNull() | F.col("final").isNull()).alias("n_changed"),
    )


def snapshot_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last run's change set twice; the second application changes nothing."""
    p = Project(spark, data_dir, "snapshot_merge_replay")
    _runs(p, MONTHLY_RUNS[:-1], strategy="timestamp", hard_deletes=True)
    run = MONTHLY_RUNS[-1]
    source = members_at(p.read("member_changes"), run)
    _, changes = snapshot_change_set(
        p.store, HISTORY, source, KEY, TRACKED, run, strategy="timestamp", hard_deletes=True
    )
    staged_name, staged = p.store.stage(changes, "changes")
    apply_change_set(p.store, HISTORY, staged, run)
    out = apply_change_set(p.store, HISTORY, staged, run)
    p.store.drop(staged_name)
    return out


def _daily(first: _dt.datetime, last: _dt.datetime) -> list[_dt.datetime]:
    days = (last - first).days
    return [first + _dt.timedelta(days=i) for i in range(days + 1)]


#: When a change can first be seen: once it is both made and ingested.
KNOWN_FROM = "if(updated_at is null OR ingested_at is null, null, greatest(updated_at, ingested_at))"


def changed_members(changes: DataFrame, since: _dt.datetime | None, run_ts: _dt.datetime) -> DataFrame:
    """Accounts with changes that became known after ``since``, up to ``run_ts``; ``changes`` are stored by the day of ``KNOWN_FROM``."""
    new = f"source_day <= DATE'{run_ts.date()}' AND {KNOWN_FROM} <= timestamp_ntz'{run_ts}'"
    if since:
        new += f" AND source_day >= DATE'{since.date()}' AND {KNOWN_FROM} > timestamp_ntz'{since}'"
    return changes.sparkSession.sql(f"SELECT DISTINCT account_id FROM {{changes}} WHERE {new}", changes=changes)


def snapshot_changed_members(p: Project, changes: DataFrame, runs: list[_dt.datetime]) -> DataFrame:
    """Hard-delete snapshots that each compare the members with changes since the last run in the stored history."""
    for run in runs:
        last = last_run(p.store, HISTORY, before=run)
        changed = changed_members(changes, last, run)
        if last:
            # Ids of the time since the last run: few beside all changes and versions, which stay where they are.
            changed = F.broadcast(changed)
        theirs = changes.where(f"source_day <= DATE'{run.date()}'").join(changed, KEY, "left_semi")
        out = run_snapshot(
            p.store, HISTORY, members_at(theirs, run), KEY, TRACKED, run, strategy="timestamp", hard_deletes=True, changed=changed
        )
    return out


def snapshot_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hard-delete snapshots from 2024-01-01 to 2024-07-01.

    The job stops after the 2024-03-31 run; the second part starts again from
    the stored history alone.
    """
    p = Project(spark, data_dir, "snapshot_daily_runs")
    changes = p.read_by_day("member_changes", f"cast({KNOWN_FROM} as date)")
    snapshot_changed_members(p, changes, _daily(_dt.datetime(2024, 1, 1), _dt.datetime(2024, 3, 31)))
    return snapshot_changed_members(p, changes, _daily(_dt.datetime(2024, 4, 1), _dt.datetime(2024, 7, 1)))


# Reference SQL (DuckDB dialect, source tables as views under their own names).

MEMBER_AT_VISIT_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY account_id, updated_at ORDER BY ingested_at DESC) AS rn
           FROM member_changes WHERE updated_at IS NOT NULL),
     v AS (SELECT *, lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at) AS nxt FROM l WHERE rn = 1)
SELECT t.visit_id, t.loaded_at, t.account_id, t.last_visit_date, t.amount, v.tier AS member_tier, v.state AS member_state,
       v.updated_at AS version_from
FROM visits t LEFT JOIN v ON v.account_id = t.account_id AND v.op != 'delete' AND v.updated_at <= t.last_visit_date
  AND (v.nxt IS NULL OR t.last_visit_date < v.nxt)
"""

RESTATED_MEMBERS_SQL = """
WITH m AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS month),
     c AS (SELECT DISTINCT account_id, updated_at, ingested_at, op, tier FROM member_changes WHERE updated_at IS NOT NULL),
     a AS (SELECT month, account_id, arg_max(struct_pack(op := op, tier := tier), (updated_at, ingested_at)) FILTER (WHERE ingested_at < month) AS f,
                  arg_max(struct_pack(op := op, tier := tier), (updated_at, ingested_at)) AS l
           FROM m JOIN c ON updated_at < month GROUP BY ALL),
     v AS (SELECT month, account_id, f.tier AS tier, 1 AS first, 0 AS final FROM a WHERE f.op = 'upsert'
           UNION ALL SELECT month, account_id, l.tier, 0, 1 FROM a WHERE l.op = 'upsert'),
     g AS (SELECT month, account_id, tier, sum(first) AS first, sum(final) AS final FROM v GROUP BY ALL)
SELECT CAST(month AS DATE), tier, CAST(sum(first) AS BIGINT), CAST(sum(final) AS BIGINT), count(*) FILTER (WHERE first != final)
FROM g GROUP BY ALL
"""
