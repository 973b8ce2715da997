"""The snapshot materialization: keep type-2 history in a stored table.

The history table is partitioned by ``closed_by_run``: the time of the run
that closed a version, NULL while it is open. Closed versions never change,
so a run writes only two partitions in one dynamic-overwrite job: the open
versions (at most one per key) and the versions this run closed. A run
therefore costs in proportion to the number of keys, not to the length of the
history, and it commits all or nothing: a failed run leaves the history as it
was, and re-running it is safe.

Frequent runs over many keys can name the keys that may have changed since the
last run. Their history is kept as a log of the versions that each run opened or
closed (``strata.plans.run_log``), so a run writes in proportion to its changes.

The run time is an argument, never read from the clock, so runs are
reproducible and can be replayed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators import history as h
from strata.plans.run_log import RUN, current_rows, log_run
from strata.plans.store import TableStore

CLOSED_BY = "closed_by_run"


def history_schema_frame(source: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """An empty history: the tracked columns, then updated_at, valid_from, valid_to, scd_id."""
    return source.limit(0).select(
        *[F.col(c) for c in tracked],
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(None).cast("string").alias("scd_id"),
    )


def read_history(store: TableStore, name: str) -> DataFrame:
    """All versions, without the partition column."""
    if store.partition_columns(name) == [RUN]:
        return current_rows(store, name, ["scd_id"])
    return store.read(name).drop(CLOSED_BY)


def snapshot_change_set(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    run_ts: _dt.datetime,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """(open versions, change set) of one run; both start empty when the table is absent."""
    if store.kind(name) == "table":
        open_ = store.read(name).where(F.col(CLOSED_BY).isNull()).drop(CLOSED_BY)
    else:
        open_ = history_schema_frame(source, tracked)
    return open_, h.snapshot_changes(open_, source, key, tracked, run_ts, **options)


def apply_change_set(store: TableStore, name: str, changes: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Merge a change set into the stored history; returns the history.

    Named open versions are closed, inserts whose version id is new are
    added; closed versions are never touched, so applying a change set twice
    changes nothing. ``run_ts`` labels the partition of the versions closed
    here (by default the latest closing time in the change set).
    """
    inserts = changes.where(F.col("change_type") == "insert").dropDuplicates(["scd_id"])
    meta = ["updated_at", "valid_from", "valid_to", "scd_id"]
    if store.kind(name) != "table":
        order = [c for c in changes.columns if c != "change_type" and c not in meta]
        rows = inserts.select(*order, *meta, F.lit(None).cast("timestamp_ntz").alias(CLOSED_BY))
        store.build_table(name, rows, partition_by=CLOSED_BY)
        return read_history(store, name)

    stored = store.read(name)
    columns = [c for c in stored.columns if c != CLOSED_BY]
    open_ = stored.where(F.col(CLOSED_BY).isNull()).drop(CLOSED_BY)
    closes = (
        changes.where(F.col("change_type").isin("update", "delete"))
        .groupBy("scd_id").agg(F.min("valid_to").alias("__close"))
        .withColumnRenamed("scd_id", "__x_id")
    )
    if run_ts is None:
        run_ts = closes.agg(F.max("__close")).first()[0]
    label = F.lit(str(run_ts) if run_ts is not None else None).cast("timestamp_ntz")
    versions = open_.join(closes, F.col("scd_id") == F.col("__x_id"), "left").select(
        *[F.col("__close").alias(c) if c == "valid_to" else F.col(f"`{c}`") for c in columns],
        F.when(F.col("__x_id").isNotNull(), label).alias(CLOSED_BY),
    )
    known = stored.select(F.col("scd_id").alias("__k_id"))
    fresh = inserts.join(known, F.col("scd_id") == F.col("__k_id"), "left_anti").select(
        *columns, F.lit(None).cast("timestamp_ntz").alias(CLOSED_BY)
    )
    # A run may be repeated with rows that came late: what it closed before stays closed.
    closed_before = stored.where(F.col(CLOSED_BY) == label)
    rows = versions.unionByName(fresh).unionByName(closed_before)
    _write_versions(store, name, rows)
    return read_history(store, name)


def _write_versions(store: TableStore, name: str, rows: DataFrame) -> None:
    """Replace the open partition and the run's own with ``rows``."""
    # Count the open versions while writing them: if none remain, the open
    # partition is not rewritten by the overwrite and must be dropped.
    seen = Observation("snapshot_open_rows")
    store.overwrite_partitions(name, rows.observe(seen, F.count_if(F.col(CLOSED_BY).isNull()).alias("n_open")))
    if seen.get["n_open"] == 0:
        store.drop_partitions(name, [{CLOSED_BY: None}])


def _advance(key: Sequence[str], columns: Sequence[str], strategy: str, updated_at: str, check_cols: Sequence[str], deletes: bool) -> str:
    """SQL for the partitions that a run writes: all open versions after it, and those that it closes.

    One join pairs the source's rows with the open versions. As text it takes
    a fraction of the calls that the same plan needs when built column by column.
    """
    if strategy == "timestamp":
        stamp, differs = f"s.`{updated_at}`", f"s.`{updated_at}` > o.updated_at"
    elif strategy == "check" and check_cols:
        stamp, differs = "timestamp_ntz'{run}'", "NOT (" + " AND ".join(f"s.`{c}` <=> o.`{c}`" for c in check_cols) + ")"
    else:
        raise ValueError("the check strategy needs check_cols" if strategy == "check" else f"unknown snapshot strategy {strategy!r}")
    keys, names = ", ".join(f"`{k}`" for k in key), ", ".join(f"cast(`{k}` as string)" for k in key)
    old = {c: f"o.`{c}`" for c in columns} | {"valid_to": "closed", CLOSED_BY: "if(closed is null, null, timestamp_ntz'{run}')"}
    parts = [f"coalesce(regexp_replace(cast(s.`{k}` as string), r'([\\\\|])', r'\\\\$1'), r'\\N')" for k in key]
    new = {c: f"s.`{c}`" for c in columns} | {
        "updated_at": "stamp",
        "valid_from": "stamp",
        "valid_to": "cast(null as timestamp_ntz)",
        "scd_id": f"md5(concat_ws('|', {', '.join(parts)}, coalesce(cast(stamp as string), '')))",
        CLOSED_BY: "cast(null as timestamp_ntz)",
    }
    # Only a key that had left can come back with a version that was closed before.
    closed = f"(SELECT scd_id FROM {{stored}} WHERE {CLOSED_BY} IS NOT NULL)"
    known = f"LEFT ANTI JOIN {closed} c ON returned AND v.scd_id = c.scd_id" if deletes else ""
    version = lambda fields: "named_struct(" + ", ".join(f"'{c}', {fields[c]}" for c in [*columns, CLOSED_BY]) + ")"
    return f"""
WITH given AS (
  SELECT {keys}, if(count(*) > 1, raise_error(concat('the snapshot source has several rows for the key ', concat_ws(', ', {names}))),
         first(struct(*))) AS s FROM {{source}} GROUP BY {keys}),
paired AS (
  SELECT s, o, cast({stamp} as timestamp_ntz) AS stamp, s is not null AND o is not null AND {differs} AS changed
  FROM given g FULL JOIN (SELECT {keys}, struct(*) AS o FROM {{stored}} WHERE {CLOSED_BY} IS NULL) h ON {" AND ".join(f"g.`{k}` = h.`{k}`" for k in key)}),
ended AS (
  SELECT *, CASE WHEN changed THEN stamp {"WHEN s is null THEN timestamp_ntz'{run}'" if deletes else ""} END AS closed FROM paired),
versions AS (
  SELECT s is not null AND o is null AS returned, explode(array_compact(array(
    if(o is null, null, {version(old)}), if(s is not null AND (o is null OR changed), {version(new)}, null)))) AS v FROM ended)
SELECT v.* FROM versions {known}
UNION ALL
SELECT {", ".join(f"`{c}`" for c in [*columns, CLOSED_BY])} FROM {{stored}} WHERE {CLOSED_BY} = timestamp_ntz'{{run}}'
"""


def _logged_versions(store: TableStore, name: str, changed: DataFrame, key: Sequence[str], run_ts: _dt.datetime) -> DataFrame:
    """Versions of the changed keys as they were before the run, with the run that closed each."""
    log = store.read(name)
    columns = ", ".join(f"`{c}`" for c in log.columns if c != RUN)
    same = " AND ".join(f"l.`{k}` = k.`{k}`" for k in key)
    sql = f"""
SELECT {columns}, if(valid_to is null, null, {RUN}) AS {CLOSED_BY} FROM (
  SELECT *, max({RUN}) OVER (PARTITION BY scd_id) AS newest
  FROM {{log}} l LEFT SEMI JOIN {{changed}} k ON {same} WHERE {RUN} < timestamp_ntz'{run_ts}')
WHERE {RUN} = newest
"""
    return store.spark.sql(sql, log=log, changed=changed)


def run_snapshot(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    run_ts: _dt.datetime,
    strategy: str = "timestamp",
    updated_at: str = "updated_at",
    check_cols: Sequence[str] | None = None,
    hard_deletes: bool = False,
    changed: DataFrame | None = None,
) -> DataFrame:
    """One snapshot run at ``run_ts``; returns the stored history.

    ``changed`` holds the distinct keys that may differ from the last run, and
    ``source`` then only needs their rows. Give it in all runs of a table or in none.
    """
    if changed is not None:
        if store.kind(name) == "table":
            stored = _logged_versions(store, name, changed, key, run_ts)
        else:
            stored = history_schema_frame(source, tracked).withColumn(CLOSED_BY, F.lit(None).cast("timestamp_ntz"))
        columns = [c for c in stored.columns if c != CLOSED_BY]
        sql = _advance(key, columns, strategy, updated_at, check_cols or [], hard_deletes).replace("{run}", str(run_ts))
        log_run(store, name, store.spark.sql(sql, source=source, stored=stored).drop(CLOSED_BY), run_ts)
        return read_history(store, name)
    if store.kind(name) == "table":
        stored = store.read(name)
        columns = [c for c in stored.columns if c != CLOSED_BY]
        sql = _advance(key, columns, strategy, updated_at, check_cols or [], hard_deletes).replace("{run}", str(run_ts))
        _write_versions(store, name, store.spark.sql(sql, source=source, stored=stored))
        return read_history(store, name)
    _, changes = snapshot_change_set(
        store, name, source, key, tracked, run_ts,
        strategy=strategy, updated_at=updated_at, check_cols=check_cols, hard_deletes=hard_deletes,
    )
    return apply_change_set(store, name, changes, run_ts)
