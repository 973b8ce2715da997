"""Type-2 history (slowly changing dimensions) as pure transforms.

A history table holds one row per version: the tracked columns plus
``updated_at``, ``valid_from``, ``valid_to`` (NULL while the version is open)
and ``scd_id``, a deterministic id of (key, valid_from). Validity is
``[valid_from, valid_to)``.

A snapshot run has two steps:

1. ``snapshot_changes`` compares the current source rows with the open
   versions and emits a change set: ``insert`` rows carry new versions,
   ``update`` and ``delete`` rows name an open version (by ``scd_id``) and the
   time to close it.
2. ``merge_changes`` applies a change set: it closes the named versions that
   are still open and adds inserts whose ``scd_id`` is not yet present. Closed
   versions are never touched and known ids are skipped, so applying the same
   change set twice changes nothing.

Strategies: ``timestamp`` starts a version when a key is new or its
``updated_at`` advances (valid_from is the source's updated_at); ``check``
starts one when any checked column differs null-safely from the open version
(valid_from and updated_at are the run time). With ``hard_deletes`` an open
version whose key has left the source is closed at the run time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

META = ["updated_at", "valid_from", "valid_to", "scd_id"]


def scd_id(key: Sequence[str], valid_from: Column) -> Column:
    """Deterministic version id: MD5 of the key values and valid_from.

    Separators inside a key are escaped, and NULL is unlike any text, so different keys never share an id.
    """
    parts = [F.coalesce(F.regexp_replace(F.col(k).cast("string"), r"([\\|])", r"\\$1"), F.lit("\\N")) for k in key]
    return F.md5(F.concat_ws("|", *parts, F.coalesce(valid_from.cast("string"), F.lit(""))))


def latest_rows(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (compared left to right).

    A max over a struct that leads with the ordering columns: partial
    aggregation keeps one candidate per key per task before the shuffle.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in [*order, *rest]])
    return df.groupBy(*key).agg(F.max(packed).alias("__r")).select(*key, "__r.*").select(*df.columns)


def one_row_per_key(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows as they are; a key that two of them share is an error when the result is used."""
    rest = F.struct(*[F.col(f"`{c}`") for c in source.columns if c not in key])
    grouped = source.groupBy(*key).agg(F.first(rest).alias("__row"), F.count(F.lit(1)).alias("__n"))
    names = F.concat_ws(", ", *[F.col(k).cast("string") for k in key])
    message = F.concat(F.lit("the snapshot source has several rows for the key "), names)
    row = F.when(F.col("__n") > 1, F.raise_error(message)).otherwise(F.col("__row"))
    return grouped.select(*key, row.alias("__row")).select(*key, "__row.*").select(*source.columns)


def snapshot_changes(
    history: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    run_ts: _dt.datetime,
    strategy: str = "timestamp",
    updated_at: str = "updated_at",
    check_cols: Sequence[str] | None = None,
    hard_deletes: bool = False,
) -> DataFrame:
    """The change set of one snapshot run.

    ``source`` holds at most one row per key (the present keys) with the
    ``tracked`` columns and, for the timestamp strategy, ``updated_at``.
    Columns of the result: change_type, scd_id, valid_to (for closes) and the
    version columns (for inserts).
    """
    run = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    source = one_row_per_key(source, key)
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.select(
        *[F.col(k).alias(f"__o_{k}") for k in key],
        F.col("scd_id").alias("__o_scd_id"),
        F.col("updated_at").alias("__o_updated_at"),
        *[F.col(c).alias(f"__o_{c}") for c in (check_cols or [])],
    )
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__o_{k}") for k in key])
    joined = source.withColumn("__present", F.lit(True)).join(o, cond, "full" if hard_deletes else "left")
    present = F.col("__present").isNotNull()
    has_open = F.col("__o_scd_id").isNotNull()

    if strategy == "timestamp":
        new_from = F.col(updated_at)
        changed = has_open & (F.col(updated_at) > F.col("__o_updated_at"))
    elif strategy == "check":
        if not check_cols:
            raise ValueError("the check strategy needs check_cols")
        new_from = run
        differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in check_cols])
        changed = has_open & differs
    else:
        raise ValueError(f"unknown snapshot strategy {strategy!r}")

    def change(kind: str, id_: Column, closed: Column, version: dict[str, Column]) -> Column:
        fields = {"change_type": F.lit(kind), "scd_id": id_, "valid_to": closed.cast("timestamp_ntz"), **version}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    stamp = new_from.cast("timestamp_ntz")
    version = {**{c: F.col(c) for c in tracked}, "updated_at": stamp, "valid_from": stamp}
    types = {**{c: source.schema[c].dataType for c in tracked}, "updated_at": "timestamp_ntz", "valid_from": "timestamp_ntz"}
    blank = {c: F.lit(None).cast(t) for c, t in types.items()}
    start = F.when(present & (~has_open | changed), change("insert", scd_id(key, new_from), F.lit(None), version))
    close = F.when(present & changed, change("update", F.col("__o_scd_id"), new_from, blank)).when(
        ~present, change("delete", F.col("__o_scd_id"), run, blank)
    )
    return joined.select(F.explode(F.array_compact(F.array(start, close))).alias("change")).select("change.*")


def change_versions(log: DataFrame, key: Sequence[str], tracked: Sequence[str], op: str = "op") -> DataFrame:
    """Versions from a de-duplicated change log: one per upsert, closed by the next change."""
    w = Window.partitionBy(*key).orderBy("updated_at")
    nxt = log.select("*", F.lead("updated_at").over(w).alias("__next"))
    return nxt.where(F.col(op) != "delete").select(
        *[F.col(c) for c in tracked],
        F.col("updated_at").alias("valid_from"),
        F.col("__next").alias("valid_to"),
    )


def version_at(facts: DataFrame, versions: DataFrame, key: Sequence[str], at: str, picked: dict[str, str]) -> DataFrame:
    """Every row of ``facts`` with columns of the version that was valid at its time ``at``.

    ``picked`` maps new column names to columns of ``versions``; they are NULL
    where no version was valid. Versions of a key don't overlap, so no row is
    doubled.
    """
    v = versions.select(
        *[F.col(k).alias(f"__v_{k}") for k in key],
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        *[F.col(c).alias(name) for name, c in picked.items()],
    )
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__v_{k}") for k in key])
    valid = (F.col("__from") <= F.col(at)) & (F.col("__to").isNull() | (F.col(at) < F.col("__to")))
    return facts.join(v, same & valid, "left").select(*facts.columns, *picked)


def merge_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set: close named open versions, add inserts with new ids."""
    closes = changes.where(F.col("change_type").isin("update", "delete")).groupBy("scd_id").agg(
        F.min("valid_to").alias("__close")
    )
    closes = closes.withColumnRenamed("scd_id", "__c_scd_id")
    with_close = history.join(closes, F.col("scd_id") == F.col("__c_scd_id"), "left")
    closed = with_close.select(
        *[
            F.when(F.col("valid_to").isNull() & F.col("__close").isNotNull(), F.col("__close"))
            .otherwise(F.col("valid_to")).alias("valid_to")
            if c == "valid_to" else F.col(f"`{c}`")
            for c in history.columns
        ]
    )
    known = history.select(F.col("scd_id").alias("__k_scd_id"))
    fresh = (
        changes.where(F.col("change_type") == "insert")
        .join(known, F.col("scd_id") == F.col("__k_scd_id"), "left_anti")
        .select(*history.columns)
    )
    return closed.unionByName(fresh)
