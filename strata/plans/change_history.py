"""Stored history that late changes enter at their own time.

A snapshot only ever ends the open version. A change that arrives after a newer
one would be lost, or would start a version too late. Here every change that has
arrived is kept with the time it holds until, deletes included, and a batch
rebuilds the sequence of the keys it touches. The result is that of changes
that all arrived in order.

Keys are spread over buckets, each a partition, and a batch rewrites only the
buckets that hold its keys. Their number is set when the table is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import latest_rows
from strata.plans.store import TableStore, partition_values

BUCKET = "key_bucket"
#: Changes in a bucket of a new table, about.
BUCKET_ROWS = 1_000_000
_BUCKETS = "strata.key_buckets"


def in_sequence(changes: DataFrame, key: Sequence[str], at: str, arrived: str) -> DataFrame:
    """One change for each key and time, the last that arrived, with ``valid_to``: the time of the key's next change."""
    order = Window.partitionBy(*key).orderBy(at)
    return latest_rows(changes, [*key, at], [arrived]).withColumn("valid_to", F.lead(at).over(order))


def bucket_count(changes: DataFrame) -> int:
    """Buckets for a table that is to hold these changes."""
    return -(-changes.count() // BUCKET_ROWS) or 1


def apply_changes(
    store: TableStore, name: str, batch: DataFrame, key: Sequence[str], at: str, arrived: str, buckets: int | None = None
) -> DataFrame:
    """Put a batch of changes in place, early or late; returns the history.

    ``buckets`` is for a table that isn't built yet; by default its size follows
    the first batch. Changes without a time are left out. Applying a batch again changes nothing.
    """
    batch = batch.where(F.col(at).isNotNull())
    exists = store.exists(name)
    if exists:
        buckets = int(store.properties(name)[_BUCKETS])
    elif buckets is None:
        buckets = bucket_count(batch)
    batch = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    if not exists:
        store.build_table(name, in_sequence(batch, key, at, arrived), partition_by=BUCKET)
        store.spark.sql(f"ALTER TABLE {store.qualified(name)} SET TBLPROPERTIES ('{_BUCKETS}' = '{buckets}')")
        return read_changes(store, name)
    touched = [v[BUCKET] for v in partition_values(batch, [BUCKET])]
    if touched:
        stored = store.read(name).where(F.col(BUCKET).isin(touched)).drop("valid_to")
        store.overwrite_partitions(name, in_sequence(stored.unionByName(batch), key, at, arrived))
    return read_changes(store, name)


def read_changes(store: TableStore, name: str) -> DataFrame:
    """The whole history, deletes included."""
    return store.read(name).drop(BUCKET)
