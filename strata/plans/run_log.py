"""Delete+insert for tables that many small batches update: batches are appended, and readers take the newest.

Each run's batch is one partition, named by the run's time. A row is current
if no later run brought rows with its key, which is what deleting the batch's
keys and inserting the batch would leave. A run costs as much as its batch,
whatever the table's size, and repeating a run replaces its own partition.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.schema import check_no_drift
from strata.plans.store import TableStore

RUN = "loaded_by_run"


def log_run(store: TableStore, name: str, batch: DataFrame, run_ts: _dt.datetime) -> None:
    """Write the batch of one run. Columns that differ from the stored ones are an error."""
    rows = batch.withColumn(RUN, F.lit(str(run_ts)).cast("timestamp_ntz"))
    if store.kind(name) != "table":
        store.build_table(name, rows, partition_by=RUN)
        return
    check_no_drift(rows.schema, store.schema(name))
    store.overwrite_partitions(name, rows)


def last_run(store: TableStore, name: str, before: _dt.datetime | None = None) -> _dt.datetime | None:
    """Time of the last run that wrote rows, of those before a time if one is given."""
    names = store.list_partitions(name) if store.kind(name) == "table" else []
    # Colons are escaped in partition names.
    runs = (_dt.datetime.fromisoformat(n.split("=", 1)[1].replace("%3A", ":")) for n in names)
    return max((r for r in runs if before is None or r < before), default=None)


def high_water_mark(store: TableStore, name: str, column: str) -> object | None:
    """Largest stored value of a column that grows from run to run, read from the last run's partition alone."""
    last = last_run(store, name)
    if last is None:
        return None
    newest = store.read(name).where(F.col(RUN) == F.lit(str(last)).cast("timestamp_ntz"))
    return newest.agg(F.max(column)).first()[0]


def current_rows(store: TableStore, name: str, key: Sequence[str]) -> DataFrame:
    """The table as delete+insert on ``key`` would have left it."""
    newest = F.max(RUN).over(Window.partitionBy(*key))
    return store.read(name).withColumn("__newest", newest).where(F.col(RUN) == F.col("__newest")).drop("__newest", RUN)
