"""Loads by ranges of a column, in any order, with a record of what is loaded.

A single high-water mark misses rows that arrive late, below the mark. Here a
table keeps the ranges that its runs have loaded, in ``<name>__ranges``. A run
loads the rows of its range that no recorded range covers, so ranges may come
out of order, overlap or be asked for again, and each row is loaded once.

A run's rows are a partition of their own and the range is recorded after them.
Rows without a recorded range are those of a run that failed; readers don't see
them and the next run removes them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.store import TableStore

RUN = "run"
Range = tuple[_dt.datetime | None, _dt.datetime | None]


def uncovered(wanted: Range, loaded: Sequence[Range]) -> list[Range]:
    """Parts of a range that no loaded range covers. Starts are included, ends are not; None is unbounded."""
    first, last = _dt.datetime.min, _dt.datetime.max
    start, end = wanted[0] or first, wanted[1] or last
    gaps = []
    for low, high in sorted((a or first, b or last) for a, b in loaded):
        if start < min(low, end):
            gaps.append((start, min(low, end)))
        start = max(start, high)
    if start < end:
        gaps.append((start, end))
    return [(None if a == first else a, None if b == last else b) for a, b in gaps]


def _inside(column: str, part: Range) -> Column:
    """Rows in a range; those without a value are in ranges without a start."""
    start, end = (F.lit(str(t)).cast("timestamp_ntz") if t else None for t in part)
    before = F.lit(True) if end is None else F.col(column) < end
    return (before | F.col(column).isNull()) if start is None else (before & (F.col(column) >= start))


def loaded_ranges(store: TableStore, name: str) -> dict[int, Range]:
    """Range of every run that has succeeded; one small row each."""
    record = f"{name}__ranges"
    return {r[RUN]: (r.range_start, r.range_end) for r in store.read(record).collect()} if store.exists(record) else {}


def read_loaded(store: TableStore, name: str) -> DataFrame:
    """The rows of the runs that have succeeded."""
    return store.read(name).where(F.col(RUN).isin(list(loaded_ranges(store, name))))


def load_range(
    store: TableStore, name: str, source: DataFrame, column: str, run: int, start: _dt.datetime | None = None, end: _dt.datetime | None = None
) -> DataFrame:
    """Append the rows with ``column`` from ``start`` to before ``end`` that aren't loaded yet; return the table.

    ``run`` numbers the runs and names the rows that each brought. Giving a
    number again that has succeeded changes nothing.
    """
    done = loaded_ranges(store, name)
    if run in done:
        return read_loaded(store, name)
    if store.exists(name):
        kept = {f"{RUN}={n}" for n in done}
        failed = [p for p in store.list_partitions(name) if p not in kept]
        store.drop_partitions(name, [{RUN: int(p.split("=")[1])} for p in failed])
    gaps = uncovered((start, end), list(done.values()))
    wanted = reduce(lambda a, b: a | b, [_inside(column, gap) for gap in gaps], F.lit(False))
    rows = source.where(wanted).withColumn(RUN, F.lit(run))
    if store.exists(name):
        store.append(name, rows)
    else:
        store.build_table(name, rows, partition_by=RUN)
    record = store.spark.createDataFrame([(run, start, end)], f"{RUN} int, range_start timestamp_ntz, range_end timestamp_ntz")
    if store.exists(f"{name}__ranges"):
        store.append(f"{name}__ranges", record)
    else:
        store.build_table(f"{name}__ranges", record)
    return read_loaded(store, name)
