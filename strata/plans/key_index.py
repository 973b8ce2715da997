"""An index from keys to the partitions that hold them.

A delete+insert must find its keys' old rows, which may lie in any partition.
Without an index that reads the key of every row of the table. The index is a
narrow table of distinct keys with their partitions, in files that each cover a
small range of keys, so that a lookup reads only the ranges that a batch has.

``TableStore`` adds the keys of every write before it writes, so the index
always names at least the partitions that hold a key. Entries of rows that have
moved away stay until the table is built anew; a delete+insert looks into the
partitions that the index names before it rewrites them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from strata.plans.store import TableStore

_INDEX, _KEY = "strata.key_index", "strata.index_key"


def index_of(store: TableStore, name: str) -> tuple[str, list[str]] | None:
    """The index table and the key of a table that has an index."""
    found = store.properties(name) if store.partition_columns(name) else {}
    return (found[_INDEX], found[_KEY].split(",")) if _INDEX in found else None


def _entries(store: TableStore, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct keys of ``rows`` with their partitions, in ranges of keys. A NULL in a key matches nothing and is left out."""
    columns = [F.col(f"`{c}`") for c in dict.fromkeys([*key, *store.partition_columns(name)])]
    return rows.select(*columns).dropna(subset=list(key)).distinct().repartitionByRange(*key).sortWithinPartitions(*key)


def build_index(store: TableStore, name: str, key: Sequence[str]) -> None:
    """Index a stored table by key columns."""
    index = f"keys_{uuid.uuid4().hex[:12]}"
    _entries(store, name, store.read(name), key).write.format("parquet").saveAsTable(store.qualified(index))
    text = f"'{_INDEX}' = '{index}', '{_KEY}' = '{','.join(key)}'"
    store.spark.sql(f"ALTER TABLE {store.qualified(name)} SET TBLPROPERTIES ({text})")


def add_keys(store: TableStore, name: str, rows: DataFrame) -> None:
    """Note the keys of rows that are about to be written, if the table has an index."""
    if found := index_of(store, name):
        _entries(store, name, rows, found[1]).write.insertInto(store.qualified(found[0]))


def partitions_holding(store: TableStore, name: str, batch: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Partitions that may hold the batch's keys, found without reading the table; None without an index on this key."""
    found = index_of(store, name)
    if not found or found[1] != list(key):
        return None
    ranges = batch.agg(*[f(F.col(f"`{k}`")) for k in key for f in (F.min, F.max)]).first()
    near = [F.col(f"`{k}`").between(F.lit(ranges[2 * i]), F.lit(ranges[2 * i + 1])) for i, k in enumerate(key)]
    entries = store.read(found[0]).where(reduce(lambda a, b: a & b, near))
    held = entries.join(batch.select(*[f"`{k}`" for k in key]).distinct(), list(key), "left_semi")
    return held.select(*store.partition_columns(name)).distinct()
