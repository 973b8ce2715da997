"""Bulk copy of files that carry their own column names and types: Parquet, ORC and JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.store import TableStore

FORMATS = ("parquet", "orc", "json")


def copy_files(
    store: TableStore,
    target: str,
    path: str,
    fmt: str,
    constants: Mapping[str, object] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the files under ``path`` to ``target`` by column name; return the table.

    A missing target is created with the files' own names and types. An existing
    one keeps its own: columns that the files lack become NULL, and others are
    dropped. A JSON value that does not fit its type
    fails the copy before any row is added. ``constants`` adds columns with the
    same value in every row, such as where the files came from.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; choose one of {', '.join(FORMATS)}")
    constants = constants or {}
    reader = store.spark.read.format(fmt).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    known = store.kind(target) == "table"
    if known and fmt == "json":
        # Text has no types of its own, so the target's are used to parse it.
        reader = reader.schema(store.schema(target))
    rows = reader.load(path).withColumns({name: F.lit(value) for name, value in constants.items()})
    if known:
        store.append(target, rows)
    else:
        store.build_table(target, rows)
    return store.read(target)
