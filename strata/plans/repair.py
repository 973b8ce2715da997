"""Bring a stored copy of a table in line with the original, rewriting only what differs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.digests import changed_rows, differing, row_changes
from strata.plans.incremental import check_rewritten, in_partitions, partition_files, replace_partitions
from strata.plans.store import TableStore, partition_values

PART = "key_part"
#: Rows in a part of a new copy, about.
PART_ROWS = 1_000_000
#: A small copy still has some parts; a large one has no more than a catalog lists quickly.
LEAST_PARTS, MOST_PARTS = 16, 10_000


def key_ranges(rows: DataFrame, key: str) -> Column:
    """Ranges of equal width over a whole-number key; keys outside those of ``rows`` have ranges of their own."""
    n, least, greatest = rows.agg(F.count("*"), F.min(key), F.max(key)).first()
    parts = max(LEAST_PARTS, min(-(-n // PART_ROWS), MOST_PARTS))
    width = ((greatest or 0) - (least or 0)) // parts + 1
    return F.expr(f"(CAST(`{key}` AS DECIMAL(20, 0)) - {least or 0}) div {width}")


def store_copy(store: TableStore, name: str, rows: DataFrame, part: Column) -> DataFrame:
    """Store rows in parts, which a repair rewrites one by one."""
    return store.build_table(name, rows.withColumn(PART, part), partition_by=PART)


def repair_copy(store: TableStore, name: str, original: DataFrame, part: Column, changes_table: str) -> DataFrame:
    """Make the copy hold the rows of ``original``, repeats included; returns the changes, stored as ``changes_table``.

    ``part`` is the expression that the copy was stored with. Parts without
    differences aren't rewritten. Both that and the repaired rows are checked.
    """
    columns = original.columns
    original, by = original.withColumn(PART, part), {PART: F.col(PART)}
    wrong = partition_values(differing(original, store.read(name), columns, by), [PART])
    if not wrong:
        return store.build_table(changes_table, row_changes(original.limit(0), store.read(name).limit(0), columns))
    inside = in_partitions([PART], wrong)
    changes = store.build_table(changes_table, row_changes(original.where(inside), store.read(name).where(inside), columns))

    before_name, before = store.stage(partition_files(store, name), "files")
    try:
        repaired = changed_rows(store.read(name).where(inside), changes, columns).withColumn(PART, part)
        replace_partitions(store, name, wrong, repaired)
        allowed = store.spark.createDataFrame([(p[PART],) for p in wrong], f"{PART} long")
        check_rewritten(before, partition_files(store, name), allowed)
    finally:
        store.drop(before_name)
    left = partition_values(differing(original, store.read(name), columns, by), [PART])
    if left:
        raise RuntimeError(f"table {name} still differs from the original in parts {left[:5]}")
    return changes
