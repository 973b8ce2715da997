"""Materializations beyond a plain build: contracts, constraints, updates.

``strata.plans.store.TableStore`` does the staged writes; these helpers add
the checks that gate them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.schema import ContractColumn, NotNullViolation, enforce_contract, guard_not_null, null_counts
from strata.plans.store import TableStore


def build_under_contract(
    store: TableStore,
    name: str,
    model: DataFrame,
    contract: Sequence[ContractColumn | tuple],
    partition_by: str | Sequence[str] | None = None,
    cluster_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Check the model against its contract, then build in declared column order.

    A name or type mismatch raises before anything is written; a NULL in a
    not-null column fails the staged write, so the old table stays intact.
    """
    checked = enforce_contract(model, contract)
    return store.build_table(name, checked, partition_by=partition_by, cluster_by=cluster_by)


def view_under_contract(
    store: TableStore, name: str, select_sql: str, contract: Sequence[ContractColumn | tuple]
) -> DataFrame:
    """Create or replace a view whose names and types match its contract, in declared order.

    A mismatch raises before the old view is touched. A view stores no rows, so
    not-null columns are checked where its rows are written.
    """
    checked = enforce_contract(store.spark.sql(select_sql), contract)
    columns = ", ".join(f"`{c}`" for c in checked.columns)
    return store.build_view(name, f"SELECT {columns} FROM ({select_sql})")


def build_not_null(
    store: TableStore,
    name: str,
    model: DataFrame,
    not_null: Sequence[str],
    partition_by: str | Sequence[str] | None = None,
    cluster_by: str | Sequence[str] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Build with not-null constraints; return the table and the NULL counts.

    The counts come from one aggregate pass. Any NULL raises
    ``NotNullViolation`` before the write starts; the write itself also
    carries the check, so rows changing underneath cannot slip through.
    """
    counts = {r["column_name"]: r["null_rows"] for r in null_counts(model, not_null).collect()}
    if any(counts.values()):
        raise NotNullViolation(counts)
    out = store.build_table(name, guard_not_null(model, not_null), partition_by=partition_by, cluster_by=cluster_by)
    return out, counts


def update_table(
    store: TableStore, name: str, assignments: Mapping[str, Column], where: Column | str
) -> DataFrame:
    """Set columns on the rows matching ``where``, as a staged rewrite.

    Parquet tables have no row-level UPDATE, so the table is rewritten once
    with ``CASE WHEN`` expressions; other rows and columns are unchanged.
    """
    cond = F.expr(where) if isinstance(where, str) else where
    current = store.read(name)
    cols = []
    for f in current.schema.fields:
        if f.name in assignments:
            new = assignments[f.name].cast(f.dataType)
            cols.append(F.when(F.coalesce(cond, F.lit(False)), new).otherwise(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return store.rewrite(name, current.select(*cols))


def build_empty(store: TableStore, name: str, model: DataFrame, **layout) -> DataFrame:
    """Build the model's table with its full schema and no rows (a dry run)."""
    return store.build_table(name, model.limit(0), **layout)


def swap_kind(store: TableStore, name: str, kind: str, model: DataFrame | None = None,
              select_sql: str | None = None, **layout) -> DataFrame:
    """Materialize a model as ``kind`` ('table' or 'view') under one name.

    The relation of the other kind is dropped, so exactly one relation of the
    requested kind holds the name afterwards.
    """
    if kind == "view":
        if select_sql is None:
            raise ValueError("a view needs its SELECT text")
        return store.build_view(name, select_sql)
    if kind == "table":
        df = model if model is not None else store.spark.sql(select_sql)
        return store.build_table(name, df, **layout)
    raise ValueError(f"unknown materialization {kind!r}")
