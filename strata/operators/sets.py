"""Set operations over relations of the same schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from strata.plans.schema import strip_nullability


class SchemaMismatchError(ValueError):
    """Raised when stacked relations differ in column names or types."""


def _signature(df: DataFrame) -> list[tuple[str, object]]:
    return [(f.name.lower(), strip_nullability(f.dataType)) for f in df.schema.fields]


def stack_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Concatenate same-schema relations, repeats kept, in the first one's column order.

    Relations whose names or types differ are an error; empty relations are
    skipped (each emptiness check reads at most one row); when all are empty
    the first one is returned.
    """
    if not tables:
        raise ValueError("stack_tables needs at least one relation")
    first = _signature(tables[0])
    for t in tables[1:]:
        if _signature(t) != first:
            raise SchemaMismatchError(
                f"cannot stack {t.schema.simpleString()} onto {tables[0].schema.simpleString()}"
            )
    non_empty = [t for t in tables if not t.isEmpty()]
    if not non_empty:
        return tables[0]
    return reduce(lambda a, b: a.unionByName(b), non_empty).select(*tables[0].columns)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` equal to no row of ``b`` (NULLs compare equal)."""
    return a.subtract(b)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both (NULLs compare equal)."""
    return a.intersect(b)
