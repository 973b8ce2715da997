"""Array constructors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_construct(inputs: list[Column | str] | None = None, data_type: str = "string") -> Column:
    """An array of the inputs; an empty list gives a typed empty array."""
    inputs = inputs or []
    if not inputs:
        return F.array().cast(f"array<{data_type}>")
    return F.array(*[_col(c) for c in inputs])


def array_append(array: Column | str, new_element: Column | str) -> Column:
    """The array with one element added at the end; NULL when the array is NULL."""
    return F.array_append(_col(array), _col(new_element))


def array_concat(array_1: Column | str, array_2: Column | str) -> Column:
    """The two arrays one after the other; NULL when either is NULL."""
    return F.concat(_col(array_1), _col(array_2))
