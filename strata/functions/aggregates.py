"""Aggregate functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bool_or(value: Column | str) -> Column:
    """True if any value is true, false if all non-NULL are false, NULL if all NULL."""
    return F.bool_or(_col(value))


def any_value(value: Column | str) -> Column:
    """Any one value of the group."""
    return F.any_value(_col(value))


def listagg(value: Column | str, delimiter: str = ",") -> Column:
    """The group's values joined with a delimiter, in no set order."""
    return F.listagg(_col(value), F.lit(delimiter))


def listagg_ordered(value: Column | str, delimiter: str = ",") -> Column:
    """The group's values joined in ascending binary order."""
    return F.array_join(F.sort_array(F.collect_list(_col(value))), delimiter)


def listagg_limit(value: Column | str, delimiter: str, limit_num: int) -> Column:
    """At most ``limit_num`` of the group's distinct values joined with a delimiter.

    The first ``limit_num`` in ascending order are kept. For very large groups
    prefer ``strata.operators.rollup.first_n_joined``, which ranks values with
    a window before collecting so no group state grows past ``limit_num``.
    """
    v = _col(value)
    picked = F.slice(F.sort_array(F.collect_set(v)), 1, limit_num)
    return F.array_join(picked, delimiter)
