"""Data tests, constraint reports, relation diffs and freshness checks.

A data test is any DataFrame whose rows are failures. ``test_summary`` reduces
it to one row: the failure count and two threshold flags. Thresholds are SQL
comparison tails such as ``'!= 0'`` or ``'> 1000'``. When ``fail_calc`` is
NULL the count reports 0 but the flags compare the raw value, so both are then
``'false'``. The flags are the strings ``'true'`` and ``'false'``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import elapsed_micros


def test_summary(
    failing: DataFrame,
    fail_calc: str = "count(*)",
    warn_if: str = "!= 0",
    error_if: str = "!= 0",
    limit: int | None = None,
) -> DataFrame:
    """One row: failures, should_warn, should_error.

    With ``limit`` the failing rows are capped before they are counted.
    """
    rows = failing.limit(limit) if limit is not None else failing
    calc = rows.agg(F.expr(fail_calc).alias("__fail"))

    def flag(cond: str) -> Column:
        return F.when(F.expr(f"__fail {cond}"), F.lit("true")).otherwise(F.lit("false"))

    return calc.select(
        F.coalesce(F.col("__fail"), F.lit(0)).cast("bigint").alias("failures"),
        flag(warn_if).alias("should_warn"),
        flag(error_if).alias("should_error"),
    )


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows with NULL in ``column``."""
    return df.where(F.col(column).isNull())


def accepted_values_failures(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose non-NULL value is outside ``values`` (exact comparison)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def accepted_values_report(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """One row per offending value: value_field and n_records."""
    return (
        accepted_values_failures(df, column, values)
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def unique_report(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with n_records (does not block writes)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (an anti join)."""
    keys = parent.select(F.col(parent_column).alias("__parent")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__parent"), "left_anti")


def _tagged_groups(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row counts of each distinct row on both sides, in one shuffle.

    Grouping compares NULLs as equal, so this is a null-safe full match of
    whole rows. Partial aggregation collapses repeats before the shuffle.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    left = a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
    right = b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    return left.unionByName(right).groupBy(*columns).agg(
        F.sum("__a").alias("__na"), F.sum("__b").alias("__nb")
    )


def relation_diff(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: row_count_difference (rows of a minus rows of b) and num_mismatched.

    num_mismatched counts the rows of either side with no null-safe match on
    the other, each repeat counted. It is not a bag difference: {x,x,y}
    against {x,y,y} gives 0 and 0.
    """
    columns = list(columns or a.columns)
    g = _tagged_groups(a, b, columns)
    return g.agg(
        (F.sum("__na") - F.sum("__nb")).cast("bigint").alias("row_count_difference"),
        F.sum(F.when(F.col("__nb") == 0, F.col("__na")).when(F.col("__na") == 0, F.col("__nb")).otherwise(0))
        .cast("bigint")
        .alias("num_mismatched"),
    ).select(
        F.coalesce("row_count_difference", F.lit(0)).alias("row_count_difference"),
        F.coalesce("num_mismatched", F.lit(0)).alias("num_mismatched"),
    )


def relation_diff_by(
    a: DataFrame, b: DataFrame, by: Column, by_name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """relation_diff broken down by an expression of the compared columns.

    One row per value of ``by``: rows_a, rows_b, only_a, only_b.
    """
    columns = list(columns or a.columns)
    g = _tagged_groups(a, b, columns)
    return g.groupBy(by.alias(by_name)).agg(
        F.sum("__na").cast("bigint").alias("rows_a"),
        F.sum("__nb").cast("bigint").alias("rows_b"),
        F.sum(F.when(F.col("__nb") == 0, F.col("__na")).otherwise(0)).cast("bigint").alias("only_a"),
        F.sum(F.when(F.col("__na") == 0, F.col("__nb")).otherwise(0)).cast("bigint").alias("only_b"),
    )


def freshness(
    df: DataFrame,
    source_name: str,
    loaded_at: str,
    as_of: _dt.datetime,
    warn_after: _dt.timedelta,
    error_after: _dt.timedelta,
) -> DataFrame:
    """One row: source_name, max_loaded_at, age_seconds (floor) and status."""
    as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.floor(elapsed_micros(F.col("max_loaded_at"), as_of_col) / 1_000_000).cast("bigint")
    status = (
        F.when(F.col("age_seconds") > int(error_after.total_seconds()), F.lit("error"))
        .when(F.col("age_seconds") > int(warn_after.total_seconds()), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return (
        newest.select(F.lit(source_name).alias("source_name"), "max_loaded_at", age.alias("age_seconds"))
        .withColumn("status", status)
    )


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is NULL or occurs in more than one row (primary key check)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    null_key = reduce(lambda x, y: x | y, [F.col(k).isNull() for k in keys])
    dup_keys = counts.where(F.col("__n") > 1).drop("__n")
    cond = reduce(lambda x, y: x & y, [df[k].eqNullSafe(dup_keys[k]) for k in keys])
    dups = df.join(dup_keys, cond, "left_semi")
    return dups.unionByName(df.where(null_key).join(dup_keys, cond, "left_anti"))


def count_violations(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per named check: constraint_name and violations (its row count)."""
    parts = [rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(n).alias("constraint_name"), "violations")
             for n, rows in checks.items()]
    return reduce(lambda x, y: x.unionByName(y), parts)
