"""Stored summaries (rollups) and how to keep them current.

A rollup is ``groupBy(keys).agg(...)`` stored as a table. Its measures here
are mergeable: counts and sums add, minima and maxima combine, so after an
append the summary of the new rows is merged into the stored one without
rescanning the table. A delete cannot be merged away, so after a
delete+insert the affected groups are recomputed from the table and replace
their old summary rows; groups left empty disappear.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_channel_measures(amount: str = "amount") -> dict[str, Column]:
    """The measures of the daily visit summary."""
    a = F.col(amount)
    return {
        "n_visits": F.count(F.lit(1)),
        "n_amount": F.count(a),
        "total_amount": F.sum(a).cast("decimal(22,2)"),
        "min_amount": F.min(a),
        "max_amount": F.max(a),
    }


# How each stored measure merges with another summary of the same group.
MERGE_RULES = {"n_visits": "sum", "n_amount": "sum", "total_amount": "sum", "min_amount": "min", "max_amount": "max"}


def rollup(df: DataFrame, keys: Sequence[Column | str], measures: dict[str, Column]) -> DataFrame:
    """Aggregate ``df`` by ``keys`` (or globally when there are none)."""
    aggs = [m.alias(n) for n, m in measures.items()]
    if not keys:
        return df.agg(*aggs)
    return df.groupBy(*keys).agg(*aggs)


def merge_summaries(a: DataFrame, b: DataFrame, keys: Sequence[str], rules: dict[str, str]) -> DataFrame:
    """Combine two summaries of the same shape group by group."""
    fn = {"sum": F.sum, "min": F.min, "max": F.max}
    merged = a.unionByName(b).groupBy(*keys).agg(
        *[fn[r](F.col(n)).cast(a.schema[n].dataType).alias(n) for n, r in rules.items()]
    )
    return merged.select(*a.columns)


def _key_cond(keys: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"__g{i}")) for i, k in enumerate(keys)])


def group_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct group keys, renamed ``__g0, __g1, ...`` for null-safe joins."""
    return df.select(*[F.col(k).alias(f"__g{i}") for i, k in enumerate(keys)]).distinct()


def recompute_groups(
    summary: DataFrame, table: DataFrame, affected: DataFrame, keys: Sequence[str], measures: dict[str, Column],
    key_exprs: dict[str, Column],
) -> DataFrame:
    """Replace the summary rows of the affected groups with fresh aggregates.

    ``affected`` holds the group keys (``__g*`` columns) touched by a write;
    only the table rows of those groups are re-aggregated.
    """
    keyed = table.select("*", *[e.alias(k) for k, e in key_exprs.items()]) if key_exprs else table
    rows = keyed.join(affected, _key_cond(keys), "left_semi")
    fresh = rollup(rows, keys, measures)
    kept = summary.join(affected, _key_cond(keys), "left_anti")
    return kept.unionByName(fresh.select(*summary.columns))


def first_n_joined(df: DataFrame, keys: Sequence[str], value: str, n: int, delimiter: str) -> DataFrame:
    """Per group, at most ``n`` distinct values (the smallest) joined with a delimiter.

    Values are ranked with a window before collecting, so no group state
    grows beyond ``n`` values. Columns: the keys, ``joined``, ``n_listed``.
    """
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(value)
    top = distinct.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    return top.groupBy(*keys).agg(
        F.array_join(F.sort_array(F.collect_list(value)), delimiter).alias("joined"),
        F.count(F.lit(1)).alias("n_listed"),
    )


def distinct_sketches(df: DataFrame, keys: Sequence[Column | str], value: str, lg_config_k: int = 14) -> DataFrame:
    """Per group, a mergeable HyperLogLog sketch of the distinct ``value``s."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_config_k).alias("sketch"))


def merge_sketches(a: DataFrame, b: DataFrame, keys: Sequence[str], sketch: str = "sketch") -> DataFrame:
    """Sketches of the groups of both; what both have seen counts once."""
    return a.unionByName(b).groupBy(*keys).agg(F.hll_union_agg(F.col(sketch)).alias(sketch))


def estimate(sketch: str = "sketch") -> Column:
    return F.hll_sketch_estimate(F.col(sketch)).cast("double")


def merged_estimate(sketches: DataFrame, sketch: str = "sketch") -> DataFrame:
    """Estimate over the union of all sketches (one row)."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch))).cast("double").alias("approx"))
