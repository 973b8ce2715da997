"""Summaries whose minima and maxima survive deletes.

A count or a sum can take a withdrawn value back; a minimum can't, since it
doesn't know what came next. So a summary keeps the ``KEPT`` least and greatest
distinct values of each group with how often they occur. A withdrawn minimum
gives way to the next one. Only when a group has used up its kept values does it
have to be built from its rows again (``exhausted``).

A summary has the group's columns, ``n_rows``, ``n_values``, ``total``, ``ends``
(the kept values: ``side`` 1 for the least and -1 for the greatest, ``place``, the
value times the side, and ``n``) and ``bounds`` (for each side the place up to
which every value of the group is kept, without an entry if all are).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.rollup import _key_cond

KEPT = 16


def _renamed(df: DataFrame, keys: Sequence[str], *others: str) -> DataFrame:
    return df.select(*[F.col(k).alias(f"__g{i}") for i, k in enumerate(keys)], *others)


def _places(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """How the count of each value changes, on both sides."""
    counts = changes.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("sign").alias("n")).where("n != 0")
    sides = counts.select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("side"))
    return sides.select(*keys, "side", F.when(F.col("side") == 1, F.col(value)).otherwise(-F.col(value)).alias("place"), "n")


def summary_after(changes: DataFrame, keys: Sequence[str], value: str, before: DataFrame | None = None) -> DataFrame:
    """The summary after rows came (``sign`` 1) and went (``sign`` -1); groups without rows are gone."""
    sign, amount = F.col("sign"), F.col(value)
    kind = changes.schema[value].dataType
    totals = changes.groupBy(*keys).agg(
        F.sum(sign).alias("n_rows"),
        F.coalesce(F.sum(F.when(amount.isNotNull(), sign)), F.lit(0)).alias("n_values"),
        F.coalesce(F.sum(F.when(sign == 1, amount).otherwise(-amount)), F.lit(0)).alias("total"),
    )
    places = _places(changes, keys, value).withColumn("bound", F.lit(None).cast(kind))
    if before is not None:
        sums = ["n_rows", "n_values", "total"]
        kept = before.select(*keys, *sums).union(totals).groupBy(*keys)
        totals = kept.agg(*[F.sum(c).cast(before.schema[c].dataType).alias(c) for c in sums])
        # Values beyond the bound of their group aren't kept, so their changes don't matter.
        joined = places.drop("bound").join(_renamed(before, keys, "bounds"), _key_cond(keys), "left")
        places = joined.select(*keys, "side", "place", "n", F.col("bounds")[F.col("side")].alias("bound")).where("bound is null or place <= bound")
        stored = before.select(*keys, "bounds", F.inline("ends"))
        places = places.union(stored.select(*keys, "side", "place", "n", F.col("bounds")[F.col("side")]))
    counts = places.groupBy(*keys, "side", "place").agg(F.sum("n").alias("n"), F.max("bound").alias("bound")).where("n != 0")
    order = Window.partitionBy(*keys, "side").orderBy("place")
    nearest = counts.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= KEPT + 1)
    # One more value than is kept shows that there are others, so the last kept one becomes the bound.
    sides = nearest.groupBy(*keys, "side").agg(
        F.collect_list(F.when(F.col("nth") <= KEPT, F.struct("side", "place", "n"))).alias("ends"),
        F.when(F.max("nth") > KEPT, F.max(F.when(F.col("nth") <= KEPT, F.col("place")))).otherwise(F.max("bound")).alias("bound"),
    )
    bounds = F.map_from_entries(F.collect_list(F.when(F.col("bound").isNotNull(), F.struct("side", "bound"))))
    ends = _renamed(sides.groupBy(*keys).agg(F.flatten(F.collect_list("ends")).alias("ends"), bounds.alias("bounds")), keys, "ends", "bounds")
    return totals.where("n_rows != 0").join(ends, _key_cond(keys), "left").select(*totals.columns, "ends", "bounds")


def _end(side: int) -> Column:
    return F.array_min(F.transform(F.filter("ends", lambda e: e["side"] == side), lambda e: e["place"]))


def exhausted() -> Column:
    """Whether a group has values but none left that is known to be its least or greatest."""
    return (F.col("n_values") > 0) & (_end(1).isNull() | _end(-1).isNull())


def rebuilt(summary: DataFrame, rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The summary with exhausted groups built from ``rows``, of which only theirs are used."""
    groups = _renamed(summary.where(exhausted()), keys)
    theirs = rows.join(groups, _key_cond(keys), "left_semi").withColumn("sign", F.lit(1))
    fresh = summary_after(theirs, keys, value)
    return summary.where(~exhausted()).unionByName(fresh.select(*[F.col(c).cast(summary.schema[c].dataType) for c in summary.columns if c in fresh.columns]), allowMissingColumns=True)


def least_and_greatest() -> tuple[Column, Column]:
    return _end(1), -_end(-1)
