"""A file layout in which filters on any of several columns skip most files.

Sorting by one column helps filters on that column alone. Here each column's
values are first replaced by their rank among equal parts of the rows, so that
skewed values spread evenly, and the bits of the ranks are interleaved (Z-order).
Rows that are near each other in every column then share a file, and the least
and greatest values that Parquet keeps for each file rule out most of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a column's rows, as a power of two.
RANK_BITS = 6


def rank_bounds(df: DataFrame, columns: Sequence[str]) -> list[list]:
    """Values that cut each column's rows into equal parts; a fixed number of them reaches the driver."""
    cuts = [i / 2**RANK_BITS for i in range(1, 2**RANK_BITS)]
    numbers = [F.percentile_approx(_number(df, c), cuts, 10_000).alias(c) for c in columns]
    return [list(found or []) for found in df.agg(*numbers).first()]


def _number(df: DataFrame, column: str) -> Column:
    """The column, or for dates and times the number behind them."""
    kind = df.schema[column].dataType.typeName()
    if kind == "date":
        return F.unix_date(column)
    if kind == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))
    return F.unix_micros(column) if kind == "timestamp" else F.col(column)


def interleaved_ranks(df: DataFrame, columns: Sequence[str]) -> Column:
    """Place of each row on the Z-curve through the ranks of numbers, dates or times; NULL ranks first."""
    place = F.lit(0)
    for i, (column, bounds) in enumerate(zip(columns, rank_bounds(df, columns))):
        # Found by halving: each bit of the rank costs one comparison.
        value, cuts, rank = _number(df, column), F.array(*map(F.lit, bounds)), F.lit(0)
        for bit in reversed(range(RANK_BITS)) if bounds else ():
            above = F.coalesce(value >= F.get(cuts, rank + (1 << bit) - 1), F.lit(False))
            rank = rank + F.when(above, 1 << bit).otherwise(0)
            place = place + F.when(above, 1 << (bit * len(columns) + i)).otherwise(0)
    return place


def interleaved(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Rows in ``files`` partitions of about equal size along the curve, ready to be written as one file each.

    Rows at one place are split by a hash, so a value with very many rows has no file of its own to fill.
    """
    place = interleaved_ranks(df, columns)
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.repartitionByRange(files, place, *columns, spread).sortWithinPartitions(*columns)


def files_needed(table: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """For each value of each filtered expression: its rows, and the files whose range of values it lies in.

    The ranges are one row a file. They are taken from the stored rows, so they
    show what a reader can skip.
    """
    found = []
    for name, value in filters.items():
        rows = table.select(value.alias("value"), F.col("_metadata.file_path").alias("file"))
        files = rows.groupBy("file").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        values = rows.where("value is not null").groupBy("value").agg(F.count("*").alias("n_rows"))
        needed = values.join(files, F.col("value").between(F.col("least"), F.col("greatest"))).groupBy("value", "n_rows")
        found.append(
            needed.agg(F.count("*").alias("n_files")).select(
                F.lit(name).alias("filter_column"), F.col("value").cast("string").alias("filter_value"), "n_rows", "n_files"
            )
        )
    total = table.select("_metadata.file_path").distinct().count()
    return reduce(DataFrame.union, found).withColumn("n_files_total", F.lit(total).cast("long"))
