"""Records of delimited text that run over several lines.

A line break ends a record only where an even number of quotes precedes it in
the file. That number is carried across the splits that Spark reads a file in:
each split counts its own quotes, the small table of those counts tells with
which parity every split begins, and only then are lines put together. A large
file is thus read in parallel, and its records don't depend on where it is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.delimited import Dialect, text_with_position


def read_records(
    spark: SparkSession, paths: str | Sequence[str], dialect: Dialect, file_column: str = "file_url"
) -> DataFrame:
    """Every record of the files as (file_url, line_no, line): where it starts, and its text with inner line breaks."""
    reader = spark.read.option("lineSep", dialect.line_separator or "\n")
    paths = [paths] if isinstance(paths, str) else list(paths)
    return join_lines(text_with_position(reader.text(paths)), dialect, file_column)


def _odd(count: Column) -> Column:
    return count % 2 == 1


def join_lines(text: DataFrame, dialect: Dialect, file_column: str = "file_url") -> DataFrame:
    """Records of ``text_with_position`` rows. One that is still open at the end of its file reaches up to there.

    Lines that are a record by themselves, most of them as a rule, aren't grouped.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit(dialect.quote), F.lit("")))
    raw = text.select(
        F.col("__path").alias(file_column), "__block", F.monotonically_increasing_id().alias("__row"), "line", quotes.alias("__quotes")
    )
    # Within a split: lines so far, whether a quote is open if none was before the split, and the last line without one.
    split = [file_column, "__block"]
    so_far = Window.partitionBy(*split).orderBy("__row")
    position, opened = F.row_number().over(so_far), F.sum("__quotes").over(so_far) - F.col("__quotes")
    raw = raw.withColumns({"__at": position, "__opened": _odd(opened)})
    last = [F.max(F.when(F.col("__opened") == opens, F.col("__at"))).over(so_far).alias(name) for opens, name in ((False, "__closed_at"), (True, "__opened_at"))]
    raw = raw.select("*", *last)

    ends = raw.groupBy(*split).agg(
        F.count("*").alias("__lines"), F.sum("__quotes").alias("__all"), F.max("__closed_at").alias("__closed"), F.max("__opened_at").alias("__open")
    )
    earlier = Window.partitionBy(file_column).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns(
        {"__offset": F.coalesce(F.sum("__lines").over(earlier), F.lit(0)), "__inside": _odd(F.coalesce(F.sum("__all").over(earlier), F.lit(0)))}
    )
    start = F.col("__offset") + F.when(F.col("__inside"), F.col("__open")).otherwise(F.col("__closed"))
    ends = ends.select(*split, "__offset", "__inside", F.max(start).over(earlier).alias("__carried"))

    starts = F.col("__opened") == F.col("__inside")
    begun = F.col("__offset") + F.when(F.col("__inside"), F.col("__opened_at")).otherwise(F.col("__closed_at"))
    lines = raw.join(ends, split).select(
        file_column,
        F.coalesce(begun, "__carried").cast("int").alias("line_no"),
        (F.col("__offset") + F.col("__at")).alias("__no"),
        "line",
        (starts & ~_odd(F.col("__quotes"))).alias("__whole"),
    )
    parts = lines.where("not __whole").groupBy(file_column, "line_no")
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("__no", "line")))["line"], dialect.line_separator or "\n")
    return lines.where("__whole").select(file_column, "line_no", "line").union(parts.agg(joined.alias("line")))
