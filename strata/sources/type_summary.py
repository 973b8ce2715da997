"""Column types over many files, from a summary that is kept for each file.

For every file and column the summary holds how many values are present and how
many of them don't fit each type. Such counts add up, so newly landed files are
read once and merged with what is stored, and the file that widens a column's
type can be named.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.store import TableStore
from strata.sources.copy import matched_files
from strata.sources.delimited import Dialect, clean_text, field_count, headers, is_blank, most_fields, read_lines, split_fields

#: Types from narrow to wide; a column has the first that all of its values fit.
TYPES = ("INT", "FLOAT", "BOOLEAN", "DATE", "TIMESTAMP", "TEXT")


def fits(value: Column) -> dict[str, Column]:
    """Whether a present text value is of each type. Dates and times must exist."""
    day, time = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return {
        "INT": value.rlike(r"\A-?[0-9]+\z"),
        "FLOAT": value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        "BOOLEAN": value.rlike(r"\A(?i:true|false)\z"),
        "DATE": value.rlike(rf"{day}\z") & value.try_cast("date").isNotNull(),
        "TIMESTAMP": value.rlike(rf"{day}{time}\z") & value.try_cast("timestamp_ntz").isNotNull(),
        "TEXT": F.lit(True),
    }


def file_types(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """(file_url, column_name, n_values, misfits) of numbered lines; ``misfits`` maps each type to a count.

    Each named column of a file's header has a row, also without any value. A
    name that a header repeats means its first column. Lines with more or fewer
    fields than their header are left out.
    """
    width = most_fields(lines.where("line_no = 1"), dialect)
    header = headers(lines, dialect, width)
    line = F.col("line")
    data = lines.where((F.col("line_no") > 1) & ~is_blank(line)).join(header, "file_url")
    data = data.where(field_count(line, dialect) == F.col("__width"))
    cells = data.select("file_url", F.posexplode(F.arrays_zip("__header", split_fields(line, dialect, width).alias("value"))).alias("at", "cell"))
    columns = header.select("file_url", F.posexplode("__header").alias("at", "column_name"))
    # One row for each column of a header stands for it even where no value does.
    every = cells.select("file_url", "at", F.col("cell.__header").alias("column_name"), clean_text(F.col("cell.value"), dialect).alias("value"))
    every = every.union(columns.withColumn("value", F.lit(None).cast("string"))).where("column_name != ''")
    misfits = F.create_map(*[x for name, fit in fits(F.col("value")).items() for x in (F.lit(name), F.count_if(F.col("value").isNotNull() & ~fit))])
    counted = every.groupBy("file_url", "column_name", "at").agg(F.count("value").alias("n_values"), misfits.alias("misfits"))
    first = F.row_number().over(Window.partitionBy("file_url", "column_name").orderBy("at"))
    return counted.withColumn("__nth", first).where("__nth = 1").select("file_url", "column_name", "n_values", "misfits")


def add_new_files(store: TableStore, name: str, patterns: Sequence[str], dialect: Dialect) -> DataFrame:
    """Add the types of matched files that the stored summary doesn't have yet; returns the summary.

    A file without a named column leaves no row, so it is looked at again.
    """
    files = matched_files(store.spark, patterns)
    if store.exists(name):
        files = files.join(store.read(name).select("file_url").distinct(), "file_url", "left_anti")
    # Spark lists the files that it reads on the driver anyway.
    new = [f.path for f in files.collect()]
    if new:
        lines_name, lines = store.stage(read_lines(store.spark, new), "lines")
        try:
            found = file_types(lines, dialect)
            if store.exists(name):
                store.append(name, found)
            else:
                store.build_table(name, found)
        finally:
            store.drop(lines_name)
    elif not store.exists(name):
        kinds = "file_url string, column_name string, n_values long, misfits map<string, long>"
        store.build_table(name, store.spark.createDataFrame([], kinds))
    return store.read(name)


def type_report(summary: DataFrame, order: Column) -> DataFrame:
    """For each column and type: values, those that don't fit, the first file that has one, and whether the column is of it.

    ``order`` says which file comes first; equal ones are ordered by their path.
    """
    counts = summary.select("file_url", "column_name", "n_values", order.alias("__order"), F.explode("misfits").alias("type_name", "n"))
    first = F.min(F.when(F.col("n") > 0, F.struct("__order", "file_url")))["file_url"]
    report = counts.groupBy("column_name", "type_name").agg(
        F.sum("n_values").alias("n_values"), F.sum("n").alias("n_misfits"), first.alias("first_misfit_file")
    )
    place = F.array_position(F.array(*map(F.lit, TYPES)), F.col("type_name"))
    narrowest = F.min(F.when(F.col("n_misfits") == 0, place)).over(Window.partitionBy("column_name"))
    return report.withColumn("is_inferred", place == narrowest)
