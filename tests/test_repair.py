"""Comparing tables by digests, and repairing a stored copy in its differing parts only."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.digests import changed_rows, differing, row_changes
from strata.plans.incremental import partition_files
from strata.plans.repair import PART, key_ranges, repair_copy, store_copy
from tests.conftest import rows

SCHEMA = "id long, name string, note string"
COLUMNS = ["id", "name", "note"]
ORIGINAL = [(1, "a", None), (1, "a", None), (2, None, "a"), (3, "", None), (40, "x", "y"), (90, "z", "z")]
COPY = [(1, "a", None), (2, "a", None), (3, None, None), (3, None, None), (40, "x", "y"), (90, "z", "z"), (-7, "gone", None)]


def changes(original, copy):
    """By counting."""
    a, b = Counter(original), Counter(copy)
    return sorted(((*r, "insert" if a[r] > b[r] else "delete", abs(a[r] - b[r])) for r in a | b if a[r] != b[r]), key=repr)


@pytest.mark.parametrize("original, copy", [(ORIGINAL, COPY), (COPY, ORIGINAL), (ORIGINAL, []), ([], COPY), ([], []), (COPY, COPY[::-1])])
def test_changes_are_those_of_counting_and_give_the_original(spark, original, copy):
    a, b = spark.createDataFrame(original, SCHEMA), spark.createDataFrame(copy, SCHEMA)
    found = row_changes(a, b, COLUMNS)
    assert rows(found.drop("copies_after")) == changes(original, copy)
    assert rows(changed_rows(b, found, COLUMNS)) == rows(a)


def test_many_copies_of_one_row(spark):
    a = spark.range(25_001).select(F.lit(1).alias("id"), F.lit(None).cast("string").alias("name"))
    found = row_changes(a, a.limit(3), ["id", "name"])
    assert rows(found, "change", "copies") == [("insert", 24_998)]
    assert changed_rows(a.limit(3), found, ["id", "name"]).count() == 25_001


def test_only_differing_parts_are_found(spark):
    a = spark.range(1000).select("id", F.col("id").cast("string").alias("name"))
    b = a.withColumn("name", F.when(F.col("id") == 512, "other").otherwise(F.col("name")))
    assert rows(differing(a, b, ["id", "name"], {"part": F.expr("id div 100")})) == [(5,)]


def test_repair_rewrites_only_differing_parts(spark, store):
    a, b = spark.createDataFrame(ORIGINAL, SCHEMA), spark.createDataFrame(COPY, SCHEMA)
    part = key_ranges(b, "id")
    store_copy(store, "copy", b, part)
    before = set(rows(partition_files(store, "copy")))
    found = repair_copy(store, "copy", a, part, "changes")
    assert rows(found.drop("copies_after")) == changes(ORIGINAL, COPY)
    assert rows(store.read("copy"), *COLUMNS) == rows(a)
    untouched = {r[0] for r in rows(store.read("copy").where("id >= 40"), PART)}
    after = set(rows(partition_files(store, "copy")))
    assert {f for f in before if f[0] in untouched} == {f for f in after if f[0] in untouched}
    assert repair_copy(store, "copy", a, part, "changes").count() == 0
    assert set(rows(partition_files(store, "copy"))) == after
