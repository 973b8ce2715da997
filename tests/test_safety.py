"""Inputs that once lost rows or changed values without an error."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from strata.functions import dates, strings
from strata.plans.incremental import run_incremental
from strata.plans.run_log import current_rows, high_water_mark, log_run
from strata.plans.snapshot import read_history, run_snapshot


def lines_of(spark, texts, url="f"):
    return spark.createDataFrame([(url, i + 1, t) for i, t in enumerate(texts)], "file_url string, line_no int, line string")


def test_empty_and_null_partitions_stay_apart(spark, store):
    schema = "id int, p string"
    store.build_table("t", spark.createDataFrame([(1, None), (2, ""), (3, "x")], schema), partition_by="p")
    run_incremental(store, "t", spark.createDataFrame([(2, ""), (4, "")], schema), "delete+insert", "id")
    assert rows(store.read("t"), "id", "p") == sorted([(1, None), (2, ""), (3, "x"), (4, "")], key=repr)
    run_incremental(store, "t", spark.createDataFrame([(5, "")], schema), "insert_overwrite")
    assert rows(store.read("t"), "id", "p") == sorted([(1, None), (3, "x"), (5, "")], key=repr)
    batch = spark.createDataFrame([(6, None), (7, "x")], schema)
    run_incremental(store, "t", batch, "insert_overwrite", partitions=[{"p": ""}, {"p": "x"}])
    assert rows(store.read("t"), "id", "p") == sorted([(1, None), (6, None), (7, "x")], key=repr)


def test_failed_static_overwrite_keeps_the_rows(spark, store):
    store.build_table("t", spark.createDataFrame([(1, "a")], "id int, p string"), partition_by="p")
    bad = spark.createDataFrame([(2, "a")], "id int, p string").withColumn("id", F.raise_error(F.lit("no")).cast("int"))
    with pytest.raises(Exception):
        run_incremental(store, "t", bad, "insert_overwrite", partitions=[{"p": "a"}])
    assert rows(store.read("t"), "id") == [(1,)]


def test_bad_view_keeps_the_table(spark, store):
    store.build_table("t", spark.range(3))
    with pytest.raises(Exception):
        store.build_view("t", "SELECT missing FROM nowhere")
    assert store.read("t").count() == 3


def test_repeated_snapshot_run_keeps_closed_versions(spark, store):
    at = lambda day: dt.datetime(2024, 1, day)
    source = lambda *r: spark.createDataFrame(r, "k string, v int, updated_at timestamp_ntz")
    run = lambda day, *r: run_snapshot(store, "h", source(*r), ["k"], ["k", "v"], at(day))
    run(2, ("a", 1, at(1)), ("b", 1, at(1)))
    run(4, ("a", 2, at(3)), ("b", 1, at(1)))
    run(4, ("a", 2, at(3)), ("b", 2, at(3)))
    assert rows(read_history(store, "h"), "k", "v") == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    with pytest.raises(Exception, match="several rows for the key"):
        run(5, ("a", 3, at(4)), ("a", 4, at(4)))


def test_composite_keys_never_share_an_id(spark, store):
    at = dt.datetime(2024, 1, 1)
    source = spark.createDataFrame([("a|b", "c", at), ("a", "b|c", at), ("a", "", at)], "k string, l string, updated_at timestamp_ntz")
    assert run_snapshot(store, "h", source, ["k", "l"], ["k", "l"], at).select("scd_id").distinct().count() == 3


def test_logged_runs_equal_delete_and_insert(spark, store):
    day = lambda d: dt.datetime(2024, 1, d)
    frame = lambda *r: spark.createDataFrame(r, "id int, at timestamp_ntz")
    log_run(store, "t", frame((1, day(1)), (2, day(1))), day(2))
    log_run(store, "t", frame((1, day(2)), (1, day(2)), (3, day(2))), day(3))
    log_run(store, "t", frame((1, day(2)), (1, day(2)), (3, day(2))), day(3))
    assert high_water_mark(store, "t", "at") == day(2)
    assert rows(current_rows(store, "t", ["id"])) == rows(frame((1, day(2)), (1, day(2)), (2, day(1)), (3, day(2))))


def test_partitioned_writes_make_few_files(spark, store):
    wide = spark.range(0, 4_000, numPartitions=16).select("id", (F.col("id") % 20).alias("p"))
    store.build_table("t", wide, partition_by="p")
    assert len(store.read("t").inputFiles()) <= 40


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:15' AS t, TIMESTAMP_NTZ'9999-12-31 00:00:00' AS a, "
                        "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999' AS b").select(
            dates.date_trunc("hour", "t"), dates.date_trunc("minute", "t"), dates.datediff("a", "b", "day"),
            dates.last_day("t", "week").cast("string"),
        ).first()
        assert tuple(row) == (dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 2, 30), 0, "2024-03-10")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_spine_has_the_last_partial_period(spark):
    assert dates.date_spine(spark, "month", "2024-01-15", "2024-03-01").count() == 2
    assert dates.date_spine(spark, "month", "2024-01-01", "2024-03-01").count() == 2


def test_right(spark):
    found = spark.createDataFrame([("abcdef",)], "s string").select(*(strings.right("s", n) for n in (2, 0, -2, 9))).first()
    assert tuple(found) == ("ef", "", "bcdef", "abcdef")


def test_another_session_reads_empty_partitions_right(spark, store):
    store.build_table("t", spark.createDataFrame([(1, ""), (2, "a")], "id int, part string"), partition_by="part")
    again = type(store)(spark, store.db)
    run_incremental(again, "t", spark.createDataFrame([(3, "")], "id int, part string"), strategy="delete+insert", unique_key="id")
    assert rows(type(store)(spark, store.db).read("t"), "id", "part") == [(1, ""), (2, "a"), (3, "")]


def test_static_overwrite_empties_all_that_a_partial_list_covers(spark, store):
    old = [(1, "jan", "web"), (2, "jan", "app"), (3, "feb", "app"), (4, "feb", "web")]
    schema = "id int, month string, channel string"
    store.build_table("t", spark.createDataFrame(old, schema), partition_by=["month", "channel"])
    batch = spark.createDataFrame([(9, "jan", "web"), (8, "feb", "web")], schema)
    run_incremental(store, "t", batch, strategy="insert_overwrite", partitions=[{"month": "jan"}])
    assert rows(store.read("t"), "id") == [(3,), (4,), (8,), (9,)]
