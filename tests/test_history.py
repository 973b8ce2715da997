import datetime as dt

from pyspark.sql import functions as F

from strata.operators import history as h
from strata.plans.snapshot import run_snapshot
from tests.conftest import rows

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
HIST = "id int, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string"
CHANGES = "change_type string, scd_id string, valid_to timestamp_ntz, id int, updated_at timestamp_ntz, valid_from timestamp_ntz"


def test_merge_closes_open_and_skips_known_ids(spark):
    hist = spark.createDataFrame([(1, T0, T0, None, "s1"), (2, T0, T0, T0, "s2")], HIST)
    changes = spark.createDataFrame(
        [("update", "s1", T1, None, None, None), ("delete", "s2", T1, None, None, None),
         ("insert", "s3", None, 3, T1, T1), ("insert", "s2", None, 2, T1, T1)], CHANGES)
    once = h.merge_changes(hist, changes)
    assert rows(once, "scd_id", "valid_to") == [("s1", T1), ("s2", T0), ("s3", None)]
    twice = h.merge_changes(once, changes)
    assert rows(twice) == rows(once)


FEED = "id int, name string, updated_at timestamp_ntz, op string"


def _source(spark, feed, run):
    df = spark.createDataFrame(feed, FEED).where(F.col("updated_at") <= F.lit(str(run)).cast("timestamp_ntz"))
    latest = h.latest_rows(df, ["id"], ["updated_at"])
    return latest.where(F.col("op") != "delete").select("id", "name", "updated_at")


def test_timestamp_snapshot_with_hard_deletes(spark, store):
    d = dt.datetime
    feed = [(1, "a", d(2024, 1, 5), "upsert"), (1, "b", d(2024, 2, 10), "upsert"),
            (2, "x", d(2024, 1, 7), "upsert"), (2, "x", d(2024, 2, 15), "delete"),
            (3, "q", d(2024, 2, 20), "upsert")]
    for run in (d(2024, 2, 1), d(2024, 3, 1)):
        out = run_snapshot(store, "hist", _source(spark, feed, run), ["id"], ["id", "name"], run, hard_deletes=True)
    got = rows(out, "id", "name", "valid_from", "valid_to")
    assert got == sorted([
        (1, "a", d(2024, 1, 5), d(2024, 2, 10)), (1, "b", d(2024, 2, 10), None),
        (2, "x", d(2024, 1, 7), d(2024, 3, 1)), (3, "q", d(2024, 2, 20), None),
    ], key=repr)
    opens = out.where("valid_to IS NULL").groupBy("id").count().where("count > 1").count()
    assert opens == 0
    ids = [r["scd_id"] for r in out.collect()]
    assert len(ids) == len(set(ids))


def test_check_snapshot_stamps_run_time(spark, store):
    d = dt.datetime
    feed = [(1, "a", d(2024, 1, 5), "upsert"), (1, "b", d(2024, 2, 10), "upsert"), (2, "x", d(2024, 1, 7), "upsert")]
    for run in (d(2024, 2, 1), d(2024, 3, 1)):
        src = _source(spark, feed, run)
        out = run_snapshot(store, "hist", src, ["id"], ["id", "name"], run, strategy="check", check_cols=["name"])
    got = rows(out, "id", "name", "valid_from", "valid_to", "updated_at")
    assert got == sorted([
        (1, "a", d(2024, 2, 1), d(2024, 3, 1), d(2024, 2, 1)), (1, "b", d(2024, 3, 1), None, d(2024, 3, 1)),
        (2, "x", d(2024, 2, 1), None, d(2024, 2, 1)),
    ], key=repr)


def test_runs_over_changed_keys_keep_the_same_history(spark, store):
    # Made-up records: 1 changes, 2 leaves and comes back, 3 never changes, 4 is late for its run.
    day = lambda n: T0 + dt.timedelta(days=n)
    feed = [(1, "a", day(0), "upsert"), (2, "b", day(0), "upsert"), (3, "c", day(0), "upsert"), (1, "d", day(2), "upsert"),
            (2, "b", day(2), "delete"), (2, "e", day(3), "upsert")]
    late = (4, "f", day(3), "upsert")
    steps = [(1, feed), (2, feed), (3, feed), (3, [*feed, late])]
    changed = {1: [1, 2, 3], 2: [1, 2], 3: [2, 4]}
    for n, known in steps:
        source = _source(spark, known, day(n))
        keys = spark.createDataFrame([(k,) for k in changed[n]], "id int")
        options = {"strategy": "timestamp", "hard_deletes": True}
        whole = run_snapshot(store, "whole", source, ["id"], ["id", "name"], day(n), **options)
        theirs = source.join(keys, "id", "left_semi")
        logged = run_snapshot(store, "logged", theirs, ["id"], ["id", "name"], day(n), changed=keys, **options)
        assert rows(logged, *whole.columns) == rows(whole)
    assert logged.count() == 6
    written = store.read("logged").where("id = 3").count()
    assert written == 1
