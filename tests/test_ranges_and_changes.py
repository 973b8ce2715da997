"""Range loads, late changes and the two-key layout on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.history import change_versions
from strata.plans import change_history, ranges
from strata.plans.layout import files_needed, interleaved
from strata.plans.store import TableStore
from tests.conftest import rows

DAY = [dt.datetime(2024, 1, d) for d in range(1, 29)]


def test_uncovered_parts_of_a_range():
    rng = random.Random(1)
    for _ in range(300):
        pairs = [sorted(rng.sample(range(27), 2)) for _ in range(rng.randint(0, 5))]
        start, end = sorted(rng.sample(range(27), 2))
        gaps = ranges.uncovered((DAY[start], DAY[end]), [(DAY[a], DAY[b]) for a, b in pairs])
        found = [d for d in range(28) for a, b in gaps if a <= DAY[d] < b]
        assert found == [d for d in range(start, end) if not any(a <= d < b for a, b in pairs)]
    assert ranges.uncovered((None, None), [(DAY[3], None)]) == [(None, DAY[3])]
    assert ranges.uncovered((None, None), []) == [(None, None)] and not ranges.uncovered((DAY[1], DAY[2]), [(None, None)])


def test_rows_load_once_whatever_fails(spark, store, monkeypatch):
    source = spark.createDataFrame([(i, d) for i, d in enumerate([*DAY, *DAY, None])], "id int, at timestamp_ntz")
    load = lambda run, *span: ranges.load_range(store, "t", source, "at", run, *span)
    load(1, DAY[5], DAY[9])
    # The run ends after its rows are written and before its range is recorded.
    append = store.append
    monkeypatch.setattr(store, "append", lambda name, df: (_ for _ in ()).throw(OSError) if name.endswith("ranges") else append(name, df))
    with pytest.raises(OSError):
        load(2, DAY[3], DAY[7])
    monkeypatch.undo()
    assert ranges.read_loaded(store, "t").count() == 8
    other = TableStore(spark, store.db)
    ranges.load_range(other, "t", source, "at", 3, DAY[3], DAY[7])
    load(4, None, None)
    load(4, None, None)
    load(5, DAY[5], DAY[9])
    got = load(6, None, None)
    assert sorted(r.id for r in got.collect()) == list(range(57))
    assert {r.run for r in got.collect()} == {1, 3, 4} and got.where("at is null").first().run == 4


def test_late_changes_give_the_history_of_changes_on_time(spark, store):
    rng = random.Random(4)
    schema = "id int, updated_at timestamp_ntz, arrived int, op string, v int"
    log = [(rng.randint(1, 12), rng.choice([*DAY[:9], None]), i, rng.choice(["upsert", "upsert", "delete"]), rng.randint(0, 3)) for i in range(150)]
    log += log[:9]
    args = (["id"], "updated_at", "arrived")
    for at in range(0, 150, 30):
        batch = spark.createDataFrame([r for r in log if at <= r[2] < at + 30], schema)
        change_history.apply_changes(store, "late", batch, *args, buckets=5)
    found = change_history.apply_changes(store, "late", batch, *args)
    last = {(r[0], r[1]): r for r in sorted(log, key=lambda r: r[2]) if r[1]}
    times = {k: sorted(t for i, t in last if i == k) for k, _ in last}
    want = [(*r, next((t for t in times[k] if t > at), None)) for (k, at), r in last.items()]
    assert rows(found, "id", "updated_at", "arrived", "op", "v", "valid_to") == sorted(want, key=repr)
    ordered = change_versions(spark.createDataFrame(list(last.values()), schema), ["id"], ["id", "v"])
    assert rows(found.where("op != 'delete'"), "id", "updated_at", "valid_to") == rows(ordered, "id", "valid_from", "valid_to")


def test_filters_on_either_column_skip_most_files(spark, store):
    rng = random.Random(3)
    data = [(0 if i % 3 == 0 else rng.randint(1, 400), rng.choice(DAY), i) for i in range(9_000)] + [(None, None, -1)]
    df = spark.createDataFrame(data, "account int, at timestamp_ntz, id int")
    table = store.build_table("t", interleaved(df, ["account", "at"], 64))
    assert rows(table) == rows(df)
    sizes = [r["count"] for r in table.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 64 and max(sizes) < 3 * sum(sizes) / 64
    needed = files_needed(table, {"account": F.col("account"), "day": F.to_date("at")})
    for r in needed.groupBy("filter_column").agg(F.avg("n_files").alias("mean"), F.sum("n_rows").alias("n")).collect():
        assert r.mean < 0.3 * 64 and r.n == 9_000
