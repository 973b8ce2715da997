import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import incremental as ops
from strata.plans import key_index
from strata.plans.incremental import check_rewritten, partition_files, run_incremental
from strata.plans.key_index import partitions_holding
from strata.plans.schema import SchemaDriftError
from strata.plans.store import TableStore
from tests.conftest import rows


def frame(spark, data, schema="id int, v string"):
    return spark.createDataFrame(data, schema)


def test_delete_insert_is_not_an_upsert(spark):
    t = frame(spark, [(1, "a"), (2, "b"), (None, "c")])
    b = frame(spark, [(1, "x"), (1, "y"), (None, "z")])
    out = ops.delete_insert(t, b, "id")
    assert rows(out) == sorted([(2, "b"), (None, "c"), (1, "x"), (1, "y"), (None, "z")], key=repr)


def test_predicates_narrow_only_the_delete(spark):
    t = frame(spark, [(1, "a"), (2, "b")])
    b = frame(spark, [(1, "x"), (2, "y")])
    out = ops.delete_insert(t, b, "id", predicates=["id != 2"])
    assert rows(out) == sorted([(2, "b"), (1, "x"), (2, "y")], key=repr)


def test_null_predicate_shields_the_row(spark):
    t = frame(spark, [(1, None), (2, "b")])
    b = frame(spark, [(1, "x"), (2, "y")])
    out = ops.delete_insert(t, b, "id", predicates=[F.col("v") == "b"])
    assert rows(out) == sorted([(1, None), (1, "x"), (2, "y")], key=repr)


@pytest.mark.parametrize("key", [None, "", " ", []])
def test_no_key_only_appends(spark, key):
    t = frame(spark, [(1, "a")])
    b = frame(spark, [(1, "x")])
    assert rows(ops.delete_insert(t, b, key)) == [(1, "a"), (1, "x")]


def test_composite_key_with_a_repeated_name(spark):
    schema = "s string, c string, v int"
    t = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("a", None, 3)], schema)
    b = spark.createDataFrame([("a", "x", 9), ("a", None, 8)], schema)
    out = ops.delete_insert(t, b, ["s", "c", "s"])
    assert rows(out) == sorted([("a", "y", 2), ("a", None, 3), ("a", "x", 9), ("a", None, 8)], key=repr)


def test_rows_to_replace_once_per_target_row(spark):
    t = frame(spark, [(1, "a"), (1, "b"), (2, "c")])
    b = frame(spark, [(1, "x"), (1, "y")])
    assert rows(ops.rows_to_replace(t, b, "id")) == [(1, "a"), (1, "b")]


def test_merge_upsert_and_duplicate_keys(spark):
    t = frame(spark, [(1, "a"), (2, "b")])
    b = frame(spark, [(2, "x"), (3, "y")])
    assert rows(ops.merge_upsert(t, b, "id")) == [(1, "a"), (2, "x"), (3, "y")]
    with pytest.raises(ops.DuplicateKeyError):
        ops.merge_upsert(t, frame(spark, [(2, "x"), (2, "z")]), "id")


def test_new_rows_by_high_water_mark(spark):
    src = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id int, ts int")
    assert rows(ops.new_rows(src, src.where("ts <= 20"), "ts")) == [(3, 30)]
    assert len(rows(ops.new_rows(src, src.limit(0), "ts"))) == 3
    assert len(rows(ops.new_rows(src, None, "ts"))) == 3


def test_dynamic_overwrite_keeps_untouched_partitions(spark, store):
    schema = "p int, v string"
    store.build_table("t", spark.createDataFrame([(1, "a"), (2, "b")], schema), partition_by="p")
    out = run_incremental(store, "t", spark.createDataFrame([(2, "x"), (3, "y")], schema), strategy="insert_overwrite")
    assert rows(out, "p", "v") == [(1, "a"), (2, "x"), (3, "y")]
    empty = spark.createDataFrame([], schema)
    out = run_incremental(store, "t", empty, strategy="insert_overwrite")
    assert rows(out, "p", "v") == [(1, "a"), (2, "x"), (3, "y")]


def test_static_overwrite_empties_listed_partitions(spark, store):
    schema = "p int, v string"
    store.build_table("t", spark.createDataFrame([(1, "a"), (2, "b")], schema), partition_by="p")
    batch = spark.createDataFrame([(2, "x"), (3, "y")], schema)
    out = run_incremental(store, "t", batch, strategy="insert_overwrite", partitions=[{"p": 1}])
    assert rows(out, "p", "v") == [(2, "b"), (2, "x"), (3, "y")]


def test_partitioned_delete_insert_moves_keys_and_drops_emptied(spark, store):
    schema = "id int, p int, v string"
    store.build_table("t", spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (3, 2, "c")], schema), partition_by="p")
    batch = spark.createDataFrame([(1, 3, "moved")], schema)
    out = run_incremental(store, "t", batch, strategy="delete+insert", unique_key="id")
    assert rows(out, "id", "p", "v") == [(1, 3, "moved"), (2, 2, "b"), (3, 2, "c")]
    assert not any(x.startswith("p=1") for x in store.list_partitions("t"))


def test_unknown_strategy_changes_nothing(spark, store):
    store.build_table("t", frame(spark, [(1, "a")]))
    with pytest.raises(ValueError):
        run_incremental(store, "t", frame(spark, [(2, "b")]), strategy="upsert-ish")
    assert rows(store.read("t")) == [(1, "a")]


def test_drift_is_refused_and_target_kept(spark, store):
    store.build_table("t", frame(spark, [(1, "a")]))
    batch = spark.createDataFrame([(2, "b", 5)], "id bigint, v string, extra int")
    with pytest.raises(SchemaDriftError) as err:
        run_incremental(store, "t", batch, strategy="append")
    changes = {(c.column_name, c.change) for c in err.value.changes}
    assert changes == {("extra", "added"), ("id", "retyped")}
    assert rows(store.read("t")) == [(1, "a")]


def test_append_matches_columns_by_name(spark, store):
    store.build_table("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    run_incremental(store, "t", spark.createDataFrame([("b", 2)], "v string, id int"), strategy="append")
    assert rows(store.read("t")) == [(1, "a"), (2, "b")]


def test_full_build_when_target_is_a_view(spark, store):
    store.build_view("t", "SELECT 1 AS id, 'a' AS v")
    out = run_incremental(store, "t", frame(spark, [(5, "z")]), strategy="append")
    assert store.kind("t") == "table"
    assert rows(out) == [(5, "z")]


def test_replaying_delete_insert_changes_nothing(spark):
    t = frame(spark, [(1, "a"), (2, "b")])
    b = frame(spark, [(1, "x"), (3, "y")])
    once = ops.delete_insert(t, b, "id")
    twice = ops.delete_insert(once, b, "id")
    assert rows(once) == rows(twice)


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "a"), (1, dt.datetime(2024, 1, 2), "b"), (2, None, "c")],
                               "id int, ts timestamp_ntz, v string")
    assert rows(ops.latest_per_key(df, ["id"], "ts"), "id", "v") == [(1, "b"), (2, "c")]


def test_expression_key_replaces_rows_with_equal_values(spark, store):
    store.build_table("mail", spark.createDataFrame([("A@x", 1), ("b@x", 2)], "email string, n int"))
    batch = spark.createDataFrame([("a@X", 3), (None, 4)], "email string, n int")
    out = run_incremental(store, "mail", batch, strategy="delete+insert", unique_key="lower(email)")
    assert sorted(map(tuple, out.collect()), key=repr) == [("a@X", 3), ("b@x", 2), (None, 4)]


def test_redated_rows_leave_files_of_other_days_alone(spark, store):
    schema = "id int, day string"
    store.build_table("days", spark.createDataFrame([(1, "mon"), (2, "tue"), (3, "wed")], schema), partition_by="day")

    def files():
        return {r[0]: r[1] for r in store.read("days").selectExpr("day", "input_file_name()").collect()}

    before = files()
    out = run_incremental(store, "days", spark.createDataFrame([(1, "tue")], schema), strategy="delete+insert", unique_key="id")
    assert sorted(map(tuple, out.collect())) == [(1, "tue"), (2, "tue"), (3, "wed")]
    after = files()
    assert after["wed"] == before["wed"] and after["tue"] != before["tue"]
    assert store.list_partitions("days") == ["day=tue", "day=wed"]


def test_the_key_index_names_the_partitions_of_every_write(spark, store):
    rng = random.Random(5)
    schema = "id int, part string, v int"
    some = lambda n, v: frame(spark, [(rng.choice([None, *range(40)]), rng.choice(["", "a", "b", "c", "d", None]), v) for _ in range(n)], schema)
    first = some(60, 0)
    for name, key in (("plain", None), ("indexed", "id")):
        store.build_table(name, first, partition_by="part", index_key=key)
    steps = [{"strategy": "delete+insert", "unique_key": "id"}, {"strategy": "append"}, {"strategy": "insert_overwrite"}]
    for step in range(7):
        batch = some(5, step + 1)
        for name in ("plain", "indexed"):
            run_incremental(store if step % 2 else TableStore(spark, store.db), name, batch, **steps[step % 3])
        assert rows(store.read("plain")) == rows(store.read("indexed"))
    store.rewrite("indexed", store.read("indexed"))
    held = partitions_holding(store, "indexed", frame(spark, [(7, "x", 0)], schema), ["id"])
    assert rows(held) == rows(store.read("plain").where("id = 7").select("part").distinct())
    index = key_index.index_of(store, "indexed")[0]
    assert held.inputFiles() and all(f"/{index}/" in file for file in held.inputFiles())
    store.drop("indexed")
    assert not store.exists(index)


def test_a_rewritten_partition_without_batch_rows_is_an_error(spark, store):
    schema = "id int, part string"
    store.build_table("t", frame(spark, [(1, "a"), (2, "b"), (3, "c")], schema), partition_by="part")
    before = store.build_table("before", partition_files(store, "t"))
    run_incremental(store, "t", frame(spark, [(1, "b")], schema), strategy="delete+insert", unique_key="id")
    allowed = frame(spark, [("a",), ("b",)], "part string")
    check_rewritten(before, partition_files(store, "t"), allowed)
    with pytest.raises(RuntimeError, match="part='a'"):
        check_rewritten(before, partition_files(store, "t"), allowed.where("part = 'b'"))
