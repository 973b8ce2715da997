import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.operators.sets import SchemaMismatchError, stack_tables
from strata.plans.materialize import build_not_null, build_under_contract, update_table
from strata.plans.schema import ContractColumn, ContractError, NotNullViolation
from tests.conftest import rows


def test_failed_build_keeps_old_table(spark, store):
    store.build_table("t", spark.createDataFrame([(1,)], "id int"))
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).cast("int").alias("id"))
    with pytest.raises(Exception):
        store.build_table("t", bad)
    assert rows(store.read("t")) == [(1,)]


def test_table_replaces_view_and_back(spark, store):
    store.build_view("m", "SELECT 1 AS id")
    store.build_table("m", spark.createDataFrame([(2,)], "id int"))
    assert store.kind("m") == "table"
    store.build_view("m", "SELECT 3 AS id")
    assert store.kind("m") == "view" and rows(store.read("m")) == [(3,)]


def test_partitioned_swap_survives_renames(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, p string")
    store.build_table("t", df, partition_by="p")
    store.build_table("t", df.union(spark.createDataFrame([(3, "c")], "id int, p string")), partition_by="p")
    assert rows(store.read("t"), "id", "p") == [(1, "a"), (2, "b"), (3, "c")]


def test_drop_partitions_typed_values(spark, store):
    schema = "id int, m date, ch string"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    df = spark.createDataFrame([(1, d1, "it's"), (2, d1, None), (3, d2, None), (4, d2, "web")], schema)
    store.build_table("t", df, partition_by=["m", "ch"])
    store.drop_partitions("t", [{"m": d1, "ch": "it's"}, {"m": d2, "ch": None}, {"m": dt.date(2030, 1, 1), "ch": "x"}])
    assert rows(store.read("t"), "id") == [(2,), (4,)]


def test_contract_checks_names_types_and_order(spark, store):
    model = spark.createDataFrame([("a", 1)], "color string, id int")
    contract = [ContractColumn("id", "int", not_null=True), ContractColumn("color", "string")]
    out = build_under_contract(store, "c", model, contract)
    assert out.columns == ["id", "color"]
    with pytest.raises(ContractError):
        build_under_contract(store, "c", model, [ContractColumn("id", "bigint"), ContractColumn("color", "string")])


def test_not_null_refuses_write_and_keeps_old(spark, store):
    store.build_table("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    with pytest.raises(NotNullViolation) as err:
        build_not_null(store, "t", spark.createDataFrame([(2, None)], "id int, v string"), ["id", "v"])
    assert err.value.counts == {"id": 0, "v": 1}
    assert rows(store.read("t")) == [(1, "a")]


def test_contract_not_null_fails_inside_the_write(spark, store):
    store.build_table("c", spark.createDataFrame([(7,)], "id int"))
    with pytest.raises(Exception):
        build_under_contract(store, "c", spark.createDataFrame([(None,)], "id int"), [ContractColumn("id", "int", True)])
    assert rows(store.read("c")) == [(7,)]


def test_post_load_update(spark, store):
    store.build_table("t", spark.createDataFrame([(1, "test", 5), (2, "web", 6), (3, None, 7)], "id int, ch string, a int"))
    update_table(store, "t", {"a": F.lit(0)}, F.col("ch") == "test")
    assert rows(store.read("t")) == [(1, "test", 0), (2, "web", 6), (3, None, 7)]


def test_move_drops_the_old_name(spark, store):
    store.build_table("old", spark.createDataFrame([(2,), (1,), (1,)], "id int"))
    store.move("old", "new", cluster_by="id")
    assert not store.exists("old") and rows(store.read("new")) == [(1,), (1,), (2,)]


def test_relation_diff_is_not_bag_difference(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    b = spark.createDataFrame([("a",), ("b",), ("b",)], "x string")
    assert rows(q.relation_diff(a, b)) == [(0, 0)]


def test_relation_diff_nulls_match(spark):
    a = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    b = spark.createDataFrame([(None,), ("c",)], "x string")
    assert rows(q.relation_diff(a, b)) == [(1, 3)]


def test_relation_diff_empty_sides(spark):
    a = spark.createDataFrame([], "x string")
    assert rows(q.relation_diff(a, a)) == [(0, 0)]


def test_summary_with_limit(spark):
    failing = spark.range(5)
    out = q.test_summary(failing, "count(*)", "!= 0", "> 3", limit=2)
    assert rows(out) == [(2, "true", "false")]


def test_summary_null_fail_calc(spark):
    failing = spark.createDataFrame([(None,)], "x int")
    assert rows(q.test_summary(failing, "sum(x)", "!= 0", "!= 0")) == [(0, "false", "false")]


def test_accepted_values_null_passes(spark):
    df = spark.createDataFrame([("web",), ("Web ",), (None,), ("Web ",)], "c string")
    assert rows(q.accepted_values_report(df, "c", ["web"])) == [("Web ", 2)]


def test_primary_key_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    assert rows(q.duplicate_key_rows(df, ["id"])) == sorted([(1,), (1,), (None,)], key=repr)


def test_freshness_status(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 20, 0, 0, 0, 500000),)], "ts timestamp_ntz")
    out = q.freshness(df, "s", "ts", dt.datetime(2024, 9, 1), dt.timedelta(days=7), dt.timedelta(days=21))
    (name, newest, age, status), = out.collect()
    assert age == 12 * 86400 - 1 and status == "warn"


def test_stack_tables(spark):
    a = spark.createDataFrame([(1, "x")], "n int, t string")
    empty = a.limit(0)
    assert rows(stack_tables([a, empty, a])) == [(1, "x"), (1, "x")]
    assert stack_tables([empty, empty]).count() == 0
    with pytest.raises(SchemaMismatchError):
        stack_tables([a, spark.createDataFrame([(1, 2)], "n int, t int")])
