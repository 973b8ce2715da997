"""Fact tables in buckets of a key."""

from pyspark.sql import functions as F

from strata.plans import buckets
from strata.plans.buckets import bucket_rows, buckets_for, read_by_key
from strata.plans.store import TableStore
from tests.conftest import rows


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def two_tables(spark, store, n=4):
    left = spark.range(2000).select((F.col("id") % 97).alias("k"), F.col("id").alias("x"))
    right = spark.range(150).select(F.col("id").alias("k"), (F.col("id") * 2).alias("y"))
    store.build_table("left_fact", left, bucket_by="k", buckets=n)
    store.build_table("right_fact", right, bucket_by="k", buckets=n)
    return left, right


def joined(a, b):
    return a.groupBy("k").agg(F.sum("x").alias("x")).join(b, "k", "full")


def test_joining_on_the_bucket_key_has_no_exchange(spark, store):
    left, right = two_tables(spark, store)
    got = joined(read_by_key(store, "left_fact"), read_by_key(store, "right_fact"))
    assert "Exchange" not in plan(got)
    assert "Exchange" in plan(joined(left, right))
    assert rows(got) == rows(joined(left, right))


def test_buckets_outlive_appends_rewrites_and_sessions(spark, store):
    left, _ = two_tables(spark, store)
    store.append("left_fact", spark.createDataFrame([(5, -1), (None, -2)], "k long, x long"))
    again = TableStore(spark, store.db)
    assert again.bucketing("left_fact") == (["k"], 4)
    again.rewrite("left_fact", again.read("left_fact").where("x != 7"))
    got = joined(read_by_key(again, "left_fact"), read_by_key(again, "right_fact"))
    assert "Exchange" not in plan(got)
    assert again.read("left_fact").count() == 2001
    sizes = dict(rows(bucket_rows(again.read("left_fact"))))
    assert sum(sizes.values()) == 2001 and set(sizes) <= set(range(4))


def test_a_lopsided_table_is_exchanged_instead(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 100)
    hot = spark.range(4000).select(F.when(F.col("id") < 3900, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("x"))
    store.build_table("hot_fact", hot, bucket_by="k", buckets=16)
    got = read_by_key(store, "hot_fact").groupBy("k").agg(F.count("*").alias("n"))
    assert "Exchange" in plan(got)
    assert rows(got) == rows(hot.groupBy("k").agg(F.count("*").alias("n")))


def test_number_of_buckets_follows_the_rows():
    assert [buckets_for(n) for n in (0, 1, 1_000_000, 1_000_001, 3_000_000, 10**13)] == [1, 1, 1, 2, 4, 65_536]
