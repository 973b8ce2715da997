import datetime as dt

from pyspark.sql import functions as F

from strata import functions as sf
from strata.operators.rollup import first_n_joined

UNITS = ["second", "minute", "hour", "day", "week", "month", "quarter", "year"]


def test_datediff_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1999, 12, 31, 23, 59, 59, 999999), dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 3))],
        "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz",
    )
    (r,) = df.select(*[sf.datediff("a", "b", u).alias(u) for u in UNITS], sf.datediff("a", "c", "week").alias("w3")).collect()
    assert [r[u] for u in UNITS] == [1, 1, 1, 1, 0, 1, 1, 1]
    assert r["w3"] == 1


def test_dateadd_clamps_month_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10, 0),)], "d timestamp_ntz")
    (r,) = df.select(sf.dateadd("month", 1, "d").alias("m"), sf.dateadd("hour", -2, "d").alias("h")).collect()
    assert r["m"] == dt.datetime(2024, 2, 29, 10, 0) and r["h"] == dt.datetime(2024, 1, 31, 8, 0)


def test_date_spine_excludes_end(spark):
    spine = sf.date_spine(spark, "day", "2023-09-01", "2023-09-10").collect()
    assert len(spine) == 9 and spine[-1]["period_start"] == dt.datetime(2023, 9, 9)
    assert [r["period_number"] for r in spine] == list(range(1, 10))


def test_intervals_between_day_first_text(spark):
    df = spark.createDataFrame([("01/09/2023", "12/09/2023")], "a string, b string")
    d = df.select(F.to_date("a", "dd/MM/yyyy").alias("a"), F.to_date("b", "dd/MM/yyyy").alias("b"))
    assert d.select(sf.intervals_between("a", "b", "day")).first()[0] == 11


def test_last_day_of_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),)], "d date")
    (r,) = df.select(*[sf.last_day("d", p).alias(p) for p in ("month", "quarter", "year")]).collect()
    assert (r["month"], r["quarter"], r["year"]) == (dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 12, 31))


def test_string_functions(spark):
    df = spark.createDataFrame([("a.b@c@d", 0), ("xyz", 2), (None, 1)], "s string, n int")
    out = df.select(
        sf.position("@", "s"), sf.split_part("s", "@", 2), sf.split_part("s", "@", 5), sf.right("s", F.col("n")),
        sf.replace("s", ".", "[dot]"), sf.concat("s", F.lit("!")),
    ).collect()
    assert tuple(out[0]) == (4, "c", "", "", "a[dot]b@c@d", "a.b@c@d!")
    assert tuple(out[1]) == (0, "", "", "yz", "xyz", "xyz!")
    assert tuple(out[2]) == (None, None, None, None, None, None)


def test_casts_and_hash(spark):
    df = spark.createDataFrame([(True, "12"), (None, "x1")], "b boolean, t string")
    out = df.select(sf.cast_bool_to_text("b"), sf.safe_cast("t", "int"), sf.hash_text("t")).collect()
    assert tuple(out[0])[:2] == ("true", 12) and tuple(out[1])[:2] == (None, None)
    assert out[0][2] == "c20ad4d76fe97759aa27a0c99bff6710"


def test_regex_prefix_match(spark):
    df = spark.createDataFrame([("https://a.test/p/12?x",), ("see https://a.test/p/1?",), (None,)], "r string")
    out = df.select(sf.regex_prefix_match("r", r"https://a\.test/p/[0-9]{1,3}\?")).collect()
    assert [r[0] for r in out] == [True, False, False]


def test_arrays(spark):
    df = spark.createDataFrame([(["a"], None), ([], "web"), (None, "x")], "tags array<string>, ch string")
    out = df.select(
        sf.array_append("tags", "ch"), sf.array_concat("tags", sf.array_construct([F.lit("v"), F.col("ch")]))
    ).collect()
    assert [list(r[0]) if r[0] is not None else None for r in out] == [["a", None], ["web"], None]
    assert out[1][1] == ["v", "web"] and out[2][1] is None
    assert spark.range(1).select(sf.array_construct([], "int").alias("e")).schema["e"].dataType.simpleString() == "array<int>"


def test_aggregates(spark):
    df = spark.createDataFrame([("k", 1, "b"), ("k", None, "a"), ("j", None, None)], "k string, v int, c string")
    out = {r["k"]: r for r in df.groupBy("k").agg(
        sf.bool_or(F.col("v") > 0).alias("any"), sf.listagg_ordered("c", ", ").alias("l")).collect()}
    assert out["k"]["any"] is True and out["j"]["any"] is None
    assert out["k"]["l"] == "a, b"


def test_first_n_joined_caps_each_group(spark):
    df = spark.createDataFrame([("s", c) for c in "dcbae"] + [("t", "z"), ("t", None)], "g string, c string")
    out = {r["g"]: (r["joined"], r["n_listed"]) for r in first_n_joined(df, ["g"], "c", 3, ", ").collect()}
    assert out == {"s": ("a, b, c", 3), "t": ("z", 1)}


def test_datediff_ignores_session_daylight_saving(spark):
    # 2024-03-10 02:30 does not exist in New York; zone-less values must still count exactly.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 2, 30, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (r,) = df.select(sf.datediff("a", "b", "second").alias("s"), sf.datediff("a", "b", "hour").alias("h"),
                         sf.elapsed_micros("a", "b").alias("us")).collect()
        assert (r["s"], r["h"], r["us"]) == (1801, 1, 1801 * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
