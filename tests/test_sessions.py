"""Sessions from slots of events."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.sessions import joined_spans, slots
from tests.conftest import rows


def test_a_pause_of_exactly_the_limit_still_belongs(spark):
    start = dt.datetime(1969, 12, 31, 23, 0)
    at = lambda minutes, micros=0: start + dt.timedelta(minutes=minutes, microseconds=micros)
    times = {1: [at(0), at(120), at(240), at(360, 1)], 2: [at(59), at(61), at(61), at(182)], None: [at(0)]}
    events = spark.createDataFrame([(u, t) for u, ts in times.items() for t in ts], "u long, t timestamp_ntz")
    found = joined_spans(slots(events, "u", "t", 120, {"n": F.count("*")}), "u", 120)
    assert rows(found) == sorted([(1, at(0), at(240), 3), (1, at(360, 1), at(360, 1), 1), (2, at(59), at(61), 3), (2, at(182), at(182), 1), (None, at(0), at(0), 1)], key=repr)


def test_no_events(spark):
    events = spark.createDataFrame([], "u long, t timestamp_ntz")
    assert rows(joined_spans(slots(events, "u", "t", 120, {"n": F.count("*")}), "u", 120)) == []
