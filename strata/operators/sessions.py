"""Sessions: the longest runs of one user's events without a long pause.

Events are first added up in slots as long as the pause that ends a session. Two
events of a slot always belong together, so only slots have to be put in order,
and a user with very many events is no more work than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "session_start", "session_end"


def slots(events: DataFrame, user: str, at: str, pause_minutes: int, counts: dict[str, Column]) -> DataFrame:
    """Per user and slot: the first and last event, and the ``counts``, which must be sums or counts."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at))
    slot = micros - F.pmod(micros, F.lit(pause_minutes * 60_000_000))
    found = events.groupBy(user, slot.alias("__slot"))
    return found.agg(F.min(at).alias(START), F.max(at).alias(END), *[c.alias(n) for n, c in counts.items()]).drop("__slot")


def joined_spans(spans: DataFrame, user: str, pause_minutes: int) -> DataFrame:
    """Spans that are no longer than the pause apart made one, with their counts added. Sessions can be extended this way too."""
    so_far = Window.partitionBy(user).orderBy(START, END)
    before = F.max(END).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col(START) > before + F.expr(f"INTERVAL {pause_minutes} MINUTES")).cast("int"), F.lit(0))
    numbered = spans.withColumn("__begins", begins).withColumn("__session", F.sum("__begins").over(so_far))
    counts = [c for c in spans.columns if c not in (user, START, END)]
    found = numbered.groupBy(user, "__session").agg(F.min(START).alias(START), F.max(END).alias(END), *[F.sum(c).alias(c) for c in counts])
    return found.select(*spans.columns)
