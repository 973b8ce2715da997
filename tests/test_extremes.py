"""Minima and maxima that survive deletes."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from strata.operators import extremes
from strata.operators.extremes import exhausted, least_and_greatest, rebuilt, summary_after
from strata.plans.workspace import checkpoint_location
from strata.streaming.corrections import corrected_summary_stream
from tests.conftest import rows

SCHEMA = "g string, v decimal(12,2), sign int"
KEYS = ["g"]


def shown(summary, *keys):
    least, greatest = least_and_greatest()
    return rows(summary.select(*keys, "n_rows", "n_values", "total", least.alias("least"), greatest.alias("greatest")))


def counted(held):
    """By going through all rows: ``held`` has tuples of group columns and a value."""
    groups = defaultdict(list)
    for *g, v in held:
        groups[tuple(g)].append(v)
    out = []
    for g, values in groups.items():
        present = [v for v in values if v is not None]
        out.append((*g, len(values), len(present), sum(present, Decimal("0.00")), min(present, default=None), max(present, default=None)))
    return sorted(out, key=repr)


def test_rounds_of_inserts_and_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(extremes, "KEPT", 2)
    rng, held, summary, exhausted_once = random.Random(3), [], None, False
    for step in range(5):
        new = [(rng.choice(["a", "b", None]), rng.choice([None, *(Decimal(n).quantize(Decimal("0.01")) for n in range(-9, 9))])) for _ in range(30 if step < 2 else 2)]
        gone = sorted(held, key=lambda r: (r[1] is None, r[1]))[: len(held) // 2]
        for r in gone:
            held.remove(r)
        held += new
        changes = spark.createDataFrame([(*r, 1) for r in new] + [(*r, -1) for r in gone], SCHEMA)
        summary = store.build_table("summary", summary_after(changes, KEYS, "v", summary))
        exhausted_once |= summary.where(exhausted()).count() > 0
        summary = store.build_table("summary", rebuilt(summary, spark.createDataFrame(held, "g string, v decimal(12,2)"), KEYS, "v"))
        assert shown(summary, "g") == counted(held)
    assert exhausted_once


def test_stream_counts_the_latest_versions_once(spark, store, tmp_path, monkeypatch):
    schema = "id long, at int, day string, g string, v decimal(12,2)"
    first = [(i, 1, "mon" if i % 2 else "tue", "x" if i % 3 else None, Decimal(i)) for i in range(1, 9)]
    # A minimum that is corrected, a visit that moves, a late version and a repeated row.
    second = [(1, 3, "mon", "x", Decimal(50)), (2, 2, "mon", "x", None), (3, 0, "mon", "x", Decimal(-5)), (4, 1, "tue", "x", Decimal(4))]
    checkpoint = checkpoint_location(spark, "corrected")

    def run():
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        return corrected_summary_stream(stream, store, "latest", "summary", checkpoint, ["id"], "at", ["day", "g"], "v")

    spark.createDataFrame(first, schema).write.parquet(str(tmp_path / "in"))
    assert shown(run(), "day", "g") == counted([r[2:] for r in first])
    spark.createDataFrame(second, schema).write.mode("append").parquet(str(tmp_path / "in"))
    # The run ends after the summary was written; the repeated batch must not count again.
    with monkeypatch.context() as broken:
        broken.setattr("strata.streaming.corrections.run_incremental", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception):
            run()
    latest = {r[0]: r for r in first} | {r[0]: r for r in second[:2]}
    # The rows to replace are known by then, so they are not looked for again.
    with monkeypatch.context() as known:
        known.setattr("strata.plans.incremental.partitions_holding", lambda *a: 1 / 0)
        assert shown(run(), "day", "g") == counted([r[2:] for r in latest.values()])
    kept = ["id", "at", "day", "g", "v"]
    assert rows(store.read("latest"), *kept) == sorted(latest.values(), key=repr)
