"""Snapshot jobs against a plain-Python replay of the same monthly runs."""

import os

import pytest

from strata.jobs import history

TRACKED = history.TRACKED


def replay(changes, runs, hard_deletes, strategy="timestamp"):
    versions = []
    for run in runs:
        known = [c for c in changes if c["updated_at"] is not None and c["updated_at"] <= run and c["ingested_at"] <= run]
        latest = {}
        for c in known:
            k = c["account_id"]
            if k not in latest or (c["updated_at"], c["ingested_at"]) > (latest[k]["updated_at"], latest[k]["ingested_at"]):
                latest[k] = c
        present = {k: c for k, c in latest.items() if c["op"] != "delete"}
        open_ = {v["account_id"]: v for v in versions if v["valid_to"] is None}
        ids = {(v["account_id"], v["valid_from"]) for v in versions}
        new = []
        for k, c in present.items():
            o = open_.get(k)
            if strategy == "timestamp":
                start = o is None or c["updated_at"] > o["updated_at"]
                stamp = c["updated_at"]
            else:
                start = o is None or any(c[x] != o[x] for x in history.CHECKED)
                stamp = run
            if start:
                if o is not None:
                    o["valid_to"] = stamp
                if (k, stamp) not in ids:
                    new.append({**{t: c[t] for t in TRACKED}, "updated_at": stamp, "valid_from": stamp, "valid_to": None})
        if hard_deletes:
            for k, o in open_.items():
                if k not in present and o["valid_to"] is None:
                    o["valid_to"] = run
        versions.extend(new)
    return sorted((tuple(v[t] for t in TRACKED) + (v["valid_from"], v["valid_to"]) for v in versions), key=repr)


@pytest.mark.parametrize("job,hard,strategy", [
    (history.snapshot_timestamp, False, "timestamp"),
    (history.snapshot_hard_delete, True, "timestamp"),
    (history.snapshot_check, False, "check"),
    (history.snapshot_check_hard_delete, True, "check"),
])
def test_snapshot_matches_replay(spark, small_data, job, hard, strategy):
    changes = [r.asDict() for r in spark.read.parquet(os.path.join(small_data, "member_changes.parquet")).collect()]
    want = replay(changes, history.MONTHLY_RUNS, hard, strategy)
    out = job(spark, small_data)
    got = sorted((tuple(r[t] for t in TRACKED) + (r["valid_from"], r["valid_to"]) for r in out.collect()), key=repr)
    assert got == want
    assert out.select("scd_id").distinct().count() == out.count()


def test_replayed_change_set_changes_nothing(spark, small_data):
    replayed = history.snapshot_merge_replay(spark, small_data)
    final = history.snapshot_hard_delete(spark, small_data)
    cols = [*TRACKED, "updated_at", "valid_from", "valid_to", "scd_id"]
    assert sorted(map(tuple, replayed.select(*cols).collect()), key=repr) == sorted(
        map(tuple, final.select(*cols).collect()), key=repr)
