"""Jobs of daily runs over a few made-up visits."""

import datetime as dt

from strata.jobs.common import Project
from strata.jobs.incremental import TABLE, daily_delete_insert_runs, rebuild_recent_days
from strata.plans.run_log import current_rows
from tests.conftest import rows

day = lambda n, hour=12: dt.datetime(2024, 1, n, hour)


def test_daily_loads_open_only_their_days(spark, tmp_path):
    visits = [(1, day(1)), (2, day(1)), (2, day(3)), (3, day(4)), (4, None)]
    spark.createDataFrame(visits, "visit_id int, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/visits.parquet")
    p = Project(spark, str(tmp_path), "daily")
    source = p.read_by_day("visits", "cast(loaded_at as date)")
    assert len(source.where("source_day = DATE'2024-01-03'").inputFiles()) < len(source.inputFiles())
    daily_delete_insert_runs(p, source, day(2, 0), day(3, 0))
    daily_delete_insert_runs(p, source, day(4, 0), day(5, 0))
    assert rows(current_rows(p.store, TABLE, ["visit_id"]), "visit_id", "loaded_at") == [(1, day(1)), (2, day(3)), (3, day(4))]


def test_recent_days_are_rebuilt_with_late_rows(spark, tmp_path):
    visits = [(1, day(1), day(1, 13)), (2, day(1), day(3)), (3, day(1), day(20)), (4, day(9), day(9, 13))]
    columns = "visit_id int, last_visit_date timestamp_ntz, loaded_at timestamp_ntz"
    spark.createDataFrame(visits, columns).write.parquet(f"{tmp_path}/visits.parquet")
    p = Project(spark, str(tmp_path), "recent")
    source = p.read_by_day("visits", "cast(last_visit_date as date)").withColumnRenamed("source_day", "visit_day")
    rebuild_recent_days(p, source, day(2, 0), day(10, 0))
    assert rows(p.store.read(TABLE), "visit_id") == [(1,), (2,), (4,)]
