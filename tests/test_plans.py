"""Physical plans: partition filters reach the scan and no Python runs per row."""

from pyspark.sql import functions as F

from strata.jobs import incremental, models, quality, rollups


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, small_data):
    table = models.visits_partitioned_clustered(spark, small_data)
    one_day = table.where(F.col("visit_day") == F.lit("2024-03-01").cast("date"))
    text = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(visit_day" in text
    files = one_day.select(F.input_file_name()).distinct().collect()
    assert all("visit_day=2024-03-01" in r[0] for r in files)


def test_source_filters_and_columns_are_pushed(spark, small_data):
    df = quality.test_summary(spark, small_data)
    text = plan_text(df)
    assert "PushedFilters: [IsNull(amount)]" in text
    assert "ReadSchema: struct<amount:decimal(12,2)>" in text


def test_jobs_stay_in_the_jvm(spark, small_data):
    for job in (incremental.correction_revenue_report, rollups.rollup_build, rollups.join_lookup,
                quality.relation_diff, rollups.late_arrival_quantiles):
        text = plan_text(job(spark, small_data))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
