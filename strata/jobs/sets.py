"""Set operations and previews over the current and legacy visit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import CORRECTIONS_FROM, LEGACY_COLUMNS, Project
from strata.operators import sets


def stack_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy export, the newer visit rows and an empty relation, stacked."""
    p = Project(spark, data_dir, "stack_tables")
    legacy = p.read("legacy_visits")
    newer = p.visits_from(CORRECTIONS_FROM).select(*legacy.columns)
    return sets.stack_tables([legacy, newer, legacy.limit(0)])


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids and amounts of both tables, labelled by source, repeats kept."""
    p = Project(spark, data_dir, "union_all")
    current = p.read("visits").select(F.lit("visits").alias("source"), "visit_id", "amount")
    legacy = p.read("legacy_visits").select(F.lit("legacy").alias("source"), "visit_id", "amount")
    return sets.union_all([current, legacy])


def _sides(p: Project) -> tuple[DataFrame, DataFrame]:
    return p.visits_before(CORRECTIONS_FROM).select(*LEGACY_COLUMNS), p.read("legacy_visits").select(*LEGACY_COLUMNS)


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct legacy rows that the current visits table does not hold."""
    a, b = _sides(Project(spark, data_dir, "except_rows"))
    return sets.except_rows(b, a)


def intersect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows held by both tables."""
    a, b = _sides(Project(spark, data_dir, "intersect_rows"))
    return sets.intersect_rows(a, b)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently loaded visit rows (a top-k, not a full sort)."""
    v = Project(spark, data_dir, "preview_limit").read("visits")
    return v.orderBy(F.col("loaded_at").desc(), F.col("visit_id").desc()).limit(10).select(
        "visit_id", "loaded_at", "channel", "amount"
    )


# Reference SQL (DuckDB dialect, source tables as views under their own names)
# stating what the jobs above return.

STACKED_HISTORY_SQL = """
SELECT * FROM legacy_visits
UNION ALL
SELECT visit_id, account_id, state, county, city, last_visit_date, amount FROM visits
WHERE loaded_at >= TIMESTAMP '2024-06-01'
"""

LABELLED_UNION_SQL = """
SELECT 'visits' AS source, visit_id, amount FROM visits
UNION ALL SELECT 'legacy', visit_id, amount FROM legacy_visits
"""

_A = """(SELECT visit_id, account_id, state, county, city, last_visit_date, amount FROM visits
        WHERE loaded_at < TIMESTAMP '2024-06-01')"""

LEGACY_ONLY_ROWS_SQL = f"""
SELECT visit_id, account_id, state, county, city, last_visit_date, amount FROM legacy_visits
EXCEPT SELECT * FROM {_A}
"""

SHARED_ROWS_SQL = f"""
SELECT * FROM {_A}
INTERSECT SELECT visit_id, account_id, state, county, city, last_visit_date, amount FROM legacy_visits
"""

RECENT_LOADS_SQL = """
SELECT visit_id, loaded_at, channel, amount FROM visits ORDER BY loaded_at DESC, visit_id DESC LIMIT 10
"""
