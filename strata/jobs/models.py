"""Jobs that materialize the visit model as tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import VISIT_MODEL_SQL, Project, ntz
from strata.plans.incremental import run_incremental
from strata.plans.layout import files_needed, interleaved
from strata.plans.materialize import (
    build_empty, build_not_null, build_under_contract, swap_kind, update_table, view_under_contract,
)
from strata.plans.schema import ContractColumn, ContractError, NotNullViolation, null_counts

MODEL = "visits_model"


def visits_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit model as a stored table from its SELECT and read it back.

    The build is staged, so rebuilding replaces the table (or a view of that
    name) only once the new rows are committed.
    """
    p = Project(spark, data_dir, "visits_table_build")
    return p.store.build_table(MODEL, p.visit_model())


def visits_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the visit model as a fact table partitioned by day, clustered by account.

    Each day is a directory, so a filter on visit_day reads one partition;
    inside it, rows are range-partitioned and sorted by account_id so each file
    covers a narrow account range for data skipping.
    """
    p = Project(spark, data_dir, "visits_partitioned_clustered")
    model = p.visit_model()
    table = p.store.build_table(MODEL, model, partition_by="visit_day", cluster_by="account_id", table_type="fact")
    return table.select(*model.columns)


def visits_two_key_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the visits so that filters on the account and on the day both skip most of 96 files, and report how many each needs."""
    p = Project(spark, data_dir, "visits_two_key_layout")
    table = p.store.build_table("visits_by_two_keys", interleaved(p.read("visits"), ["account_id", "last_visit_date"], 96))
    return files_needed(table, {"account_id": F.col("account_id"), "visit_day": F.to_date("last_visit_date")})


def visits_view_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the visit model as a view over the current visits rows."""
    p = Project(spark, data_dir, "visits_view_build")
    p.store.build_view(MODEL, p.visit_model_sql())
    return p.store.build_view(MODEL, p.visit_model_sql())


def daily_visits_by_state(model: DataFrame) -> DataFrame:
    """Visits, distinct accounts and amount per (visit_day, state)."""
    return model.groupBy("visit_day", "state").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )


def ephemeral_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits per state through the visit model inlined as an unstored step."""
    p = Project(spark, data_dir, "ephemeral_chain")
    return p.visit_model().transform(daily_visits_by_state)


def materialization_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model as a view, then a table, then a view again, under one name."""
    p = Project(spark, data_dir, "materialization_swap")
    sql = p.visit_model_sql()
    swap_kind(p.store, MODEL, "view", select_sql=sql)
    swap_kind(p.store, MODEL, "table", model=p.visit_model())
    return swap_kind(p.store, MODEL, "view", select_sql=sql)


def table_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the stored model table to a new name, sorted by visit_id, and drop the old."""
    p = Project(spark, data_dir, "table_move")
    p.store.build_table(f"{MODEL}_old", p.visit_model())
    return p.store.move(f"{MODEL}_old", MODEL, cluster_by="visit_id")


def empty_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's table with every input emptied: full schema, no rows."""
    p = Project(spark, data_dir, "empty_build")
    emptied = f"(SELECT * FROM {p.source('visits')} LIMIT 0)"
    return build_empty(p.store, MODEL, spark.sql(VISIT_MODEL_SQL.format(visits=emptied)))


def post_load_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table, then zero the amount of visits on channel 'test'."""
    p = Project(spark, data_dir, "post_load_update")
    p.store.build_table(MODEL, p.visit_model())
    return update_table(p.store, MODEL, {"amount": F.lit(0).cast("decimal(12,2)")}, F.col("channel") == "test")


# Declared contract of the visit fact table, in written order.
VISIT_CONTRACT = [
    ContractColumn("visit_id", "bigint", not_null=True),
    ContractColumn("visit_day", "date"),
    ContractColumn("account_id", "bigint", not_null=True),
    ContractColumn("channel", "string"),
    ContractColumn("amount", "decimal(12,2)"),
]


def contract_enforced_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a visit table under a declared contract, columns in declared order."""
    p = Project(spark, data_dir, "contract_enforced_build")
    model = p.visit_model().select("amount", "channel", "account_id", "visit_day", "visit_id")
    return build_under_contract(p.store, "visits_contracted", model, VISIT_CONTRACT)


NOT_NULL_COLUMNS = ["visit_id", "account_id", "city", "amount"]


def constraint_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the not-null columns of a model write; the write is refused on any.

    An existing table of the model keeps its old rows when the write is
    refused.
    """
    p = Project(spark, data_dir, "constraint_not_null")
    model = p.visit_model()
    p.store.build_table(MODEL, model)
    try:
        build_not_null(p.store, MODEL, model, NOT_NULL_COLUMNS)
    except NotNullViolation:
        pass
    return null_counts(p.store.read(MODEL), NOT_NULL_COLUMNS)


FEED_CONTRACT = [
    ("visit_id", "bigint", True), ("account_id", "bigint", True), ("visit_day", "date"), ("loaded_at", "timestamp_ntz"),
    ("channel", "string"), ("amount", "decimal(12,2)"),
]


def contracted_visit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A visit feed whose view and incremental table keep one contract.

    The table is built from the loads before May and appended to with those of
    May, whose columns come in another order. A batch with amounts as text is
    refused and leaves the table as it was; the same rows then arrive as declared.
    """
    p = Project(spark, data_dir, "contracted_visit_feed")
    sql = "SELECT visit_id, account_id, CAST(last_visit_date AS DATE) AS visit_day, loaded_at, channel, amount FROM "
    feed = view_under_contract(p.store, "visit_feed", sql + p.source("visits"), FEED_CONTRACT)
    may, june = ntz("2024-05-01"), ntz("2024-06-01")
    loaded = F.col("loaded_at")

    def run(batch: DataFrame) -> DataFrame:
        return run_incremental(p.store, "visit_feed_rows", batch, contract=FEED_CONTRACT)

    run(feed.where(loaded < may))
    run(feed.where((loaded >= may) & (loaded < june)).select(*reversed(feed.columns)))
    late = feed.where(loaded >= june)
    try:
        run(late.withColumn("amount", F.col("amount").cast("string")))
    except ContractError as err:
        if "amount" not in str(err):
            raise
    else:
        raise RuntimeError("a batch that breaks the contract was accepted")
    return run(late)


# Reference SQL (DuckDB dialect, source tables as views under their own names)
# stating what the jobs above return.

VISIT_MODEL_ROWS_SQL = """
SELECT visit_id, account_id, lower(trim(state)) AS state, county, city, last_visit_date,
       CAST(last_visit_date AS DATE) AS visit_day, loaded_at, channel, amount, is_bot
FROM visits
"""

DAILY_VISITS_BY_STATE_SQL = """
SELECT CAST(last_visit_date AS DATE) AS visit_day, lower(trim(state)) AS state, count(*) AS n_visits,
       count(DISTINCT account_id) AS n_accounts, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM visits GROUP BY 1, 2
"""

EMPTY_MODEL_SQL = VISIT_MODEL_ROWS_SQL + " WHERE false"

TEST_CHANNEL_ZEROED_SQL = """
SELECT visit_id, account_id, lower(trim(state)) AS state, county, city, last_visit_date,
       CAST(last_visit_date AS DATE) AS visit_day, loaded_at, channel,
       CASE WHEN channel = 'test' THEN CAST(0 AS DECIMAL(12,2)) ELSE amount END AS amount, is_bot
FROM visits
"""

CONTRACTED_VISITS_SQL = """
SELECT visit_id, CAST(last_visit_date AS DATE) AS visit_day, account_id, channel, amount FROM visits
"""

NOT_NULL_COUNTS_SQL = """
SELECT 'visit_id' AS column_name, count(*) FILTER (WHERE visit_id IS NULL) AS null_rows FROM visits
UNION ALL SELECT 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM visits
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM visits
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM visits
"""

FEED_ROWS_SQL = """
SELECT visit_id, account_id, CAST(last_visit_date AS DATE) AS visit_day, loaded_at, channel, amount FROM visits
"""
