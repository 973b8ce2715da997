"""Each job against the reference SQL beside it, run by DuckDB on the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from strata.jobs import accounts, columns, history, incremental, marts, models, quality, rollups, sessions, sets

PAIRS = [
    (models.visits_table_build, models.VISIT_MODEL_ROWS_SQL),
    (models.visits_partitioned_clustered, models.VISIT_MODEL_ROWS_SQL),
    (models.visits_view_build, models.VISIT_MODEL_ROWS_SQL),
    (models.ephemeral_chain, models.DAILY_VISITS_BY_STATE_SQL),
    (models.materialization_swap, models.VISIT_MODEL_ROWS_SQL),
    (models.table_move, models.VISIT_MODEL_ROWS_SQL),
    (models.empty_build, models.EMPTY_MODEL_SQL),
    (models.post_load_update, models.TEST_CHANNEL_ZEROED_SQL),
    (models.contract_enforced_build, models.CONTRACTED_VISITS_SQL),
    (models.constraint_not_null, models.NOT_NULL_COUNTS_SQL),
    (incremental.incremental_first_build, incremental.ALL_VISITS_SQL),
    (incremental.incremental_new_rows, incremental.ROWS_AFTER_MARK_SQL),
    (incremental.insert_overwrite_dynamic, incremental.DAY_PARTITIONS_REPLACED_SQL),
    (incremental.insert_overwrite_static, incremental.LISTED_DAYS_REPLACED_SQL),
    (incremental.drop_partitions, incremental.MONTH_CHANNEL_PARTITIONS_KEPT_SQL),
    (incremental.delete_insert, incremental.CORRECTED_VISITS_SQL),
    (incremental.delete_insert_composite, incremental.PLACE_REPLACED_SQL),
    (incremental.delete_insert_predicates, incremental.SHIELDED_CORRECTIONS_SQL),
    (incremental.schema_drift_guard, incremental.DRIFTED_COLUMNS_SQL),
    (incremental.align_columns, incremental.ALL_VISITS_SQL),
    (incremental.incremental_merge, incremental.MERGED_LATEST_SQL),
    (incremental.schema_evolve, incremental.WIDENED_APPEND_SQL),
    (incremental.rows_to_replace, incremental.REPLACED_ROWS_SQL),
    (incremental.distinct_partitions, incremental.BATCH_PARTITIONS_SQL),
    (incremental.correction_revenue_report, incremental.CORRECTED_REVENUE_SQL),
    (history.member_counts_restated, history.RESTATED_MEMBERS_SQL),
    (quality.test_summary, quality.NULL_AMOUNT_TEST_SQL),
    (quality.test_limit, quality.CAPPED_NULL_AMOUNT_TEST_SQL),
    (quality.test_singular, quality.LATE_ARRIVAL_TEST_SQL),
    (quality.test_accepted_values, quality.UNACCEPTED_CHANNELS_SQL),
    (quality.constraint_unique_report, quality.REPEATED_VISIT_IDS_SQL),
    (quality.store_failures, quality.UNACCEPTED_CHANNEL_ROWS_SQL),
    (quality.relation_diff, quality.LEGACY_RECONCILIATION_SQL),
    (quality.relation_diff_by_day, quality.LEGACY_RECONCILIATION_BY_DAY_SQL),
    (quality.source_freshness, quality.SOURCE_AGES_SQL),
    (quality.constraint_checks, quality.CONSTRAINT_VIOLATIONS_SQL),
    (quality.data_test_suite, quality.TEST_SUITE_SQL),
    (columns.dateadd_followups, columns.FOLLOWUP_TIMES_SQL),
    (columns.datediff_units, columns.BOUNDARIES_CROSSED_SQL),
    (columns.date_trunc_periods, columns.PERIOD_BOUNDS_SQL),
    (columns.date_spine_fill, columns.FILLED_DAILY_VISITS_SQL),
    (columns.intervals_between, columns.ACCOUNT_SPANS_SQL),
    (columns.surrogate_key_hash, columns.PLACE_KEYS_SQL),
    (columns.email_parse, columns.EMAIL_PARTS_SQL),
    (columns.safe_cast_text, columns.TEXT_CASTS_SQL),
    (columns.array_tags, columns.TAG_LISTS_SQL),
    (columns.regex_filter, columns.PRODUCT_REFERRERS_SQL),
    (columns.correction_noop_check, columns.NOOP_CORRECTIONS_SQL),
    (columns.split_part_column, columns.SEED_FIELDS_SQL),
    (rollups.rollup_build, rollups.DAILY_SUMMARY_SQL),
    (rollups.rollup_global, rollups.GLOBAL_SUMMARY_SQL),
    (rollups.rollup_maintain, rollups.MAINTAINED_SUMMARY_SQL),
    (rollups.join_lookup, rollups.ENRICHED_VISITS_SQL),
    (rollups.bool_or_flags, rollups.ACCOUNT_FLAGS_SQL),
    (rollups.listagg_ordered, rollups.ORDERED_CITIES_SQL),
    (quality.legacy_copy_repair, quality.LEGACY_CHANGES_SQL),
    (sets.stack_tables, sets.STACKED_HISTORY_SQL),
    (sets.union_all, sets.LABELLED_UNION_SQL),
    (sets.except_rows, sets.LEGACY_ONLY_ROWS_SQL),
    (sets.intersect_rows, sets.SHARED_ROWS_SQL),
    (sets.preview_limit, sets.RECENT_LOADS_SQL),
    (sessions.event_sessions_incremental, sessions.ALL_SESSIONS_SQL),
    (accounts.account_retention, accounts.COHORT_RETENTION_SQL),
    (accounts.account_month_refresh, accounts.ACCOUNT_MONTHS_SQL),
    (incremental.incremental_partitioned_delete_insert, incremental.REDATED_VISITS_SQL),
    (history.visits_member_as_of, history.MEMBER_AT_VISIT_SQL),
    (marts.region_revenue_mart, marts.REGION_REVENUE_SQL),
    (marts.account_profile_mart, marts.ACCOUNT_PROFILES_SQL),
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(small_data):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(small_data)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small_data}/{f}')")
    return con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, small_data, duck, job, sql):
    got = bag(job(spark, small_data).collect())
    want = bag(duck.sql(sql).fetchall())
    assert got == want


def test_listagg_cities_split_back_to_the_set(spark, small_data, duck):
    got = {(r["state"], r["county"]): (set(r["cities"].split(", ")), r["n_cities"])
           for r in rollups.listagg_cities(spark, small_data).collect()}
    want = {}
    for s, c, city in duck.sql("SELECT DISTINCT lower(trim(state)), county, city FROM visits WHERE city IS NOT NULL").fetchall():
        want.setdefault((s, c), set()).add(city)
    assert got == {k: (v, len(v)) for k, v in want.items()}
    limited = rollups.listagg_limit(spark, small_data).collect()
    for r in limited:
        listed = r["some_cities"].split(", ")
        assert len(listed) == r["n_listed"] == min(3, len(want[(r["state"], r["county"])]))
        assert set(listed) <= want[(r["state"], r["county"])]


def test_any_value_picks_a_member(spark, small_data, duck):
    members = {}
    for vid, acc in duck.sql("SELECT visit_id, account_id FROM visits").fetchall():
        members.setdefault(vid, []).append(acc)
    for r in rollups.any_value(spark, small_data).collect():
        assert r["some_account_id"] in members[r["visit_id"]] and r["n_rows"] == len(members[r["visit_id"]])


def test_approximate_results_within_bounds(spark, small_data, duck):
    exact = dict(duck.sql("SELECT CAST(last_visit_date AS DATE), count(DISTINCT account_id) FROM visits GROUP BY 1").fetchall())
    total = duck.sql("SELECT count(DISTINCT account_id) FROM visits").fetchall()[0][0]
    for r in rollups.distinct_accounts_approx(spark, small_data).collect():
        want = total if r["visit_day"] is None else exact[r["visit_day"]]
        assert abs(r["approx_accounts"] - want) <= 0.05 * want
    maintained = {r["visit_day"]: r["approx_accounts"] for r in rollups.rollup_distinct_maintain(spark, small_data).collect()}
    assert maintained.keys() == exact.keys()
    assert all(abs(maintained[day] - n) <= 0.05 * n for day, n in exact.items())
    delays = {}
    for ch, d in duck.sql("SELECT channel, (epoch_us(loaded_at) - epoch_us(last_visit_date)) / 3.6e9 FROM visits").fetchall():
        delays.setdefault(ch, []).append(d)
    for r in rollups.late_arrival_quantiles(spark, small_data).collect():
        xs = sorted(delays[r["channel"]])
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            lo = xs[max(0, math.ceil((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, math.ceil((q + 0.01) * len(xs)) - 1)]
            exact_q = xs[max(0, math.ceil(q * len(xs)) - 1)]
            assert lo - 1e-9 <= r[col] <= hi + 1e-9 or abs(r[col] - exact_q) <= 0.02 * abs(exact_q)
