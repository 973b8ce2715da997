"""Column-function jobs: dates, strings, casts and arrays on the visit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import functions as sf
from strata.jobs.common import Project

DATEDIFF_UNITS = ["second", "minute", "hour", "day", "week", "month", "quarter", "year"]


def dateadd_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up times per visit: plus 30 days, plus one month (clamped), minus two hours."""
    v = Project(spark, data_dir, "dateadd_followups").read("visits")
    d = F.col("last_visit_date")
    return v.select(
        "visit_id", "last_visit_date",
        sf.dateadd("day", 30, d).alias("plus_30_days"),
        sf.dateadd("month", 1, d).alias("plus_1_month"),
        sf.dateadd("hour", -2, d).alias("minus_2_hours"),
    )


def datediff_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delay per visit in unit boundaries crossed, seconds to years."""
    v = Project(spark, data_dir, "datediff_units").read("visits")
    return v.select(
        "visit_id", "loaded_at",
        *[sf.datediff("last_visit_date", "loaded_at", u).cast("bigint").alias(f"d_{u}") for u in DATEDIFF_UNITS],
    )


def date_trunc_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period starts and ends of each visit date."""
    v = Project(spark, data_dir, "date_trunc_periods").read("visits")
    d = F.col("last_visit_date")
    return v.select(
        "visit_id", "last_visit_date",
        d.cast("date").alias("visit_day"),
        sf.period_start("week", d).alias("week_start"),
        sf.period_start("month", d).alias("month_start"),
        sf.period_start("quarter", d).alias("quarter_start"),
        sf.period_start("year", d).alias("year_start"),
        sf.last_day(d, "month").alias("month_end"),
        sf.last_day(d, "quarter").alias("quarter_end"),
        sf.last_day(d, "year").alias("year_end"),
    )


def date_spine_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visit counts over a full calendar of days, zero where there are none."""
    v = Project(spark, data_dir, "date_spine_fill").read("visits")
    spine = sf.date_spine(spark, "day", "2024-01-01", "2024-07-01").select(
        F.col("period_start").cast("date").alias("day"), F.col("period_number").alias("day_number")
    )
    daily = v.groupBy(F.col("last_visit_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("amount").alias("total_amount")
    )
    return spine.join(daily, "day", "left").select(
        "day", "day_number",
        F.coalesce("n_visits", F.lit(0)).cast("bigint").alias("n_visits"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
    )


def intervals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, days, weeks and months between its first and last visit."""
    v = Project(spark, data_dir, "intervals_between").read("visits")
    span = v.groupBy("account_id").agg(
        F.min("last_visit_date").alias("first_visit"), F.max("last_visit_date").alias("last_visit")
    )
    return span.select(
        "account_id", "first_visit", "last_visit",
        *[sf.intervals_between("first_visit", "last_visit", u).cast("bigint").alias(f"{u}s_between")
          for u in ("day", "week", "month")],
    )


def surrogate_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 surrogate key of each distinct (state, county, city) as stored."""
    v = Project(spark, data_dir, "surrogate_key_hash").read("visits")
    places = v.select("state", "county", "city").distinct()
    text = sf.concat("state", F.lit("|"), "county", F.lit("|"), "city")
    return places.select("state", "county", "city", text.alias("place_text"), sf.hash_text(text).alias("geo_key"))


def email_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and measure each distinct member email address."""
    m = Project(spark, data_dir, "email_parse").read("member_changes")
    e = F.col("email")
    emails = m.select("email").where(e.isNotNull()).distinct()
    return emails.select(
        "email",
        sf.length(e).alias("email_length"),
        sf.position("@", e).alias("at_position"),
        sf.split_part(e, "@", 1).alias("local_part"),
        sf.split_part(e, "@", 2).alias("domain"),
        sf.right(e, 4).alias("last4"),
        sf.replace(e, ".", "[dot]").alias("masked"),
    )


def safe_cast_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit columns cast to portable types and text; failed casts give NULL."""
    v = Project(spark, data_dir, "safe_cast_text").read("visits")
    ref = F.col("referrer")
    at = sf.position("src=", ref)
    code = F.when(at > 0, F.substring_index(F.expr("substring(referrer, position('src=', referrer) + 4)"), "&", 1))
    return v.select(
        "visit_id",
        F.col("visit_id").cast("string").alias("visit_id_text"),
        F.col("amount").cast("string").alias("amount_text"),
        F.col("amount").cast("double").alias("amount_double"),
        F.col("pages").cast("bigint").alias("pages_bigint"),
        sf.cast_bool_to_text("is_bot").alias("is_bot_text"),
        sf.safe_cast(code, "int").alias("src_code"),
    )


def array_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's tags with its channel appended, and combined label lists."""
    v = Project(spark, data_dir, "array_tags").read("visits")
    return v.select(
        "visit_id", "loaded_at", "tags",
        sf.array_append("tags", "channel").alias("tags_plus_channel"),
        sf.array_concat("tags", sf.array_construct([F.lit("visit"), F.col("channel")])).alias("all_labels"),
    )


REFERRER_PATTERN = r"https://shop\.example\.test/p/[0-9]{1,3}\?"


def regex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose referrer matches the product-page pattern at its start."""
    v = Project(spark, data_dir, "regex_filter").read("visits")
    return v.where(sf.regex_prefix_match("referrer", REFERRER_PATTERN)).select("visit_id", "loaded_at", "referrer")


def correction_noop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each correction, whether channel and amount equal the previous row's (NULL-safe)."""
    from pyspark.sql import Window

    v = Project(spark, data_dir, "correction_noop_check").read("visits")
    rows = v.select("visit_id", "loaded_at", "channel", "amount").distinct()
    w = Window.partitionBy("visit_id").orderBy("loaded_at")
    paired = rows.select(
        "visit_id", "loaded_at", "channel", "amount",
        F.lag("channel").over(w).alias("prev_channel"), F.lag("amount").over(w).alias("prev_amount"),
        F.row_number().over(w).alias("__n"),
    )
    return paired.where(F.col("__n") > 1).select(
        "visit_id", "loaded_at",
        sf.null_safe_equals("channel", "prev_channel").alias("channel_same"),
        sf.null_safe_equals("amount", "prev_amount").alias("amount_same"),
    )


# Field delimiter of each seed file.
SEED_DELIMITERS = {"state_regions": ",", "member_seed": ",", "channel_map": ";", "fx_rates": "|"}


def delimiter_column(seed_name: str = "seed_name"):
    """The delimiter of each seed as a column expression."""
    expr = None
    for name, d in SEED_DELIMITERS.items():
        expr = F.when(F.col(seed_name) == name, F.lit(d)) if expr is None else expr.when(F.col(seed_name) == name, F.lit(d))
    return expr


def split_part_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two fields of each seed line, with the delimiter taken from a column."""
    s = Project(spark, data_dir, "split_part_column").read("seed_files")
    d = delimiter_column()
    return s.select(
        "seed_name", "version", "line_no",
        sf.split_part("line", d, 1).alias("field_1"),
        sf.split_part("line", d, 2).alias("field_2"),
    )


# Reference SQL (DuckDB dialect, source tables as views under their own names)
# stating what the jobs above return.

FOLLOWUP_TIMES_SQL = """
SELECT visit_id, last_visit_date, make_timestamp(epoch_us(last_visit_date) + CAST(2592000000000 AS BIGINT)) AS plus_30_days,
       last_visit_date + INTERVAL 1 MONTH AS plus_1_month,
       make_timestamp(epoch_us(last_visit_date) - CAST(7200000000 AS BIGINT)) AS minus_2_hours
FROM visits
"""

BOUNDARIES_CROSSED_SQL = """
SELECT visit_id, loaded_at,
  date_diff('second', date_trunc('second', last_visit_date), date_trunc('second', loaded_at)) AS d_second,
  date_diff('minute', date_trunc('minute', last_visit_date), date_trunc('minute', loaded_at)) AS d_minute,
  date_diff('hour', date_trunc('hour', last_visit_date), date_trunc('hour', loaded_at)) AS d_hour,
  date_diff('day', date_trunc('day', last_visit_date), date_trunc('day', loaded_at)) AS d_day,
  date_diff('day', date_trunc('week', last_visit_date), date_trunc('week', loaded_at)) // 7 AS d_week,
  date_diff('month', date_trunc('month', last_visit_date), date_trunc('month', loaded_at)) AS d_month,
  date_diff('quarter', date_trunc('quarter', last_visit_date), date_trunc('quarter', loaded_at)) AS d_quarter,
  date_diff('year', date_trunc('year', last_visit_date), date_trunc('year', loaded_at)) AS d_year
FROM visits
"""

PERIOD_BOUNDS_SQL = """
SELECT visit_id, last_visit_date, CAST(last_visit_date AS DATE) AS visit_day,
  CAST(date_trunc('week', last_visit_date) AS DATE) AS week_start,
  CAST(date_trunc('month', last_visit_date) AS DATE) AS month_start,
  CAST(date_trunc('quarter', last_visit_date) AS DATE) AS quarter_start,
  CAST(date_trunc('year', last_visit_date) AS DATE) AS year_start,
  CAST(date_trunc('month', last_visit_date) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end,
  CAST(date_trunc('quarter', last_visit_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
  CAST(date_trunc('year', last_visit_date) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end
FROM visits
"""

FILLED_DAILY_VISITS_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) AS day_number
               FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) t(d)),
     daily AS (SELECT CAST(last_visit_date AS DATE) AS day, count(*) AS n, sum(amount) AS amt FROM visits GROUP BY 1)
SELECT spine.day, spine.day_number, coalesce(daily.n, 0) AS n_visits,
       CAST(coalesce(daily.amt, 0) AS DECIMAL(22,2)) AS total_amount
FROM spine LEFT JOIN daily ON spine.day = daily.day
"""

ACCOUNT_SPANS_SQL = """
SELECT account_id, min(last_visit_date) AS first_visit, max(last_visit_date) AS last_visit,
  date_diff('day', date_trunc('day', min(last_visit_date)), date_trunc('day', max(last_visit_date))) AS days_between,
  date_diff('day', date_trunc('week', min(last_visit_date)), date_trunc('week', max(last_visit_date))) // 7 AS weeks_between,
  date_diff('month', date_trunc('month', min(last_visit_date)), date_trunc('month', max(last_visit_date))) AS months_between
FROM visits GROUP BY account_id
"""

PLACE_KEYS_SQL = """
SELECT state, county, city, state || '|' || county || '|' || city AS place_text,
       md5(state || '|' || county || '|' || city) AS geo_key
FROM (SELECT DISTINCT state, county, city FROM visits)
"""

EMAIL_PARTS_SQL = """
SELECT email, length(email) AS email_length, strpos(email, '@') AS at_position,
       split_part(email, '@', 1) AS local_part, split_part(email, '@', 2) AS domain,
       right(email, 4) AS last4, replace(email, '.', '[dot]') AS masked
FROM (SELECT DISTINCT email FROM member_changes WHERE email IS NOT NULL)
"""

TEXT_CASTS_SQL = """
SELECT visit_id, CAST(visit_id AS VARCHAR) AS visit_id_text, CAST(amount AS VARCHAR) AS amount_text,
       CAST(amount AS DOUBLE) AS amount_double, CAST(pages AS BIGINT) AS pages_bigint,
       CASE WHEN is_bot THEN 'true' WHEN NOT is_bot THEN 'false' END AS is_bot_text,
       CASE WHEN strpos(referrer, 'src=') > 0
            THEN TRY_CAST(split_part(substr(referrer, strpos(referrer, 'src=') + 4), '&', 1) AS INTEGER) END AS src_code
FROM visits
"""

TAG_LISTS_SQL = """
SELECT visit_id, loaded_at, tags, CASE WHEN tags IS NOT NULL THEN list_append(tags, channel) END AS tags_plus_channel,
       CASE WHEN tags IS NOT NULL THEN list_concat(tags, ['visit', channel]) END AS all_labels
FROM visits
"""

PRODUCT_REFERRERS_SQL = r"""
SELECT visit_id, loaded_at, referrer FROM visits
WHERE regexp_matches(referrer, '^(?:https://shop\.example\.test/p/[0-9]{1,3}\?)')
"""

NOOP_CORRECTIONS_SQL = """
WITH r AS (SELECT DISTINCT visit_id, loaded_at, channel, amount FROM visits),
     p AS (SELECT *, lag(channel) OVER w AS pc, lag(amount) OVER w AS pa, row_number() OVER w AS n
           FROM r WINDOW w AS (PARTITION BY visit_id ORDER BY loaded_at))
SELECT visit_id, loaded_at, channel IS NOT DISTINCT FROM pc AS channel_same, amount IS NOT DISTINCT FROM pa AS amount_same
FROM p WHERE n > 1
"""

SEED_FIELDS_SQL = """
WITH d AS (SELECT *, CASE seed_name WHEN 'channel_map' THEN ';' WHEN 'fx_rates' THEN '|' ELSE ',' END AS delim
           FROM seed_files)
SELECT seed_name, version, line_no, split_part(line, delim, 1) AS field_1, split_part(line, delim, 2) AS field_2
FROM d
"""
