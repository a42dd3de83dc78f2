"""Reports over postings: skills, clouds, remote work, quality, churn and run health.

Each report is a grouped aggregate, so partial aggregation runs before the
shuffle; no report sorts or collects whole tables (the top-k report uses a
per-partition top-k before its single small merge).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobspark.functions.columns import has_text, strip, utc_date
from jobspark.operators import feeds


def explode_skills(df: DataFrame, *keep) -> DataFrame:
    """One row per (posting, skill).

    ``explode_outer`` plus a filter on the generated column keeps Catalyst
    from inferring a ``size(skills) > 0`` filter below the explode, which
    would evaluate every skill pattern a second time.
    """
    return df.select(*keep, F.explode_outer("skills").alias("skill")).filter(F.col("skill").isNotNull())


def skills_by_seniority(current: DataFrame) -> DataFrame:
    """Distinct current postings per seniority and skill."""
    return (
        explode_skills(current, "seniority")
        .groupBy("seniority", "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def iso_week_start(ts: str) -> F.Column:
    """Monday of the ISO week of a timestamp, as a date."""
    d = F.to_date(F.col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def skill_demand_by_week(current: DataFrame) -> DataFrame:
    """Current postings per skill by the ISO week of their posting date."""
    return (
        explode_skills(current.filter(F.col("posted_at").isNotNull()), iso_week_start("posted_at").alias("week_start"))
        .groupBy("week_start", "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def cloud_profile_by_company(current: DataFrame) -> DataFrame:
    """Per company: postings mentioning each major cloud, multi-cloud and platform-heavy counts."""
    pk = F.col("platform_keywords")
    mentions = lambda n: F.coalesce(F.try_element_at(pk, F.lit(n)), F.lit(0)) > 0
    total = F.aggregate(F.map_values(pk), F.lit(0), lambda a, v: a + v)
    return current.groupBy("source", "company_slug").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(mentions("AWS")).alias("aws"),
        F.count_if(mentions("GCP")).alias("gcp"),
        F.count_if(mentions("Azure")).alias("azure"),
        F.count_if(F.col("is_multi_cloud")).alias("multi_cloud"),
        F.count_if(F.col("is_platform_heavy")).alias("platform_heavy"),
        F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("mentions"),
    )


def remote_share_by_source(current: DataFrame) -> DataFrame:
    """Remote-friendly share and remote-type mix of current postings per source."""
    rt = F.col("remote_type")
    out = current.groupBy("source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("is_remote_friendly")).alias("remote_friendly"),
        F.count_if(rt == "remote").alias("remote"),
        F.count_if(rt == "hybrid").alias("hybrid"),
        F.count_if(rt == "onsite").alias("onsite"),
        F.count_if(rt == "unknown").alias("unknown"),
    )
    return out.withColumn("remote_share", F.col("remote_friendly") / F.col("postings"))


def top_hiring_companies(current: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with the most current postings, ranked 1..k."""
    per_company = current.groupBy("source", "company_slug").agg(
        F.count(F.lit(1)).alias("postings"), F.min("company").alias("company")
    )
    order = [F.col("postings").desc(), F.col("source").asc(), F.col("company_slug").asc()]
    top = per_company.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "source", "company_slug", "company", "postings")


def quality_by_source(current: DataFrame) -> DataFrame:
    """Score buckets per source with average score and flag counts."""
    has = lambda f: F.array_contains(F.col("quality_flags"), f)
    return (
        current.withColumn("bucket", (F.floor(F.col("quality_score") / 10) * 10).cast("int"))
        .groupBy("source", "bucket")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.avg("quality_score").alias("avg_score"),
            F.count_if(has("short_description")).alias("short"),
            F.count_if(has("brief_description")).alias("brief"),
            F.count_if(has("old_posting")).alias("old"),
            F.count_if(has("aging_posting")).alias("aging"),
        )
    )


def latest_pay(pay: DataFrame) -> DataFrame:
    """The last pay row of each posting key, by run and then by pay_id."""
    row = F.struct("salary_min", "salary_max", "salary_currency", "pay_period")
    return pay.groupBy("source", "company_slug", "source_job_id").agg(
        F.max_by(row, F.struct("run_id", "pay_id")).alias("pay")).select("source", "company_slug", "source_job_id", "pay.*")


def posting_salary_coverage(current: DataFrame, pay: DataFrame) -> DataFrame:
    """Share of current postings per source whose latest pay row has an amount."""
    key = ["source", "company_slug", "source_job_id"]
    paid = latest_pay(pay).where("salary_min <> 0 or salary_max <> 0").select(*key, F.lit(True).alias("paid"))
    return current.select(*key).join(paid, key, "left").groupBy("source").agg(
        F.count("*").alias("postings"), F.count("paid").alias("with_pay")
    ).withColumn("pay_share", F.col("with_pay") / F.col("postings"))


def yearly_dollar_ranges(pay: DataFrame) -> DataFrame:
    """Low and high end of the latest pay of each posting key, where that is a yearly range in US dollars."""
    same = lambda c, value: F.upper(strip(c)) == value
    both = (F.col("salary_min") > 0) & (F.col("salary_max") > 0)
    return latest_pay(pay).where(same("pay_period", "YEAR") & same("salary_currency", "USD") & both).select(
        "source", "company_slug", "source_job_id",
        F.least("salary_min", "salary_max").alias("low"), F.greatest("salary_min", "salary_max").alias("high"))


def pay_by_skill(paid: DataFrame) -> DataFrame:
    """Exact median yearly pay of current postings with a range (low, high), by seniority and skill."""
    return explode_skills(paid, "seniority", "low", "high").groupBy("seniority", "skill").agg(
        F.count("*").alias("postings"), F.median("low").alias("median_low"), F.median("high").alias("median_high"))


def posting_lifetimes(records: DataFrame) -> DataFrame:
    """First and last run and fetch time of every posting key ever listed."""
    return (
        records.filter(has_text("source_job_id"))
        .groupBy("source", "company_slug", "source_job_id")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count_distinct("run_id").alias("runs_listed"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def posting_churn_by_run(records: DataFrame) -> DataFrame:
    """Postings added, removed and kept per board since the board's previous run.

    A key counts as kept when its own previous listing run is the board's
    previous run, which a window over each key finds without a self-join.
    """
    board = ["source", "company_slug"]
    keys = records.filter(has_text("source_job_id")).select(*board, "run_id", "source_job_id").distinct()
    runs = keys.select(*board, "run_id").distinct().withColumn(
        "board_prev", F.lag("run_id").over(Window.partitionBy(*board).orderBy("run_id"))
    )
    keyed = keys.withColumn(
        "key_prev", F.lag("run_id").over(Window.partitionBy(*board, "source_job_id").orderBy("run_id"))
    ).join(runs, [*board, "run_id"])
    per_run = keyed.groupBy(*board, "run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("key_prev") == F.col("board_prev")).alias("kept"),
    )
    prev_n = F.coalesce(F.lag("n").over(Window.partitionBy(*board).orderBy("run_id")), F.lit(0))
    return per_run.select(
        *board, "run_id",
        (F.col("n") - F.col("kept")).alias("added"),
        (prev_n - F.col("kept")).alias("removed"),
        F.col("kept"),
    )


def run_health_by_source(runs: DataFrame, responses: DataFrame, bad: DataFrame, records: DataFrame) -> DataFrame:
    """Per crawl run: responses landed, bad and late, boards seen and postings produced."""
    crawl = runs.filter(F.col("job") == "crawl").select("run_id", "source_type", "status", "finished_at")
    resp = responses.select("response_id", "run_id", "company_slug", "fetched_at").distinct()
    late = resp.join(crawl.select("run_id", "finished_at"), "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("fetched_at") > F.col("finished_at")).alias("late"),
        F.count_distinct("company_slug").alias("boards"),
    )
    bad_n = bad.groupBy("run_id").agg(F.count(F.lit(1)).alias("bad"))
    post_n = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("postings"))
    out = crawl.join(late, "run_id", "left").join(bad_n, "run_id", "left").join(post_n, "run_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(
        "run_id", "source_type", "status", zero("responses"), zero("bad"), zero("late"), zero("boards"),
        zero("postings"),
    )


def approx_distinct_postings_by_day(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct postings per source and UTC day, from mergeable HLL sketches.

    The per-day sketch (``hll_sketch_agg``) is small and can be stored and
    unioned over any span of days; small sets are counted exactly by the
    sketch's list mode.
    """
    keyed = records.select(
        "source", utc_date("fetched_at").alias("day"),
        F.concat_ws("\u0001", F.col("company_slug"), F.coalesce(F.col("source_job_id"), F.lit(""))).alias("k"),
    )
    return (
        keyed.groupBy("source", "day")
        .agg(F.hll_sketch_agg("k", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("rows"))
        .select("source", "day", F.hll_sketch_estimate("sketch").alias("distinct_postings"), "rows")
    )


def posting_age_quantiles(current: DataFrame, as_of: dt.datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile age in days of current postings per source."""
    secs = F.timestamp_diff("SECOND", F.col("posted_at"), F.lit(as_of).cast("timestamp_ntz"))
    aged = current.filter(F.col("posted_at").isNotNull()).withColumn("age_days", secs / 86400.0)
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return aged.groupBy("source").agg(F.count(F.lit(1)).alias("postings"), q.alias("q")).select(
        "source", "postings", F.col("q")[0].alias("p50_age_days"), F.col("q")[1].alias("p90_age_days")
    )


# What posting_lifetimes returns, as DuckDB SQL over the unioned feeds and their responses.
POSTING_LIFETIMES_SQL = (
    "WITH p AS (" + feeds.ALL_POSTINGS_SQL + r"""),
f AS (SELECT DISTINCT response_id, fetched_at FROM api_responses)
SELECT source, company_slug, source_job_id,
  min(p.run_id) AS first_run_id, max(p.run_id) AS last_run_id, count(DISTINCT p.run_id) AS runs_listed,
  CAST(min(f.fetched_at) AS TIMESTAMP) AS first_fetched_at, CAST(max(f.fetched_at) AS TIMESTAMP) AS last_fetched_at
FROM p JOIN f USING (response_id)
WHERE regexp_matches(coalesce(source_job_id, ''), '[^\s\x{0B}\x{85}\p{Z}]')
GROUP BY source, company_slug, source_job_id
"""
)

# What run_health_by_source returns, as DuckDB SQL over the run log, the responses and the feeds' SQL.
RUN_HEALTH_BY_SOURCE_SQL = (
    "WITH bad AS (" + feeds.BAD_RESPONSES_SQL + "),\nposts AS (" + feeds.ALL_POSTINGS_SQL + r"""),
crawl AS (SELECT run_id, source_type, status, finished_at FROM crawl_runs WHERE job = 'crawl'),
resp AS (SELECT DISTINCT response_id, run_id, company_slug, fetched_at FROM api_responses)
SELECT c.run_id, c.source_type, c.status,
  (SELECT count(*) FROM resp r WHERE r.run_id = c.run_id) AS responses,
  (SELECT count(*) FROM bad b WHERE b.run_id = c.run_id) AS bad,
  (SELECT count(*) FROM resp r WHERE r.run_id = c.run_id AND r.fetched_at > c.finished_at) AS late,
  (SELECT count(DISTINCT r.company_slug) FROM resp r WHERE r.run_id = c.run_id) AS boards,
  (SELECT count(*) FROM posts p WHERE p.run_id = c.run_id) AS postings
FROM crawl c
"""
)

# What posting_churn_by_run returns, as DuckDB SQL: each run's keys beside the board's previous run's keys.
POSTING_CHURN_BY_RUN_SQL = (
    "WITH p AS (" + feeds.ALL_POSTINGS_SQL + r"""),
k AS (
  SELECT DISTINCT source, company_slug, run_id, source_job_id FROM p
  WHERE regexp_matches(coalesce(source_job_id, ''), '[^\s\x{0B}\x{85}\p{Z}]')
),
r AS (
  SELECT source, company_slug, run_id,
    lag(run_id) OVER (PARTITION BY source, company_slug ORDER BY run_id) AS prev
  FROM (SELECT DISTINCT source, company_slug, run_id FROM k)
),
cur AS (SELECT r.source, r.company_slug, r.run_id, k.source_job_id FROM r JOIN k USING (source, company_slug, run_id)),
prv AS (
  SELECT r.source, r.company_slug, r.run_id, k.source_job_id FROM r
  JOIN k ON k.source = r.source AND k.company_slug = r.company_slug AND k.run_id = r.prev
),
j AS (
  SELECT coalesce(c.source, x.source) AS source, coalesce(c.company_slug, x.company_slug) AS company_slug,
    coalesce(c.run_id, x.run_id) AS run_id,
    c.source_job_id IS NOT NULL AS in_cur, x.source_job_id IS NOT NULL AS in_prev
  FROM cur c FULL OUTER JOIN prv x
    ON c.source = x.source AND c.company_slug = x.company_slug AND c.run_id = x.run_id
    AND c.source_job_id = x.source_job_id
)
SELECT source, company_slug, run_id,
  count(*) FILTER (WHERE in_cur AND NOT in_prev) AS added,
  count(*) FILTER (WHERE in_prev AND NOT in_cur) AS removed,
  count(*) FILTER (WHERE in_cur AND in_prev) AS kept
FROM j GROUP BY source, company_slug, run_id
"""
)
