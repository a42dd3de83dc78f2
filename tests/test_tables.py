"""Invariants of the jobs over the landed tables in TEST_DATA_DIR."""

from pyspark.sql import functions as F

from jobspark.plans import jobs


def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_validation_accounts_for_every_posting(spark, data_dir):
    v = jobs.validate_postings(spark, root(data_dir))
    m = jobs.validation_metrics(spark, root(data_dir)).agg(
        F.sum("accepted").alias("a"), F.sum("validation_failures").alias("f")
    ).first()
    assert m["a"] + m["f"] == v.count() == jobs.all_postings(spark, root(data_dir)).count()


def test_streamed_landing_equals_batch(spark, data_dir):
    streamed = jobs.landed_postings_stream(spark, root(data_dir))
    batch = jobs.validate_postings(spark, root(data_dir)).filter(F.col("reject_reason").isNull())
    key = ["response_id", "record_pos"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))


def test_streamed_ingestion_equals_batch_fold(spark, data_dir):
    streamed = jobs.ingest_runs_stream(spark, root(data_dir))
    batch = jobs.ingest_runs(spark, root(data_dir))
    cols = ["source", "company_slug", "source_job_id", "title", "dead_count", "is_active", "last_run_id"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_verdict_stream_equals_batch(spark, data_dir):
    from jobspark.operators import links
    from jobspark.sources import tables

    streamed = jobs.link_verdicts_stream(spark, root(data_dir))
    batch = links.latest_link_verdicts(tables.probes(spark, root(data_dir)))
    cols = ["run_id", "url", "verdict", "probe_id"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_approx_distinct_is_exact_for_small_days(spark, data_dir):
    from jobspark.operators import feeds
    from jobspark.sources import tables
    from jobspark.functions.columns import utc_date

    approx = jobs.approx_distinct_postings_by_day(spark, root(data_dir))
    exact = feeds.raw_records(tables.responses(spark, root(data_dir))).groupBy(
        "source", utc_date("fetched_at").alias("day")
    ).agg(F.count_distinct("company_slug", F.coalesce("source_job_id", F.lit(""))).alias("n"))
    rows = approx.join(exact, ["source", "day"]).collect()
    assert rows and all(r["distinct_postings"] == r["n"] for r in rows if r["n"] < 100)


def test_link_summary_adds_up(spark, data_dir):
    summary = {r["status"]: r["postings"] for r in jobs.link_health_summary(spark, root(data_dir)).collect()}
    assert set(summary) == {"alive", "dead", "error"}
    assert sum(summary.values()) == jobs.active_postings(spark, root(data_dir)).count()


def test_company_groups_cover_all_boards(spark, data_dir):
    g = jobs.board_company_groups(spark, root(data_dir))
    boards = jobs.read_sources(spark, root(data_dir)).select("source_type", "company_slug").distinct()
    assert g.count() == boards.count()
    sizes = g.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.max("group_size").alias("s")).collect()
    assert all(r["n"] == r["s"] for r in sizes)
