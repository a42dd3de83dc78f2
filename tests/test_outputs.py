"""What the jobs write, read back."""

from pyspark.sql import functions as F

from jobspark.plans import jobs


def root(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return sorted(map(str, df.collect()))


def test_new_boards_are_appended_once(spark, data_dir, tmp_path):
    for _ in range(2):
        report = jobs.discover_boards_weekly(spark, root(data_dir), f"{tmp_path}/weekly")
        seeded = jobs.seed_boards_from_file(spark, root(data_dir), f"{tmp_path}/seeded")
    board = ["source_type", "company_slug", "base_url", "origin", "status"]
    new = report.filter("status = 'validated'").select(*board)
    assert rows(spark.read.parquet(f"{tmp_path}/weekly/registry").select(*board)) == rows(new)
    assert spark.read.parquet(f"{tmp_path}/weekly/funnel").filter("stage = 'new'").first()["count"] == new.count()
    added = {r["origin"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/seeded").groupBy("origin").count().collect()}
    assert added == {r["file_name"]: r["new_boards"] for r in seeded.collect() if r["new_boards"]}


def test_audit_writes_its_reports_and_deactivates(spark, data_dir, tmp_path):
    audit = jobs.audit_active_links(spark, root(data_dir), str(tmp_path))
    dead = {r["id"] for r in audit.filter("status = 'dead'").collect()}
    before = {r["id"]: r["is_active"] for r in spark.read.parquet(f"{root(data_dir)}/posting_state.parquet").collect()}
    after = {r["id"]: r["is_active"] for r in spark.read.parquet(f"{tmp_path}/state").collect()}
    assert after == {i: active and i not in dead for i, active in before.items()}
    counts = {r["status"]: r["postings"] for r in spark.read.parquet(f"{tmp_path}/summary").collect()}
    assert counts["dead"] == len(dead) and sum(counts.values()) == audit.count()
    assert spark.read.parquet(f"{tmp_path}/failures").filter("kind = 'dead'").count() == min(50, len(dead))


def test_applied_run_writes_snapshot_and_totals(spark, data_dir, tmp_path):
    table = jobs.ingest_run_to_state(spark, root(data_dir), out_path=str(tmp_path))
    before = spark.read.parquet(f"{root(data_dir)}/posting_state.parquet").count()
    assert rows(spark.read.parquet(f"{tmp_path}/state")) == rows(table)
    run = spark.read.parquet(f"{tmp_path}/totals").filter(F.col("company_slug").isNull() & F.col("source").isNull()).first()
    assert table.count() == before + run["inserted"] - run["deleted"]


def test_quarantine_is_written(spark, data_dir, tmp_path):
    bad = jobs.bad_responses(spark, root(data_dir), str(tmp_path))
    assert bad.count() and rows(spark.read.parquet(str(tmp_path))) == rows(bad)
