"""The published job board, link verdicts that proved wrong, pay and board health, on rows made up for the tests."""

import datetime as dt
import statistics

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobspark.operators import analytics, board, feeds, links, requests
from jobspark.sources import tables


def postings(spark, rows):
    """(source, slug, id, title, location, score, posted_at, run, response) as current postings."""
    df = spark.createDataFrame(rows, "source string, company_slug string, source_job_id string, title string, location string, "
                                     "quality_score int, posted_at timestamp_ntz, run_id long, response_id long")
    return df.selectExpr("*", "0 record_pos", "'C' company", "'mid' seniority", "array('Go') skills", "source_job_id apply_url")


def test_each_job_is_shown_once_by_its_best_posting(spark, tmp_path):
    day = dt.datetime(2026, 5, 1)
    current = postings(spark, [
        ("lever", "acme", "1", "Engineer", "Berlin", 80, None, 5, 1), ("ashby", "acme-x", "2", " engineer", "BERLIN ", 80, day, 5, 2),
        ("ashby", "acme-x", "3", "Engineer", None, 10, day, 5, 3), ("lever", "acme", "4", "Engineer", "", 20, day, 5, 4),
        ("lever", "unlisted", "5", "Engineer", "Berlin", 99, day, 5, 5), ("lever", "acme", "6", "Dead", "", 20, day, 5, 6),
        ("lever", "gone", "7", "Engineer", "Berlin", 99, day, 5, 7), ("lever", "stays", "8", "Engineer", "Berlin", 99, day, 5, 8),
        ("ashby", "acme-x", "9", "Engineer", "Berlin", 80, day - dt.timedelta(1), 5, 9),
    ])
    marked = current.selectExpr("response_id", "record_pos", "title = 'Dead' is_dead")
    complete = spark.createDataFrame([(5, "lever", "stays"), (6, "lever", "gone"), (4, "lever", "acme")], "run_id long, source string, company_slug string")
    groups = spark.createDataFrame([("lever", "acme", "g"), ("ashby", "acme-x", "g"), ("lever", "stays", "s")], "source_type string, company_slug string, group_id string")
    still_open = board.open_postings(current, marked, complete)
    assert {x["source_job_id"] for x in still_open.collect()} == {"1", "2", "3", "4", "5", "8", "9"}
    shown = board.job_board(still_open, groups)
    assert {(x["source_job_id"], x["listings"]) for x in shown.collect()} == {("2", 3), ("4", 2), ("5", 1), ("8", 1)}

    path = f"{tmp_path}/board"
    with pytest.raises(ValueError):
        board.published(spark, path)
    assert board.publish(shown, path).count() == 4
    # A publication that fails half way leaves the old board in place, and the next one replaces it.
    with pytest.raises(PySparkException):
        board.publish(shown.withColumn("listings", F.when(F.col("source_job_id") == "8", F.raise_error(F.lit("made up"))).otherwise(1)), path)
    assert board.published(spark, path).count() == 4
    assert board.publish(shown.limit(1), path).count() == 1 == board.published(spark, path).count()


def test_false_dead_links_match_a_plain_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    probes, records = tables.probes(spark, root), feeds.all_postings(tables.responses(spark, root))
    rows = {(x["source"], x["company_slug"], x["run_id"], x["apply_url"]) for x in records.collect()}
    verdicts = {x["probe_id"]: [x["verdict"]] for x in links.classify_links(probes).collect()}
    for x in links.audit_links(probes).collect():
        verdicts[x["probe_id"]].append(x["status"])
    counts = {}
    for p in {x["probe_id"]: x for x in probes.collect()}.values():
        boards = {r[:2] for r in rows if r[3] == p["url"]}
        if not p["url"] or not boards:
            continue
        cause = p["error_kind"] or (f"HTTP {p['head_status']}" if p["head_status"] is not None else "none")
        for policy, verdict in zip(("ingest", "audit"), verdicts[p["probe_id"]]):
            if verdict == "dead":
                n = counts.setdefault((policy, cause), [0, 0, 0])
                n[0] += 1
                n[1] += any(r[:2] in boards and r[2] > p["run_id"] for r in rows)
                n[2] += any(r[3] == p["url"] and r[2] > p["run_id"] for r in rows)
    got = links.measure_false_dead_links(probes, records).collect()
    assert counts and {(x["policy"], x["cause"]): [x["dead"], x["testable"], x["false_dead"]] for x in got} == counts
    assert all(x["false_share"] == (x["false_dead"] / x["testable"] if x["testable"] else None) for x in got)


def test_pay_medians_and_coverage(spark):
    pay = spark.createDataFrame([
        (1, 5, "s", "a", "1", 100, 200, "USD", "year"), (2, 5, "s", "a", "1", 300, 110, " usd", "Year "), (2, 5, "s", "a", "1", 300, 110, " usd", "Year "),
        (3, 5, "s", "a", "2", 50, 60, "USD", "year"), (4, 6, "s", "a", "2", 10, 0, "USD", "year"), (5, 1, "s", "a", "3", 120, 130, "USD", "year"),
        (6, 1, "s", "a", "4", 50, 60, "EUR", "year"), (7, 1, "s", "a", "5", 90, 90, "USD", "hour"), (8, 1, "s", "a", "6", 0, None, "USD", "year"),
        (9, 1, "s", "a", "7", 130, 500, "USD", "year"), (10, 1, "s", "a", "gone", 1, 2, "USD", "year"),
    ], "pay_id long, run_id long, source string, company_slug string, source_job_id string, salary_min long, salary_max long, salary_currency string, pay_period string")
    ranges = {x["source_job_id"]: (x["low"], x["high"]) for x in analytics.yearly_dollar_ranges(pay).collect()}
    assert ranges == {"1": (110, 300), "3": (120, 130), "7": (130, 500), "gone": (1, 2)}
    paid = spark.createDataFrame([("mid", skills, *ranges[i]) for i, skills in (("1", ["Go", "R"]), ("3", ["Go"]), ("7", ["Go", "R"]))],
                                 "seniority string, skills array<string>, low long, high long")
    got = {x["skill"]: tuple(x)[2:] for x in analytics.pay_by_skill(paid).collect()}
    assert got == {"Go": (3, statistics.median([110, 120, 130]), 300.0), "R": (2, 120.0, 400.0)}
    current = spark.createDataFrame([("s", "a", str(i)) for i in range(1, 9)] + [("t", "a", "1")], "source string, company_slug string, source_job_id string")
    cover = {x["source"]: tuple(x)[1:] for x in analytics.posting_salary_coverage(current, pay).collect()}
    assert cover == {"s": (8, 6, 0.75), "t": (1, 0, 0.0)}


def test_board_health_counts_runs_and_failed_pages(spark, responses):
    boards = spark.createDataFrame([("greenhouse", s, None, None, None) for s in ("ok", "ok", "never", "bad")], "source_type string, company_slug string, company_name string, base_url string, category string")
    page = lambda slug, run, **more: {"company_slug": slug, "run_id": run, "body": '{"jobs": []}', **more}
    landed = responses([page("ok", 1), page("ok", 2), page("ok", 2, body="<html>"), page("ok", 3, status=500), page("ok", 4, body=None),
                        page("bad", 1, status=None), page("ok", 9, kind="validation")])
    got = {x["company_slug"]: tuple(x)[2:] for x in requests.company_board_health(boards, landed.unionByName(landed)).collect()}
    assert got == {"ok": (4, 3, 2, 2), "never": (0, 0, None, 0), "bad": (1, 1, None, 1)}
