import datetime as dt

from jobspark.operators import  links

PROBE_SCHEMA = ("probe_id bigint, run_id bigint, url string, head_status int, head_final_url string, get_status int, "
                "get_final_url string, body string, error_kind string, error string, probed_at timestamp")
T0 = dt.datetime(2026, 5, 1)


def probe(i, url="https://a/job/1", head=200, head_final=None, get=None, get_final=None, body=None, kind=None,
          error=None, run=1, at=T0):
    return (i, run, url, head, head_final or url, get, get_final, body, kind, error, at)


def test_cautious_and_strict_policies(spark):
    rows = [
        probe(1, url=""), probe(2, kind="timeout", head=None), probe(3, head=404), probe(4, head=403),
        probe(5, head=405, get=410), probe(6, head=503), probe(7, head=200, head_final="https://a/careers"),
        probe(8, head=200, get=200, body="x" * 10 + "This Job Is No Longer Available"),
        probe(9, head=200, get=200, body="y" * 6000 + "job not found"), probe(10, kind="connection", head=None),
        probe(11, kind="other", head=None, error="e" * 100),
    ]
    df = spark.createDataFrame(rows, PROBE_SCHEMA)
    cautious = {r["probe_id"]: r["verdict"] for r in links.classify_links(df).collect()}
    assert cautious == {1: "dead", 2: "unknown", 3: "dead", 4: "alive", 5: "dead", 6: "alive", 7: "alive",
                        8: "alive", 9: "alive", 10: "unknown", 11: "unknown"}
    strict = {r["probe_id"]: (r["status"], r["reason"]) for r in links.audit_links(df).collect()}
    assert strict[1] == ("dead", "empty URL")
    assert strict[2] == ("error", "timeout")
    assert strict[4] == ("dead", "HTTP 403")
    assert strict[5] == ("alive", "HTTP 405")
    assert strict[6] == ("error", "HTTP 503")
    assert strict[7] == ("dead", "redirected to https://a/careers")
    assert strict[8] == ("dead", 'page says "this job is no longer available"')
    assert strict[9] == ("alive", "HTTP 200")
    assert strict[10] == ("dead", "connection refused")
    assert strict[11] == ("error", "e" * 80)


def test_latest_verdict_per_run_and_url(spark):
    df = spark.createDataFrame([
        probe(1, head=404, at=T0), probe(2, head=200, at=T0 + dt.timedelta(hours=1)), probe(3, head=404, at=T0),
        probe(3, head=404, at=T0),
    ], PROBE_SCHEMA)
    out = links.latest_link_verdicts(df).collect()
    assert [(r["verdict"], r["probe_id"]) for r in out] == [("alive", 2)]


def marked_rows(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, source string, company_slug string, source_job_id string, "
                                       "page_offset int, response_id bigint, record_pos int, title string, "
                                       "location string, apply_url string, is_dead boolean")


STATE_SCHEMA = ("id bigint, source string, company_slug string, source_job_id string, title string, location string, "
                "apply_url string, dead_count int, is_active boolean, last_run_id bigint")
