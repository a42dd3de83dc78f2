import json

import duckdb

from jobspark.operators import requests

WD = "https://acme.wd1.myworkdayjobs.com/wday/cxs/acme/External/jobs"


def _pages(responses):
    stub = {"title": "Engineer", "externalPath": "/job/x"}
    sr_entry = {"id": "1"}
    return responses([
        # Workday: 45 jobs at 20 a page; offset 20 has landed, offset 40 has not.
        {"source_type": "workday", "company_slug": "acme", "url": WD, "page_offset": 0,
         "body": json.dumps({"total": 45, "jobPostings": [stub]})},
        {"source_type": "workday", "company_slug": "acme", "url": WD, "page_offset": 20,
         "body": json.dumps({"total": 45, "jobPostings": [stub]})},
        # the same page landed twice asks only once
        {"response_id": 9, "source_type": "workday", "company_slug": "acme", "url": WD, "page_offset": 20,
         "body": json.dumps({"total": 45, "jobPostings": [stub]})},
        # a next page that failed is asked for again
        {"source_type": "workday", "company_slug": "retry", "url": WD, "page_offset": 0,
         "body": json.dumps({"total": 30, "jobPostings": [stub]})},
        {"source_type": "workday", "company_slug": "retry", "url": WD, "page_offset": 20, "status": 429, "body": None},
        # exactly one page of jobs: nothing further
        {"source_type": "workday", "company_slug": "solo", "url": WD, "page_offset": 0,
         "body": json.dumps({"total": 20, "jobPostings": [stub]})},
        # a failed page and an unreadable page never ask for more
        {"source_type": "workday", "company_slug": "down", "url": WD, "page_offset": 0, "status": 500,
         "body": json.dumps({"total": 90})},
        {"source_type": "workday", "company_slug": "junk", "url": WD, "page_offset": 0, "body": "{not json"},
        # SmartRecruiters: a full page of 100 asks for the next, whatever totalFound says
        {"source_type": "smartrecruiters", "company_slug": "bolt", "url": "https://custom/base", "page_offset": None,
         "body": json.dumps({"totalFound": 5, "content": [sr_entry] * 100})},
        {"source_type": "smartrecruiters", "company_slug": "tiny", "page_offset": 0,
         "body": json.dumps({"totalFound": 500, "content": [sr_entry] * 99})},
        {"source_type": "smartrecruiters", "company_slug": "odd", "page_offset": 0,
         "body": json.dumps({"content": {"not": "a list"}})},
        # another run of the same board is asked for on its own
        {"run_id": 2026050210, "source_type": "workday", "company_slug": "acme", "url": WD, "page_offset": 0,
         "body": json.dumps({"total": 21, "jobPostings": [stub]})},
    ])


def test_next_pages_follow_totals_and_full_pages(responses):
    out = sorted(tuple(r) for r in requests.next_page_requests(_pages(responses)).collect())
    assert out == [
        (2026050110, "smartrecruiters", "bolt", 100,
         "https://api.smartrecruiters.com/v1/companies/bolt/postings?limit=100&offset=100"),
        (2026050110, "workday", "acme", 40, WD),
        (2026050110, "workday", "retry", 20, WD),
        (2026050210, "workday", "acme", 20, WD),
    ]


def test_next_pages_match_sql(responses):
    df = _pages(responses)
    con = duckdb.connect()
    con.register("api_responses", df.toPandas())
    exp = sorted(con.execute(requests.NEXT_PAGE_REQUESTS_SQL).fetchall())
    got = sorted(tuple(r) for r in requests.next_page_requests(df).collect())
    assert got == exp
