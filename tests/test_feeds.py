import datetime as dt
import json

from jobspark.operators import cleaning, feeds


def rows(df, order="job_pos"):
    return [r.asDict() for r in df.orderBy("response_id", order).collect()]


def test_greenhouse_fields(responses):
    body = json.dumps({"jobs": [
        {"id": 123, "title": "  Data Engineer ", "location": {"name": " Austin, TX "}, "departments": [{"name": ""}, {"name": "Eng"}],
         "content": "&lt;p&gt;Hi&lt;/p&gt;", "absolute_url": "https://a/1", "updated_at": "2026-06-20T12:34:56-04:00"},
        {"id": None, "title": None, "location": "Remote", "updated_at": "20260102"},
        {"id": "x7", "title": "SRE", "location": 5, "updated_at": "Posted 3 Days Ago"},
    ]})
    copy = {"response_id": 1, "url": "https://x/0", "body": body}
    out = rows(feeds.greenhouse_postings(responses([copy, copy])))
    assert len(out) == 3  # the copy of response 1 counts once
    a, b, c = out
    assert (a["source_job_id"], a["title"], a["location"], a["department"]) == ("123", "Data Engineer", " Austin, TX ", "Eng")
    assert a["posted_at"] == dt.datetime(2026, 6, 20, 12, 34, 56)
    assert a["description_html"] == "&lt;p&gt;Hi&lt;/p&gt;"
    assert b["source_job_id"] is None and b["title"] == "" and b["location"] == "Remote"
    assert b["posted_at"] == dt.datetime(2026, 1, 2)
    assert c["location"] == "" and c["posted_at"] is None and c["apply_url"] == ""


def test_lever_array_and_error_object(responses):
    job = {"id": "L1", "text": " Backend Engineer", "categories": {"location": " NYC ", "team": "", "commitment": "Full-time Intern"},
           "workplaceType": "On-Site", "description": "<p>D</p>",
           "lists": [{"text": "You", "content": "<li>a</li> <li>b</li>  "}], "additional": "<p>X</p>",
           "hostedUrl": "https://l/1", "createdAt": 1750000000000}
    out = rows(feeds.lever_postings(responses([
        {"source_type": "lever", "body": json.dumps([job, {"id": 2, "createdAt": "0"}])},
        {"source_type": "lever", "body": json.dumps({"ok": False, "error": "Document not found"})},
    ])))
    assert len(out) == 2
    a = out[0]
    assert a["location"] == " NYC " and a["department"] is None
    assert a["employment_type"] == "full_time" and a["remote_type"] == "onsite"
    assert a["description_html"] == "<p>D</p><h3>You</h3><ul><li>a</li> <li>b</li></ul><p>X</p>"
    assert a["posted_at"] == dt.datetime(2025, 6, 15, 15, 6, 40)
    assert out[1]["posted_at"] is None and out[1]["source_job_id"] == "2"


def test_ashby_listing_and_remote(responses):
    jobs = [
        {"id": "a", "title": "ML Engineer", "isRemote": True, "employmentType": "FullTime", "applyUrl": "", "jobUrl": "https://j/a"},
        {"id": "b", "isListed": False},
        {"id": "c", "isListed": None},
        {"id": "d", "isListed": "false", "isRemote": "true", "workplaceType": "OnSite", "department": "", "team": "Core"},
    ]
    out = rows(feeds.ashby_postings(responses([{"source_type": "ashby", "body": json.dumps({"jobs": jobs})}])))
    assert [r["source_job_id"] for r in out] == ["a", "d"]
    assert [r["job_pos"] for r in out] == [0, 3]
    assert out[0]["remote_type"] == "remote" and out[0]["employment_type"] == "full_time"
    assert out[0]["apply_url"] == "https://j/a"
    assert out[1]["remote_type"] == "onsite" and out[1]["department"] == "Core"


def test_smartrecruiters_location_and_sections(responses):
    content = [
        {"id": "s1", "name": "Dev", "location": {"city": "Austin", "region": " TX ", "country": "us", "remote": True},
         "jobAd": {"sections": {"jobDescription": {"title": "Role", "text": "<p>R</p>"}, "qualifications": {"title": "Q", "text": ""},
                                "companyDescription": {"title": "", "text": "<p>C</p>"}}},
         "typeOfEmployment": "Contractor", "releasedDate": "2026-05-02"},
        {"id": "", "name": "skipped"},
        {"id": "s3", "name": "No location", "location": None, "department": None},
    ]
    out = rows(feeds.smartrecruiters_postings(responses([
        {"source_type": "smartrecruiters", "company_slug": "beta", "body": json.dumps({"content": content})}])))
    assert [r["source_job_id"] for r in out] == ["s1", "s3"]
    a, c = out
    assert a["location"] == "Austin, TX, us" and a["remote_type"] == "remote" and a["employment_type"] == "contract"
    assert a["description_html"] == "<h3>Role</h3><p>R</p><p>C</p>"
    assert a["posted_at"] == dt.datetime(2026, 5, 2)
    assert c["location"] is None and c["apply_url"] == "https://jobs.smartrecruiters.com/beta/s3"


def test_workday_stub_detail_join(responses):
    listing = {"total": 2, "jobPostings": [
        {"title": " SRE ", "externalPath": "/job/Austin/SRE_JR200", "locationsText": "Austin", "bulletFields": ["JR200"]},
        {"title": "No path", "externalPath": ""},
        {"title": "Missing detail", "externalPath": "/en-US/careers/job/X/Y_JR9"},
    ]}
    base = "https://acme.wd5.myworkdayjobs.com/wday/cxs/acme/careers"
    detail = {"jobPostingInfo": {"title": "Site Reliability", "timeType": "Full time", "postedOn": "Posted Today",
                                 "jobDescription": "<p>x</p>"}, "jobFamilyGroup": ["Engineering"]}
    df = responses([
        {"source_type": "workday", "url": base + "/jobs", "page_offset": 0, "body": json.dumps(listing)},
        {"source_type": "workday", "kind": "detail", "url": base + "/job/Austin/SRE_JR200", "body": json.dumps(detail)},
        {"source_type": "workday", "kind": "detail", "url": base + "/job/Austin/SRE_JR200", "body": json.dumps(detail)},
    ])
    stubs = rows(feeds.workday_listings(df), "stub_pos")
    assert [s["stub_pos"] for s in stubs] == [0, 2] and stubs[0]["total"] == 2 and stubs[0]["title"] == "SRE"
    out = rows(feeds.workday_postings(df), "stub_pos")
    assert len(out) == 1
    p = out[0]
    assert p["source_job_id"] == "JR200" and p["title"] == "Site Reliability" and p["department"] == "Engineering"
    assert p["apply_url"] == "https://acme.wd5.myworkdayjobs.com/en-US/careers/job/Austin/SRE_JR200"
    assert p["posted_at"] is None and p["employment_type"] == "full_time"


def test_bad_responses_reasons(responses):
    df = responses([
        {"status": None, "body": None},
        {"status": 429, "body": "{}"},
        {"body": ""},
        {"body": '{"jobs": [1,'},
        {"body": '{"jobs": null}'},
        {"source_type": "lever", "body": '{"error": "x"}'},
        {"body": '{"jobs": []}'},
        {"source_type": "validation_only", "kind": "validation", "status": None},
    ])
    got = {r["response_id"]: r["reason"] for r in feeds.bad_responses(df).collect()}
    assert got == {1: "transport_error", 2: "http_status", 3: "empty_body", 4: "invalid_json", 5: "wrong_shape", 6: "wrong_shape"}


def test_all_postings_counts_add_up(spark, data_dir):
    r = spark.read.parquet(f"{data_dir}/sf0.001/api_responses.parquet")
    parts = sum(f(r).count() for f in (feeds.greenhouse_postings, feeds.lever_postings, feeds.ashby_postings,
                                         feeds.smartrecruiters_postings, feeds.workday_postings))
    assert feeds.all_postings(r).count() == parts


def test_standardize_names_from_registry_or_slug(spark):
    postings = spark.createDataFrame(
        [(1, 0, "greenhouse", "b2b-tools", " T ", None), (2, 0, "lever", "acme-robotics", "x", " L ")],
        "response_id bigint, record_pos int, source string, company_slug string, title string, location string",
    )
    boards = spark.createDataFrame(
        [("lever", "acme-robotics", "Acme Inc"), ("lever", "acme-robotics", "Acme Inc"), ("greenhouse", "b2b-tools", "")],
        "source_type string, company_slug string, company_name string",
    )
    out = {r["response_id"]: r for r in cleaning.standardize_names(postings, boards).collect()}
    assert out[1]["company"] == "B2B Tools" and out[1]["title"] == "T" and out[1]["location"] == ""
    assert out[2]["company"] == "Acme Inc" and out[2]["location"] == "L"
