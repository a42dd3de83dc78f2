import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobspark.functions.columns import html_to_text, iso_to_ntz, required_literal, title_case
from jobspark.operators import enrichment, validation

AS_OF = dt.datetime(2026, 6, 1)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("loc,kept", [
    ("Jerusalem, Israel", True), ("Berlin, DE", True), ("Cambridge, UK", True), ("Oslo, Norway", True),
    ("Remote - Portugal", True), ("London, UK", False), ("Toronto, ON, CA", False), ("Remote - Canada", False),
    ("", True), (None, True), ("  ", True), ("Austin, TX", True), ("Paris", False),
])
def test_us_location_cascade(spark, loc, kept):
    assert one(spark, validation.is_likely_us, loc) is kept


@pytest.mark.parametrize("title,kept", [
    ("Line Cook", False), ("Nurse", False), ("Kitchen Software Engineer", True), ("Account Executive", True),
    ("Landscaper", True), ("Radiologist", True), ("LINE COOK", False), ("Painter UI", True),
])
def test_tech_roles(spark, title, kept):
    assert one(spark, validation.is_tech_role, title) is kept


def test_recent_cutoff_is_inclusive(spark):
    cutoff = dt.datetime(2026, 3, 3)
    df = spark.createDataFrame([(cutoff,), (cutoff - dt.timedelta(seconds=1),), (None,)], "posted_at timestamp_ntz")
    kept = validation.filter_recent(df, AS_OF).collect()
    assert sorted(r["posted_at"] is None for r in kept) == [False, True]


def test_first_failing_rule_wins(spark):
    df = spark.createDataFrame(
        [("greenhouse", "1", "Line Cook", "https://a", "<p>x</p>", "London", dt.datetime(2020, 1, 1)),
         ("greenhouse", "2", "Engineer", "https://a", None, "", None),
         ("greenhouse", "3", "Engineer", "https://a", "<p></p>", "", None)],
        "source string, source_job_id string, title string, apply_url string, description_html string, "
        "location string, posted_at timestamp_ntz",
    )
    out = {r["source_job_id"]: (r["reject_reason"], r["warnings"]) for r in validation.validate_postings(df, AS_OF).collect()}
    assert out == {"1": ("non_it", 0), "2": ("invalid", 0), "3": (None, 2)}


@pytest.mark.parametrize("text,expected", [
    ("2026-06-20T12:34:56-04:00", dt.datetime(2026, 6, 20, 12, 34, 56)),
    ("2026-05-02", dt.datetime(2026, 5, 2)),
    ("2026-05-02T10:11:12.999Z", dt.datetime(2026, 5, 2, 10, 11, 12)),
    ("20260102", dt.datetime(2026, 1, 2)),
    ("2026-W23-1", dt.datetime(2026, 6, 1)), ("2026W232T0405", dt.datetime(2026, 6, 2, 4, 5)), ("2020-W53-7", dt.datetime(2021, 1, 3)),
    ("2026-W01", dt.datetime(2025, 12, 29)), ("2025-W53-1", None), ("2026-W00-1", None), ("20260620 123456-0400", dt.datetime(2026, 6, 20, 12, 34, 56)),
    ("2026-0620", None), ("202606-20", None), ("1776041200001", None), ("2026-06-20x12:00", None), ("2026-06-20T12:3456", None),
    ("2026", None), ("2026-02-30", None), ("", None), ("soon", None), ("Posted 3 Days Ago", None),
])
def test_iso_dates(spark, text, expected):
    assert one(spark, iso_to_ntz, text) == expected


def test_html_to_text(spark):
    assert one(spark, html_to_text, "&lt;p&gt;A &amp;amp; B&lt;/p&gt;") == "A &amp; B"
    assert one(spark, html_to_text, "<h3>Role</h3><p>Build</p>") == "RoleBuild"
    assert one(spark, html_to_text, "<ul><li>a</li><li>b</li></ul><br/>x<P>y</P>") == "- a\n- b\nxy"


def test_title_case(spark):
    assert one(spark, title_case, "b2b tools") == "B2B Tools"
    assert one(spark, title_case, "acme robotics") == "Acme Robotics"


def enriched(spark, title="", text="", location="", **extra):
    cols = {"title": title, "description_text": text, "location": location, "remote_type": "unknown",
            "employment_type": "unknown", "department": None, "posted_at": None, "salary_min": None,
            "salary_max": None, "seniority": "unknown"}
    cols.update(extra)
    schema = ("title string, description_text string, location string, remote_type string, employment_type string, "
              "department string, posted_at timestamp_ntz, salary_min decimal(14,2), salary_max decimal(14,2), seniority string")
    df = spark.createDataFrame([tuple(cols[c.split()[0]] for c in schema.split(", "))], schema)
    return enrichment.enrich(df, AS_OF).first()


def test_skills(spark):
    assert enriched(spark, text="Node.js, dbt")["skills"] == ["JavaScript", "Node.js", "dbt"]
    assert "C++" in enriched(spark, text="we use C++17")["skills"]
    assert "C++" not in enriched(spark, text="C++ and C#")["skills"]
    assert enriched(spark, text="")["skills"] == []


@pytest.mark.parametrize("loc,expected", [
    ("San Francisco, CA", ("San Francisco", "CA", "United States")),
    ("New York, NY", (None, "NY", "United States")),
    ("Washington, DC", (None, "WA", "United States")),
    ("Cambridge, UK", ("Cambridge", "MA", "United Kingdom")),
    ("Remote (US)", (None, None, None)),
    ("Winston-Salem, NC", ("Winston", "NC", "United States")),
    ("", (None, None, None)),
])
def test_locations(spark, loc, expected):
    r = enriched(spark, location=loc)
    assert (r["location_city"], r["location_state"], r["location_country"]) == expected


def test_platforms_and_clouds(spark):
    r = enriched(spark, text="Microsoft Azure, AWS, AWS, Apache Spark")
    assert r["platform_keywords"] == {"Azure": 2, "AWS": 2, "Spark": 2}
    assert r["primary_cloud_platforms"] == ["AWS", "Azure"]
    assert r["is_multi_cloud"] and r["is_platform_heavy"]
    empty = enriched(spark, text="")
    assert empty["platform_keywords"] == {} and not empty["is_multi_cloud"] and not empty["is_platform_heavy"]


@pytest.mark.parametrize("title,text,level,how,ymin,ymax", [
    ("Engineer", "5+ years", "senior", "years", 5, None),
    ("Junior Engineer", "10+ years", "entry", "title", 10, None),
    ("Engineer", "nothing", "mid", "default", None, None),
    ("Engineer", "3-5 years", "mid", "years", 3, 5),
    ("Engineer", "3–5 years of experience", "senior", "years", 5, None),
    ("Engineer", "40+ years", "mid", "default", None, None),
    ("Engineer", "100+ years", "intern", "years", 0, None),
    ("Senior Manager", "", "senior", "title", None, None),
    ("Product Manager Intern", "", "manager", "title", None, None),
    ("Chief of Staff", "", "executive", "title", None, None),
    ("Associate Director", "", "director", "title", None, None),
])
def test_seniority(spark, title, text, level, how, ymin, ymax):
    r = enriched(spark, title=title, text=text)
    assert (r["seniority"], r["seniority_confidence"], r["years_experience_min"], r["years_experience_max"]) == (
        level, how, ymin, ymax)


def test_remote_flag(spark):
    assert enriched(spark, location="Remote - US")["is_remote_friendly"]
    assert enriched(spark, title="Engineer (Remote)")["remote_type"] == "remote"
    assert enriched(spark, title="Remote", remote_type="hybrid")["remote_type"] == "hybrid"
    assert enriched(spark, text="distributed systems")["is_remote_friendly"]


@pytest.mark.parametrize("words,deduct", [(49, 20), (50, 10), (99, 10), (100, 0)])
def test_quality_words(spark, words, deduct):
    r = enriched(spark, text=" ".join(["w"] * words), department="Eng", employment_type="full_time")
    assert r["description_word_count"] == words
    assert r["quality_score"] == 100 - deduct - 10  # no salary


@pytest.mark.parametrize("age,deduct", [(dt.timedelta(days=30, hours=23), 0), (dt.timedelta(days=31), 10), (dt.timedelta(days=61), 15)])
def test_quality_age(spark, age, deduct):
    r = enriched(spark, text=" ".join(["w"] * 100), department="Eng", posted_at=AS_OF - age)
    assert r["quality_score"] == 100 - deduct - 10


def test_missing_metadata_flag(spark):
    df = spark.createDataFrame([("", "unknown", "unknown", None, None, None, None)],
                               "description_text string, seniority string, employment_type string, department string, "
                               "posted_at timestamp_ntz, salary_min decimal(14,2), salary_max decimal(14,2)")
    r = enrichment.score_quality(df, AS_OF).first()
    assert r["quality_flags"] == ["short_description", "missing_metadata"]
    assert r["quality_score"] == 100 - 20 - 10 - 10 - 5


@pytest.mark.parametrize("pattern, literal", [
    (r"\bfoo|bar\b", ""), (r"foo(a|b)", "foo"), (r"foo[|]x", "foo"), (r"foo\|b", "foo|b"), (r"(a)|foo", ""), (r"C\+\+", "c++")])
def test_required_literal_is_in_every_match(pattern, literal):
    assert required_literal(pattern) == literal
