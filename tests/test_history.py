"""Recovery, versions and reposts against plain versions of the same rules, on postings made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from jobspark.operators import history

RECORDS = ("run_id long, source string, company_slug string, source_job_id string, page_offset int, response_id long, "
           "record_pos int, title string, department string, location string, remote_type string, employment_type string, "
           "description_html string, apply_url string, posted_at timestamp_ntz")


def record(run, job, title="Engineer", slug="acme", offset=None, response=0, pos=0, location="Berlin", html="<p>x</p>", posted=None):
    return (run, "lever", slug, job, offset, response or run, pos, title, None, location, "remote", "full_time", html, f"u/{job}", posted)


def test_versions_match_a_plain_walk(spark):
    r = random.Random(2)
    rows = []
    for slug, runs in (("a", range(10, 22)), ("b", range(11, 20, 2))):
        for run in runs:
            for job in range(8):
                for copy in range(r.choice([0, 1, 1, 1, 2])):
                    rows.append(record(run, f"j{job}", r.choice(["T", "T", "T", "U"]), slug, r.choice([None, 0, 20]), 100 * run + copy, job,
                                       r.choice(["X", "X", None]), posted=r.choice([None, None, dt.datetime(2026, 1, 1)])))
    rows += [record(10, None), record(10, " ")]
    seen, runs = defaultdict(dict), defaultdict(set)
    for row in sorted(rows, key=lambda x: (-1 if x[4] is None else x[4], x[5], x[6])):
        if row[3] and row[3].strip():
            seen[row[1:4]][row[0]] = dict(zip(history.CONTENT, row[7:]))
            runs[row[1:3]].add(row[0])
    expected = []
    for key, found in seen.items():
        before, old, number = None, None, 0
        for run in sorted(runs[key[:2]]):
            now = found.get(run)
            if now is not None:
                edits = sorted(c for c in now if old and now[c] != old[c])
                if old is None or edits or before != last:
                    number += 1
                    change = "new" if old is None else "relisted" if before != last else "edited"
                    expected.append([*key, number, run, run, 1, change, edits if change == "edited" else [], now["title"]])
                else:
                    expected[-1][5], expected[-1][6] = run, expected[-1][6] + 1
                old, last = now, run
            before = run
    got = history.posting_versions(spark.createDataFrame(rows, RECORDS))
    assert sorted(map(list, got.collect())) == sorted(expected)


def test_a_long_chain_of_reposts_has_one_original(spark):
    rows = [record(10 * i + k, f"p{i:03}", " Data  ENGINEER" if i % 2 else "data engineer ") for i in range(200) for k in (0, 3)]
    rows += [record(5, "side", "data engineer"), record(7, "blank", " "), record(9, "blank2", None), record(4000, "late", "data engineer", "other")]
    got = {x["source_job_id"]: x for x in history.detect_reposts(spark.createDataFrame(rows, RECORDS)).collect()}
    assert set(got) == {"side"} | {f"p{i:03}" for i in range(1, 200)}
    assert tuple(got["p199"])[3:] == ("p198", "p000", 0, 201)
    # Listed from run 5 only: it follows p000 (runs 0 to 3), and p001 follows it.
    assert tuple(got["side"])[3:] == ("p000", "p000", 0, 2) and got["p001"]["previous_job_id"] == "side"


def test_reposts_match_a_plain_search(spark):
    r = random.Random(7)
    lives = {f"k{i:02}": sorted((r.randint(0, 30), r.randint(0, 30))) for i in range(60)}
    titles = {job: r.choice("AB") for job in lives}
    rows = [record(run, job, titles[job], location=None if r.random() < 0.5 else " ") for job, ends in lives.items() for run in set(ends)]

    def previous(job):
        earlier = [(-last, other) for other, (_, last) in lives.items() if titles[other] == titles[job] and last < lives[job][0]]
        return min(earlier)[1] if earlier else None

    expected = []
    for job in lives:
        chain = [job]
        while previous(chain[-1]):
            chain.append(previous(chain[-1]))
        if len(chain) > 1:
            expected.append(("lever", "acme", job, chain[1], chain[-1], lives[chain[-1]][0], len(chain)))
    got = history.detect_reposts(spark.createDataFrame(rows, RECORDS))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


WORKDAY = "https://acme.wd1.myworkdayjobs.com/wday/cxs/acme/Jobs"


def _stubs(*names, total):
    return json.dumps({"total": total, "jobPostings": [{"title": n, "externalPath": f"/job/US/{n}", "locationsText": "Austin"} for n in names]})


def _detail(name, title="Data Engineer", hours=0, **more):
    body = json.dumps({"jobPostingInfo": {"title": title, "jobReqId": name, "jobDescription": "<p>x</p>", "location": "Austin, TX"}})
    return {"source_type": "workday", "kind": "detail", "url": f"{WORKDAY}/job/US/{name}", "body": body,
            "fetched_at": dt.datetime(2026, 5, 1, 10 + hours)} | more


def test_late_retries_complete_their_runs(spark, responses):
    board = {"source_type": "workday", "url": f"{WORKDAY}/jobs"}
    job = lambda i: {"id": i, "title": "Data Engineer ", "content": "<p>x</p>", "location": {"name": "Austin, TX"}, "absolute_url": f"u{i}"}
    first = [
        {**board, "page_offset": 0, "body": _stubs("a", "b", "c", total=22)}, _detail("a"), _detail("c", status=404),
        {"company_slug": "failed", "status": 503}, {"company_slug": "whole", "body": json.dumps({"jobs": [job(1)]})},
        {"company_slug": "lost", "status": None},
    ]
    later = [
        {**board, "page_offset": 20, "body": _stubs("d", total=22)}, _detail("a"), _detail("b", "Old", 1), _detail("b", "New  Engineer ", 3),
        _detail("d"), {"company_slug": "failed", "body": json.dumps({"jobs": [job(2), job(2), {**job(3), "title": "Cook"}]})},
        {"company_slug": "whole", "body": json.dumps({"jobs": [job(1)]})}, {"company_slug": "lost", "status": 429},
    ]
    first = [{"response_id": i, **row} for i, row in enumerate(first)]
    later = [{"response_id": 100 - i, **row} for i, row in enumerate(later)]
    # A retry is landed twice.
    landed, late = responses(first), responses(later + later[3:4])
    expected = {("acme-robotics", "b", "New  Engineer", None), ("acme-robotics", "d", "Data Engineer", None),
                ("failed", "2", "Data Engineer", None), ("failed", "3", "Cook", "non_it")}
    got = history.recovered_postings(landed, late, dt.datetime(2026, 6, 1)).collect()
    assert {(x["company_slug"], x["source_job_id"], x["title"], x["reject_reason"]) for x in got} == expected and len(got) == 4
    gaps = {x["company_slug"]: (x["missing_pages"], x["missing_details"]) for x in history.crawl_gaps(landed.unionByName(late)).collect()}
    assert gaps == {"acme-robotics": (0, 1), "lost": (1, 0)}
    before = {x["company_slug"]: (x["missing_pages"], x["missing_details"]) for x in history.crawl_gaps(landed).collect()}
    assert before == {"acme-robotics": (1, 2), "failed": (1, 0), "lost": (1, 0)}
    assert history.recovered_postings(landed, landed.limit(0), dt.datetime(2026, 6, 1)).isEmpty()


@pytest.mark.parametrize("text, same", [(" Data\t Engineer", "data engineer"), (None, ""), (" ", "")])
def test_texts_are_compared_without_case_and_white_space(spark, text, same):
    assert spark.createDataFrame([(text,)], "t string").select(history.same_text("t")).first()[0] == same
