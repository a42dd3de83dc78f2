"""What became of postings from run to run: late recovery, versions and reposts.

All of these group rows by board or posting key, order a key's few rows by run,
and compare neighbours. Descriptions take part as digests, so no shuffle
carries their text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobspark.functions.columns import has_text, strip
from jobspark.operators import feeds, requests, validation
from jobspark.session import checkpoint_root

BOARD = ["source", "company_slug"]
KEY = [*BOARD, "source_job_id"]


def same_text(c: str) -> Column:
    """Text as people compare it: trimmed, in lower case, with single spaces; null counts as empty."""
    return F.lower(F.regexp_replace(strip(F.coalesce(F.col(c), F.lit(""))), r"(?U)\s+", " "))


# --------------------------------------------------------------- recovery

def _crawls(responses: DataFrame) -> DataFrame:
    return responses.select("run_id", "source_type", "company_slug").distinct()


def recovered_postings(responses: DataFrame, late: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Postings that the later retries ``late`` add to the runs they complete.

    A posting depends on the responses of its own run and board only. So just
    the crawls that ``late`` has responses for are read again: once with them,
    and once without, for the keys alone. The rows come back whichever table
    holds a listing page and whichever its detail, in any order of arrival.
    """
    touched = responses.join(_crawls(late), ["run_id", "source_type", "company_slug"], "left_semi")
    # A retry can land a detail that had landed before; the last one fetched counts.
    latest = F.struct("fetched_at", "response_id")
    before = feeds.raw_records(touched, order=latest).select("run_id", *KEY).distinct()
    records = feeds.raw_records(touched.unionByName(late), order=latest).where(has_text("source_job_id"))
    judged = validation.validate_postings(records, as_of).select(
        "run_id", *KEY, F.struct("page_offset", "response_id", "record_pos").alias("place"),
        F.struct(strip("title").alias("title"), "apply_url", "reject_reason").alias("row"))
    last = judged.groupBy("run_id", *KEY).agg(F.max_by("row", "place").alias("row"))
    return last.join(before, ["run_id", *KEY], "left_anti").select("run_id", *KEY, "row.*")


def crawl_gaps(responses: DataFrame) -> DataFrame:
    """What each crawl of a board still lacks: run_id, source, company_slug, missing_pages, missing_details.

    A page is missing if none of its responses can be used, or if a landed page
    says that more must follow. A detail is missing if a landed page lists it.
    """
    crawl = ["run_id", "source_type", "company_slug"]
    offset = F.coalesce("page_offset", F.lit(0)).alias("page_offset")
    bad = feeds.bad_responses(responses).select("response_id", F.lit(True).alias("bad"))
    pages = responses.where("kind = 'listing'").select("response_id", *crawl, offset).distinct().join(bad, "response_id", "left")
    failed = pages.groupBy(*crawl, "page_offset").agg(F.bool_and(F.coalesce("bad", F.lit(False))).alias("bad")).where("bad")
    next_pages = requests.next_page_requests(responses).select(*crawl, F.col("next_offset").alias("page_offset"))
    missing_pages = failed.drop("bad").unionByName(next_pages).distinct().groupBy(*crawl).agg(F.count("*").alias("pages"))
    usable = responses.where("kind <> 'detail'").unionByName(
        responses.where("kind = 'detail'").join(bad, "response_id", "left_anti"))
    missing_details = requests.detail_requests(usable).where("not landed").groupBy("run_id", "company_slug").agg(
        F.count_distinct("url").alias("details")).withColumn("source_type", F.lit("workday"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(f"missing_{c}")
    return missing_pages.join(missing_details, crawl, "full").select(
        "run_id", F.col("source_type").alias("source"), "company_slug", count("pages"), count("details"))


# --------------------------------------------------------------- versions

CONTENT = ["title", "department", "location", "remote_type", "employment_type", "description_html", "apply_url", "posted_at"]


def posting_versions(records: DataFrame) -> DataFrame:
    """One row per stretch of a board's runs in which a posting was listed unchanged.

    A stretch ends where the next run of the board lacks the posting or has it
    with other content. ``change`` tells what began it: 'new', 'relisted' after
    a gap, or 'edited', with the columns that changed.
    """
    content = [F.sha2("description_html", 256).alias(c) if c == "description_html" else F.col(c) for c in CONTENT]
    listed = records.where(has_text("source_job_id")).select(
        "run_id", *KEY, F.struct("page_offset", "response_id", "record_pos").alias("place"), F.struct(*content).alias("now"))
    listed = listed.groupBy(*KEY, "run_id").agg(F.max_by("now", "place").alias("now"))
    board_runs = listed.select(*BOARD, "run_id").distinct().withColumn(
        "run_before", F.lag("run_id").over(Window.partitionBy(*BOARD).orderBy("run_id")))

    of_key = Window.partitionBy(*KEY).orderBy("run_id")
    rows = listed.join(board_runs, [*BOARD, "run_id"]).select(
        "*", F.lag("run_id").over(of_key).alias("last_run"), F.lag("now").over(of_key).alias("old"))
    edits = F.array_sort(F.array_compact(F.array(
        *[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in CONTENT])))
    change = (
        F.when(F.col("last_run").isNull(), "new")
        .when(F.col("last_run") != F.col("run_before"), "relisted")
        .when(F.size("edits") > 0, "edited")
    )
    rows = rows.withColumn("edits", edits).withColumn("change", change)
    rows = rows.withColumn("version", F.count("change").over(of_key).cast("int"))
    first = F.min_by(F.struct("change", "edits", "now.title"), "run_id").alias("first")
    versions = rows.groupBy(*KEY, "version").agg(
        F.min("run_id").alias("from_run_id"), F.max("run_id").alias("to_run_id"), F.count("*").alias("runs"), first)
    edited = F.when(F.col("first.change") == "edited", F.col("first.edits")).otherwise(F.array().cast("array<string>"))
    return versions.select(*KEY, "version", "from_run_id", "to_run_id", "runs", "first.change",
                           edited.alias("changed_columns"), "first.title")


# ---------------------------------------------------------------- reposts

def _predecessors(records: DataFrame) -> DataFrame:
    """Each posting that replaces an earlier one of the same board, title and location, with the last such one.

    Every posting asks at its first run and answers from its last run on. In
    order of runs, the answer to a posting is the last one given before it.
    """
    place = F.struct("run_id", "response_id", "record_pos")
    lives = records.where(has_text("source_job_id")).groupBy(*KEY).agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.max_by(F.struct(same_text("title").alias("title"), same_text("location").alias("location")), place).alias("job"))
    lives = lives.where("job.title <> ''").select(*KEY, "first_run_id", "last_run_id", "job.*")
    job = [*BOARD, "title", "location"]
    answers = lives.groupBy(*job, F.col("last_run_id").alias("at")).agg(
        F.min(F.struct("source_job_id", "first_run_id")).alias("answer")).withColumn("asks", F.lit(False))
    asks = lives.select(*job, F.col("first_run_id").alias("at"), "source_job_id").withColumn("asks", F.lit(True))
    # In the same run, questions come first: only an earlier last run makes a predecessor.
    before = Window.partitionBy(*job).orderBy("at", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    met = asks.unionByName(answers, allowMissingColumns=True).select(
        "*", F.last("answer", ignorenulls=True).over(before).alias("previous"))
    return met.where("asks and previous is not null").select(
        *KEY, F.col("previous.source_job_id").alias("previous_job_id"), F.col("previous.first_run_id").alias("previous_run_id"))


def detect_reposts(records: DataFrame) -> DataFrame:
    """Postings that a company took down and posted again under a new id, with the original of each chain.

    Each round, a posting that points ``steps`` back takes over what that one
    points to, so chains of any length are followed in a few rounds.
    """
    checkpoint_root(records.sparkSession)
    found = _predecessors(records).checkpoint()
    reach = found.select(*KEY, F.col("previous_job_id").alias("back_id"), F.col("previous_run_id").alias("back_run"),
                         F.lit(1).cast("bigint").alias("steps")).withColumn("open", F.lit(True))
    while not reach.where("open").isEmpty():
        further = reach.select(*BOARD, F.col("source_job_id").alias("back_id"), F.col("back_id").alias("further_id"),
                               F.col("back_run").alias("further_run"), F.col("steps").alias("more"))
        reach = reach.join(further, [*BOARD, "back_id"], "left").select(
            *KEY, F.coalesce("further_id", "back_id").alias("back_id"), F.coalesce("further_run", "back_run").alias("back_run"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("more").isNotNull().alias("open")).checkpoint()
    return found.join(reach, KEY).select(
        *KEY, "previous_job_id", F.col("back_id").alias("original_job_id"), F.col("back_run").alias("original_run_id"),
        (F.col("steps") + 1).alias("times_posted"))
