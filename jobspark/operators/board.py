"""The public job board: open postings, each job once however many listings it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.operators.history import same_text
from jobspark.streaming import storage

BOARD_COLUMNS = ["company", "title", "seniority", "skills", "apply_url", "quality_score"]


def open_postings(current: DataFrame, marked: DataFrame, complete: DataFrame) -> DataFrame:
    """``current`` postings that are neither dead nor gone.

    A posting is dead if its link was in its own run (``marked``), and gone if
    a later run crawled its company completely (``complete``) without it.
    """
    dead = marked.where("is_dead").select("response_id", "record_pos")
    last = complete.groupBy("source", "company_slug").agg(F.max("run_id").alias("complete_run"))
    alive = current.join(dead, ["response_id", "record_pos"], "left_anti").join(last, ["source", "company_slug"], "left")
    return alive.where("complete_run is null or complete_run <= run_id").drop("complete_run")


def job_board(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per job, shown by its best posting, with the number of its postings.

    Postings are the same job if their boards belong to one company
    (``groups``) and title and location agree. The best has the highest quality
    score, then the latest date; the key decides between equals.
    """
    company = groups.select(F.col("source_type").alias("source"), "company_slug", "group_id")
    own = F.concat_ws(":", "source", "company_slug")
    rows = postings.join(company, ["source", "company_slug"], "left").select(
        F.coalesce("group_id", own).alias("group"), same_text("title").alias("job_title"), same_text("location").alias("job_location"),
        F.struct(-F.col("quality_score"), F.col("posted_at").isNull(), -F.unix_micros(F.col("posted_at").cast("timestamp")),
                 "source", "company_slug", "source_job_id").alias("order"),
        F.struct("source", "company_slug", "source_job_id", *BOARD_COLUMNS).alias("posting"))
    return rows.groupBy("group", "job_title", "job_location").agg(
        F.min_by("posting", "order").alias("posting"), F.count("*").alias("listings")).select("posting.*", "listings")


def publish(board: DataFrame, path: str) -> DataFrame:
    """Write ``board`` as the next version under ``path`` and return it as published.

    A version counts from its commit marker on, which Spark writes last. So
    readers (``published``) see the whole old board until the whole new one is
    there, and a write that fails leaves the old one in place.
    """
    spark = board.sparkSession
    board.write.parquet(storage.version_path(path, 1 + max(storage.begun_versions(spark, path), default=0)))
    return published(spark, path)


def published(spark: SparkSession, path: str) -> DataFrame:
    """The board that was published last under ``path``."""
    versions = storage.published_versions(spark, path)
    if not versions:
        raise ValueError(f"no board has been published under {path}")
    return spark.read.parquet(storage.version_path(path, versions[-1]))
