"""Normalisation of raw postings: names, text, defaults and vendor wording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobspark.functions.columns import html_to_text, non_empty, strip, title_case
from jobspark.operators import feeds


def board_names(boards: DataFrame) -> DataFrame:
    """One display name per registry board (source type and slug), when it has one."""
    return (
        boards.filter(non_empty(F.col("company_name")))
        .groupBy("source_type", "company_slug")
        .agg(F.min("company_name").alias("company_name"))
    )


def standardize_names(postings: DataFrame, boards: DataFrame) -> DataFrame:
    """Strip title and location; company from the registry, else from the slug.

    The registry side is reduced to one row per board first, so a board listed
    twice never duplicates postings; Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    names = board_names(boards).withColumnRenamed("source_type", "source")
    slug_name = title_case(F.regexp_replace(F.col("company_slug"), "-", " "))
    return (
        postings.join(names, ["source", "company_slug"], "left")
        .withColumn("title", F.coalesce(strip("title"), F.lit("")))
        .withColumn("location", F.coalesce(strip("location"), F.lit("")))
        .withColumn("company", F.coalesce(F.col("company_name"), slug_name))
        .drop("company_name")
    )


def extract_description_text(postings: DataFrame) -> DataFrame:
    """Fill an empty plain-text description from the HTML body."""
    current = F.col("description_text") if "description_text" in postings.columns else F.lit(None).cast("string")
    return postings.withColumn(
        "description_text", F.when(non_empty(current), current).otherwise(html_to_text(F.col("description_html")))
    )


def fill_defaults(postings: DataFrame) -> DataFrame:
    """Empty categories become 'unknown'; empty or zero optional fields become null."""
    df = postings
    for c, t in (("salary_min", "decimal(14,2)"), ("salary_max", "decimal(14,2)"), ("salary_currency", "string"),
                 ("seniority", "string")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    unknown = lambda c: F.when(non_empty(F.col(c)), F.col(c)).otherwise(F.lit("unknown"))
    return (
        df.withColumn("employment_type", unknown("employment_type"))
        .withColumn("remote_type", unknown("remote_type"))
        .withColumn("seniority", unknown("seniority"))
        .withColumn("department", F.when(non_empty(F.col("department")), F.col("department")))
        .withColumn("salary_min", F.when(F.col("salary_min") != 0, F.col("salary_min")))
        .withColumn("salary_max", F.when(F.col("salary_max") != 0, F.col("salary_max")))
        .withColumn("salary_currency", F.when(non_empty(F.col("salary_currency")), F.col("salary_currency")))
    )


_KEYS = ["response_id", "record_pos", "source"]


def standardize_posted_at(responses: DataFrame) -> DataFrame:
    """Raw posting date text beside its parsed, second-precision timestamp."""
    return feeds.raw_records(responses).select(*_KEYS, "raw_date", "posted_at")


def standardize_work_types(responses: DataFrame) -> DataFrame:
    """Fixed employment and remote types of every raw record."""
    return feeds.raw_records(responses).select(*_KEYS, "employment_type", "remote_type")


def assemble_descriptions(responses: DataFrame) -> DataFrame:
    """The assembled HTML body of every Lever and SmartRecruiters record."""
    parts = feeds.listing_records(responses, ["lever", "smartrecruiters"])
    return parts.select(*_KEYS, "description_html")


def resolve_apply_urls(responses: DataFrame) -> DataFrame:
    """The public apply URL of every raw record, per vendor rule."""
    return feeds.raw_records(responses).select(*_KEYS, F.coalesce(F.col("apply_url"), F.lit("")).alias("apply_url"))


# What standardize_work_types returns, as DuckDB SQL over the unioned feeds.
STANDARDIZE_WORK_TYPES_SQL = (
    "SELECT response_id, record_pos, source, employment_type, remote_type FROM (" + feeds.ALL_POSTINGS_SQL + ")"
)

# What assemble_descriptions returns, as DuckDB SQL over the unioned feeds.
ASSEMBLE_DESCRIPTIONS_SQL = (
    "SELECT response_id, record_pos, source, description_html FROM ("
    + feeds.ALL_POSTINGS_SQL
    + ") WHERE source IN ('lever', 'smartrecruiters')"
)

# What resolve_apply_urls returns, as DuckDB SQL over the unioned feeds.
RESOLVE_APPLY_URLS_SQL = (
    "SELECT response_id, record_pos, source, coalesce(apply_url, '') AS apply_url FROM ("
    + feeds.ALL_POSTINGS_SQL
    + ")"
)
