"""Posting validation: required fields, technology roles, US locations, age.

Every rule is a column predicate, so ``validate_postings`` labels each row
with the first rule it fails in a single projection (no shuffle), and the
filters are the same predicates applied with ``filter``.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobspark.functions import rules
from jobspark.functions.columns import CI, has_text, non_empty, strip
from jobspark.operators import feeds


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def literal_alternation(needles: list[str]) -> str:
    """A regular expression matching any of the literal ``needles``."""
    return "(?:" + "|".join(re.escape(n) for n in needles) + ")"


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains any of the literal ``needles`` (case as given).

    One compiled pattern instead of a chain of ``contains`` keeps the
    generated code small enough for whole-stage code generation.
    """
    return text.rlike(literal_alternation(needles))


def word_group(terms: list[str]) -> str:
    """One case-insensitive, word-bounded alternation of the given terms."""
    return CI + r"\b(" + "|".join(terms) + r")\b"


def has_required_fields(df: DataFrame) -> Column:
    return has_text("source") & has_text("source_job_id") & has_text("title") & has_text("apply_url")


def has_description(df: DataFrame) -> Column:
    text = F.col("description_text") if "description_text" in df.columns else F.lit(None).cast("string")
    return non_empty(F.col("description_html")) | non_empty(text)


def is_tech_role(title: Column, deny: list[str] | None = None, allow: list[str] | None = None) -> Column:
    """False only when the title matches the deny list and not the allow list."""
    t = F.coalesce(title, F.lit(""))
    denied = t.rlike(word_group(deny or rules.NON_IT_TITLE_TERMS))
    allowed = t.rlike(word_group(allow or rules.IT_TITLE_TERMS))
    return ~(denied & ~allowed)


def is_likely_us(location: Column) -> Column:
    """The ordered US-location cascade; the first rule that applies decides."""
    loc = F.coalesce(strip(location), F.lit(""))
    low = F.lower(loc)
    code = F.lower(F.regexp_extract(loc, r"(?U),\s*([A-Z]{2})\b", 1))
    remote_us = low.isin(*rules.US_REMOTE_FORMS) | low.rlike("(?U)" + rules.US_REMOTE_PREFIX)
    return (
        F.when(loc == "", True)
        .when(contains_any(low, rules.US_SIGNALS), True)
        .when(code.isin(*rules.US_STATE_CODES), True)
        .when(contains_any(low, rules.US_STATE_NAMES + rules.US_CITY_NAMES), True)
        .when(remote_us, True)
        .when(low.contains("remote") & ~contains_any(low, rules.REMOTE_FOREIGN_MARKERS), True)
        .when(contains_any(low, rules.NON_US_MARKERS), False)
        .otherwise(True)
    )


def recent_cutoff(as_of: dt.datetime, days: int = rules.MAX_AGE_DAYS) -> Column:
    return F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")


def is_recent(posted_at: Column, as_of: dt.datetime, days: int = rules.MAX_AGE_DAYS) -> Column:
    """True unless the posting date is known and strictly before the cutoff."""
    return posted_at.isNull() | (posted_at >= recent_cutoff(as_of, days))


def require_fields(postings: DataFrame) -> DataFrame:
    """Rows whose source, job id, title and apply URL all hold a non-blank value."""
    return postings.filter(has_required_fields(postings))


def require_description(postings: DataFrame) -> DataFrame:
    """Rows with a non-empty HTML or plain-text description."""
    return postings.filter(has_description(postings))


def filter_tech_roles(postings: DataFrame) -> DataFrame:
    """Drop titles on the non-technology list unless the technology list also matches."""
    return postings.filter(is_tech_role(F.col("title")))


def filter_us_locations(postings: DataFrame) -> DataFrame:
    """Keep locations that are likely in the United States."""
    return postings.filter(is_likely_us(F.col("location")))


def filter_recent(postings: DataFrame, as_of: dt.datetime, days: int = rules.MAX_AGE_DAYS) -> DataFrame:
    """Drop rows posted strictly before ``as_of - days``; missing dates pass."""
    return postings.filter(is_recent(F.col("posted_at"), as_of, days))


def validate_postings(postings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Label each row with the first failed rule and count warnings on survivors."""
    reason = (
        F.when(~(has_required_fields(postings) & has_description(postings)), "invalid")
        .when(~is_tech_role(F.col("title")), "non_it")
        .when(~is_likely_us(F.col("location")), "non_us")
        .when(~is_recent(F.col("posted_at"), as_of), "too_old")
    )
    warnings = F.when(
        F.col("reject_reason").isNull(),
        F.when(~non_empty(F.col("location")), 1).otherwise(0) + F.when(F.col("posted_at").isNull(), 1).otherwise(0),
    ).otherwise(0)
    return postings.withColumn("reject_reason", reason).withColumn("warnings", warnings.cast("int"))


def validation_metrics(validated: DataFrame) -> DataFrame:
    """Rejections by reason, their total, warnings and accepted rows per run and source."""
    r = F.col("reject_reason")
    out = validated.groupBy("run_id", "source").agg(
        F.count_if(r.isNull()).alias("accepted"),
        F.count_if(r == "invalid").alias("invalid"),
        F.count_if(r == "non_it").alias("non_it"),
        F.count_if(r == "non_us").alias("non_us"),
        F.count_if(r == "too_old").alias("too_old"),
        F.coalesce(F.sum("warnings"), F.lit(0)).cast("bigint").alias("validation_warnings"),
    )
    failures = F.col("invalid") + F.col("non_it") + F.col("non_us") + F.col("too_old")
    return out.select(
        "run_id", "source", "accepted", "invalid", "non_it", "non_us", "too_old",
        failures.alias("validation_failures"), "validation_warnings",
    )


# What require_fields returns, as DuckDB SQL over the unioned feeds.
REQUIRE_FIELDS_SQL = (
    "SELECT response_id, record_pos, source, company_slug, source_job_id, title, apply_url FROM ("
    + feeds.ALL_POSTINGS_SQL
    + r""")
WHERE regexp_matches(coalesce(source, ''), '[^\s\x{0B}\x{85}\p{Z}]')
  AND regexp_matches(coalesce(source_job_id, ''), '[^\s\x{0B}\x{85}\p{Z}]')
  AND regexp_matches(coalesce(title, ''), '[^\s\x{0B}\x{85}\p{Z}]')
  AND regexp_matches(coalesce(apply_url, ''), '[^\s\x{0B}\x{85}\p{Z}]')
"""
)

# What require_description returns, as DuckDB SQL over the unioned feeds.
REQUIRE_DESCRIPTION_SQL = (
    "SELECT response_id, record_pos, source, source_job_id, description_html FROM ("
    + feeds.ALL_POSTINGS_SQL
    + ") WHERE coalesce(description_html, '') <> ''"
)

# What filter_recent returns for as_of 2026-06-01 and 90 days, as DuckDB SQL over the unioned feeds.
FILTER_RECENT_SQL = (
    "SELECT response_id, record_pos, posted_at FROM ("
    + feeds.ALL_POSTINGS_SQL
    + ") WHERE posted_at IS NULL OR posted_at >= TIMESTAMP '2026-03-03 00:00:00'"
)
