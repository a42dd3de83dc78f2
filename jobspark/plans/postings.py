"""The posting flow: landed responses to validated, clean and enriched postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobspark.operators import cleaning, enrichment, feeds, validation

AS_OF = dt.datetime(2026, 6, 1)

POSTING_KEY = ["source", "company_slug", "source_job_id"]


def validated_postings(responses: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every raw record with its first failed rule (null when valid) and warnings."""
    return validation.validate_postings(feeds.raw_records(responses), as_of)


def _clean(valid: DataFrame, boards: DataFrame) -> DataFrame:
    named = cleaning.standardize_names(valid, boards)
    return cleaning.fill_defaults(cleaning.extract_description_text(named))


def clean_postings(responses: DataFrame, boards: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Valid postings with names standardised, plain text filled and defaults set.

    Validation runs before the HTML-to-text step so the entity decoder only
    sees rows that are kept.
    """
    ok = validated_postings(responses, as_of).filter(F.col("reject_reason").isNull())
    return _clean(ok, boards)


def enriched_postings(responses: DataFrame, boards: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Clean postings with every enrichment field, keeping the record keys."""
    return enrichment.enrich(clean_postings(responses, boards, as_of), as_of)


def latest_per_key(postings: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per posting key: the one from the highest run, response and position.

    Written as a ``max_by`` aggregate so partial aggregation shrinks each
    partition before the shuffle on the key.
    """
    key = key or POSTING_KEY
    order = F.struct("run_id", "response_id", "record_pos")
    payload = [c for c in postings.columns if c not in key]
    latest = postings.groupBy(*key).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return latest.select(*key, "_row.*")


def current_postings(responses: DataFrame, boards: DataFrame, as_of: dt.datetime = AS_OF,
                     among: DataFrame | None = None) -> DataFrame:
    """The latest clean, enriched version of every posting key, or of those in ``among``, whose columns join it.

    Rows are reduced to one per key right after validation; every later step
    is row-wise, so the text and enrichment work runs once per posting key
    rather than once per listing.
    """
    latest = latest_per_key(validated_postings(responses, as_of).filter(F.col("reject_reason").isNull()))
    return enrichment.enrich(_clean(latest if among is None else latest.join(among, POSTING_KEY), boards), as_of)
