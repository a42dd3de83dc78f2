"""Posting enrichment: skills, location, remote work, platforms, seniority, quality.

All steps are column expressions over one row (regular expressions,
higher-order array functions and literal maps), so enrichment is a single
narrow projection with no shuffle and no Python evaluation.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobspark.functions import rules
from jobspark.functions.columns import CI, guarded_rlike, non_empty, required_literal, strip
from jobspark.operators.validation import contains_any


def _lit_map(d: dict) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(v).cast("string")]
    return F.create_map(*pairs)


def _first(arr: Column) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: x.isNotNull()), F.lit(1))


# ---------------------------------------------------------------- skills

def skills_in(haystack: Column, skills: list[tuple[str, list[str]]] | None = None) -> Column:
    """Sorted, distinct display names of the skills whose patterns match the text."""
    found = []
    for name, patterns in skills or rules.SKILLS:
        hit = reduce(lambda a, b: a | b, [guarded_rlike(haystack, p) for p in patterns])
        found.append(F.when(hit, F.lit(name)))
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*found))))


def tag_skills(postings: DataFrame, skills: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Tag each posting with the known skills named in its title and description."""
    haystack = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit("\n"), F.coalesce("description_text", F.lit(""))))
    return (
        postings.withColumn("_haystack", haystack)
        .withColumn("skills", skills_in(F.col("_haystack"), skills))
        .drop("_haystack")
    )


# ---------------------------------------------------------------- location

def _clean_part(p: Column) -> Column:
    return F.regexp_replace(F.lower(p), r"^[() ]+|[() ]+$", "")


def _trim_parens(p: Column) -> Column:
    return F.regexp_replace(p, r"^[() ]+|[() ]+$", "")


def location_parts(location: Column) -> Column:
    raw = F.coalesce(strip(location), F.lit(""))
    parts = F.transform(F.split(raw, "(?U)" + rules.LOCATION_SPLIT, -1), lambda p: strip(p))
    return F.filter(parts, lambda p: p != "")


def resolve_location_expr(location: Column) -> Column:
    """Struct of city, state and country read from free-text location."""
    countries = _lit_map(rules.COUNTRIES)
    states = _lit_map(rules.US_STATES)
    cities = _lit_map(rules.US_CITY_STATES)
    codes = F.array(*[F.lit(c) for c in sorted(set(rules.US_STATES.values()))])
    remote_words = rules.REMOTE_KEYWORDS
    parts = location_parts(location)

    def state_of(clean: Column) -> Column:
        return F.when(
            (F.length(clean) == 2) & F.array_contains(codes, F.upper(clean)), F.upper(clean)
        ).otherwise(F.try_element_at(states, clean))

    def is_stateish(clean: Column) -> Column:
        return ((F.length(clean) == 2) & F.array_contains(codes, F.upper(clean))) | F.map_contains_key(states, clean)

    country0 = _first(F.transform(parts, lambda p: F.try_element_at(countries, _clean_part(p))))
    state0 = _first(F.transform(parts, lambda p: state_of(_clean_part(p))))
    known = _first(
        F.transform(
            parts,
            lambda p: F.when(
                ~is_stateish(_clean_part(p))
                & ~F.map_contains_key(countries, _clean_part(p))
                & F.map_contains_key(cities, _clean_part(p)),
                p,
            ),
        )
    )
    fallback = _first(
        F.transform(
            parts,
            lambda p: F.when(
                ~is_stateish(_clean_part(p))
                & ~F.map_contains_key(countries, _clean_part(p))
                & ~contains_any(_clean_part(p), remote_words)
                & (_clean_part(p) != ""),
                p,
            ),
        )
    )
    country1 = F.coalesce(country0, F.when(state0.isNotNull(), F.lit("United States")))
    return (
        F.when(
            known.isNotNull(),
            F.struct(
                _trim_parens(known).alias("location_city"),
                F.coalesce(state0, F.try_element_at(cities, _clean_part(known))).alias("location_state"),
                F.coalesce(country1, F.lit("United States")).alias("location_country"),
            ),
        ).otherwise(
            F.struct(
                _trim_parens(fallback).alias("location_city"),
                state0.alias("location_state"),
                country1.alias("location_country"),
            )
        )
    )


def resolve_locations(postings: DataFrame) -> DataFrame:
    """Derive city, state and country from each posting's location."""
    return (
        postings.withColumn("_loc", resolve_location_expr(F.col("location")))
        .withColumn("location_city", F.col("_loc.location_city"))
        .withColumn("location_state", F.col("_loc.location_state"))
        .withColumn("location_country", F.col("_loc.location_country"))
        .drop("_loc")
    )


def remote_friendly_expr(location: Column, title: Column, text: Column) -> Column:
    words = rules.REMOTE_KEYWORDS
    combined = F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(text, F.lit(""))))
    return contains_any(F.lower(F.coalesce(location, F.lit(""))), words) | contains_any(combined, words)


def flag_remote(postings: DataFrame) -> DataFrame:
    """Mark remote-friendly postings and upgrade an unknown remote type to remote."""
    df = postings.withColumn(
        "is_remote_friendly", remote_friendly_expr(F.col("location"), F.col("title"), F.col("description_text"))
    )
    rt = F.col("remote_type")
    return df.withColumn(
        "remote_type",
        F.when((rt.isNull() | (rt == "unknown")) & F.col("is_remote_friendly"), F.lit("remote")).otherwise(rt),
    )


# ---------------------------------------------------------------- platforms

def platform_counts_expr(text: Column, platforms: list[tuple[str, list[str]]] | None = None) -> Column:
    """Map of platform name to its number of mentions, positive counts only."""
    t = F.coalesce(text, F.lit(""))
    low = F.lower(t)
    pairs = []

    def count(p: str) -> Column:
        lit = required_literal(p)
        n = F.regexp_count(t, F.lit(CI + p))
        return F.when(low.contains(lit), n).otherwise(F.lit(0)) if lit else n

    for name, patterns in platforms or rules.PLATFORMS:
        total = reduce(lambda a, b: a + b, [count(p) for p in patterns])
        pairs += [F.lit(name), total.cast("int")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v > 0)


def count_platforms(postings: DataFrame) -> DataFrame:
    """Count mentions of each data and cloud platform in the description."""
    df = postings.withColumn("platform_keywords", platform_counts_expr(F.col("description_text")))
    return df.withColumn(
        "total_mentions",
        F.aggregate(F.map_values("platform_keywords"), F.lit(0), lambda acc, v: acc + v).cast("int"),
    )


def profile_cloud_use(postings: DataFrame) -> DataFrame:
    """Rank the cloud providers mentioned and flag multi-cloud and platform-heavy postings."""
    pk = F.col("platform_keywords")
    clouds = rules.CLOUD_PROVIDERS
    count = lambda n: F.coalesce(F.try_element_at(pk, F.lit(n)), F.lit(0))
    ranked = F.sort_array(
        F.filter(
            F.array(*[F.struct((-count(n)).alias("neg"), F.lit(n).alias("name")) for n in clouds]),
            lambda s: s["neg"] < 0,
        )
    )
    total = F.aggregate(F.map_values(pk), F.lit(0), lambda acc, v: acc + v)
    qualifying = reduce(
        lambda a, b: a + b, [F.when(count(n) >= rules.MULTI_CLOUD_MIN_MENTIONS, 1).otherwise(0) for n in clouds]
    )
    return (
        postings.withColumn("primary_cloud_platforms", F.transform(ranked, lambda s: s["name"]))
        .withColumn("is_multi_cloud", qualifying >= rules.MULTI_CLOUD_MIN_PROVIDERS)
        .withColumn("is_platform_heavy", F.coalesce(total, F.lit(0)) >= rules.PLATFORM_HEAVY_THRESHOLD)
    )


# ---------------------------------------------------------------- seniority

def title_level_expr(title: Column, levels: list[tuple[str, str]] | None = None) -> Column:
    t = F.lower(F.coalesce(title, F.lit("")))
    out = None
    for pattern, level in levels or rules.TITLE_LEVELS:
        cond = t.rlike(CI + pattern)
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return out


def level_from_title(postings: DataFrame) -> DataFrame:
    """Seniority level of the first matching title rule, or null."""
    return postings.withColumn("title_level", title_level_expr(F.col("title")))


#: Decimal digits of all scripts, which patterns match like 0-9, and the ASCII digit of each.
DIGITS = "".join(chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd")
ASCII_DIGITS = "".join(str(unicodedata.digit(c)) for c in DIGITS)


def _number(digits: Column) -> Column:
    """The value of a run of decimal digits of any script; null if it is too large."""
    return F.translate(digits, DIGITS, ASCII_DIGITS).try_cast("int")


def years_expr(text: Column) -> Column:
    """Struct of the least lower bound and the largest range upper bound of years asked."""
    t = F.when(F.lower(F.coalesce(text, F.lit(""))).contains("year"), text).otherwise(F.lit(""))
    rng = CI + rules.YEARS_RANGE
    lows = F.regexp_extract_all(t, F.lit(rng), 1)
    highs = F.regexp_extract_all(t, F.lit(rng), 2)
    ranges = F.filter(
        F.arrays_zip(
            F.transform(lows, _number).alias("lo"),
            F.transform(highs, _number).alias("hi"),
        ),
        lambda z: (z["lo"] <= rules.YEARS_CAP) & (z["hi"] <= rules.YEARS_CAP),
    )
    singles = [
        F.filter(
            F.transform(F.regexp_extract_all(t, F.lit(CI + p), 1), _number),
            lambda v: v <= rules.YEARS_CAP,
        )
        for p in rules.YEARS_SINGLE
    ]
    mins = F.concat(F.transform(ranges, lambda z: z["lo"]), *singles)
    maxs = F.transform(ranges, lambda z: z["hi"])
    return F.struct(
        F.array_min(mins).alias("years_experience_min"),
        F.array_max(maxs).alias("years_experience_max"),
    )


def extract_experience(postings: DataFrame) -> DataFrame:
    """Minimum and maximum years of experience asked for in the description."""
    return (
        postings.withColumn("_y", years_expr(F.col("description_text")))
        .withColumn("years_experience_min", F.col("_y.years_experience_min"))
        .withColumn("years_experience_max", F.col("_y.years_experience_max"))
        .drop("_y")
    )


def years_band(years: Column) -> Column:
    out = None
    for upper, level in rules.YEARS_BANDS:
        out = F.when(years <= upper, level) if out is None else out.when(years <= upper, level)
    return out.otherwise(rules.YEARS_TOP_LEVEL)


def assign_seniority(postings: DataFrame) -> DataFrame:
    """Seniority from the title, else from years of experience, else 'mid'."""
    df = postings
    if "title_level" not in df.columns:
        df = level_from_title(df)
    if "years_experience_min" not in df.columns:
        df = extract_experience(df)
    tl, ym = F.col("title_level"), F.col("years_experience_min")
    return (
        df.withColumn("seniority", F.when(tl.isNotNull(), tl).when(ym.isNotNull(), years_band(ym)).otherwise("mid"))
        .withColumn(
            "seniority_confidence",
            F.when(tl.isNotNull(), "title").when(ym.isNotNull(), "years").otherwise("default"),
        )
    )


# ---------------------------------------------------------------- quality

def score_quality(postings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Score 0 to 100 for completeness and freshness, with flags and a word count."""
    text = F.coalesce(F.col("description_text"), F.lit(""))
    words = F.regexp_count(text, F.lit(r"(?U)\S+"))
    secs = F.timestamp_diff("SECOND", F.col("posted_at"), F.lit(as_of).cast("timestamp_ntz"))
    age = F.floor(secs / 86400)
    short = words < 50
    brief = ~short & (words < 100)
    old = age > 60
    aging = ~old & (age > 30)
    no_salary = F.coalesce(F.col("salary_min") == 0, F.col("salary_min").isNull()) & F.coalesce(
        F.col("salary_max") == 0, F.col("salary_max").isNull()
    )
    missing_meta = (F.coalesce(F.nullif(F.col("seniority"), F.lit("")), F.lit("unknown")) == "unknown") & (
        F.coalesce(F.nullif(F.col("employment_type"), F.lit("")), F.lit("unknown")) == "unknown"
    )
    no_dept = ~non_empty(F.col("department"))
    deduction = (
        F.when(short, 20).when(brief, 10).otherwise(0)
        + F.when(F.coalesce(old, F.lit(False)), 15).when(F.coalesce(aging, F.lit(False)), 10).otherwise(0)
        + F.when(no_salary, 10).otherwise(0)
        + F.when(missing_meta, 10).otherwise(0)
        + F.when(no_dept, 5).otherwise(0)
    )
    flags = F.array_compact(
        F.array(
            F.when(short, F.lit("short_description")),
            F.when(brief, F.lit("brief_description")),
            F.when(F.coalesce(old, F.lit(False)), F.lit("old_posting")),
            F.when(F.coalesce(aging, F.lit(False)), F.lit("aging_posting")),
            F.when(missing_meta, F.lit("missing_metadata")),
        )
    )
    return (
        postings.withColumn("description_word_count", words.cast("int"))
        .withColumn("quality_score", F.greatest(F.lit(0), F.least(F.lit(100), F.lit(100) - deduction)).cast("int"))
        .withColumn("quality_flags", flags)
    )


# ---------------------------------------------------------------- all steps

ENRICHED_COLUMNS = [
    "source", "source_job_id", "title", "company", "company_slug", "department", "seniority",
    "seniority_confidence", "years_experience_min", "years_experience_max", "location", "location_city",
    "location_state", "location_country", "is_remote_friendly", "remote_type", "employment_type",
    "salary_min", "salary_max", "salary_currency", "description_html", "description_text", "tags",
    "skills", "platform_keywords", "primary_cloud_platforms", "is_multi_cloud", "is_platform_heavy",
    "apply_url", "posted_at", "quality_score", "quality_flags", "description_word_count",
]


def enrich(postings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All enrichment steps in dependency order; keeps every input column."""
    df = tag_skills(postings)
    df = resolve_locations(df)
    df = count_platforms(df)
    df = profile_cloud_use(df)
    df = level_from_title(df)
    df = extract_experience(df)
    df = assign_seniority(df)
    df = flag_remote(df)
    df = score_quality(df, as_of)
    if "tags" not in df.columns:
        df = df.withColumn("tags", F.lit(None).cast("array<string>"))
    return df
