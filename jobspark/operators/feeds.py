"""Vendor feeds: landed API responses to one raw posting per listed job.

Each landed response is parsed once into a VARIANT (``try_parse_json``); the
job array is exploded with its position and every field is read with
``try_variant_get`` so numbers, strings, objects and nulls are told apart the
way the vendors' loose JSON needs. One scan serves all vendors: each row's
source decides how its fields are read. A response that landed twice gives
the same records twice; those are removed by ``response_id`` and position
after the fields have been read, so no shuffle carries response bodies, nor
any field that a job doesn't use.

``*_records`` functions return the raw fields as well as the standardised
ones; the public feed functions select the published columns from them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobspark.functions.columns import (
    employment_from,
    epoch_ms_to_ntz,
    has_text,
    is_json_true,
    iso_to_ntz,
    non_empty,
    or_else,
    strip,
    vget,
    vtruthy,
    vtype,
    workplace_from,
)

POSTING_COLUMNS = [
    "source_job_id", "title", "department", "location", "remote_type", "employment_type",
    "description_html", "apply_url", "posted_at",
]

RECORD_COLUMNS = [
    "response_id", "record_pos", "run_id", "source", "company_slug", "page_offset", "fetched_at",
    *POSTING_COLUMNS,
    "raw_date", "raw_employment", "raw_workplace", "is_remote_flag",
]


class Feed(NamedTuple):
    """How to read one vendor's listing: its array of jobs, which of them count, and their fields."""

    jobs: Column
    fields: dict[str, Column]
    keep: Column | None = None


def landed(responses: DataFrame, source_types: list[str], kind: str = "listing") -> DataFrame:
    """Successful responses of some vendors and one kind, parsed; those that landed twice come twice."""
    wanted = (F.col("status") == 200) & F.col("source_type").isin(source_types) & (F.col("kind") == kind)
    return responses.filter(wanted).withColumn("doc", F.try_parse_json("body"))


def json_root(body: Column, doc: Column) -> Column:
    """'object', 'array' or 'scalar' for parsable JSON text, null otherwise.

    Read from the first non-blank character, so large documents are not walked.
    """
    first = F.regexp_extract(body, r"^\s*(.)", 1)
    return F.when(doc.isNotNull(), F.when(first == "{", "object").when(first == "[", "array").otherwise("scalar"))


def empty_object(body: Column) -> Column:
    return body.rlike(r"^\s*\{\s*\}\s*$")


def _explode(df: DataFrame, array: Column, pos: str = "record_pos", elem: str = "job") -> DataFrame:
    """One row per element of a JSON array, with its 0-based position."""
    return df.select("*", F.posexplode(array).alias(pos, elem)).drop("doc", "body")


def _text_or(v: str, path: str, absent: str | None = "") -> Column:
    """JSON text at ``path``; ``absent`` when the field is missing, null when it is null."""
    node = F.try_variant_get(F.col(v), path, "variant")
    return F.when(node.isNull(), F.lit(absent)).otherwise(vget(v, path))


def _safe_text(c: Column) -> Column:
    return F.coalesce(strip(c), F.lit(""))


def _once(records: DataFrame, pos: str = "record_pos") -> DataFrame:
    """One copy of each record of responses that landed more than once."""
    return records.dropDuplicates(["response_id", pos])


COMMON_COLUMNS = ["response_id", "record_pos", "run_id", "source", "company_slug", "page_offset", "fetched_at"]


def _fields(fields: dict[str, Column]) -> dict[str, Column]:
    absent = {"raw_employment": F.lit(None).cast("string"), "raw_workplace": F.lit(None).cast("string"),
              "is_remote_flag": F.lit(False)}
    return absent | fields


def listing_records(responses: DataFrame, source_types: list[str]) -> DataFrame:
    """Records of the vendors whose listings hold whole postings, from one scan."""
    feeds = {source: LISTING_FEEDS[source]() for source in source_types}

    def by_source(choose: Callable[[Feed], Column]) -> Column:
        *others, last = feeds.items()
        out = None
        for source, feed in others:
            out = (F if out is None else out).when(F.col("source_type") == source, choose(feed))
        return choose(last[1]) if out is None else out.otherwise(choose(last[1]))

    df = _explode(landed(responses, source_types), by_source(lambda feed: feed.jobs))
    df = df.filter(by_source(lambda feed: F.lit(True) if feed.keep is None else feed.keep))
    return _once(df.withColumn("source", F.col("source_type")).select(
        *COMMON_COLUMNS, *[by_source(lambda feed: _fields(feed.fields)[c]).alias(c) for c in RECORD_COLUMNS[7:]]))


def greenhouse_feed() -> Feed:
    loc_type = vtype("job", "$.location")
    location = (
        F.when(loc_type.startswith("OBJECT"), _text_or("job", "$.location.name"))
        .when(loc_type == "STRING", vget("job", "$.location"))
        .otherwise(F.lit(""))
    )
    dept_names = F.filter(
        F.transform(vget("job", "$.departments", "array<variant>"), lambda d: vget(d, "$.name")),
        lambda n: non_empty(n),
    )
    raw_date = vget("job", "$.updated_at")
    return Feed(vget("doc", "$.jobs", "array<variant>"), dict(
        source_job_id=_text_or("job", "$.id"),
        title=_safe_text(vget("job", "$.title")),
        department=F.try_element_at(dept_names, F.lit(1)),
        location=location,
        remote_type=F.lit("unknown"),
        employment_type=F.lit("unknown"),
        description_html=_text_or("job", "$.content"),
        apply_url=_text_or("job", "$.absolute_url"),
        posted_at=iso_to_ntz(raw_date),
        raw_date=raw_date,
    ))


def lever_description(job: str = "job") -> Column:
    """Lever HTML: description, then each list as a heading and items, then additional."""
    lists = F.coalesce(vget(job, "$.lists", "array<variant>"), F.array())
    rendered = F.transform(
        lists,
        lambda lst: F.concat(
            F.lit("<h3>"), F.coalesce(vget(lst, "$.text"), F.lit("")), F.lit("</h3><ul>"),
            F.array_join(
                F.transform(
                    F.filter(F.split(F.coalesce(vget(lst, "$.content"), F.lit("")), "</li>", -1), has_text),
                    lambda piece: F.concat(piece, F.lit("</li>")),
                ),
                "",
            ),
            F.lit("</ul>"),
        ),
    )
    additional = vget(job, "$.additional")
    return F.concat(
        F.coalesce(vget(job, "$.description"), F.lit("")),
        F.array_join(rendered, ""),
        F.when(non_empty(additional), additional).otherwise(F.lit("")),
    )


def lever_feed() -> Feed:
    is_array = json_root(F.col("body"), F.col("doc")) == "array"
    commitment = vget("job", "$.categories.commitment")
    workplace = vget("job", "$.workplaceType")
    raw_date = vget("job", "$.createdAt")
    return Feed(F.when(is_array, vget("doc", "$", "array<variant>")), dict(
        source_job_id=_text_or("job", "$.id"),
        title=_safe_text(vget("job", "$.text")),
        department=F.nullif(vget("job", "$.categories.team"), F.lit("")),
        location=F.coalesce(vget("job", "$.categories.location"), F.lit("")),
        remote_type=workplace_from(workplace),
        employment_type=employment_from(commitment),
        description_html=lever_description("job"),
        apply_url=_text_or("job", "$.hostedUrl"),
        posted_at=epoch_ms_to_ntz(raw_date),
        raw_date=raw_date,
        raw_employment=commitment,
        raw_workplace=workplace,
    ))


def ashby_feed() -> Feed:
    workplace = vget("job", "$.workplaceType")
    remote_flag = is_json_true("job", "$.isRemote")
    employment = vget("job", "$.employmentType")
    raw_date = vget("job", "$.publishedAt")
    return Feed(vget("doc", "$.jobs", "array<variant>"), keep=vtruthy("job", "$.isListed", when_absent=True), fields=dict(
        source_job_id=_text_or("job", "$.id"),
        title=_safe_text(vget("job", "$.title")),
        department=or_else(vget("job", "$.department"), F.nullif(vget("job", "$.team"), F.lit(""))),
        location=_safe_text(vget("job", "$.location")),
        remote_type=F.when(remote_flag, "remote").otherwise(workplace_from(workplace)),
        employment_type=employment_from(employment),
        description_html=_text_or("job", "$.descriptionHtml"),
        apply_url=or_else(vget("job", "$.applyUrl"), F.coalesce(or_else(vget("job", "$.jobUrl"), F.lit("")), F.lit(""))),
        posted_at=iso_to_ntz(raw_date),
        raw_date=raw_date,
        raw_employment=employment,
        raw_workplace=workplace,
        is_remote_flag=remote_flag,
    ))


SMARTRECRUITERS_SECTIONS = ["jobDescription", "qualifications", "additionalInformation", "companyDescription"]


def smartrecruiters_description(job: str = "job") -> Column:
    """SmartRecruiters HTML: the job-ad sections in order, each with its heading."""
    parts = []
    for key in SMARTRECRUITERS_SECTIONS:
        text = vget(job, f"$.jobAd.sections.{key}.text")
        title = vget(job, f"$.jobAd.sections.{key}.title")
        parts.append(
            F.when(
                non_empty(text),
                F.concat(F.when(non_empty(title), F.concat(F.lit("<h3>"), title, F.lit("</h3>"))).otherwise(F.lit("")), text),
            ).otherwise(F.lit(""))
        )
    return F.concat(*parts)


def smartrecruiters_feed() -> Feed:
    loc_parts = F.filter(
        F.array(*[strip(vget("job", f"$.location.{k}")) for k in ("city", "region", "country")]),
        lambda p: non_empty(p),
    )
    location = F.when(F.size(loc_parts) > 0, F.array_join(loc_parts, ", "))
    remote_flag = is_json_true("job", "$.location.remote")
    employment = vget("job", "$.typeOfEmployment")
    job_id = vget("job", "$.id")
    ref = vget("job", "$.ref")
    raw_date = vget("job", "$.releasedDate")
    return Feed(vget("doc", "$.content", "array<variant>"), keep=vtruthy("job", "$.id", when_absent=False), fields=dict(
        source_job_id=job_id,
        title=_safe_text(vget("job", "$.name")),
        department=F.nullif(vget("job", "$.department.label"), F.lit("")),
        location=location,
        remote_type=F.when(remote_flag, "remote").otherwise("unknown"),
        employment_type=employment_from(employment),
        description_html=smartrecruiters_description("job"),
        apply_url=or_else(
            ref,
            F.concat(F.lit("https://jobs.smartrecruiters.com/"), F.col("company_slug"), F.lit("/"), job_id),
        ),
        posted_at=iso_to_ntz(raw_date),
        raw_date=raw_date,
        raw_employment=employment,
        is_remote_flag=remote_flag,
    ))


LISTING_FEEDS = {
    "greenhouse": greenhouse_feed, "lever": lever_feed, "ashby": ashby_feed, "smartrecruiters": smartrecruiters_feed,
}


def _workday_stubs(responses: DataFrame) -> DataFrame:
    r = landed(responses, ["workday"]).withColumn("total", vget("doc", "$.total", "int"))
    df = _explode(r, vget("doc", "$.jobPostings", "array<variant>"), pos="stub_pos", elem="stub")
    path = vget("stub", "$.externalPath")
    return _once(df.filter(non_empty(path)).select(
        "response_id", "run_id", "company_slug", "page_offset", "stub_pos", "total", "url", "fetched_at",
        _safe_text(vget("stub", "$.title")).alias("title"),
        path.alias("external_path"),
        _safe_text(vget("stub", "$.locationsText")).alias("locations_text"),
        vget("stub", "$.bulletFields[0]").alias("bullet_id"),
        vget("stub", "$.title").alias("raw_title"),
        vget("stub", "$.locationsText").alias("raw_locations_text"),
    ), "stub_pos")


def workday_listings(responses: DataFrame) -> DataFrame:
    """Listing stubs: one per jobPostings[] entry with a non-empty externalPath."""
    return _workday_stubs(responses).select(
        "response_id", "run_id", "company_slug", "page_offset", "stub_pos", "total", "title",
        "external_path", "locations_text", "bullet_id",
    )


def workday_base_url(listing_url: Column) -> Column:
    """The board's API root: the listing URL without its final '/jobs'."""
    return F.regexp_replace(listing_url, r"/jobs$", "")


def workday_detail_url(base_url: Column, external_path: Column) -> Column:
    """Detail URL: base URL plus the path from its first '/job/', else the whole path."""
    idx = F.instr(external_path, "/job/")
    tail = F.when(idx > 0, F.substr(external_path, idx)).otherwise(external_path)
    return F.concat(F.regexp_replace(base_url, r"/+$", ""), tail)


def workday_apply_url(base_url: Column, external_path: Column) -> Column:
    """Public apply URL from the API root and the stub's external path."""
    host = F.substring_index(base_url, "/wday/", 1)
    site = F.substring_index(F.regexp_replace(base_url, r"/+$", ""), "/", -1)
    direct = external_path.startswith("/en-US/") | external_path.startswith(F.concat(F.lit("/"), site, F.lit("/")))
    return (
        F.when(~non_empty(external_path), F.lit(""))
        .when(direct, F.concat(host, external_path))
        .otherwise(F.concat(host, F.lit("/en-US/"), site, external_path))
    )


def workday_stubs_with_urls(responses: DataFrame) -> DataFrame:
    stubs = _workday_stubs(responses)
    base = workday_base_url(F.col("url"))
    return stubs.withColumn("base_url", base).withColumn(
        "detail_url", workday_detail_url(F.col("base_url"), F.col("external_path"))
    )


def workday_details(responses: DataFrame, order: Column | None = None) -> DataFrame:
    """Landed detail documents: the latest usable one per run, board and URL, by ``order`` or else by response_id."""
    details = landed(responses, ["workday"], "detail")
    usable = (json_root(F.col("body"), F.col("doc")) == "object") & ~empty_object(F.col("body"))
    info_type = vtype("doc", "$.jobPostingInfo")
    record = F.when(
        info_type.startswith("OBJECT") & (info_type != "OBJECT<>"), F.try_variant_get("doc", "$.jobPostingInfo", "variant")
    ).otherwise(F.col("doc"))
    families = F.coalesce(
        F.when(vtruthy("doc", "$.jobFamilyGroup", False), vget("doc", "$.jobFamilyGroup", "array<variant>")),
        F.when(vtruthy("rec", "$.jobFamilyGroup", False), vget("rec", "$.jobFamilyGroup", "array<variant>")),
    )
    fields = F.struct(
        vget("rec", "$.jobReqId").alias("req_id"), vget("rec", "$.title").alias("detail_title"),
        vget("rec", "$.location").alias("detail_location"), vget("rec", "$.timeType").alias("time_type"),
        vget("rec", "$.postedOn").alias("posted_on"), _text_or("rec", "$.jobDescription").alias("description"),
        F.try_variant_get(F.try_element_at(families, F.lit(1)), "$", "string").alias("family"),
    )
    latest = F.max_by(fields, F.col("response_id") if order is None else order).alias("detail")
    return details.filter(usable).withColumn("rec", record).groupBy(
        "run_id", "company_slug", F.col("url").alias("detail_url")).agg(latest).select(
        "run_id", "company_slug", "detail_url", "detail.*")


def workday_records(responses: DataFrame, earlier: DataFrame | None = None, order: Column | None = None) -> DataFrame:
    """Stubs completed by their details.

    With ``earlier``, the responses that landed before these, only the records
    that are new or whose detail may have changed: stubs and details find each
    other in whichever order they land. ``order`` decides between several
    details of a stub (see ``workday_details``).
    """
    key = ["run_id", "company_slug", "detail_url"]
    stubs, details = workday_stubs_with_urls(responses), workday_details(responses, order)
    if earlier is not None:
        stubs = stubs.unionByName(workday_stubs_with_urls(earlier).join(details.select(*key), key, "left_semi"))
        details = workday_details(earlier.unionByName(responses), order)
    df = stubs.join(details, key, "inner")
    last_segment = F.substring_index(F.col("external_path"), "/", -1)
    fields = dict(
        source_job_id=F.coalesce(or_else("req_id", F.lit(None)), F.col("bullet_id"), last_segment),
        title=_safe_text(or_else("detail_title", F.col("raw_title"))),
        department=F.col("family"),
        location=_safe_text(or_else("detail_location", F.col("raw_locations_text"))),
        remote_type=F.lit("unknown"),
        employment_type=employment_from(F.col("time_type"), full_part_only=True),
        description_html=F.col("description"),
        apply_url=workday_apply_url(F.col("base_url"), F.col("external_path")),
        posted_at=F.when(~F.coalesce(F.col("posted_on").startswith("Posted"), F.lit(False)), iso_to_ntz("posted_on")),
        raw_date=F.col("posted_on"),
        raw_employment=F.col("time_type"),
    )
    df = df.withColumnRenamed("stub_pos", "record_pos").withColumn("source", F.lit("workday"))
    return df.select(*COMMON_COLUMNS, *[_fields(fields)[c].alias(c) for c in RECORD_COLUMNS[7:]])


def raw_records(responses: DataFrame, earlier: DataFrame | None = None, order: Column | None = None) -> DataFrame:
    """All five feeds with their raw vendor fields, one row per listed record.

    ``earlier`` holds Workday responses that landed before, and ``order``
    decides between several details of a posting (see ``workday_records``).
    """
    return listing_records(responses, list(LISTING_FEEDS)).unionByName(workday_records(responses, earlier, order))


FEED_COLUMNS = [
    "response_id", "run_id", "company_slug", "job_pos", *POSTING_COLUMNS,
]


def _feed(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("record_pos", "job_pos").select(*FEED_COLUMNS)


def greenhouse_postings(responses: DataFrame) -> DataFrame:
    """Greenhouse boards: one raw posting per jobs[] entry."""
    return _feed(listing_records(responses, ["greenhouse"]))


def lever_postings(responses: DataFrame) -> DataFrame:
    """Lever boards: one raw posting per entry of the top-level array."""
    return _feed(listing_records(responses, ["lever"]))


def ashby_postings(responses: DataFrame) -> DataFrame:
    """Ashby boards: one raw posting per listed jobs[] entry."""
    return _feed(listing_records(responses, ["ashby"]))


def smartrecruiters_postings(responses: DataFrame) -> DataFrame:
    """SmartRecruiters pages: one raw posting per content[] entry with an id."""
    return _feed(listing_records(responses, ["smartrecruiters"]))


def workday_postings(responses: DataFrame) -> DataFrame:
    """Workday: each listing stub completed by its detail document."""
    return (
        workday_records(responses)
        .withColumnRenamed("record_pos", "stub_pos")
        .select("response_id", "run_id", "company_slug", "stub_pos", *POSTING_COLUMNS)
    )


ALL_POSTINGS_COLUMNS = [
    "response_id", "record_pos", "run_id", "source", "company_slug", *POSTING_COLUMNS,
]


def all_postings(responses: DataFrame) -> DataFrame:
    """The five feeds in one schema, without deduplication."""
    return raw_records(responses).select(*ALL_POSTINGS_COLUMNS)


def bad_responses(responses: DataFrame) -> DataFrame:
    """Listing and detail responses that yield no postings, each with one reason."""
    r = responses.filter(F.col("kind").isin("listing", "detail"))
    ok = F.col("status") == 200
    r = r.withColumn("doc", F.when(ok, F.try_parse_json("body")))
    r = r.withColumn("root", json_root(F.col("body"), F.col("doc")))
    st, kind, root = F.col("source_type"), F.col("kind"), F.col("root")

    def holds_array(field: str) -> Column:
        return (root == "object") & vget("doc", f"$.{field}", "array<variant>").isNotNull()

    good_shape = (
        F.when(kind == "detail", root == "object")
        .when(st.isin("greenhouse", "ashby"), holds_array("jobs"))
        .when(st == "workday", holds_array("jobPostings"))
        .when(st == "smartrecruiters", holds_array("content"))
        .when(st == "lever", root == "array")
        .otherwise(F.lit(True))
    )
    reason = (
        F.when(F.col("status").isNull(), "transport_error")
        .when(F.col("status") != 200, "http_status")
        .when(~non_empty("body"), "empty_body")
        .when(root.isNull(), "invalid_json")
        .when(~good_shape, "wrong_shape")
    )
    return r.select(
        "response_id", "run_id", "source_type", "company_slug", "kind", "status", reason.alias("reason")
    ).filter(F.col("reason").isNotNull()).distinct()


# What greenhouse_postings returns, as DuckDB SQL over the responses table.
GREENHOUSE_POSTINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT response_id, run_id, company_slug, body FROM api_responses
  WHERE source_type = 'greenhouse' AND kind = 'listing' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT'
),
j AS (
  SELECT response_id, run_id, company_slug, body,
    unnest(range(CAST(coalesce(json_array_length(body, '$.jobs'), 0) AS BIGINT))) AS job_pos
  FROM r WHERE json_type(body, '$.jobs') = 'ARRAY'
),
e AS (
  SELECT response_id, run_id, company_slug, job_pos, json_extract(body, '$.jobs[' || job_pos || ']') AS job FROM j
)
SELECT response_id, run_id, company_slug, CAST(job_pos AS INTEGER) AS job_pos,
  CASE WHEN json_extract(job, '$.id') IS NULL THEN '' ELSE json_extract_string(job, '$.id') END AS source_job_id,
  coalesce(regexp_replace(json_extract_string(job, '$.title'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
  list_filter(json_extract_string(job, '$.departments[*].name'), lambda x: x IS NOT NULL AND x <> '')[1] AS department,
  CASE json_type(job, '$.location')
    WHEN 'OBJECT' THEN CASE WHEN json_extract(job, '$.location.name') IS NULL THEN ''
                            ELSE json_extract_string(job, '$.location.name') END
    WHEN 'VARCHAR' THEN json_extract_string(job, '$.location')
    ELSE '' END AS location,
  'unknown' AS remote_type,
  'unknown' AS employment_type,
  CASE WHEN json_extract(job, '$.content') IS NULL THEN '' ELSE json_extract_string(job, '$.content') END
    AS description_html,
  CASE WHEN json_extract(job, '$.absolute_url') IS NULL THEN '' ELSE json_extract_string(job, '$.absolute_url') END
    AS apply_url,
  date_trunc('second', try_strptime(
    regexp_replace(json_extract_string(job, '$.updated_at'), '(Z|[+-]\d{2}:\d{2})$', ''),
    ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%Y%m%dT%H%M%S', '%Y%m%d'])) AS posted_at
FROM e
"""

# What lever_postings returns, as DuckDB SQL over the responses table.
LEVER_POSTINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT response_id, run_id, company_slug, body FROM api_responses
  WHERE source_type = 'lever' AND kind = 'listing' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'ARRAY'
),
j AS (
  SELECT response_id, run_id, company_slug, body,
    unnest(range(CAST(json_array_length(body) AS BIGINT))) AS job_pos
  FROM r
),
e AS (
  SELECT response_id, run_id, company_slug, job_pos, json_extract(body, '$[' || job_pos || ']') AS job FROM j
),
f AS (
  SELECT *,
    lower(coalesce(json_extract_string(job, '$.workplaceType'), '')) AS wp,
    lower(coalesce(json_extract_string(job, '$.categories.commitment'), '')) AS cm,
    json_extract_string(job, '$.createdAt') AS created
  FROM e
)
SELECT response_id, run_id, company_slug, CAST(job_pos AS INTEGER) AS job_pos,
  CASE WHEN json_extract(job, '$.id') IS NULL THEN '' ELSE json_extract_string(job, '$.id') END AS source_job_id,
  coalesce(regexp_replace(json_extract_string(job, '$.text'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
  nullif(json_extract_string(job, '$.categories.team'), '') AS department,
  coalesce(json_extract_string(job, '$.categories.location'), '') AS location,
  CASE WHEN wp = 'remote' THEN 'remote' WHEN wp = 'hybrid' THEN 'hybrid'
       WHEN wp IN ('on-site', 'onsite') THEN 'onsite' ELSE 'unknown' END AS remote_type,
  CASE WHEN contains(cm, 'full') THEN 'full_time' WHEN contains(cm, 'part') THEN 'part_time'
       WHEN contains(cm, 'contract') OR contains(cm, 'freelance') THEN 'contract'
       WHEN contains(cm, 'intern') THEN 'intern' ELSE 'unknown' END AS employment_type,
  coalesce(json_extract_string(job, '$.description'), '')
    || coalesce(array_to_string(list_transform(
         coalesce(json_extract(job, '$.lists[*]'), []),
         lambda l: '<h3>' || coalesce(json_extract_string(l, '$.text'), '') || '</h3><ul>'
              || coalesce(array_to_string(list_transform(
                   list_filter(string_split(coalesce(json_extract_string(l, '$.content'), ''), '</li>'),
                               lambda p: regexp_matches(p, '[^\s\x{0B}\x{85}\p{Z}]')),
                   lambda p: p || '</li>'), ''), '')
              || '</ul>'), ''), '')
    || coalesce(json_extract_string(job, '$.additional'), '') AS description_html,
  CASE WHEN json_extract(job, '$.hostedUrl') IS NULL THEN '' ELSE json_extract_string(job, '$.hostedUrl') END
    AS apply_url,
  CASE WHEN regexp_full_match(coalesce(created, ''), '\d{1,15}') AND CAST(created AS BIGINT) > 0
       THEN date_trunc('second', epoch_ms(CAST(created AS BIGINT))) END AS posted_at
FROM f
"""

# What ashby_postings returns, as DuckDB SQL over the responses table.
ASHBY_POSTINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT response_id, run_id, company_slug, body FROM api_responses
  WHERE source_type = 'ashby' AND kind = 'listing' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT'
),
j AS (
  SELECT response_id, run_id, company_slug, body,
    unnest(range(CAST(coalesce(json_array_length(body, '$.jobs'), 0) AS BIGINT))) AS job_pos
  FROM r WHERE json_type(body, '$.jobs') = 'ARRAY'
),
e AS (
  SELECT response_id, run_id, company_slug, job_pos, json_extract(body, '$.jobs[' || job_pos || ']') AS job,
    json_type(json_extract(body, '$.jobs[' || job_pos || ']'), '$.isListed') AS listed_type,
    json_extract_string(json_extract(body, '$.jobs[' || job_pos || ']'), '$.isListed') AS listed
  FROM j
),
f AS (
  SELECT *,
    lower(coalesce(json_extract_string(job, '$.workplaceType'), '')) AS wp,
    lower(coalesce(json_extract_string(job, '$.employmentType'), '')) AS em
  FROM e
  WHERE CASE
    WHEN listed_type IS NULL THEN true
    WHEN listed_type = 'NULL' THEN false
    WHEN listed_type = 'BOOLEAN' THEN listed = 'true'
    WHEN listed_type = 'VARCHAR' THEN length(listed) > 0
    WHEN listed_type = 'ARRAY' THEN json_array_length(job, '$.isListed') > 0
    WHEN listed_type = 'OBJECT' THEN listed <> '{}'
    ELSE CAST(listed AS DOUBLE) <> 0 END
)
SELECT response_id, run_id, company_slug, CAST(job_pos AS INTEGER) AS job_pos,
  CASE WHEN json_extract(job, '$.id') IS NULL THEN '' ELSE json_extract_string(job, '$.id') END AS source_job_id,
  coalesce(regexp_replace(json_extract_string(job, '$.title'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
  coalesce(nullif(json_extract_string(job, '$.department'), ''), nullif(json_extract_string(job, '$.team'), ''))
    AS department,
  coalesce(regexp_replace(json_extract_string(job, '$.location'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS location,
  CASE WHEN json_type(job, '$.isRemote') = 'BOOLEAN' AND json_extract_string(job, '$.isRemote') = 'true'
       THEN 'remote'
       WHEN wp = 'remote' THEN 'remote' WHEN wp = 'hybrid' THEN 'hybrid'
       WHEN wp IN ('on-site', 'onsite') THEN 'onsite' ELSE 'unknown' END AS remote_type,
  CASE WHEN contains(em, 'full') THEN 'full_time' WHEN contains(em, 'part') THEN 'part_time'
       WHEN contains(em, 'contract') OR contains(em, 'freelance') THEN 'contract'
       WHEN contains(em, 'intern') THEN 'intern' ELSE 'unknown' END AS employment_type,
  CASE WHEN json_extract(job, '$.descriptionHtml') IS NULL THEN ''
       ELSE json_extract_string(job, '$.descriptionHtml') END AS description_html,
  coalesce(nullif(json_extract_string(job, '$.applyUrl'), ''), json_extract_string(job, '$.jobUrl'), '')
    AS apply_url,
  date_trunc('second', try_strptime(
    regexp_replace(json_extract_string(job, '$.publishedAt'), '(Z|[+-]\d{2}:\d{2})$', ''),
    ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%Y%m%dT%H%M%S', '%Y%m%d'])) AS posted_at
FROM f
"""

# What smartrecruiters_postings returns, as DuckDB SQL over the responses table.
SMARTRECRUITERS_POSTINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT response_id, run_id, company_slug, body FROM api_responses
  WHERE source_type = 'smartrecruiters' AND kind = 'listing' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT'
),
j AS (
  SELECT response_id, run_id, company_slug, body,
    unnest(range(CAST(coalesce(json_array_length(body, '$.content'), 0) AS BIGINT))) AS job_pos
  FROM r WHERE json_type(body, '$.content') = 'ARRAY'
),
e AS (
  SELECT response_id, run_id, company_slug, job_pos, json_extract(body, '$.content[' || job_pos || ']') AS job
  FROM j
),
f AS (
  SELECT *, json_type(job, '$.id') AS id_type, json_extract_string(job, '$.id') AS id,
    lower(coalesce(json_extract_string(job, '$.typeOfEmployment'), '')) AS em,
    list_filter(list_transform(
      [json_extract_string(job, '$.location.city'), json_extract_string(job, '$.location.region'),
       json_extract_string(job, '$.location.country')],
      lambda p: regexp_replace(p, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')),
      lambda p: p IS NOT NULL AND p <> '') AS loc,
    [json_extract_string(job, '$.jobAd.sections.jobDescription.title'),
     json_extract_string(job, '$.jobAd.sections.qualifications.title'),
     json_extract_string(job, '$.jobAd.sections.additionalInformation.title'),
     json_extract_string(job, '$.jobAd.sections.companyDescription.title')] AS titles,
    [json_extract_string(job, '$.jobAd.sections.jobDescription.text'),
     json_extract_string(job, '$.jobAd.sections.qualifications.text'),
     json_extract_string(job, '$.jobAd.sections.additionalInformation.text'),
     json_extract_string(job, '$.jobAd.sections.companyDescription.text')] AS texts
  FROM e
)
SELECT response_id, run_id, company_slug, CAST(job_pos AS INTEGER) AS job_pos,
  id AS source_job_id,
  coalesce(regexp_replace(json_extract_string(job, '$.name'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
  nullif(json_extract_string(job, '$.department.label'), '') AS department,
  CASE WHEN len(loc) > 0 THEN array_to_string(loc, ', ') END AS location,
  CASE WHEN json_type(job, '$.location.remote') = 'BOOLEAN' AND json_extract_string(job, '$.location.remote') = 'true'
       THEN 'remote' ELSE 'unknown' END AS remote_type,
  CASE WHEN contains(em, 'full') THEN 'full_time' WHEN contains(em, 'part') THEN 'part_time'
       WHEN contains(em, 'contract') OR contains(em, 'freelance') THEN 'contract'
       WHEN contains(em, 'intern') THEN 'intern' ELSE 'unknown' END AS employment_type,
  array_to_string(list_transform(range(1, 5), lambda k:
    CASE WHEN coalesce(texts[k], '') <> ''
         THEN (CASE WHEN coalesce(titles[k], '') <> '' THEN '<h3>' || titles[k] || '</h3>' ELSE '' END) || texts[k]
         ELSE '' END), '') AS description_html,
  coalesce(nullif(json_extract_string(job, '$.ref'), ''),
           'https://jobs.smartrecruiters.com/' || company_slug || '/' || id) AS apply_url,
  date_trunc('second', try_strptime(
    regexp_replace(json_extract_string(job, '$.releasedDate'), '(Z|[+-]\d{2}:\d{2})$', ''),
    ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%Y%m%dT%H%M%S', '%Y%m%d'])) AS posted_at
FROM f
WHERE CASE
  WHEN id_type IS NULL OR id_type = 'NULL' THEN false
  WHEN id_type = 'VARCHAR' THEN length(id) > 0
  WHEN id_type = 'BOOLEAN' THEN id = 'true'
  WHEN id_type IN ('ARRAY', 'OBJECT') THEN id NOT IN ('[]', '{}')
  ELSE CAST(id AS DOUBLE) <> 0 END
"""

# What workday_listings returns, as DuckDB SQL over the responses table.
WORKDAY_LISTINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT response_id, run_id, company_slug, page_offset, body FROM api_responses
  WHERE source_type = 'workday' AND kind = 'listing' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT'
),
j AS (
  SELECT response_id, run_id, company_slug, page_offset, body,
    unnest(range(CAST(coalesce(json_array_length(body, '$.jobPostings'), 0) AS BIGINT))) AS stub_pos
  FROM r WHERE json_type(body, '$.jobPostings') = 'ARRAY'
),
e AS (
  SELECT *, json_extract(body, '$.jobPostings[' || stub_pos || ']') AS stub FROM j
)
SELECT response_id, run_id, company_slug, page_offset, CAST(stub_pos AS INTEGER) AS stub_pos,
  TRY_CAST(json_extract_string(body, '$.total') AS INTEGER) AS total,
  coalesce(regexp_replace(json_extract_string(stub, '$.title'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
  json_extract_string(stub, '$.externalPath') AS external_path,
  coalesce(regexp_replace(json_extract_string(stub, '$.locationsText'),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS locations_text,
  json_extract_string(stub, '$.bulletFields[0]') AS bullet_id
FROM e
WHERE coalesce(json_extract_string(stub, '$.externalPath'), '') <> ''
"""

# What bad_responses returns, as DuckDB SQL over the responses table.
BAD_RESPONSES_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, run_id, source_type, company_slug, kind, status, body FROM api_responses
  WHERE kind IN ('listing', 'detail')
),
c AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) END AS root FROM r
),
s AS (
  SELECT *,
    CASE source_type WHEN 'greenhouse' THEN 'jobs' WHEN 'ashby' THEN 'jobs'
                     WHEN 'workday' THEN 'jobPostings' WHEN 'smartrecruiters' THEN 'content' END AS field
  FROM c
),
t AS (
  SELECT response_id, run_id, source_type, company_slug, kind, status,
    CASE
      WHEN status IS NULL THEN 'transport_error'
      WHEN status <> 200 THEN 'http_status'
      WHEN body IS NULL OR body = '' THEN 'empty_body'
      WHEN root IS NULL THEN 'invalid_json'
      WHEN kind = 'detail' THEN CASE WHEN root <> 'OBJECT' THEN 'wrong_shape' END
      WHEN source_type = 'lever' THEN CASE WHEN root <> 'ARRAY' THEN 'wrong_shape' END
      WHEN field IS NOT NULL AND NOT (root = 'OBJECT' AND coalesce(json_type(body, '$.' || field), '') = 'ARRAY')
        THEN 'wrong_shape'
    END AS reason
  FROM s
)
SELECT * FROM t WHERE reason IS NOT NULL
"""

# Workday listing stubs with their API root and detail URL, as DuckDB SQL (shared below).
_WORKDAY_STUBS_SQL = r"""
lst AS (
  SELECT DISTINCT response_id, run_id, company_slug, url, body FROM api_responses
  WHERE source_type = 'workday' AND kind = 'listing' AND status = 200
),
lr AS (
  SELECT * FROM lst WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
),
lj AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.jobPostings'), 0) AS BIGINT))) AS stub_pos
  FROM lr WHERE json_type(body, '$.jobPostings') = 'ARRAY'
),
ls AS (
  SELECT response_id, run_id, company_slug, stub_pos, regexp_replace(url, '/jobs$', '') AS base_url,
    json_extract(body, '$.jobPostings[' || stub_pos || ']') AS stub
  FROM lj
),
lp AS (
  SELECT *, json_extract_string(stub, '$.externalPath') AS path FROM ls
  WHERE coalesce(json_extract_string(stub, '$.externalPath'), '') <> ''
),
stubs AS (
  SELECT *, regexp_replace(base_url, '/+$', '')
      || CASE WHEN strpos(path, '/job/') > 0 THEN substr(path, strpos(path, '/job/')) ELSE path END AS detail_url
  FROM lp
)
"""

# What detail_requests returns, as DuckDB SQL over the responses table.
DETAIL_REQUESTS_SQL = "WITH " + _WORKDAY_STUBS_SQL + r""",
landed AS (
  SELECT DISTINCT run_id, company_slug, url FROM api_responses WHERE source_type = 'workday' AND kind = 'detail'
)
SELECT s.response_id, CAST(s.stub_pos AS INTEGER) AS stub_pos, s.run_id, s.company_slug, s.detail_url AS url,
  'GET' AS method, l.url IS NOT NULL AS landed
FROM stubs s LEFT JOIN landed l
  ON l.run_id = s.run_id AND l.company_slug = s.company_slug AND l.url = s.detail_url
"""

# What workday_postings returns, as DuckDB SQL over the responses table.
WORKDAY_POSTINGS_SQL = "WITH " + _WORKDAY_STUBS_SQL + r""",
d0 AS (
  SELECT run_id, company_slug, url, arg_max(body, response_id) AS body FROM api_responses
  WHERE source_type = 'workday' AND kind = 'detail' AND status = 200
  GROUP BY run_id, company_slug, url
),
d1 AS (
  SELECT * FROM d0
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AND NOT regexp_matches(body, '^\s*\{\s*\}\s*$')
),
d AS (
  SELECT run_id, company_slug, url AS detail_url, CAST(body AS JSON) AS doc,
    CASE WHEN json_type(body, '$.jobPostingInfo') = 'OBJECT' AND json_extract(body, '$.jobPostingInfo')::VARCHAR <> '{}'
         THEN json_extract(body, '$.jobPostingInfo') ELSE CAST(body AS JSON) END AS rec
  FROM d1
),
m AS (
  SELECT s.*, d.doc, d.rec,
    split_part(s.base_url, '/wday/', 1) AS host,
    regexp_extract(regexp_replace(s.base_url, '/+$', ''), '[^/]*$') AS site,
    lower(coalesce(json_extract_string(d.rec, '$.timeType'), '')) AS tt,
    json_extract_string(d.rec, '$.postedOn') AS posted
  FROM stubs s JOIN d ON d.run_id = s.run_id AND d.company_slug = s.company_slug AND d.detail_url = s.detail_url
)
SELECT response_id, run_id, company_slug, CAST(stub_pos AS INTEGER) AS stub_pos,
  coalesce(nullif(json_extract_string(rec, '$.jobReqId'), ''), json_extract_string(stub, '$.bulletFields[0]'),
           regexp_extract(path, '[^/]*$')) AS source_job_id,
  coalesce(regexp_replace(coalesce(nullif(json_extract_string(rec, '$.title'), ''), json_extract_string(stub, '$.title')),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS title,
  CASE WHEN json_type(doc, '$.jobFamilyGroup') = 'ARRAY' AND json_array_length(doc, '$.jobFamilyGroup') > 0
         THEN json_extract_string(doc, '$.jobFamilyGroup[0]')
       WHEN json_type(rec, '$.jobFamilyGroup') = 'ARRAY' AND json_array_length(rec, '$.jobFamilyGroup') > 0
         THEN json_extract_string(rec, '$.jobFamilyGroup[0]') END AS department,
  coalesce(regexp_replace(
    coalesce(nullif(json_extract_string(rec, '$.location'), ''), json_extract_string(stub, '$.locationsText')),
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS location,
  'unknown' AS remote_type,
  CASE WHEN contains(tt, 'full') THEN 'full_time' WHEN contains(tt, 'part') THEN 'part_time' ELSE 'unknown' END
    AS employment_type,
  CASE WHEN json_extract(rec, '$.jobDescription') IS NULL THEN ''
       ELSE json_extract_string(rec, '$.jobDescription') END AS description_html,
  CASE WHEN starts_with(path, '/en-US/') OR starts_with(path, '/' || site || '/') THEN host || path
       ELSE host || '/en-US/' || site || path END AS apply_url,
  CASE WHEN posted IS NOT NULL AND NOT starts_with(posted, 'Posted') THEN
    date_trunc('second', try_strptime(regexp_replace(posted, '(Z|[+-]\d{2}:\d{2})$', ''),
      ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%Y%m%dT%H%M%S', '%Y%m%d'])) END AS posted_at
FROM m
"""

# What all_postings returns, as DuckDB SQL: the five feeds above, side by side.
ALL_POSTINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT response_id, {pos} AS record_pos, run_id, '{source}' AS source, company_slug, source_job_id, title,"
    f" department, location, remote_type, employment_type, description_html, apply_url, posted_at FROM ({sql})"
    for source, pos, sql in [
        ("greenhouse", "job_pos", GREENHOUSE_POSTINGS_SQL),
        ("lever", "job_pos", LEVER_POSTINGS_SQL),
        ("ashby", "job_pos", ASHBY_POSTINGS_SQL),
        ("smartrecruiters", "job_pos", SMARTRECRUITERS_POSTINGS_SQL),
        ("workday", "stub_pos", WORKDAY_POSTINGS_SQL),
    ]
)
