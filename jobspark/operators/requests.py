"""Request tables of a crawl: first pages, further pages and Workday details.

Fetching happens outside Spark; these tables say what to fetch next, and
``board_job_counts`` compares what was found with what the vendor declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobspark.functions import rules
from jobspark.functions.columns import non_empty, vget
from jobspark.operators import feeds


def read_sources(boards: DataFrame, source_type: str | None = None) -> DataFrame:
    """Registry rows with a non-empty source type, optionally of one type only."""
    out = boards.filter(non_empty(F.col("source_type")))
    if source_type is not None:
        out = out.filter(F.col("source_type") == source_type)
    return out.select("source_type", "company_slug", "company_name", "base_url", "category")


def workday_page_body(offset) -> F.Column:
    """The JSON body of a Workday listing POST for one page offset."""
    return F.concat(
        F.lit('{"appliedFacets": {}, "limit": %d, "offset": ' % rules.WORKDAY_PAGE_SIZE),
        F.lit(offset).cast("string") if isinstance(offset, int) else offset.cast("string"),
        F.lit(', "searchText": ""}'),
    )


def smartrecruiters_page_url(slug: F.Column, offset) -> F.Column:
    base, tail = rules.REQUEST_TEMPLATES["smartrecruiters"].split("{slug}")
    tail_head, _ = tail.split("{offset}")
    off = F.lit(offset).cast("string") if isinstance(offset, int) else offset.cast("string")
    return F.concat(F.lit(base), slug, F.lit(tail_head), off)


def board_requests(boards: DataFrame) -> DataFrame:
    """First request of a crawl for every registry board."""
    src = read_sources(boards)
    st, slug, base = F.col("source_type"), F.col("company_slug"), F.col("base_url")

    def template(kind: str) -> F.Column:
        head, tail = rules.REQUEST_TEMPLATES[kind].split("{slug}")
        return F.concat(F.lit(head), slug, F.lit(tail))

    default = (
        F.when(st == "greenhouse", template("greenhouse"))
        .when(st == "lever", template("lever"))
        .when(st == "ashby", template("ashby"))
        .when(st == "smartrecruiters", smartrecruiters_page_url(slug, 0))
    )
    is_workday = st == "workday"
    url = (
        F.when(is_workday, F.concat(F.regexp_replace(base, "/+$", ""), F.lit("/jobs")))
        .when(non_empty(base), base)
        .otherwise(default)
    )
    return src.filter(~is_workday | non_empty(base)).select(
        "source_type", "company_slug",
        F.when(is_workday, "POST").otherwise("GET").alias("method"),
        url.alias("url"),
        F.when(is_workday, workday_page_body(0)).alias("body"),
        F.when(st.isin("workday", "smartrecruiters"), F.lit(0)).cast("int").alias("page_offset"),
    )


def _listing_pages(responses: DataFrame) -> DataFrame:
    """Readable listing pages of the vendors that page, with the numbers they state; no copies."""
    pages = responses.filter(
        F.col("source_type").isin("workday", "smartrecruiters") & (F.col("kind") == "listing")
        & (F.col("status") == 200)
    )
    return pages.withColumn("doc", F.try_parse_json("body")).filter(F.col("doc").isNotNull()).select(
        "response_id", "run_id", "source_type", "company_slug", "url", "page_offset",
        vget("doc", "$.total", "bigint").alias("total"), vget("doc", "$.totalFound", "bigint").alias("total_found"),
        F.coalesce(F.size(vget("doc", "$.content", "array<variant>")), F.lit(0)).alias("listed"),
    ).distinct()


def next_page_requests(responses: DataFrame) -> DataFrame:
    """Listing pages still to fetch, per run and board, from the pages already landed."""
    pages = _listing_pages(responses)
    offset = F.coalesce(F.col("page_offset"), F.lit(0))
    st = F.col("source_type")
    wd_next = offset + rules.WORKDAY_PAGE_SIZE
    sr_next = offset + rules.SMARTRECRUITERS_PAGE_SIZE
    nxt = (
        F.when((st == "workday") & (wd_next < F.col("total")), wd_next)
        .when((st == "smartrecruiters") & (F.col("listed") >= rules.SMARTRECRUITERS_PAGE_SIZE), sr_next)
    )
    url = F.when(st == "workday", F.col("url")).otherwise(smartrecruiters_page_url(F.col("company_slug"), F.col("next_offset")))
    wanted = (
        pages.select("run_id", "source_type", "company_slug", "url", nxt.cast("int").alias("next_offset"))
        .filter(F.col("next_offset").isNotNull())
        .groupBy("run_id", "source_type", "company_slug", "next_offset")
        .agg(F.min("url").alias("url"))
    )
    # A page that failed or can't be read hasn't landed and is asked for again.
    landed = pages.select("run_id", "source_type", "company_slug", offset.alias("next_offset")).distinct()
    out = wanted.join(landed, ["run_id", "source_type", "company_slug", "next_offset"], "left_anti")
    return out.select("run_id", "source_type", "company_slug", "next_offset", url.alias("url"))


def detail_requests(responses: DataFrame) -> DataFrame:
    """One Workday detail request per listing stub, flagged when its detail has landed."""
    stubs = feeds.workday_stubs_with_urls(responses)
    landed = (
        responses.filter((F.col("source_type") == "workday") & (F.col("kind") == "detail"))
        .select("run_id", "company_slug", F.col("url").alias("detail_url"))
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    out = stubs.join(landed, ["run_id", "company_slug", "detail_url"], "left")
    return out.select(
        "response_id", "stub_pos", "run_id", "company_slug", F.col("detail_url").alias("url"),
        F.lit("GET").alias("method"), F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
    )


def company_board_health(boards: DataFrame, responses: DataFrame) -> DataFrame:
    """Crawled runs, failed pages and the last run with a usable page, per registry board."""
    board = ["source_type", "company_slug"]
    bad = feeds.bad_responses(responses.where("kind = 'listing'")).select("response_id", F.lit(True).alias("bad"))
    pages = responses.where("kind = 'listing'").select("response_id", *board, "run_id").distinct().join(bad, "response_id", "left")
    runs = pages.groupBy(*board, "run_id").agg(F.count("*").alias("pages"), F.count("bad").alias("failed"))
    counts = runs.groupBy(*board).agg(
        F.sum("failed").alias("failed_pages"), F.max(F.when(F.col("failed") < F.col("pages"), F.col("run_id"))).alias("last_successful_run"),
        F.sort_array(F.collect_list("run_id")).alias("runs"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    later = F.size(F.filter("runs", lambda r: r > F.coalesce("last_successful_run", F.lit(-1))))
    return read_sources(boards).select(*board).distinct().join(counts, board, "left").select(
        *board, F.when(F.col("runs").isNull(), 0).otherwise(F.size("runs")).cast("bigint").alias("runs_crawled"),
        zero(F.col("failed_pages")).alias("failed_pages"), "last_successful_run",
        F.when(F.col("runs").isNull(), 0).otherwise(later).cast("bigint").alias("runs_since_success"))


def board_job_counts(responses: DataFrame) -> DataFrame:
    """Jobs found per board and run beside the total the vendor declares."""
    board = ["run_id", "source_type", "company_slug"]
    listing = responses.filter(F.col("kind") == "listing").select(
        "response_id", "run_id", "source_type", "company_slug", "status"
    ).distinct()
    pages = listing.groupBy(*board).agg(
        F.count_if(F.col("status") == 200).alias("pages"),
        F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("failed_pages"),
    )
    ok = _listing_pages(responses)
    declared_value = F.when(F.col("source_type") == "workday", F.col("total")).otherwise(F.col("total_found"))
    declared = ok.groupBy(*board).agg(
        F.min_by(declared_value, F.struct(F.coalesce(F.col("page_offset"), F.lit(0)), F.col("response_id"))).alias(
            "declared_total"
        )
    )
    records = feeds.raw_records(responses).filter(F.col("source") != "workday").select(
        "run_id", F.col("source").alias("source_type"), "company_slug"
    )
    stubs = feeds.workday_listings(responses).select("run_id", F.lit("workday").alias("source_type"), "company_slug")
    found = records.unionByName(stubs).groupBy(*board).agg(F.count(F.lit(1)).alias("jobs_found"))
    out = pages.join(found, board, "left").join(declared, board, "left")
    return out.select(
        *board, F.coalesce(F.col("jobs_found"), F.lit(0)).cast("bigint").alias("jobs_found"),
        F.col("declared_total").cast("bigint").alias("declared_total"),
        F.col("pages").cast("bigint").alias("pages"), F.col("failed_pages").cast("bigint").alias("failed_pages"),
    )


# What read_sources returns, as DuckDB SQL over the registry table.
READ_SOURCES_SQL = """
SELECT source_type, company_slug, company_name, base_url, category
FROM ats_boards
WHERE source_type IS NOT NULL AND source_type <> ''
"""

# What board_requests returns, as DuckDB SQL over the registry table.
BOARD_REQUESTS_SQL = """
SELECT source_type, company_slug,
  CASE WHEN source_type = 'workday' THEN 'POST' ELSE 'GET' END AS method,
  CASE
    WHEN source_type = 'workday' THEN regexp_replace(base_url, '/+$', '') || '/jobs'
    WHEN base_url IS NOT NULL AND base_url <> '' THEN base_url
    WHEN source_type = 'greenhouse' THEN 'https://boards-api.greenhouse.io/v1/boards/' || company_slug || '/jobs?content=true'
    WHEN source_type = 'lever' THEN 'https://api.lever.co/v0/postings/' || company_slug || '?mode=json'
    WHEN source_type = 'ashby' THEN 'https://api.ashbyhq.com/posting-api/job-board/' || company_slug
    WHEN source_type = 'smartrecruiters'
      THEN 'https://api.smartrecruiters.com/v1/companies/' || company_slug || '/postings?limit=100&offset=0'
  END AS url,
  CASE WHEN source_type = 'workday'
    THEN '{"appliedFacets": {}, "limit": 20, "offset": 0, "searchText": ""}' END AS body,
  CASE WHEN source_type IN ('workday', 'smartrecruiters') THEN 0 END AS page_offset
FROM ats_boards
WHERE source_type IS NOT NULL AND source_type <> ''
  AND (source_type <> 'workday' OR (base_url IS NOT NULL AND base_url <> ''))
"""

# What board_job_counts returns, as DuckDB SQL over the responses table and the feeds' SQL.
BOARD_JOB_COUNTS_SQL = (
    r"""
WITH listing AS (
  SELECT DISTINCT response_id, run_id, source_type, company_slug, status FROM api_responses WHERE kind = 'listing'
),
pages AS (
  SELECT run_id, source_type, company_slug,
    count(*) FILTER (WHERE status = 200) AS pages,
    count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed_pages
  FROM listing GROUP BY run_id, source_type, company_slug
),
ok AS (
  SELECT DISTINCT response_id, run_id, source_type, company_slug, page_offset, body FROM api_responses
  WHERE kind = 'listing' AND status = 200 AND source_type IN ('workday', 'smartrecruiters')
),
okj AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM ok
),
ranked AS (
  SELECT run_id, source_type, company_slug,
    TRY_CAST(json_extract_string(doc, CASE WHEN source_type = 'workday' THEN '$.total' ELSE '$.totalFound' END)
             AS BIGINT) AS declared,
    row_number() OVER (PARTITION BY run_id, source_type, company_slug
                       ORDER BY coalesce(page_offset, 0), response_id) AS rn
  FROM okj WHERE doc IS NOT NULL
),
found AS (
  SELECT run_id, source AS source_type, company_slug, count(*) AS n FROM ("""
    + feeds.ALL_POSTINGS_SQL
    + """) WHERE source <> 'workday' GROUP BY run_id, source, company_slug
  UNION ALL
  SELECT run_id, 'workday' AS source_type, company_slug, count(*) AS n FROM ("""
    + feeds.WORKDAY_LISTINGS_SQL
    + """) GROUP BY run_id, company_slug
)
SELECT p.run_id, p.source_type, p.company_slug, coalesce(f.n, 0) AS jobs_found, r.declared AS declared_total,
  p.pages, p.failed_pages
FROM pages p
LEFT JOIN found f ON f.run_id = p.run_id AND f.source_type = p.source_type AND f.company_slug = p.company_slug
LEFT JOIN ranked r ON r.run_id = p.run_id AND r.source_type = p.source_type AND r.company_slug = p.company_slug
  AND r.rn = 1
"""
)

# What next_page_requests returns, as DuckDB SQL over the responses table.
NEXT_PAGE_REQUESTS_SQL = r"""
WITH pages AS (
  SELECT DISTINCT run_id, source_type, company_slug, url, coalesce(page_offset, 0) AS page_offset, body
  FROM api_responses
  WHERE source_type IN ('workday', 'smartrecruiters') AND kind = 'listing' AND status = 200 AND json_valid(body)
),
wanted AS (
  SELECT run_id, source_type, company_slug, url,
    CASE
      WHEN source_type = 'workday'
        AND page_offset + 20 < TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) THEN page_offset + 20
      WHEN source_type = 'smartrecruiters'
        AND CASE WHEN json_type(body, '$.content') = 'ARRAY' THEN json_array_length(body, '$.content') ELSE 0 END
            >= 100 THEN page_offset + 100
    END AS next_offset
  FROM pages
),
grouped AS (
  SELECT run_id, source_type, company_slug, CAST(next_offset AS INTEGER) AS next_offset, min(url) AS url
  FROM wanted WHERE next_offset IS NOT NULL
  GROUP BY run_id, source_type, company_slug, next_offset
),
landed AS (
  SELECT DISTINCT run_id, source_type, company_slug, page_offset AS next_offset FROM pages
)
SELECT g.run_id, g.source_type, g.company_slug, g.next_offset,
  CASE WHEN g.source_type = 'workday' THEN g.url
    ELSE 'https://api.smartrecruiters.com/v1/companies/' || g.company_slug
      || '/postings?limit=100&offset=' || CAST(g.next_offset AS VARCHAR) END AS url
FROM grouped g
WHERE NOT EXISTS (
  SELECT 1 FROM landed l
  WHERE l.run_id = g.run_id AND l.source_type = g.source_type AND l.company_slug = g.company_slug
    AND l.next_offset = g.next_offset
)
"""
