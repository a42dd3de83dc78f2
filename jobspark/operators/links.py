"""Link health: verdicts on probes of posting URLs, and the standalone audit.

Two policies exist. The cautious ingest-time policy never calls a block or a
server error dead, because treating those as dead once removed live jobs;
the strict audit policy reads status codes, redirects to landing pages and
"job closed" wording. Both are ``CASE`` expressions over probe columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobspark.functions import rules
from jobspark.functions.columns import non_empty


def cautious_verdict() -> Column:
    head, get = F.col("head_status"), F.col("get_status")
    return (
        F.when(~non_empty(F.col("url")), "dead")
        .when(F.col("error_kind").isNotNull(), "unknown")
        .when(head.isin(404, 410), "dead")
        .when(head == 403, "alive")
        .when(head == 405, F.when(get.isin(404, 410), "dead").otherwise("alive"))
        .otherwise("alive")
    )


def classify_links(probes: DataFrame) -> DataFrame:
    """Cautious verdict per probe: alive, dead or unknown."""
    return probes.select("probe_id", "run_id", "url", cautious_verdict().alias("verdict")).distinct()


def latest_link_verdicts(probes: DataFrame) -> DataFrame:
    """One cautious verdict per run and URL, from the latest probe of it; page texts are never shuffled."""
    verdict = F.struct(cautious_verdict().alias("verdict"), "probe_id")
    return probes.filter(F.col("url").isNotNull()).groupBy("run_id", "url").agg(
        F.max_by(verdict, F.struct("probed_at", "probe_id")).alias("_v")
    ).select("run_id", "url", "_v.verdict", "_v.probe_id")


def _landing_redirect(final: Column, original: Column) -> Column:
    hits = [final.rlike(p) & ~F.coalesce(original, F.lit("")).rlike(p) for p in rules.DEAD_REDIRECT_PATTERNS]
    out = F.lit(False)
    for h in hits:
        out = out | F.coalesce(h, F.lit(False))
    return out


def _closed_phrase(body: Column) -> Column:
    text = F.lower(F.substring(F.coalesce(body, F.lit("")), 1, rules.DEAD_PAGE_SCAN_CHARS))
    out = None
    for phrase in rules.DEAD_PAGE_PHRASES:
        cond = text.contains(phrase)
        out = F.when(cond, F.lit(phrase)) if out is None else out.when(cond, F.lit(phrase))
    return out


def strict_verdict() -> Column:
    """Struct(status, reason) of the strict audit policy."""
    head = F.col("head_status")
    http = F.concat(F.lit("HTTP "), F.coalesce(head.cast("string"), F.lit("None")))
    kind = F.col("error_kind")
    phrase = _closed_phrase(F.col("body"))
    got = (head == 200) & F.col("get_status").isNotNull()

    def v(status: str, reason: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), reason.alias("reason"))

    return (
        F.when(~non_empty(F.col("url")), v("dead", F.lit("empty URL")))
        .when(kind == "timeout", v("error", F.lit("timeout")))
        .when(kind == "connection", v("dead", F.lit("connection refused")))
        .when(kind == "redirect_loop", v("dead", F.lit("too many redirects")))
        .when(kind.isNotNull(), v("error", F.substring(F.coalesce(F.col("error"), F.lit("")), 1, 80)))
        .when(head.isin(404, 410, 403), v("dead", http))
        .when(head >= 500, v("error", http))
        .when(
            _landing_redirect(F.col("head_final_url"), F.col("url")),
            v("dead", F.concat(F.lit("redirected to "), F.substring(F.col("head_final_url"), 1, 100))),
        )
        .when(
            got & _landing_redirect(F.col("get_final_url"), F.col("url")),
            v("dead", F.concat(F.lit("GET redirected to "), F.substring(F.col("get_final_url"), 1, 100))),
        )
        .when(got & phrase.isNotNull(), v("dead", F.concat(F.lit('page says "'), phrase, F.lit('"'))))
        .otherwise(v("alive", http))
    )


def audit_links(probes: DataFrame) -> DataFrame:
    """Strict verdict with a reason per probe."""
    return probes.select("probe_id", "run_id", "url", strict_verdict().alias("_v")).select(
        "probe_id", "run_id", "url", "_v.status", "_v.reason"
    ).distinct()


def measure_false_dead_links(probes: DataFrame, records: DataFrame) -> DataFrame:
    """How often each link policy calls a posting dead that is listed again in a later run, by cause.

    ``dead`` counts the probes judged dead; ``testable`` those with a later run
    of a board that lists the url; ``false_dead`` those whose url itself is
    listed later. Only the last run of each url and board matters for that.
    """
    board = ["source", "company_slug"]
    listed = records.where(non_empty("apply_url")).groupBy("apply_url", *board).agg(F.max("run_id").alias("listed"))
    crawled = records.groupBy(*board).agg(F.max("run_id").alias("crawled"))
    seen = listed.join(crawled, board).groupBy(F.col("apply_url").alias("url")).agg(
        F.max("listed").alias("listed"), F.max("crawled").alias("crawled"))

    cause = F.coalesce("error_kind", F.concat(F.lit("HTTP "), F.col("head_status").cast("string")), F.lit("none"))
    policies = F.array_compact(F.array(F.when(cautious_verdict() == "dead", F.lit("ingest")),
                                       F.when(strict_verdict()["status"] == "dead", F.lit("audit"))))
    judged = probes.where(non_empty("url")).select("probe_id", "run_id", "url", cause.alias("cause"), policies.alias("policies"))
    dead = judged.where(F.size("policies") > 0).distinct().join(seen, "url").select("*", F.explode("policies").alias("policy"))
    counts = dead.groupBy("policy", "cause").agg(
        F.count("*").alias("dead"), F.count_if(F.col("crawled") > F.col("run_id")).alias("testable"),
        F.count_if(F.col("listed") > F.col("run_id")).alias("false_dead"))
    return counts.withColumn("false_share", F.try_divide("false_dead", "testable"))


def active_postings(state: DataFrame) -> DataFrame:
    """Stored postings that are still active."""
    return state.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "id", "source", "company_slug", "source_job_id", "title", "company", "apply_url", "dead_count"
    )


def audit_active_links(state: DataFrame, probes: DataFrame, runs: DataFrame) -> DataFrame:
    """Strict verdict per active posting from the latest audit probe of its URL.

    Audit runs come from the run log, which holds a few rows per day and is
    broadcast; probes are reduced to the latest one per URL before the join.
    """
    audit_runs = runs.filter(F.col("job") == "audit").select("run_id").distinct()
    p = probes.join(F.broadcast(audit_runs), "run_id", "left_semi")
    judged = p.select("url", "probed_at", "probe_id", strict_verdict().alias("_v"))
    latest = judged.groupBy("url").agg(
        F.max_by(F.col("_v"), F.struct("probed_at", "probe_id")).alias("_v")
    )
    active = active_postings(state).select("id", "apply_url")
    out = active.join(latest, active["apply_url"] == latest["url"], "left")
    status = F.coalesce(F.col("_v.status"), F.lit("error"))
    reason = F.when(F.col("_v").isNull(), F.lit("no probe")).otherwise(F.col("_v.reason"))
    return out.select(
        "id", "apply_url", status.alias("status"), reason.alias("reason"), (status != "dead").alias("is_active_after")
    )


def link_health_summary(audit: DataFrame) -> DataFrame:
    """Alive, dead and error counts of the audit, all three always present."""
    counts = audit.agg(
        F.count_if(F.col("status") == "alive").alias("alive"),
        F.count_if(F.col("status") == "dead").alias("dead"),
        F.count_if(F.col("status") == "error").alias("error"),
    )
    return counts.select(
        F.expr("stack(3, 'alive', alive, 'dead', dead, 'error', error) as (status, postings)")
    )


def link_failure_report(audit: DataFrame, state: DataFrame, max_dead: int = 50, max_errors: int = 20) -> DataFrame:
    """Up to ``max_dead`` dead links with short titles, the number left over, and up to ``max_errors`` errors."""
    info = state.select("id", "title", "company")
    dead = audit.filter(F.col("status") == "dead")
    errors = audit.filter(F.col("status") == "error")
    top_dead = dead.orderBy("id").limit(max_dead).join(info, "id", "left").select(
        F.lit("dead").alias("kind"), "id", F.substring("title", 1, 50).alias("title"), "company", "reason",
        F.lit(None).cast("bigint").alias("more"),
    )
    more = dead.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_dead).select(
        F.lit("dead_more").alias("kind"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("reason"), (F.col("n") - max_dead).cast("bigint").alias("more"),
    )
    top_err = errors.orderBy("id").limit(max_errors).select(
        F.lit("error").alias("kind"), "id", F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("company"), "reason", F.lit(None).cast("bigint").alias("more"),
    )
    return top_dead.unionByName(more).unionByName(top_err)


def apply_audit(state: DataFrame, audit: DataFrame) -> DataFrame:
    """The stored table after the audit: postings with a dead link are no longer active."""
    dead = audit.filter(F.col("status") == "dead").select("id", F.lit(True).alias("_dead")).distinct()
    active = F.when(F.col("_dead"), F.lit(False)).otherwise(F.col("is_active"))
    return state.join(dead, "id", "left").withColumn("is_active", active).select(*state.columns)


def deactivate_postings(state: DataFrame, audit: DataFrame) -> DataFrame:
    """Stored postings with their activity after the audit; dead links deactivate."""
    a = audit.select("id", (F.col("status") == "dead").alias("_dead"))
    out = state.join(a, "id", "left")
    was = F.coalesce(F.col("is_active"), F.lit(False))
    dead = F.coalesce(F.col("_dead"), F.lit(False))
    return out.select(
        "id", (F.when(dead, F.lit(False)).otherwise(F.col("is_active"))).alias("is_active"),
        (was & dead).alias("deactivated"),
    )


# What active_postings returns, as DuckDB SQL over the stored table.
ACTIVE_POSTINGS_SQL = """
SELECT id, source, company_slug, source_job_id, title, company, apply_url, dead_count
FROM posting_state
WHERE is_active
"""

# What classify_links returns, as DuckDB SQL over the probes table.
CLASSIFY_LINKS_SQL = """
SELECT DISTINCT probe_id, run_id, url,
  CASE
    WHEN url IS NULL OR url = '' THEN 'dead'
    WHEN error_kind IS NOT NULL THEN 'unknown'
    WHEN head_status IN (404, 410) THEN 'dead'
    WHEN head_status = 403 THEN 'alive'
    WHEN head_status = 405 THEN CASE WHEN get_status IN (404, 410) THEN 'dead' ELSE 'alive' END
    ELSE 'alive'
  END AS verdict
FROM link_probes
"""


def _landing_sql(final: str) -> str:
    return "(" + " OR ".join(
        f"(regexp_matches({final}, '{p}') AND NOT regexp_matches(coalesce(url, ''), '{p}'))"
        for p in rules.DEAD_REDIRECT_PATTERNS
    ) + ")"


# Strict verdict of every distinct probe, as a DuckDB common table expression named ``verdicts``.
_STRICT_VERDICTS_SQL = (
    """
p AS (SELECT DISTINCT * FROM link_probes),
f AS (
  SELECT *,
    coalesce(""" + _landing_sql("head_final_url") + """, false) AS head_landing,
    coalesce(""" + _landing_sql("get_final_url") + """, false) AS get_landing,
    CASE """
    + " ".join(
        f"WHEN contains(lower(left(coalesce(body, ''), {rules.DEAD_PAGE_SCAN_CHARS})), '{ph.replace(chr(39), chr(39) * 2)}') "
        f"THEN '{ph.replace(chr(39), chr(39) * 2)}'"
        for ph in rules.DEAD_PAGE_PHRASES
    )
    + """ END AS phrase,
    'HTTP ' || coalesce(CAST(head_status AS VARCHAR), 'None') AS http
  FROM p
),
v AS (
  SELECT probe_id, run_id, url, probed_at,
    CASE
      WHEN coalesce(url, '') = '' THEN ['dead', 'empty URL']
      WHEN error_kind = 'timeout' THEN ['error', 'timeout']
      WHEN error_kind = 'connection' THEN ['dead', 'connection refused']
      WHEN error_kind = 'redirect_loop' THEN ['dead', 'too many redirects']
      WHEN error_kind IS NOT NULL THEN ['error', left(coalesce(error, ''), 80)]
      WHEN head_status IN (404, 410, 403) THEN ['dead', http]
      WHEN head_status >= 500 THEN ['error', http]
      WHEN head_landing THEN ['dead', 'redirected to ' || left(head_final_url, 100)]
      WHEN head_status = 200 AND get_status IS NOT NULL AND get_landing
        THEN ['dead', 'GET redirected to ' || left(get_final_url, 100)]
      WHEN head_status = 200 AND get_status IS NOT NULL AND phrase IS NOT NULL
        THEN ['dead', 'page says "' || phrase || '"']
      ELSE ['alive', http]
    END AS sr
  FROM f
),
verdicts AS (SELECT probe_id, run_id, url, probed_at, sr[1] AS status, sr[2] AS reason FROM v)
"""
)

# What audit_links returns, as DuckDB SQL over the probes table.
AUDIT_LINKS_SQL = "WITH " + _STRICT_VERDICTS_SQL + "SELECT probe_id, run_id, url, status, reason FROM verdicts"

# What audit_active_links returns, as DuckDB SQL over the stored postings, probes and run log.
AUDIT_ACTIVE_LINKS_SQL = "WITH " + _STRICT_VERDICTS_SQL + """,
latest AS (
  SELECT url, status, reason FROM (
    SELECT v.*, row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) AS rn
    FROM verdicts v WHERE run_id IN (SELECT run_id FROM crawl_runs WHERE job = 'audit')
  ) WHERE rn = 1
)
SELECT a.id, a.apply_url, coalesce(l.status, 'error') AS status,
  CASE WHEN l.url IS NULL THEN 'no probe' ELSE l.reason END AS reason,
  coalesce(l.status, 'error') <> 'dead' AS is_active_after
FROM (SELECT id, apply_url FROM posting_state WHERE is_active) a
LEFT JOIN latest l ON l.url = a.apply_url
"""

# What link_health_summary returns, as DuckDB SQL.
LINK_HEALTH_SUMMARY_SQL = (
    "SELECT s.status, count(aa.id) AS postings FROM (VALUES ('alive'), ('dead'), ('error')) AS s(status) "
    "LEFT JOIN (" + AUDIT_ACTIVE_LINKS_SQL + ") aa ON aa.status = s.status GROUP BY s.status"
)

# What deactivate_postings returns, as DuckDB SQL.
DEACTIVATE_POSTINGS_SQL = (
    "SELECT s.id, CASE WHEN aa.status = 'dead' THEN false ELSE s.is_active END AS is_active, "
    "coalesce(s.is_active, false) AND coalesce(aa.status = 'dead', false) AS deactivated "
    "FROM posting_state s LEFT JOIN (" + AUDIT_ACTIVE_LINKS_SQL + ") aa ON aa.id = s.id"
)

# What link_failure_report returns, as DuckDB SQL.
LINK_FAILURE_REPORT_SQL = "WITH aa AS (" + AUDIT_ACTIVE_LINKS_SQL + """),
d AS (SELECT id, reason, row_number() OVER (ORDER BY id) AS rn FROM aa WHERE status = 'dead'),
e AS (SELECT id, reason, row_number() OVER (ORDER BY id) AS rn FROM aa WHERE status = 'error')
SELECT 'dead' AS kind, d.id, left(s.title, 50) AS title, s.company, d.reason, CAST(NULL AS BIGINT) AS more
FROM d LEFT JOIN posting_state s ON s.id = d.id WHERE d.rn <= 50
UNION ALL
SELECT 'dead_more', NULL, NULL, NULL, NULL, count(*) - 50 FROM d HAVING count(*) > 50
UNION ALL
SELECT 'error', id, NULL, NULL, reason, NULL FROM e WHERE rn <= 20
"""
