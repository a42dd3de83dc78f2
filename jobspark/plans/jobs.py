"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls; each one reads the landed
tables it needs and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.functions import rules
from jobspark.functions.frames import global_row_number
from jobspark.operators import (
    analytics, batches, board, cleaning, discovery, enrichment, feeds, groups, history, links, requests, state, validation,
)
from jobspark.plans import postings as P
from jobspark.session import checkpoint_root, scratch_path
from jobspark.sources import sinks
from jobspark.sources import tables as T
from jobspark.streaming import pipelines

AS_OF = P.AS_OF


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at ``path``, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ feeds

def greenhouse_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.greenhouse_postings(T.responses(spark, root))


def lever_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.lever_postings(T.responses(spark, root))


def ashby_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ashby_postings(T.responses(spark, root))


def smartrecruiters_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.smartrecruiters_postings(T.responses(spark, root))


def workday_listings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.workday_listings(T.responses(spark, root))


def workday_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.workday_postings(T.responses(spark, root))


def bad_responses(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the quarantined responses and return them."""
    return _written(feeds.bad_responses(T.responses(spark, root)), out_path or scratch_path(spark, "quarantine"))


def all_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.all_postings(T.responses(spark, root))


def standardize_posted_at(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.standardize_posted_at(T.responses(spark, root))


def standardize_work_types(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.standardize_work_types(T.responses(spark, root))


def assemble_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.assemble_descriptions(T.responses(spark, root))


def resolve_apply_urls(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.resolve_apply_urls(T.responses(spark, root))


def standardize_names(spark: SparkSession, root: str) -> DataFrame:
    named = cleaning.standardize_names(feeds.all_postings(T.responses(spark, root)), T.boards(spark, root))
    return named.select("response_id", "record_pos", "title", "location", "company")


# ------------------------------------------------------------- validation

def require_fields(spark: SparkSession, root: str) -> DataFrame:
    kept = validation.require_fields(feeds.all_postings(T.responses(spark, root)))
    return kept.select("response_id", "record_pos", "source", "company_slug", "source_job_id", "title", "apply_url")


def require_description(spark: SparkSession, root: str) -> DataFrame:
    kept = validation.require_description(feeds.all_postings(T.responses(spark, root)))
    return kept.select("response_id", "record_pos", "source", "source_job_id", "description_html")


def filter_tech_roles(spark: SparkSession, root: str) -> DataFrame:
    kept = validation.filter_tech_roles(feeds.all_postings(T.responses(spark, root)))
    return kept.select("response_id", "record_pos", "title")


def filter_us_locations(spark: SparkSession, root: str) -> DataFrame:
    kept = validation.filter_us_locations(feeds.all_postings(T.responses(spark, root)))
    return kept.select("response_id", "record_pos", "location")


def filter_recent(spark: SparkSession, root: str) -> DataFrame:
    kept = validation.filter_recent(feeds.all_postings(T.responses(spark, root)), AS_OF)
    return kept.select("response_id", "record_pos", "posted_at")


def validate_postings(spark: SparkSession, root: str) -> DataFrame:
    v = P.validated_postings(T.responses(spark, root))
    return v.select(
        "response_id", "record_pos", "run_id", "source", "company_slug", "source_job_id", "reject_reason", "warnings"
    )


def validation_metrics(spark: SparkSession, root: str) -> DataFrame:
    return validation.validation_metrics(P.validated_postings(T.responses(spark, root)))


# ------------------------------------------------------ cleaning, enrichment

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_postings(T.responses(spark, root), T.boards(spark, root))


def extract_description_text(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).select("response_id", "record_pos", "description_text")


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).select(
        "response_id", "record_pos", "employment_type", "remote_type", "department", "salary_min", "salary_max",
        "salary_currency",
    )


def tag_skills(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.tag_skills(_clean(spark, root)).select("response_id", "record_pos", "skills")


def resolve_locations(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.resolve_locations(_clean(spark, root)).select(
        "response_id", "record_pos", "location_city", "location_state", "location_country"
    )


def flag_remote(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.flag_remote(_clean(spark, root)).select(
        "response_id", "record_pos", "is_remote_friendly", "remote_type"
    )


def count_platforms(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.count_platforms(_clean(spark, root)).select(
        "response_id", "record_pos", "platform_keywords", "total_mentions"
    )


def profile_cloud_use(spark: SparkSession, root: str) -> DataFrame:
    df = enrichment.profile_cloud_use(enrichment.count_platforms(_clean(spark, root)))
    return df.select("response_id", "record_pos", "primary_cloud_platforms", "is_multi_cloud", "is_platform_heavy")


def level_from_title(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.level_from_title(_clean(spark, root)).select("response_id", "record_pos", "title_level")


def extract_experience(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.extract_experience(_clean(spark, root)).select(
        "response_id", "record_pos", "years_experience_min", "years_experience_max"
    )


def assign_seniority(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.assign_seniority(_clean(spark, root)).select(
        "response_id", "record_pos", "seniority", "seniority_confidence", "years_experience_min",
        "years_experience_max",
    )


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    df = enrichment.score_quality(enrichment.assign_seniority(_clean(spark, root)), AS_OF)
    return df.select("response_id", "record_pos", "quality_score", "quality_flags", "description_word_count")


def enrich_postings(spark: SparkSession, root: str) -> DataFrame:
    df = P.enriched_postings(T.responses(spark, root), T.boards(spark, root))
    return df.select("response_id", "record_pos", "run_id", *enrichment.ENRICHED_COLUMNS)


# ---------------------------------------------------------------- reports

def _current(spark: SparkSession, root: str) -> DataFrame:
    return P.current_postings(T.responses(spark, root), T.boards(spark, root))


def skills_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return analytics.skills_by_seniority(_current(spark, root))


def skill_demand_by_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.skill_demand_by_week(_current(spark, root))


def cloud_profile_by_company(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cloud_profile_by_company(_current(spark, root))


def remote_share_by_source(spark: SparkSession, root: str) -> DataFrame:
    return analytics.remote_share_by_source(_current(spark, root))


def top_hiring_companies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_hiring_companies(_current(spark, root))


def quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    return analytics.quality_by_source(_current(spark, root))


def posting_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.posting_age_quantiles(_current(spark, root), AS_OF)


def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.posting_lifetimes(feeds.raw_records(T.responses(spark, root)))


def posting_churn_by_run(spark: SparkSession, root: str) -> DataFrame:
    return analytics.posting_churn_by_run(feeds.raw_records(T.responses(spark, root)))


def run_health_by_source(spark: SparkSession, root: str) -> DataFrame:
    r = T.responses(spark, root)
    return analytics.run_health_by_source(T.runs(spark, root), r, feeds.bad_responses(r), feeds.raw_records(r))


def approx_distinct_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_postings_by_day(feeds.raw_records(T.responses(spark, root)))


def posting_salary_coverage(spark: SparkSession, root: str) -> DataFrame:
    ok = P.validated_postings(T.responses(spark, root)).filter(F.col("reject_reason").isNull())
    current = ok.select(*P.POSTING_KEY).distinct()
    return analytics.posting_salary_coverage(current, T.pay(spark, root))


def pay_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Only postings with a usable range go through the text work."""
    ranges = analytics.yearly_dollar_ranges(T.pay(spark, root))
    return analytics.pay_by_skill(P.current_postings(T.responses(spark, root), T.boards(spark, root), among=ranges))


def posting_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.posting_versions(feeds.raw_records(T.responses(spark, root)))


def detect_reposts(spark: SparkSession, root: str) -> DataFrame:
    return history.detect_reposts(feeds.raw_records(T.responses(spark, root)))


def complete_cut_short_runs(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the postings that later retries add to their runs, and return them.

    They go to ``recovered`` under ``out_path``, in a folder for each run; what
    boards and runs still lack goes to ``gaps``.
    """
    out_path = out_path or scratch_path(spark, "completed")
    responses, late = T.responses(spark, root), T.backfill(spark, root)
    found = history.recovered_postings(responses, late, AS_OF)
    found.withColumn("run", F.col("run_id")).write.mode("overwrite").partitionBy("run").parquet(f"{out_path}/recovered")
    history.crawl_gaps(responses.unionByName(late)).write.mode("overwrite").parquet(f"{out_path}/gaps")
    return spark.read.parquet(f"{out_path}/recovered").select(*found.columns)


def publish_job_board(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Publish the job board as a new version under ``out_path`` and return it."""
    checkpoint_root(spark)
    responses, boards = T.responses(spark, root), T.boards(spark, root)
    validated = P.validated_postings(responses).select(*BATCH_COLUMNS)
    marked = state.mark_for_state(validated, links.latest_link_verdicts(T.probes(spark, root))).checkpoint()
    complete = state.complete_companies(marked, responses)
    still_open = board.open_postings(P.current_postings(responses, boards), marked, complete)
    return board.publish(board.job_board(still_open, groups.board_company_groups(boards)), out_path or scratch_path(spark, "board"))


# ------------------------------------------------------------ requests

def board_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.board_requests(T.boards(spark, root))


def next_page_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.next_page_requests(T.responses(spark, root))


def detail_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.detail_requests(T.responses(spark, root))


def board_job_counts(spark: SparkSession, root: str) -> DataFrame:
    return requests.board_job_counts(T.responses(spark, root))


def company_board_health(spark: SparkSession, root: str) -> DataFrame:
    return requests.company_board_health(T.boards(spark, root), T.responses(spark, root))


# ------------------------------------------------------------------ links

def classify_links(spark: SparkSession, root: str) -> DataFrame:
    return links.classify_links(T.probes(spark, root))


def audit_links(spark: SparkSession, root: str) -> DataFrame:
    return links.audit_links(T.probes(spark, root))


def measure_false_dead_links(spark: SparkSession, root: str) -> DataFrame:
    return links.measure_false_dead_links(T.probes(spark, root), feeds.raw_records(T.responses(spark, root)))


def active_postings(spark: SparkSession, root: str) -> DataFrame:
    return links.active_postings(T.state(spark, root))


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return links.audit_active_links(T.state(spark, root), T.probes(spark, root), T.runs(spark, root))


def audit_active_links(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Audit the links of active postings and return the verdicts.

    Writes verdicts, summary, failures and the stored table after
    deactivation (state), each to a folder of that name under ``out_path``.
    """
    out_path, stored = out_path or scratch_path(spark, "audit"), T.state(spark, root)
    audit = _written(_audit(spark, root), f"{out_path}/verdicts")
    links.link_health_summary(audit).write.mode("overwrite").parquet(f"{out_path}/summary")
    links.link_failure_report(audit, stored).write.mode("overwrite").parquet(f"{out_path}/failures")
    links.apply_audit(stored, audit).write.mode("overwrite").parquet(f"{out_path}/state")
    return audit


def link_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return links.link_health_summary(_audit(spark, root))


def link_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return links.link_failure_report(_audit(spark, root), T.state(spark, root))


def deactivate_postings(spark: SparkSession, root: str) -> DataFrame:
    return links.deactivate_postings(T.state(spark, root), _audit(spark, root))


# ---------------------------------------------------------------- batches

def _marked(spark: SparkSession, root: str, run_ids: list[int] | None = None) -> DataFrame:
    """Valid postings of the given runs (default: all) with their link verdict, written once to the checkpoint folder.

    The stored-table jobs read them in many branches (run choice, upserts,
    dead flags, sweeps, totals); materialising them once keeps JSON parsing,
    validation and the verdict join from running once per branch. Runs are
    picked in the scans, so other runs' responses are never parsed.
    """
    checkpoint_root(spark)
    responses, probes = T.responses(spark, root), T.probes(spark, root)
    if run_ids is not None:
        responses, probes = (t.filter(F.col("run_id").isin(run_ids)) for t in (responses, probes))
    validated = P.validated_postings(responses).select(*state.MARKED_COLUMNS)
    return state.mark_for_state(validated, links.latest_link_verdicts(probes)).checkpoint()


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return validation.validation_metrics(P.validated_postings(T.responses(spark, root)))


def mark_dead_postings(spark: SparkSession, root: str) -> DataFrame:
    return _marked(spark, root).select(
        "response_id", "record_pos", "run_id", "source", "company_slug", "source_job_id", "verdict", "is_dead"
    )


BATCH_COLUMNS = [
    "response_id", "record_pos", "run_id", "source", "company_slug", "page_offset", "source_job_id", "apply_url",
    "reject_reason", "warnings",
]


def _batch_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Marked postings and run counters for batching, from one pass over the responses.

    Batching reads the validated rows in several branches (ranks, companies,
    dead ids, counters). The narrow projection batching needs is written once
    to the shared checkpoint folder, so parsing and validation run once
    instead of once per branch.
    """
    checkpoint_root(spark)
    validated = P.validated_postings(T.responses(spark, root)).select(*BATCH_COLUMNS).checkpoint()
    verdicts = links.latest_link_verdicts(T.probes(spark, root))
    return state.mark_for_state(validated, verdicts).checkpoint(), validation.validation_metrics(validated)


def company_batches(spark: SparkSession, root: str) -> DataFrame:
    marked, metrics = _batch_inputs(spark, root)
    return batches.company_batches(marked, metrics)


def split_batches(spark: SparkSession, root: str) -> DataFrame:
    marked, metrics = _batch_inputs(spark, root)
    return batches.split_batches(marked, metrics, max_rows=500, max_depth=2)


def _enriched_marked(spark: SparkSession, root: str) -> DataFrame:
    """Enriched postings with their verdicts, written once to the checkpoint folder.

    Delivery reads them in several branches; materialising them once keeps
    the text and enrichment work from running per branch.
    """
    checkpoint_root(spark)
    enriched = P.enriched_postings(T.responses(spark, root), T.boards(spark, root))
    return batches.mark_dead_postings(enriched, links.latest_link_verdicts(T.probes(spark, root))).checkpoint()


def deliver_company_batches(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write one gzipped delivery document per company piece and return the pieces written."""
    docs = batches.delivery_documents(
        _enriched_marked(spark, root), _metrics(spark, root), enrichment.ENRICHED_COLUMNS, 500, 2
    )
    out_path = out_path or scratch_path(spark, "deliveries")
    batches.write_batches(docs, out_path)
    written = spark.read.json(out_path)
    return written.select(
        "source", "company_slug", F.col("run_id").cast("bigint").alias("run_id"), F.col("piece").cast("int").alias("piece"),
        F.col("job_count").cast("int").alias("job_count"), F.col("dead_ids").cast("array<string>").alias("dead_ids"),
        F.col("validation_failures").cast("bigint").alias("validation_failures"),
        F.col("validation_warnings").cast("bigint").alias("validation_warnings"),
        F.col("partial").cast("int").alias("partial"),
    )


def write_batches(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write every company batch as gzipped JSON partitioned by source; returns what was written."""
    docs = batches.delivery_documents(
        _enriched_marked(spark, root), _metrics(spark, root), enrichment.ENRICHED_COLUMNS, 500, 2
    )
    out_path = out_path or scratch_path(spark, "batches")
    batches.write_batches(docs, out_path)
    return spark.read.json(out_path)


def export_postings_jsonl(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Overwrite a JSON Lines export of every enriched posting, nulls and non-ASCII text kept."""
    enriched = P.enriched_postings(T.responses(spark, root), T.boards(spark, root))
    out_path = out_path or scratch_path(spark, "export")
    sinks.write_postings_jsonl(enriched.select("run_id", *enrichment.ENRICHED_COLUMNS), out_path)
    return spark.read.json(out_path)


# ------------------------------------------------------------------ state

def _first_marked(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """The first crawl run with valid postings that applying the markers in order would apply, with those postings.

    Runs are tried in marker order, a growing number at a time, so the job
    reads little more than the run it needs. -1 if there is none.
    """
    plan = state.run_plan(T.runs(spark, root), T.state(spark, root))
    waiting = [r["run_id"] for r in plan.orderBy("seq").select("run_id").collect()]
    tried = 1
    while waiting:
        some, waiting = waiting[:tried], waiting[tried:]
        marked = _marked(spark, root, some)
        listed = {r["run_id"] for r in marked.select("run_id").distinct().collect()}
        found = next((run for run in some if run in listed), None)
        if found is not None:
            return found, marked.filter(F.col("run_id") == found)
        tried *= 4
    return -1, _marked(spark, root, [-1])


def _single_run(spark: SparkSession, root: str, run_id: int | None = None):
    """The run's id and its marked postings."""
    return _first_marked(spark, root) if run_id is None else (run_id, _marked(spark, root, [run_id]))


def _complete(spark: SparkSession, root: str, run_id: int, marked: DataFrame, max_rows: int | None = None) -> DataFrame:
    return state.complete_companies(marked, T.responses(spark, root).filter(F.col("run_id") == run_id), max_rows)


def upsert_postings(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id, marked = _single_run(spark, root, run_id)
    return state.upsert_postings(T.state(spark, root), marked, run_id)


def expire_dead_postings(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id, marked = _single_run(spark, root, run_id)
    return state.expire_dead_postings(T.state(spark, root), marked, run_id)


#: Live postings of a company beyond which its batch is delivered in pieces.
BATCH_ROWS = 500


def sweep_stale_postings(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id, marked = _single_run(spark, root, run_id)
    complete = _complete(spark, root, run_id, marked, BATCH_ROWS)
    return state.sweep_stale_postings(T.state(spark, root), marked, complete, run_id)


def _apply_one(spark: SparkSession, root: str, run_id: int | None = None, max_rows: int | None = None):
    run_id, marked = _single_run(spark, root, run_id)
    complete = _complete(spark, root, run_id, marked, max_rows)
    st = T.state(spark, root)
    plan = state.run_plan(T.runs(spark, root), st, run_id=run_id)
    return run_id, marked, state.apply_runs(st, marked, complete, plan)


def _totals(run_id: int, marked: DataFrame, folded: DataFrame) -> DataFrame:
    companies = marked.filter(F.col("run_id") == run_id).select("source", "company_slug").distinct()
    return state.ingest_totals(state.actions(folded), companies, run_id)


def ingest_run_to_state(spark: SparkSession, root: str, run_id: int | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Apply one run to the stored table and return the table's new snapshot.

    The counts per company go to ``totals`` under ``out_path`` first; the
    snapshot in ``state`` is published last, by Spark's commit marker.
    """
    out_path = out_path or scratch_path(spark, "ingested")
    run_id, marked, folded = _apply_one(spark, root, run_id)
    folded = folded.checkpoint()
    _totals(run_id, marked, folded).write.mode("overwrite").parquet(f"{out_path}/totals")
    return _written(state.final_state(folded), f"{out_path}/state")


def ingest_totals(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    return _totals(*_apply_one(spark, root, run_id, BATCH_ROWS))


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run-complete marker applied in order to the stored table, as one batch job."""
    st = T.state(spark, root)
    marked = _marked(spark, root)
    complete = state.complete_companies(marked, T.responses(spark, root))
    plan = state.run_plan(T.runs(spark, root), st)
    return state.final_state(state.apply_runs(st, marked, complete, plan))


# -------------------------------------------------------------- discovery

ORIGIN = "github-auto"


def read_sources(spark: SparkSession, root: str, source_type: str | None = None) -> DataFrame:
    return requests.read_sources(T.boards(spark, root), source_type)


def read_seed_urls(spark: SparkSession, root: str) -> DataFrame:
    return discovery.read_seed_urls(T.seed_lines(spark, root))


def read_link_lists(spark: SparkSession, root: str) -> DataFrame:
    return discovery.read_link_lists(T.link_lists(spark, root))


def extract_board_links(spark: SparkSession, root: str) -> DataFrame:
    return discovery.extract_board_links(T.link_lists(spark, root))


def classify_board_links(spark: SparkSession, root: str) -> DataFrame:
    cl = discovery.classify_board_links(extract_board_links(spark, root))
    return cl.select("list_id", "url_pos", "source_type", "company_slug", "base_url", "original_url")


def _boards_found(spark: SparkSession, root: str) -> DataFrame:
    return discovery.dedupe_boards(discovery.classify_board_links(extract_board_links(spark, root)))


def dedupe_boards(spark: SparkSession, root: str) -> DataFrame:
    return _boards_found(spark, root).select("source_type", "company_slug", "base_url", "original_url", "list_id")


def validate_boards(spark: SparkSession, root: str) -> DataFrame:
    return discovery.validate_boards(_boards_found(spark, root), T.responses(spark, root))


def _registered(spark: SparkSession, root: str) -> DataFrame:
    found = _boards_found(spark, root)
    valid = discovery.validate_boards(found, T.responses(spark, root)).filter(F.col("valid")).select(
        "source_type", "company_slug"
    )
    candidates = found.join(valid, ["source_type", "company_slug"], "left_semi")
    return discovery.register_boards(candidates, requests.read_sources(T.boards(spark, root)), ORIGIN)


def register_boards(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Label valid discovered boards and append the new ones to the registry's additions at ``registry_path``."""
    registered = _registered(spark, root)
    discovery.append_boards(registered.filter(F.col("status") == "new"), registry_path or scratch_path(spark, "registry"))
    return registered


def activate_boards(spark: SparkSession, root: str) -> DataFrame:
    return discovery.activate_boards(requests.read_sources(T.boards(spark, root)), _registered(spark, root))


def discovery_funnel(spark: SparkSession, root: str) -> DataFrame:
    lists = T.link_lists(spark, root)
    urls = discovery.extract_board_links(lists)
    classified = discovery.classify_board_links(urls)
    found = discovery.dedupe_boards(classified)
    validated = discovery.validate_boards(found, T.responses(spark, root))
    return discovery.discovery_funnel(lists, urls, classified, found, validated, _registered(spark, root))


def discover_boards_weekly(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The weekly discovery run; returns what became of every board found.

    New boards are appended to ``registry`` under ``out_path``, and the counts
    of each step replace those in ``funnel``.
    """
    out_path = out_path or scratch_path(spark, "discovery")
    found = _boards_found(spark, root)
    validated = discovery.validate_boards(found, T.responses(spark, root))
    report = discovery.discovery_report(found, validated, requests.read_sources(T.boards(spark, root)), ORIGIN)
    discovery.append_boards(report.filter(F.col("status") == "validated"), f"{out_path}/registry")
    discovery_funnel(spark, root).write.mode("overwrite").parquet(f"{out_path}/funnel")
    return report


def seed_boards_from_file(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Append the seed files' new boards to the registry's additions at ``registry_path``; returns counts per file."""
    lines = T.seed_lines(spark, root)
    urls = discovery.read_seed_urls(lines)
    new = discovery.new_seed_boards(urls, requests.read_sources(T.boards(spark, root)))
    discovery.append_boards(new, registry_path or scratch_path(spark, "registry"))
    return discovery.seed_counts(urls, T.boards(spark, root), lines)


def write_seed_urls(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the discovered boards as a seed file and return the file read back, numbered."""
    lines = discovery.seed_file_lines(_boards_found(spark, root), ORIGIN)
    out_path = out_path or scratch_path(spark, "seeds")
    discovery.write_seed_file(lines, out_path)
    # A large file is read in several splits, and splits are not scheduled in
    # file order, so lines are ordered by file, split start, then position.
    back = spark.read.text(out_path).select(
        F.input_file_name().alias("_f"), F.input_file_block_start().alias("_b"),
        F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line"),
    )
    return global_row_number(back, ["_f", "_b", "_i"], "line_no").select("line_no", "line")


def snapshot_sources(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Snapshot the registry rows of the five source types into one dataset and count boards per source type."""
    b = T.boards(spark, root)
    counts = discovery.snapshot_counts(b)
    known = requests.read_sources(b).where(F.col("source_type").isin(rules.SOURCE_TYPES))
    if known.isEmpty():
        raise ValueError("refusing to write an empty source snapshot")
    out_path = out_path or scratch_path(spark, "sources")
    known.write.mode("overwrite").json(out_path)
    return counts


def board_company_groups(spark: SparkSession, root: str) -> DataFrame:
    return groups.board_company_groups(T.boards(spark, root))


# -------------------------------------------------------------- streaming

def landed_postings_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "landed")
    path = T.table_path(root, "api_responses")
    pipelines.landed_postings_stream(spark, path, f"{base}/out", f"{base}/checkpoint")
    return pipelines.read_landed_postings(spark, f"{base}/out")


def link_verdicts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "verdicts")
    pipelines.link_verdicts_stream(spark, T.table_path(root, "link_probes"), f"{base}/out", f"{base}/checkpoint")
    return pipelines.read_link_verdicts(spark, f"{base}/out").select("run_id", "url", "verdict", "probe_id")


def ingest_runs_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "ingest")
    pipelines.ingest_runs_stream(
        spark, T.table_path(root, "crawl_runs"), T.responses(spark, root), T.probes(spark, root),
        T.state(spark, root), f"{base}/out", f"{base}/checkpoint",
    )
    return pipelines.read_state(spark, f"{base}/out")


# ------------------------------------------------------------- whole runs

def crawl_source_run(spark: SparkSession, root: str, source_type: str = "greenhouse", run_id: int | None = None,
                     out_path: str | None = None) -> DataFrame:
    """One source's crawl run end to end: enriched, exported, delivered and applied to the table."""
    out_path = out_path or scratch_path(spark, "crawl")
    runs_df = T.runs(spark, root).filter((F.col("job") == "crawl") & (F.col("source_type") == source_type))
    if run_id is None:
        plan = state.run_plan(runs_df, T.state(spark, root))
        row = plan.orderBy("seq").select("run_id").first()
        run_id = int(row["run_id"]) if row else -1
    r = T.responses(spark, root).filter((F.col("run_id") == run_id) & (F.col("source_type") == source_type))
    enriched = P.enriched_postings(r, T.boards(spark, root))
    sinks.write_postings_jsonl(enriched.select("run_id", *enrichment.ENRICHED_COLUMNS), f"{out_path}/export")
    verdicts = links.latest_link_verdicts(T.probes(spark, root).filter(F.col("run_id") == run_id))
    marked_enriched = batches.mark_dead_postings(enriched, verdicts)
    metrics = validation.validation_metrics(P.validated_postings(r))
    docs = batches.delivery_documents(marked_enriched, metrics, enrichment.ENRICHED_COLUMNS, 500, 2)
    batches.write_batches(docs, f"{out_path}/batches")
    marked = state.mark_for_state(P.validated_postings(r), verdicts)
    st = T.state(spark, root)
    plan = state.run_plan(runs_df.filter(F.col("run_id") == run_id), st)
    new_state = state.final_state(state.apply_runs(st, marked, state.complete_companies(marked, r), plan))
    new_state.write.mode("overwrite").parquet(f"{out_path}/state")
    return spark.read.parquet(f"{out_path}/state")
