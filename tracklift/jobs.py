"""Runnable jobs: each reads the landed tables under ``root`` and returns its result.

Every function takes ``(spark, root)``, where ``root`` is a folder holding the landed
tables as ``<name>.parquet`` (``bug_exports``, ``tracker_pages``, ``short_links``,
``login_map``). Jobs that have side outputs (rejects, violations, documents,
outboxes) write them under ``output_path(spark, <job>, <name>)``; see
``tracklift.plans.workspace`` for where that is. Results that a job writes are
returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklift.config import DEFAULT, Settings, check_repository
from tracklift.operators import views
from tracklift.operators.bugs import accepted, convert_bugs
from tracklift.operators.issues import assemble_issues, build_import_payloads, map_assignees
from tracklift.operators.listings import (
    audit_responses as audit, collect_comment_threads as threads_of, join_issue_comments as join_threads,
    prune_comment_fields as prune_comments, prune_issue_fields as prune_issues, response_log,
)
from tracklift.operators.reconcile import intersect_open_issues as intersect, resolve_target_ids as resolve
from tracklift.plans import crawl, labels, migration, reports, retarget, snapshot
from tracklift.plans.workspace import load, output_path, spread, write_table
from tracklift.sinks.documents import read_document_files, scan_issue_documents as scan_documents
from tracklift.sinks.outbox import import_outbox, label_outbox, pending_requests, read_ordered, write_ordered
from tracklift.sources.exports import PARSED_COLUMNS, is_missing, parse_bug_xml as parse, scan_bug_exports as scan
from tracklift.sources.exports import split_missing_bugs as split_missing
from tracklift.sources.pages import flatten_listing_pages as flatten, judge_pages, keep_issues as keep, latest_per_number


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return scan(spread(load(spark, root, "bug_exports")))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse(_raw(spark, root))


def _converted(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return convert_bugs(_parsed(spark, root), settings)


def _accepted(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The bugs to import, converted: those that break no rule, each from one file."""
    raw = migration.without_second_files(_raw(spark, root), output_path(spark, root, "one_file_per_bug", "run", settings), settings)
    return accepted(convert_bugs(parse(raw), settings))


def _issues(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return assemble_issues(_accepted(spark, root, settings), settings)


# Exports: scanning, parsing and checks.

def scan_bug_exports(spark: SparkSession, root: str) -> DataFrame:
    """Landed exports with numeric ids and NUL-free text; bad names are recorded."""
    raw = _raw(spark, root)
    (raw.where(F.col("file_id").isNull()).select("file_id", "file_name", F.lit("file_name").alias("rule"))
     .write.mode("overwrite").parquet(output_path(spark, root, "scan_bug_exports", "violations")))
    return raw


def split_missing_bugs(spark: SparkSession, root: str) -> DataFrame:
    """Which exports lack ``short_desc``; those are written unchanged to a rejects folder."""
    exports = load(spark, root, "bug_exports")
    _, missing = split_missing(exports)
    missing.write.mode("overwrite").parquet(output_path(spark, root, "split_missing_bugs", "rejected"))
    return exports.select("file_name", (~F.col("xml").contains("short_desc")).alias("missing"))


def parse_bug_xml(spark: SparkSession, root: str) -> DataFrame:
    """Typed nested bug rows of every non-missing export."""
    return _parsed(spark, root).select(*PARSED_COLUMNS)


def compact_bug_exports(spark: SparkSession, root: str) -> DataFrame:
    """Parse every export once and store the bug table as Parquet for later jobs."""
    parsed = _parsed(spark, root).select("file_name", *PARSED_COLUMNS)
    return write_table(parsed, output_path(spark, root, "compact_bug_exports", "bugs"))


def validate_bugs(spark: SparkSession, root: str, rule_set: str = "migration") -> DataFrame:
    """Every (file, rule) failure of the chosen rule set (``migration`` or ``labelling``)."""
    raw = _raw(spark, root)
    bugs = convert_bugs(parse(raw)) if rule_set == "migration" else labels.labelling_bugs(raw)
    return bugs.select("file_id", "file_name", F.explode("violations").alias("rule"))


def resume_export_crawl(spark: SparkSession, root: str, first: int = 1, last: int | None = None) -> DataFrame:
    """Ranges of bug ids whose export still has to be fetched, to restart a stopped crawl."""
    crawled = write_table(crawl.crawled_ids(scan(spread(load(spark, root, "bug_exports")), keep=("status_code",))),
                          output_path(spark, root, "resume_export_crawl", "crawled"))
    return crawl.unfinished_ranges(crawled, output_path(spark, root, "resume_export_crawl", "ordered", first, last), first, last)


def filter_id_range(spark: SparkSession, root: str, first: int | None = None,
                    last: int | None = None) -> DataFrame:
    """Exports whose numeric id lies in an inclusive range (unbounded by default)."""
    raw = _raw(spark, root).where(F.col("file_id").isNotNull())
    return migration.filter_id_range(raw, first, last).select("file_id", "file_name")


def order_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Exports in numeric id order, numbered for sequential import."""
    return migration.order_by_id(_raw(spark, root))


# Field and text conversions.

def derive_status(spark: SparkSession, root: str) -> DataFrame:
    return views.derive_status(_converted(spark, root))


def normalize_people(spark: SparkSession, root: str) -> DataFrame:
    return views.normalize_people(_parsed(spark, root))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return views.normalize_timestamps(_parsed(spark, root))


def extract_labels(spark: SparkSession, root: str) -> DataFrame:
    return views.extract_labels(_parsed(spark, root))


def normalize_bug_refs(spark: SparkSession, root: str) -> DataFrame:
    return views.normalize_bug_refs(_converted(spark, root))


def normalize_commit_refs(spark: SparkSession, root: str) -> DataFrame:
    return views.normalize_commit_refs(_parsed(spark, root))


def render_summaries(spark: SparkSession, root: str) -> DataFrame:
    return views.render_summaries(_converted(spark, root))


def external_refs_for_review(spark: SparkSession, root: str) -> DataFrame:
    return views.external_refs_for_review(_converted(spark, root))


def link_mentions(spark: SparkSession, root: str) -> DataFrame:
    return views.link_mentions(_parsed(spark, root))


def wrap_text(spark: SparkSession, root: str) -> DataFrame:
    return views.wrap_text(_parsed(spark, root))


def render_markdown(spark: SparkSession, root: str) -> DataFrame:
    return views.render_markdown(_parsed(spark, root))


def split_duplicate_notices(spark: SparkSession, root: str) -> DataFrame:
    return views.split_duplicate_notices(_converted(spark, root))


# Comment threads.

def split_description(spark: SparkSession, root: str) -> DataFrame:
    return views.split_description(_parsed(spark, root))


def convert_comments(spark: SparkSession, root: str) -> DataFrame:
    return views.convert_comments(_converted(spark, root))


def convert_attachments(spark: SparkSession, root: str) -> DataFrame:
    return views.convert_attachments(_converted(spark, root))


def drop_attachment_notices(spark: SparkSession, root: str) -> DataFrame:
    return views.drop_attachment_notices(_converted(spark, root))


def merge_timeline(spark: SparkSession, root: str) -> DataFrame:
    return views.merge_timeline(_converted(spark, root))


def sort_timeline(spark: SparkSession, root: str) -> DataFrame:
    return views.sort_timeline(_accepted(spark, root))


def count_comments(spark: SparkSession, root: str) -> DataFrame:
    return views.count_comments(_accepted(spark, root))


def timeline_rows(spark: SparkSession, root: str) -> DataFrame:
    return views.timeline_rows(_issues(spark, root))


# Issues, payloads and the migration.

def assemble_issues_job(spark: SparkSession, root: str) -> DataFrame:
    """Issue rows with ordered timelines for every accepted bug."""
    return _issues(spark, root)


def map_assignees_job(spark: SparkSession, root: str) -> DataFrame:
    mapped = map_assignees(_issues(spark, root), load(spark, root, "login_map"))
    return mapped.select("bug_id", F.col("assignee").alias("source_login"), "target_login")


def build_import_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return build_import_payloads(map_assignees(_issues(spark, root), load(spark, root, "login_map")))


def unmapped_logins(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmapped_logins(_issues(spark, root), load(spark, root, "login_map"))


def _migration_outputs(spark: SparkSession, root: str, job: str, *parameters: object) -> migration.MigrationOutputs:
    return migration.MigrationOutputs(output_path(spark, root, job, "run", *parameters))


def export_issue_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """Convert every export, writing rejects, violations and one document per bug.

    With ``strict`` the first file that breaks a rule ends the run.
    """
    return migration.export_issue_documents(
        _raw(spark, root), _migration_outputs(spark, root, "export_issue_documents", settings), settings, strict)


def migrate_issues(spark: SparkSession, root: str, first: int | None = None, last: int | None = None,
                   repository: str = DEFAULT.repository, settings: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """The whole migration; returns the payloads of accepted bugs. ``strict`` as in the export."""
    out = _migration_outputs(spark, root, "migrate_issues", first, last, repository, settings)
    return migration.migrate_issues(_raw(spark, root), load(spark, root, "login_map"), out, settings,
                                    first=first, last=last, repository=repository, strict=strict)


def write_issue_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write issue documents and return them read back as ``(id, document)``."""
    out = _migration_outputs(spark, root, "write_issue_documents")
    migration.export_issue_documents(_raw(spark, root), out)
    return read_document_files(spark, out.documents).where(F.col("id").isNotNull()).select("id", "document")


def scan_issue_documents(spark: SparkSession, root: str) -> DataFrame:
    """Issue rows read back from written documents."""
    out = _migration_outputs(spark, root, "scan_issue_documents")
    migration.export_issue_documents(_raw(spark, root), out)
    scanned, rejected = scan_documents(spark, out.documents)
    rejected.write.mode("overwrite").parquet(output_path(spark, root, "scan_issue_documents", "rejected"))
    return scanned


def build_import_outbox(spark: SparkSession, root: str, repository: str = DEFAULT.repository,
                        first: int | None = None, last: int | None = None) -> DataFrame:
    """Documents written by the conversion, reshaped into queued import requests."""
    check_repository(repository)
    out = _migration_outputs(spark, root, "build_import_outbox", repository, first, last)
    migration.export_issue_documents(_raw(spark, root), out)
    return migration.build_import_outbox(spark, out.documents, load(spark, root, "login_map"),
                                         out.outbox, repository, first, last)


def write_import_outbox(spark: SparkSession, root: str, repository: str = DEFAULT.repository) -> DataFrame:
    payloads = build_import_payloads(map_assignees(_issues(spark, root), load(spark, root, "login_map")))
    path = output_path(spark, root, "write_import_outbox", "outbox", repository)
    write_ordered(import_outbox(payloads, repository), "seq", path)
    return read_ordered(spark, "seq", path)


def resume_import_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Queued import requests that no response has accepted yet."""
    outbox = build_import_outbox(spark, root)
    return pending_requests(outbox, "seq", load(spark, root, "tracker_pages"), "import", 202)


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    _, missing = split_missing(raw)
    violations = convert_bugs(parse(raw)).select("file_id", "file_name", F.explode("violations").alias("rule"))
    return reports.violation_counts(violations, missing)


# Snapshot of the new tracker.

def _items(spark: SparkSession, root: str, job: str, kinds: tuple[str, ...]) -> DataFrame:
    """Items of the listing feeds; feeds that failed, whose items are absent, are written
    to the job's ``failed_feeds``."""
    items, failures = flatten(load(spark, root, "tracker_pages"), kinds)
    failures.write.mode("overwrite").parquet(output_path(spark, root, job, "failed_feeds"))
    return items


def flatten_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    items, failures = flatten(load(spark, root, "tracker_pages"))
    failures.write.mode("overwrite").parquet(output_path(spark, root, "flatten_listing_pages", "failed_feeds"))
    return items


def keep_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issue items of both listings, pull requests dropped; unnumbered items reported."""
    items = _items(spark, root, "keep_issues", ("issues", "open_issues"))
    kept = []
    unnumbered = []
    for kind in ("issues", "open_issues"):
        k, u = keep(items, kind)
        kept.append(k)
        unnumbered.append(u)
    unnumbered[0].unionByName(unnumbered[1]).write.mode("overwrite").parquet(
        output_path(spark, root, "keep_issues", "unnumbered"))
    return kept[0].unionByName(kept[1])


def prune_issue_fields(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root, "prune_issue_fields", ("issues",))
    issues, _ = keep(items, "issues")
    return prune_issues(issues).select("page", "pos", "number", "item")


def prune_comment_fields(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root, "prune_comment_fields", ("comments",))
    return prune_comments(items).select("parent", "page", "pos", "item")


def collect_comment_threads(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root, "collect_comment_threads", ("comments",))
    return threads_of(prune_comments(items))


def join_issue_comments(spark: SparkSession, root: str) -> DataFrame:
    parts = snapshot.snapshot_parts(load(spark, root, "tracker_pages"))
    return join_threads(parts.issues, parts.threads)


def snapshot_issues(spark: SparkSession, root: str) -> DataFrame:
    out = snapshot.SnapshotOutputs(output_path(spark, root, "snapshot_issues", "run"))
    return snapshot.run_snapshot(load(spark, root, "tracker_pages"), out)


def retarget_bug_links(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """New texts for issues and comments that link to old bugs, with links to the bugs' issues.

    Feeds that failed, whose texts are not covered, are written to ``failed_feeds``.
    """
    path = lambda name: output_path(spark, root, "retarget_bug_links", name)
    judged = write_table(judge_pages(load(spark, root, "tracker_pages"), snapshot.SNAPSHOT_KINDS), path("judged_pages"))
    parts = snapshot.parts_of_judged(judged)
    parts.feed_failures.write.mode("overwrite").parquet(path("failed_feeds"))
    texts = write_table(retarget.linked_texts(parts, settings), path("linked_texts"))
    return retarget.retarget_bug_links(texts, load(spark, root, "short_links"), settings)


def comment_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.comment_count_mismatches(snapshot.snapshot_parts(load(spark, root, "tracker_pages")))


def audit_responses(spark: SparkSession, root: str) -> DataFrame:
    return audit(response_log(load(spark, root, "tracker_pages"), load(spark, root, "bug_exports")))


# Label backfill.

def _labelled(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Labelled bugs (id, name, status, violations). A job with several outputs passes
    its name: the narrow table is then stored once under the job's folder, so the
    exports are parsed once however many outputs read it."""
    bugs = labels.labelling_bugs(_raw(spark, root)).select(*labels.LABELLED_COLUMNS)
    if job is None:
        return bugs
    return write_table(bugs, output_path(spark, root, job, "labelled"))


def confirmed_bug_ids(spark: SparkSession, root: str, status: str = "CONFIRMED") -> DataFrame:
    ids, violations = labels.confirmed_bug_ids(_labelled(spark, root, "confirmed_bug_ids"), status)
    violations.write.mode("overwrite").parquet(output_path(spark, root, "confirmed_bug_ids", "violations", status))
    return ids


def collect_ids_by_status(spark: SparkSession, root: str, statuses=("CONFIRMED",)) -> DataFrame:
    return labels.collect_ids_by_status(_labelled(spark, root), statuses)


def resolve_target_ids(spark: SparkSession, root: str, status: str = "CONFIRMED", settings: Settings = DEFAULT) -> DataFrame:
    ids, _ = labels.confirmed_bug_ids(_labelled(spark, root, "resolve_target_ids"), status)
    resolved, rejects = resolve(ids, load(spark, root, "short_links"), settings.redirects)
    rejects.write.mode("overwrite").parquet(output_path(spark, root, "resolve_target_ids", "rejects", status, settings))
    return resolved


def intersect_open_issues(spark: SparkSession, root: str) -> DataFrame:
    ids, _ = labels.confirmed_bug_ids(_labelled(spark, root))
    resolved, _ = resolve(ids, load(spark, root, "short_links"))
    return intersect(resolved, labels.open_issue_numbers(load(spark, root, "tracker_pages")))


def open_target_issues(spark: SparkSession, root: str, status: str = "CONFIRMED", settings: Settings = DEFAULT) -> DataFrame:
    numbers, _, _ = labels.open_target_issues(
        _labelled(spark, root), load(spark, root, "short_links"), load(spark, root, "tracker_pages"), status, settings)
    return numbers


def plan_label_backfill(spark: SparkSession, root: str, status: str = "CONFIRMED",
                        label: str = DEFAULT.label, repository: str = DEFAULT.repository) -> DataFrame:
    requests, rejects = labels.plan_label_backfill(
        _labelled(spark, root, "plan_label_backfill"), load(spark, root, "short_links"),
        load(spark, root, "tracker_pages"), status, label, repository)
    rejects.write.mode("overwrite").parquet(output_path(spark, root, "plan_label_backfill", "rejects", status, label, repository))
    path = output_path(spark, root, "plan_label_backfill", "outbox", status, label, repository)
    write_ordered(requests, "number", path)
    return read_ordered(spark, "number", path)


def write_label_outbox(spark: SparkSession, root: str, label: str = DEFAULT.label,
                       repository: str = DEFAULT.repository) -> DataFrame:
    numbers = open_target_issues(spark, root)
    path = output_path(spark, root, "write_label_outbox", "outbox", label, repository)
    write_ordered(label_outbox(numbers, label, repository).drop("label"), "number", path)
    return read_ordered(spark, "number", path)


def resume_label_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Planned label requests that no response has confirmed yet."""
    planned = plan_label_backfill(spark, root)
    return pending_requests(planned, "number", load(spark, root, "tracker_pages"), "label", 200)


def issue_state_drift(spark: SparkSession, root: str) -> DataFrame:
    """Migrated state against the new tracker's current state, per translated bug."""
    bugs = _accepted(spark, root)
    candidates = write_table(bugs.select(F.col("file_id").alias("bug_id"), F.col("bug_status").alias("status"),
                                         F.col("state").alias("migrated_state")),
                             output_path(spark, root, "issue_state_drift", "candidates"))
    resolved, _ = resolve(candidates, load(spark, root, "short_links"))
    translated = resolved.join(candidates.select("bug_id", "migrated_state"), "bug_id")
    items = _items(spark, root, "issue_state_drift", ("issues",))
    listed, _ = keep(items, "issues")
    return reports.issue_state_drift(translated, latest_per_number(listed))



# Reconciliation reports beyond the migration's own steps.

def import_number_forecast(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Expected issue number of every sent import, checked against recorded redirects.

    The sent imports are the bugs with an import request in the response log, whatever
    it answered: the tracker numbers requests as they arrive, in ascending bug id.
    """
    pages = load(spark, root, "tracker_pages")
    sent = pages.where((F.col("kind") == "import") & F.col("parent").isNotNull()).select(
        F.col("parent").alias("bug_id"))
    return reports.import_number_forecast(
        sent, load(spark, root, "short_links"),
        output_path(spark, root, "import_number_forecast", "ordered_ids"), settings)


def login_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Logins in the exports that miss the login map only by case or spaces."""
    some = lambda logins: F.coalesce(F.col(logins), F.array().cast("array<string>"))
    used = _parsed(spark, root).select(F.explode(F.concat(
        F.array("reporter", "assigned_to"), some("cc"), some("long_desc.who"), some("attachment.attacher"))).alias("login"))
    return reports.login_case_collisions(used, load(spark, root, "login_map"))


def bug_links_graph(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Blocks, depends-on, see-also and duplicate links of the bugs to be imported,
    keyed by their future issue numbers; links to bugs that will not exist are dangling."""
    bugs = _accepted(spark, root, settings)
    return reports.bug_links_graph(bugs, output_path(spark, root, "bug_links_graph", "ordered_bugs"), settings)


def attachment_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Attachments of the bugs to be imported, with the replies the notice fold removed."""
    return views.attachment_inventory(_accepted(spark, root))


def import_gap_ranges(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of sent imports whose recorded number is shifted from the forecast one."""
    forecast = write_table(import_number_forecast(spark, root, settings),
                           output_path(spark, root, "import_gap_ranges", "forecast"))
    return reports.import_gap_ranges(forecast, output_path(spark, root, "import_gap_ranges", "runs"))


def label_coverage(spark: SparkSession, root: str, status: str = "CONFIRMED",
                   settings: Settings = DEFAULT) -> DataFrame:
    """Per translated bug of the chosen status: label answered, issue open now, label shown now."""
    ids, _ = labels.confirmed_bug_ids(_labelled(spark, root), status)
    translated, _ = resolve(ids, load(spark, root, "short_links"), settings.redirects)
    pages = load(spark, root, "tracker_pages")
    items = _items(spark, root, "label_coverage", ("issues",))
    listed, _ = keep(items, "issues")
    return reports.label_coverage(translated, pages, latest_per_number(listed), settings.label)


def migrated_vs_live(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether the import of each accepted bug landed what it sent."""
    payloads = write_table(build_import_payloads(_issues(spark, root, settings)
                                                 .withColumn("target_login", F.lit(None).cast("string"))),
                           output_path(spark, root, "migrated_vs_live", "payloads"))
    return reports.migrated_vs_live(payloads, load(spark, root, "short_links"), load(spark, root, "live_issues"), settings)


def migration_ledger(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stage that every old bug has reached, from its export file to a live issue."""
    raw = _raw(spark, root)
    passed = write_table(_accepted(spark, root, settings).select(F.col("file_id").alias("bug_id")),
                         output_path(spark, root, "migration_ledger", "accepted"))
    return reports.migration_ledger(raw.select("file_id", is_missing(F.col("xml")).alias("missing")), passed,
                                    load(spark, root, "tracker_pages"), load(spark, root, "short_links"),
                                    load(spark, root, "live_issues"), settings)


def duplicate_roots(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The bug that stays at the end of each duplicate's chain."""
    target = F.when(F.col("resolution") == "DUPLICATE", F.col("dup_id").try_cast("bigint"))
    bugs = _accepted(spark, root, settings).select(F.col("file_id").alias("bug_id"), target.alias("dup_id"))
    return reports.duplicate_roots(bugs, output_path(spark, root, "duplicate_roots", "rounds"))


def redirect_map(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The issue that holds each old bug, beside the one that its recorded redirects lead to."""
    return reports.redirect_map(load(spark, root, "live_issues"), load(spark, root, "short_links"), settings)
