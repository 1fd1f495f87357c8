"""The migration: landed exports to issue documents, import payloads and rejects.

Every step from scan to payload is local to one bug, so the conversion is one narrow
stage. It is written once as a stage table (the lineage cut); the violations, the
documents and the payloads are all read from that table instead of re-parsing the
exports for each output. The only shuffles are the assignee lookup (a broadcast when
the login map is provably small) and the range sort of the outbox.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklift.config import DEFAULT, Settings, check_repository
from tracklift.operators.bugs import convert_bugs
from tracklift.operators.issues import ISSUE_COLUMNS, assemble_issues, build_import_payloads, map_assignees
from tracklift.plans.workspace import write_table
from tracklift.sinks.documents import scan_issue_documents, write_issue_documents
from tracklift.sinks.outbox import import_outbox, read_ordered, write_ordered
from tracklift.sources.exports import flatten_bug, parse_xml, split_missing_bugs


def filter_id_range(raw: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Exports whose numeric id lies in ``[first, last]``; either bound may be absent.

    Applied to file names before parsing, so out-of-range documents are never parsed.
    """
    if first is None and last is None:
        return raw
    cond = F.col("file_id").isNotNull()
    if first is not None:
        cond = cond & (F.col("file_id") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("file_id") <= F.lit(last))
    return raw.where(cond)


def order_by_id(raw: DataFrame) -> DataFrame:
    """``(seq, file_name)`` in ascending numeric id order; ``seq`` is the id itself."""
    return (raw.where(F.col("file_id").isNotNull())
            .select(F.col("file_id").alias("seq"), "file_name")
            .repartitionByRange("seq").sortWithinPartitions("seq"))


def converted_stage(raw: DataFrame, settings: Settings = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-missing exports parsed and converted: issue columns plus ``violations``."""
    kept, _ = split_missing_bugs(raw)
    converted = convert_bugs(flatten_bug(parse_xml(kept)), settings)
    return assemble_issues(converted, settings, keep=("file_name", "violations", *keep))


def violations_of(stage: DataFrame) -> DataFrame:
    """``(file_id, file_name, rule)`` per rule a file breaks."""
    return stage.select(F.col("bug_id").alias("file_id"), "file_name",
                        F.explode("violations").alias("rule"))


def accepted_issues(stage: DataFrame) -> DataFrame:
    return stage.where(F.size("violations") == 0).select(*ISSUE_COLUMNS)


def second_files(stage: DataFrame) -> DataFrame:
    """(``file_id``, ``file_name``) of accepted files whose bug has another accepted file.

    Names such as ``8.xml`` and ``008.xml`` hold the same bug. The shortest name counts,
    then the first in order, so that no bug is imported twice.
    """
    name = F.struct(F.length("file_name").alias("length"), "file_name")
    files = stage.where(F.size("violations") == 0).select(F.col("bug_id").alias("file_id"), name.alias("name"))
    best = files.groupBy("file_id").agg(F.min("name").alias("best"), F.max("name").alias("last")).where("best != last")
    return files.join(best, "file_id").where("name != best").select("file_id", "name.file_name")


def without_second_files(raw: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """``raw`` without the exports that ``second_files`` finds, so that a bug has one accepted file.

    Only exports that share their id with another are converted for this. Which ones is read
    from the file names and stored under ``path``, with the files left out.
    """
    shared = raw.where(F.col("file_id").isNotNull()).groupBy("file_id").agg(F.count("*").alias("files")).where("files > 1")
    shared = write_table(shared, f"{path}/shared_ids")
    if shared.isEmpty():
        return raw
    repeated = write_table(second_files(converted_stage(raw.join(shared, "file_id", "left_semi"), settings)), f"{path}/second_files")
    return raw.join(repeated.select("file_name"), "file_name", "left_anti").select(*raw.columns)


@dataclass
class MigrationOutputs:
    """Folders a migration run writes. A rerun overwrites the tables; documents go to a
    folder of their own for each run, so none of an earlier run is ever read with them."""

    root: str
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def missing(self) -> str:
        return f"{self.root}/rejected_missing"

    @property
    def second_files(self) -> str:
        return f"{self.root}/second_files"

    @property
    def violations(self) -> str:
        return f"{self.root}/violations"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def documents(self) -> str:
        return f"{self.root}/documents/{self.run}"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"


def export_issue_documents(raw: DataFrame, out: MigrationOutputs,
                           settings: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """Convert every landed export; write rejects, violations and one document per bug.

    With ``strict`` the run fails if a file breaks a rule, after listing the violations and
    before writing any document. The exports are read twice (the missing-bug split and the conversion); every other
    output is read from those two stored tables. Returns the accepted issues, read back
    from the stage table.
    """
    _, missing = split_missing_bugs(raw)
    missing = write_table(missing, out.missing)
    stage = write_table(converted_stage(raw, settings), out.stage)
    broken = write_table(violations_of(stage), out.violations).first()
    if strict and broken:
        raise ValueError(f"{broken['file_name']} breaks the rule {broken['rule']}; all violations are in {out.violations}")
    repeated = write_table(second_files(stage), out.second_files)
    rejects = (stage.where(F.size("violations") > 0)
               .select(F.col("bug_id").alias("file_id"), "file_name", F.col("violations").alias("reasons"))
               .unionByName(missing.select("file_id", "file_name", F.array(F.lit("missing")).alias("reasons")))
               .unionByName(repeated.select("file_id", "file_name", F.array(F.lit("second_file")).alias("reasons"))))
    rejects.write.mode("overwrite").parquet(out.rejects)
    issues = accepted_issues(stage.join(repeated.select("file_name"), "file_name", "left_anti"))
    write_issue_documents(issues, out.documents, settings.document_shard_width)
    return issues


def migrate_issues(raw: DataFrame, login_map: DataFrame, out: MigrationOutputs,
                   settings: Settings = DEFAULT, first: int | None = None, last: int | None = None,
                   repository: str | None = None, strict: bool = False) -> DataFrame:
    """The whole migration in one run; returns the payloads of the accepted bugs.

    Writes missing-bug rejects, violations, per-file rejects with reasons, one document
    per accepted bug and the import outbox in ascending bug id.
    """
    repository = check_repository(repository or settings.repository)
    issues = export_issue_documents(filter_id_range(raw, first, last), out, settings, strict)
    payloads = build_import_payloads(map_assignees(issues, login_map))
    write_ordered(import_outbox(payloads, repository), "seq", out.outbox)
    return payloads


def build_import_outbox(spark: SparkSession, documents: str, login_map: DataFrame, outbox: str,
                        repository: str = DEFAULT.repository, first: int | None = None,
                        last: int | None = None) -> DataFrame:
    """Read written issue documents, keep an id range and queue import requests.

    The repository name is checked before anything is read or written.
    """
    check_repository(repository)
    issues, _ = scan_issue_documents(spark, documents)
    ranged = filter_id_range(issues.withColumnRenamed("id", "file_id"), first, last)
    payloads = build_import_payloads(map_assignees(ranged.withColumnRenamed("file_id", "bug_id"), login_map))
    write_ordered(import_outbox(payloads, repository), "seq", outbox)
    return read_ordered(spark, "seq", outbox)
