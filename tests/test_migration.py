import os

import pytest
from pyspark.sql import functions as F

from tracklift.plans.migration import MigrationOutputs, export_issue_documents
from tracklift.sources.exports import scan_bug_exports


@pytest.fixture()
def raw(spark, data_dir):
    """Landed exports, and one accepted bug once more under a name with leading zeros."""
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bug_exports.parquet"))
    return lambda bug: scan_bug_exports(table.unionByName(
        table.where(F.col("file_name") == f"{bug}.xml").withColumn("file_name", F.concat(F.lit("00"), "file_name"))))


def test_a_bug_with_two_files_is_converted_once(spark, raw, scratch_dir):
    first = export_issue_documents(raw(-1), MigrationOutputs(scratch_dir + "/one"))
    ids = sorted(r.bug_id for r in first.select("bug_id").collect())
    out = MigrationOutputs(scratch_dir + "/two")
    again = export_issue_documents(raw(ids[0]), out)
    assert sorted(r.bug_id for r in again.select("bug_id").collect()) == ids
    rejected = spark.read.parquet(out.rejects).where(F.array_contains("reasons", "second_file")).collect()
    assert [(r.file_id, r.file_name) for r in rejected] == [(ids[0], f"00{ids[0]}.xml")]


def test_strict_runs_end_at_a_violation(raw, scratch_dir):
    out = MigrationOutputs(scratch_dir)
    with pytest.raises(ValueError, match="breaks the rule"):
        export_issue_documents(raw(-1), out, strict=True)
    assert os.path.exists(out.violations) and not os.path.exists(out.documents)
