"""Properties of the jobs over the landed tables at the smallest scale and the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from tracklift import jobs
from tracklift.config import DEFAULT
from tracklift.plans.workspace import load, output_path


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_accepted_plus_rejected_is_everything(spark, root):
    total = load(spark, root, "bug_exports").count()
    payloads = jobs.migrate_issues(spark, root).count()
    rejects = spark.read.parquet(output_path(spark, root, "migrate_issues", "run", None, None, "lathe/lathe", DEFAULT) + "/rejects")
    assert payloads + rejects.select("file_name").distinct().count() == total
    assert payloads > 0


def test_counts_agree(spark, root):
    counts = {r.bug_id: r.n_comments for r in jobs.count_comments(spark, root).collect()}
    rows = jobs.timeline_rows(spark, root).groupBy("bug_id").count().collect()
    assert all(counts[r.bug_id] == r["count"] for r in rows)
    assert set(counts) == {r.bug_id for r in jobs.assemble_issues_job(spark, root).collect()}


def test_result_does_not_depend_on_partitioning(spark, root):
    def digest():
        df = jobs.migrate_issues(spark, root)
        return sorted(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())

    before = digest()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        after = digest()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after


def test_snapshot_and_labels(spark, root):
    snaps = jobs.snapshot_issues(spark, root)
    assert snaps.count() == snaps.select("number").distinct().count()
    plan = jobs.plan_label_backfill(spark, root)
    numbers = [r.number for r in plan.collect()]
    assert numbers == sorted(set(numbers))
    resolved = {r.number for r in jobs.resolve_target_ids(spark, root).collect()}
    assert set(numbers) <= resolved


def test_threads_hold_every_taken_comment(spark, root):
    threads = jobs.collect_comment_threads(spark, root)
    total = threads.select(F.sum(F.size("comments"))).first()[0]
    assert total == jobs.prune_comment_fields(spark, root).count()
