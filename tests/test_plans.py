"""Properties of the physical plans that keep the jobs fast at scale."""

import os
import re
from tracklift.plans import migration
from tracklift.sources.exports import scan_bug_exports
from tracklift.sources.pages import flatten_listing_pages

PYTHON_NODES = r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas"


def plan_of(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def exports(spark, data_dir):
    return scan_bug_exports(spark.read.parquet(os.path.join(data_dir, "sf0.001", "bug_exports.parquet")))


def pages(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "tracker_pages.parquet"))


def test_conversion_is_one_narrow_stage_parsing_once(spark, data_dir):
    plan = plan_of(migration.converted_stage(exports(spark, data_dir)))
    assert len(re.findall(r"from_xml\(", plan)) == 1
    assert "Exchange" not in plan
    assert not re.search(PYTHON_NODES, plan)


def test_snapshot_reads_only_the_response_log(spark, data_dir, scratch_dir):
    from tracklift import jobs

    source = os.path.join(data_dir, "sf0.001")
    pages(spark, data_dir).write.parquet(f"{scratch_dir}/tracker_pages.parquet")
    alone = jobs.snapshot_issues(spark, scratch_dir).count()
    assert alone == jobs.snapshot_issues(spark, source).count() > 0


def test_checks_alone_skip_all_rendering(spark, data_dir):
    from tracklift.operators.bugs import convert_bugs
    from tracklift.sources.exports import parse_bug_xml

    converted = convert_bugs(parse_bug_xml(exports(spark, data_dir)))
    checks = converted.select("file_id", "violations")._jdf.queryExecution().optimizedPlan().toString()
    full = converted._jdf.queryExecution().optimizedPlan().toString()
    for marker in ("(?=PR)", "```"):
        assert marker in full
        assert marker not in checks


def test_spread_shuffles_only_inputs_with_fewer_splits_than_cores(spark, scratch_dir):
    from tracklift.plans.workspace import spread

    cores = spark.sparkContext.defaultParallelism
    spark.range(1000).repartition(cores * 2).write.parquet(f"{scratch_dir}/many")
    spark.range(1000).coalesce(1).write.parquet(f"{scratch_dir}/one")
    many = spark.read.parquet(f"{scratch_dir}/many")
    one = spark.read.parquet(f"{scratch_dir}/one")
    assert "Exchange" not in plan_of(spread(many))
    assert "Exchange" in plan_of(spread(one))
    assert sorted(r.id for r in spread(one).collect()) == list(range(1000))
