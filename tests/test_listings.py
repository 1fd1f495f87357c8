import pytest
import json
from datetime import datetime

from pyspark.sql import functions as F
from tracklift.sources.pages import flatten_listing_pages, keep_issues, latest_per_number

PAGES = "kind string, parent bigint, page int, status_code int, authenticated boolean, body string, received_at timestamp"
T0 = datetime(2023, 1, 1)


def page(kind, parent, number, items, status=200, at=T0):
    return (kind, parent, number, status, True, json.dumps(items) if not isinstance(items, str) else items, at)


def issue(n, **extra):
    return {"number": n, "url": f"u{n}", "comments": extra.pop("comments", 0),
            "user": {"login": "x", "url": "y", "avatar_url": "z"},
            "labels": [{"name": "l", "url": "q", "description": "d", "color": "c"}],
            "reactions": {"url": "r", "total_count": 1, "+1": 1}, **extra}


def test_pages_up_to_first_empty_page(spark):
    rows = [page("issues", None, 1, [issue(i) for i in range(100)]),
            page("issues", None, 2, [issue(100 + i) for i in range(3)]),
            page("issues", None, 3, []),
            page("issues", None, 4, [issue(900 + i) for i in range(5)]),
            page("issues", None, 2, [issue(100 + i) for i in range(3)])]
    items, failures = flatten_listing_pages(spark.createDataFrame(rows, PAGES))
    assert items.count() == 103 and failures.count() == 0
    assert items.agg(F.min("pos"), F.max("pos")).first()[:] == (1, 100)


def test_failed_feed_gives_no_items(spark):
    rows = [page("comments", 5, 1, [{"id": 1}]),
            page("comments", 5, 2, '{"message": "API rate limit exceeded"}', status=403),
            page("comments", 6, 1, [{"id": 2}]), page("comments", 6, 2, [], status=200),
            page("open_issues", None, 1, [issue(1)], status=502), page("open_issues", None, 2, [])]
    items, failures = flatten_listing_pages(spark.createDataFrame(rows, PAGES))
    assert sorted((r.kind, r.parent) for r in items.select("kind", "parent").distinct().collect()) == [
        ("comments", 6), ("open_issues", None)]
    assert [(r.kind, r.parent, r.page) for r in failures.collect()] == [("comments", 5, 2)]


def test_latest_response_wins(spark):
    rows = [page("issues", None, 1, [issue(1)], at=datetime(2023, 1, 1)),
            page("issues", None, 1, [issue(2)], at=datetime(2023, 1, 2))]
    items, _ = flatten_listing_pages(spark.createDataFrame(rows, PAGES))
    assert [json.loads(r.item)["number"] for r in items.collect()] == [2]


def test_keep_issues_drops_pull_requests(spark):
    rows = [page("issues", None, 1, [issue(1), {"number": 2, "pull_request": None},
                                     {"number": 3, "pull_request": {"url": "x"}}, {"title": "no number"}]),
            page("issues", None, 2, [])]
    items, _ = flatten_listing_pages(spark.createDataFrame(rows, PAGES))
    kept, unnumbered = keep_issues(items, "issues")
    assert [r.number for r in kept.collect()] == [1]
    assert unnumbered.count() == 1


def test_later_listing_item_wins(spark):
    df = spark.createDataFrame([(1, 1, 5, "old"), (2, 1, 5, "new"), (1, 2, 6, "x")],
                               "page int, pos int, number bigint, item string")
    assert {r.number: r.item for r in latest_per_number(df).collect()} == {5: "new", 6: "x"}


def test_broken_open_listing_stops_the_label_plan(spark, data_dir, scratch_dir):
    from tracklift import jobs

    for name in ("bug_exports", "short_links"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    pages = spark.read.parquet(f"{data_dir}/sf0.001/tracker_pages.parquet")
    broken = F.when(F.col("kind") == "open_issues", F.lit("<html>busy</html>")).otherwise(F.col("body"))
    pages.withColumn("body", broken).write.parquet(f"{scratch_dir}/tracker_pages.parquet")
    with pytest.raises(RuntimeError, match="open-issue listing"):
        jobs.plan_label_backfill(spark, scratch_dir)
