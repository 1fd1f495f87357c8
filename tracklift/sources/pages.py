"""Landed REST responses of the new tracker: paged listings flattened into items.

A feed is one ``(kind, parent)`` pair: the issue listing (parent null), the open-issue
listing, or one issue's comments (parent = issue number). The live client read a feed
page by page until the first empty page; here the pages are rows of a response log,
so the same rule is an aggregate per feed and a join back to the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_KINDS = ("issues", "open_issues", "comments")


def latest_pages(responses: DataFrame, kinds=LISTING_KINDS) -> DataFrame:
    """One row per landed page: exact repeats collapse and the latest response wins."""
    chosen = F.max_by(F.struct("status_code", "body", "received_at"),
                      F.struct("received_at", "status_code", "body"))
    return (responses.where(F.col("kind").isin(*kinds))
            .groupBy("kind", "parent", "page").agg(chosen.alias("r"))
            .select("kind", "parent", "page", "r.status_code", "r.body", "r.received_at"))


def _page_flags(pages: DataFrame) -> DataFrame:
    length = F.json_array_length(F.col("body"))
    status_ok = (F.col("kind") == "open_issues") | (F.col("status_code") == 200)
    return pages.select(
        "*",
        F.coalesce(length == 0, F.lit(False)).alias("is_empty"),
        (length.isNull() | ~status_ok).alias("is_bad"),
    )


def feed_summary(pages: DataFrame) -> DataFrame:
    """Per feed: the first empty page (``stop``), the first bad page taken, ``failed``, and the ``last`` page."""
    flagged = _page_flags(pages)
    summary = flagged.groupBy("kind", "parent").agg(
        F.min(F.when(F.col("is_empty"), F.col("page"))).alias("stop"),
        F.min(F.when(F.col("is_bad") & ~F.col("is_empty"), F.col("page"))).alias("first_bad"),
        F.max("page").alias("last"),
    )
    failed = F.col("first_bad").isNotNull() & (
        F.col("stop").isNull() | (F.col("first_bad") < F.col("stop")))
    return summary.withColumn("failed", failed)


def _with_feed(pages: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the verdict of feeds that failed or have pages after their end.

    In every other feed all pages count, the empty last one included, as it has no items.
    Those feeds are looked up nowhere: their pages, such as a long issue listing, keep
    nulls and ``failed`` false. What is left to join is a few rows, which adaptive
    execution broadcasts once it has measured them.
    """
    unusual = summary.where(F.col("failed") | (F.col("last") > F.col("stop"))).select(
        F.col("kind").alias("f_kind"), F.col("parent").alias("f_parent"), "stop", "first_bad", F.col("failed").alias("f_failed"))
    cond = (F.col("kind") == F.col("f_kind")) & F.col("parent").eqNullSafe(F.col("f_parent"))
    return (pages.join(unusual, cond, "left").withColumn("failed", F.coalesce("f_failed", F.lit(False)))
            .drop("f_kind", "f_parent", "f_failed"))


def judge_pages(responses: DataFrame, kinds=LISTING_KINDS) -> DataFrame:
    """One row per landed page of the listing feeds, with its feed's verdict attached.

    Adds ``failed`` and, for feeds that failed or go on after their end, ``stop`` (the
    first empty page) and ``first_bad``. This is
    the only part of flattening that shuffles; a plan that needs both the items and the
    failures can store this table once and derive both from it.
    """
    pages = latest_pages(responses, kinds)
    return _with_feed(pages, feed_summary(pages))


def items_of(judged: DataFrame) -> DataFrame:
    """``(kind, parent, page, pos, item)``: items of the taken pages of feeds that held."""
    taken = judged.where(~F.col("failed") & (F.col("stop").isNull() | (F.col("page") < F.col("stop"))))
    return taken.select(
        "kind", "parent", "page",
        F.posexplode(F.from_json(F.col("body"), "array<string>")).alias("pos0", "item"),
    ).select("kind", "parent", "page", (F.col("pos0") + 1).cast("int").alias("pos"), "item")


def failures_of(judged: DataFrame) -> DataFrame:
    """One row per failed feed: its first bad page, with the reason."""
    bad = judged.where(F.col("failed") & (F.col("page") == F.col("first_bad")))
    return bad.select(
        "kind", "parent", "page", "status_code", "received_at",
        F.when(F.json_array_length(F.col("body")).isNull(), F.lit("not_a_list"))
        .otherwise(F.lit("bad_status")).alias("reason"),
    )


def flatten_listing_pages(responses: DataFrame, kinds=LISTING_KINDS) -> tuple[DataFrame, DataFrame]:
    """(items, failures) of the listing feeds in a response log.

    Pages are taken in ascending order up to, not including, the first page whose body
    is an empty JSON array; later pages are ignored and a short page does not end a
    feed. A feed fails when a taken page is not a JSON array or (except the open-issue
    listing, whose client never checked codes) did not answer 200; a failed feed
    contributes no items and is listed in ``failures`` with its first bad page.
    """
    judged = judge_pages(responses, kinds)
    return items_of(judged), failures_of(judged)


def has_key(item: Column, key: str) -> Column:
    """True when a JSON object has a top-level ``key``, whatever its value (null too)."""
    return F.coalesce(F.array_contains(F.json_object_keys(item), key), F.lit(False))


def item_number(item: Column) -> Column:
    return F.get_json_object(item, "$.number").try_cast("bigint")


def keep_issues(items: DataFrame, kind: str = "issues") -> tuple[DataFrame, DataFrame]:
    """(issues, unnumbered): listing items of ``kind`` that are not pull requests.

    An item is a pull request when it has a ``pull_request`` key, even a null one.
    Items without a number cannot be keyed and go to ``unnumbered``.
    """
    listed = (items.where((F.col("kind") == kind) & ~has_key(F.col("item"), "pull_request"))
              .select("kind", "page", "pos", item_number(F.col("item")).alias("number"), "item"))
    return listed.where(F.col("number").isNotNull()), listed.where(F.col("number").isNull())


def latest_per_number(issues: DataFrame) -> DataFrame:
    """One item per issue number: the one later in feed order (page, then position)."""
    return (issues.groupBy("number")
            .agg(F.max_by(F.struct("page", "pos", "item"), F.struct("page", "pos")).alias("x"))
            .select("number", "x.page", "x.pos", "x.item"))
