"""Point links to old bugs in the new tracker's texts at the bugs' new issues."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.config import DEFAULT, Links, Settings
from tracklift.operators.reconcile import resolve_target_ids
from tracklift.plans.snapshot import SnapshotParts, flag_issues

# A line that names where an issue came from; its link must keep leading there.
ORIGIN_LINE = r"(?<![^\n])\| Bugzilla Link[^\n]*+"


def _prefixes(links: Links) -> str:
    return "(?:" + "|".join(map(re.escape, links.bug_ref_prefixes)) + ")"


def linked_texts(parts: SnapshotParts, settings: Settings = DEFAULT) -> DataFrame:
    """(``number``, ``comment_id``, ``body``) of issues and comments that may link to an old bug.

    These are the texts of the snapshot: issues held back and threads of issues whose
    counter is 0 are left out. If a thread holds a comment id twice, the later entry
    counts. ``comment_id`` is null for the issue itself.
    """
    text = F.get_json_object("item", "$.body")
    body = F.when(text.rlike(_prefixes(settings.links) + "[0-9]"), text)      # other texts are not moved
    issues = flag_issues(parts).where(~F.col("blocked"))
    place = F.struct(F.get_json_object("item", "$.created_at").alias("created_at"), "page", "pos")
    comments = (parts.comments.select(F.col("parent").alias("number"), place.alias("place"), body.alias("body"),
                                      F.get_json_object("item", "$.id").try_cast("bigint").alias("comment_id"))
                .where("comment_id is not null").groupBy("number", "comment_id")
                .agg(F.max(F.struct("place", "body")).alias("latest"))
                .select("number", "comment_id", F.col("latest.body").alias("body")).where("body is not null"))
    threaded = issues.where("counter is null or counter != 0").select("number")
    return issues.select("number", F.lit(None).cast("bigint").alias("comment_id"), body.alias("body")).where(
        "body is not null").unionByName(comments.join(threaded, "number", "left_semi"))


def _pieces(body: Column, links: Links) -> tuple[Column, Column]:
    """The links and origin lines of a text, and what stands between them."""
    pattern = f"{ORIGIN_LINE}|{_prefixes(links)}[0-9]++(?![#&])"
    return F.regexp_extract_all(body, F.lit(pattern), F.lit(0)), F.split(body, pattern, -1)


def retarget_bug_links(texts: DataFrame, short_links: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Texts whose links to old bugs change: where to send them, how many links, the new text.

    A link changes when its bug leads to an issue over the recorded redirects. Links with
    an anchor or further parameters, and lines that name an issue's origin, stay as they
    are. ``texts`` is read twice, so it should be stored.
    """
    found, between = _pieces(F.col("body"), settings.links)
    digits = lambda link: F.regexp_extract(link, r"([0-9]+)\z", 1)
    is_link = lambda piece: ~F.startswith(piece, F.lit("|"))
    used = texts.select("number", "comment_id", F.explode(F.array_distinct(
        F.transform(F.filter(found, is_link), digits))).alias("digits")).withColumn("bug_id", F.col("digits").try_cast("bigint"))
    candidates = used.where("bug_id is not null").select("bug_id", F.lit(None).cast("string").alias("status")).distinct()
    resolved, _ = resolve_target_ids(candidates, short_links, settings.redirects)
    targets = resolved.where("number is not null").groupBy("bug_id").agg(F.min("number").alias("target"))
    known = (used.join(targets, "bug_id").groupBy(F.col("number").alias("_number"), F.col("comment_id").alias("_comment"))
             .agg(F.map_from_entries(F.collect_list(F.struct("digits", "target"))).alias("targets")))

    target = lambda piece: F.when(is_link(piece), F.col("targets")[digits(piece)])
    new = lambda piece: F.coalesce(F.concat(F.lit(settings.redirects.target), target(piece).cast("string")), piece)
    body = F.array_join(F.zip_with(between, F.transform(found, new), lambda text, link: F.concat(text, F.coalesce(link, F.lit("")))), "")
    issues = f"/repos/{settings.repository}/issues/"
    path = F.when(F.col("comment_id").isNull(), F.concat(F.lit(issues), F.col("number"))).otherwise(
        F.concat(F.lit(f"{issues}comments/"), F.col("comment_id")))
    return (texts.join(known, (F.col("number") == F.col("_number")) & F.col("comment_id").eqNullSafe(F.col("_comment")))
            .select("number", "comment_id", path.alias("path"),
                    F.size(F.filter(found, lambda piece: target(piece).isNotNull())).cast("bigint").alias("links"), body.alias("body")))
