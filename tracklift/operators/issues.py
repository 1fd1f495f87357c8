"""Issue documents and import payloads for the new tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklift.config import DEFAULT, Settings
from tracklift.functions import text
from tracklift.functions.fields import label_names, to_utc
from tracklift.operators.lookup import lookup_join

COMMENT_TYPE = "struct<login:string,created_at:timestamp,updated_at:timestamp,body:string>"

ISSUE_COLUMNS = (
    "bug_id", "number", "title", "user_login", "labels", "state", "locked", "assignee",
    "assignees", "comment_count", "created_at", "updated_at", "closed_at", "body", "comments",
)


def assemble_issues(accepted: DataFrame, settings: Settings = DEFAULT,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat issue row per accepted bug, its timeline as ``comments``.

    The body is the metadata table, three newlines, then the rendered description (the
    first comment in document order, without a notice split). ``keep`` names input
    columns carried along unchanged.
    """
    with_desc = accepted.withColumn(
        "description", F.coalesce(F.get(F.col("long_desc"), 0)["thetext"], F.lit("")))
    return with_desc.select(
        *keep,
        F.col("file_id").alias("bug_id"),
        F.col("file_id").alias("number"),
        F.col("short_desc").alias("title"),
        F.col("reporter").alias("user_login"),
        label_names(F.col("keywords")).alias("labels"),
        F.col("state"),
        F.lit(False).alias("locked"),
        F.col("assigned_to").alias("assignee"),
        F.when(F.col("assigned_to").isNotNull(), F.array(F.col("assigned_to"))).alias("assignees"),
        F.size("timeline").cast("bigint").alias("comment_count"),
        to_utc(F.col("creation_ts")).alias("created_at"),
        to_utc(F.col("delta_ts")).alias("updated_at"),
        F.lit(None).cast("timestamp").alias("closed_at"),
        F.concat(F.col("summary"), F.lit("\n\n\n"),
                 text.render_markdown(F.col("description"), settings.links, settings.wrap_width)
                 ).alias("body"),
        F.transform("timeline", lambda e: F.struct(
            e["login"].alias("login"), e["created_at"].alias("created_at"),
            e["updated_at"].alias("updated_at"), e["body"].alias("body"))).alias("comments"),
    )


def map_assignees(issues: DataFrame, login_map: DataFrame) -> DataFrame:
    """Add ``target_login``: the new tracker's login of each issue's assignee.

    Matching is exact (case and spaces count); no match, a null target or no assignee
    gives null.
    """
    mapping = (login_map.where(F.col("source_login").isNotNull())
               .select(F.col("source_login").alias("assignee"), "target_login"))
    return lookup_join(issues, mapping, on="assignee", how="left")


PAYLOAD_ISSUE_TYPE = ("struct<title:string,body:string,created_at:timestamp,closed_at:timestamp,"
                      "updated_at:timestamp,assignee:string,closed:boolean,labels:array<string>>")


def build_import_payloads(mapped: DataFrame) -> DataFrame:
    """Import requests from issue rows that carry ``target_login``.

    ``closed_at`` repeats ``updated_at`` even for open issues, so an import never
    stamps the time of the request as the closing time. Comments with an empty body
    are dropped because the tracker refuses them.
    """
    issue = F.struct(
        F.col("title"), F.col("body"), F.col("created_at"),
        F.col("updated_at").alias("closed_at"), F.col("updated_at"),
        F.col("target_login").alias("assignee"),
        (F.col("state") == "closed").alias("closed"),
        F.col("labels"),
    )
    comments = F.transform(
        F.filter("comments", lambda c: c["body"].isNotNull() & (c["body"] != "")),
        lambda c: F.struct(c["created_at"].alias("created_at"), c["body"].alias("body")))
    return mapped.select("bug_id", issue.alias("issue"), comments.alias("comments"))
