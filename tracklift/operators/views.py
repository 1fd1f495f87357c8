"""Flat views of converted bugs: one row per comment, attachment, person, time or reference.

The conversion keeps everything nested per bug; these views explode one array at a time
for checks, search and review, with 1-based positions so that order stays visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.config import DEFAULT, Settings
from tracklift.functions import fields, text
from tracklift.operators.bugs import attachment_notice


def _explode(df: DataFrame, array: str | Column, keep=("file_id",), alias: str = "x") -> DataFrame:
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.posexplode(arr).alias("pos0", alias)).withColumn(
        "pos", (F.col("pos0") + 1).cast("int")).drop("pos0")


def parsed_only(bugs: DataFrame) -> DataFrame:
    return bugs.where(F.col("corrupt").isNull())


def split_description(bugs: DataFrame) -> DataFrame:
    """Every comment with its document position; the first is the description."""
    rows = _explode(bugs, "long_desc")
    return rows.select("file_id", "pos", (F.col("pos") == 1).alias("is_description"),
                       F.col("x.thetext").alias("text"))


def long_desc_texts(bugs: DataFrame) -> DataFrame:
    """``(file_id, pos, text)`` for every comment text, description included."""
    return _explode(bugs, "long_desc").select("file_id", "pos", F.col("x.thetext").alias("text"))


def replies_view(converted: DataFrame) -> DataFrame:
    """One row per converted reply; ``pos`` 1 is the comment after the description."""
    return converted.select("file_id", F.explode("replies").alias("x")).select("file_id", "x.*")


def convert_comments(converted: DataFrame) -> DataFrame:
    """Each reply as a new-tracker comment."""
    return replies_view(converted).select("file_id", "pos", "login", "created_at", "updated_at", "body")


def split_duplicate_notices(converted: DataFrame) -> DataFrame:
    return replies_view(converted).select("file_id", "pos", "text", "notice")


def convert_attachments(converted: DataFrame) -> DataFrame:
    """Each attachment as a comment announcing it."""
    return (converted.select("file_id", F.explode("attachment_comments").alias("x"))
            .select("file_id", "x.pos", "x.attachid", "x.login", "x.created_at", "x.updated_at", "x.body"))


def merge_timeline(converted: DataFrame) -> DataFrame:
    """Replies then attachment comments, every entry kept."""
    return _explode(converted, "merged").select("file_id", "pos", "x.source", "x.body")


def drop_attachment_notices(converted: DataFrame) -> DataFrame:
    """The thread after attachment notices gave way to attachment comments."""
    return _explode(converted, "kept").select(
        "file_id", "pos", "x.source", F.col("x.source_pos").cast("int").alias("source_pos"), "x.body")


def sort_timeline(accepted: DataFrame) -> DataFrame:
    return _explode(accepted, "timeline").select(
        "file_id", "pos", "x.login", "x.created_at", "x.updated_at", "x.body")


def count_comments(accepted: DataFrame) -> DataFrame:
    return accepted.select(F.col("file_id").alias("bug_id"),
                           F.size("timeline").cast("bigint").alias("n_comments"))


def timeline_rows(issues: DataFrame) -> DataFrame:
    """One row per comment of each issue document, in timeline order."""
    return _explode(issues, "comments", keep=("bug_id",)).select(
        "bug_id", "pos", "x.login", "x.created_at", "x.updated_at", "x.body")


def link_mentions(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    texts = long_desc_texts(bugs).withColumn("text", F.coalesce("text", F.lit("")))
    return texts.select("file_id", "pos", text.link_mentions(F.col("text"), settings.links).alias("linked"))


def wrap_text(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return long_desc_texts(bugs).select(
        "file_id", "pos", text.wrap_text(F.col("text"), settings.wrap_width).alias("wrapped"))


def render_markdown(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    texts = long_desc_texts(bugs).withColumn("text", F.coalesce("text", F.lit("")))
    return texts.select("file_id", "pos", text.markdown_mode(F.col("text")).alias("mode"),
                        text.render_markdown(F.col("text"), settings.links, settings.wrap_width).alias("body"))


def normalize_people(bugs: DataFrame) -> DataFrame:
    """Every person of every bug as ``(role, pos, login, display)``."""
    one = [F.struct(F.lit(role).alias("role"), F.lit(1).alias("pos"), F.col(role).alias("login"),
                    F.col(f"{role}_name").alias("name")) for role in ("reporter", "assigned_to")]
    who = F.transform("long_desc", lambda c, i: F.struct(
        F.lit("who").alias("role"), (i + 1).alias("pos"), c["who"].alias("login"), c["who_name"].alias("name")))
    attacher = F.transform("attachment", lambda a, i: F.struct(
        F.lit("attacher").alias("role"), (i + 1).alias("pos"), a["attacher"].alias("login"),
        a["attacher_name"].alias("name")))
    people = F.concat(F.array(*one), who, attacher)
    return (parsed_only(bugs).select("file_id", F.explode(people).alias("p"))
            .select("file_id", "p.role", "p.pos", "p.login",
                    fields.display_name(F.col("p.login"), F.col("p.name")).alias("display")))


def normalize_timestamps(bugs: DataFrame) -> DataFrame:
    """Every exported time: raw text, UTC instant and whether its offset is whole hours."""
    one = [F.struct(F.lit(n).alias("field"), F.lit(1).alias("pos"), F.col(n).alias("raw"))
           for n in ("creation_ts", "delta_ts")]
    when = F.transform("long_desc", lambda c, i: F.struct(
        F.lit("long_desc.bug_when").alias("field"), (i + 1).alias("pos"), c["bug_when"].alias("raw")))

    def att(name: str):
        return F.transform("attachment", lambda a, i: F.struct(
            F.lit(f"attachment.{name}").alias("field"), (i + 1).alias("pos"), a[name].alias("raw")))

    values = F.concat(F.array(*one), when, att("date"), att("delta_ts"))
    rows = parsed_only(bugs).select("file_id", F.explode(values).alias("v")).select("file_id", "v.*")
    return rows.where(F.col("raw").isNotNull()).select(
        "file_id", "field", "pos", "raw", fields.to_utc(F.col("raw")).alias("ts"),
        fields.whole_hour_offset(F.col("raw")).alias("whole_hour"))


def extract_labels(bugs: DataFrame) -> DataFrame:
    return parsed_only(bugs).select(
        "file_id", F.transform(fields.label_names(F.col("keywords")),
                               lambda n: F.struct(n.alias("name"))).alias("labels"))


def derive_status(converted: DataFrame) -> DataFrame:
    ok = (F.col("status_ok") & F.col("resolution_ok") & F.col("resolved_ok") & F.col("dup_id_ok"))
    return parsed_only(converted).where(ok).select("file_id", "status_text", "state")


def normalize_bug_refs(converted: DataFrame) -> DataFrame:
    return (converted.select("file_id", F.explode("refs").alias("r"))
            .select("file_id", "r.field", "r.pos", "r.ref"))


def external_refs_for_review(converted: DataFrame) -> DataFrame:
    return (converted.select("file_id", F.explode("refs").alias("r"))
            .where(F.col("r.bug_id").isNull())
            .select("file_id", "r.field", "r.pos", "r.value", "r.ok"))


def normalize_commit_refs(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return parsed_only(bugs).select(
        "file_id", fields.normalize_commit_refs(F.col("cf_fixed_by_commits"), settings.links).alias("commits"))


def render_summaries(converted: DataFrame) -> DataFrame:
    return parsed_only(converted).select("file_id", "summary")


def attachment_inventory(converted: DataFrame) -> DataFrame:
    """One row per attachment, with what the notice fold did around it.

    ``announced`` tells whether the attachment's own comment survived the fold (a later
    attachment's notice in its text removes it). ``dropped_replies`` lists the reply
    positions removed because their body mentions this attachment's notice, and
    ``dropped_chars`` the length of those replies' human text, which the fold loses
    with them.
    """
    def entry(a: Column, i: Column) -> Column:
        pos = i + 1
        dropped = F.filter(F.col("replies"), lambda r: r["body"].contains(attachment_notice(a["attachid"])))
        return F.struct(
            pos.cast("int").alias("pos"), a["attachid"].alias("attachid"), a["filename"].alias("filename"),
            a["type"].alias("type"), F.trim(a["size"]).try_cast("bigint").alias("size"),
            a["attacher"].alias("login"),
            F.element_at(F.col("attachment_comments"), pos)["created_at"].alias("created_at"),
            F.exists(F.col("kept"), lambda e: (e["source"] == "attachment") & (e["source_pos"] == pos))
            .alias("announced"),
            F.transform(dropped, lambda r: r["pos"].cast("int")).alias("dropped_replies"),
            F.aggregate(dropped, F.lit(0).cast("bigint"),
                        lambda acc, r: acc + F.char_length(F.coalesce(r["text"], F.lit(""))))
            .alias("dropped_chars"))

    return (converted.select(F.col("file_id").alias("bug_id"),
                             F.explode(F.transform(F.col("attachment"), entry)).alias("x"))
            .select("bug_id", "x.*"))
