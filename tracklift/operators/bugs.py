"""Per-bug conversion: replies, attachment comments, the timeline and the checks.

Every operator here adds columns to the parsed bug rows and keeps a bug's comments and
attachments nested in its row, so the whole conversion is one narrow stage: no
shuffle, no Python worker. Work on array elements is staged through successive
``transform`` calls, each reading fields of the previous stage, so no expression is
copied into the tree more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.config import (
    DEFAULT, ENVELOPE_ATTRIBUTES, KNOWN_RESOLUTIONS, KNOWN_STATUSES, RULE_SETS, Settings,
)
from tracklift.functions import fields, text

_ATTACHMENT_NOTICE = "Created attachment "


def _stage(df: DataFrame, name: str, fn) -> DataFrame:
    """Replace array column ``name`` by ``transform(name, fn)``."""
    return df.withColumn(name, F.transform(F.col(name), fn))


def with_replies(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``replies``: every comment after the description, converted.

    Each reply carries ``pos`` (1 for the second comment), ``login``, ``bug_when``,
    ``created_at``/``updated_at`` (its time in UTC), ``text`` and ``notice`` (the
    human text and the italicised duplicate notice), ``mode``, ``body`` and the check
    flags ``time_ok`` and ``notice_ok``. The same flags also come as ``reply_checks``,
    computed before rendering, which is what the checks read.
    """
    links = settings.links
    df = bugs.withColumn("replies", F.transform(
        F.filter(F.col("long_desc"), lambda c, i: i > 0),
        lambda c, i: F.struct(
            (i + 1).alias("pos"), c["who"].alias("login"), c["who_name"].alias("who_name"),
            c["bug_when"].alias("bug_when"), c["thetext"].alias("raw"))))
    df = _stage(df, "replies", lambda r: r.withField("trimmed", text.trim_reply(r["raw"])))
    df = _stage(df, "replies", lambda r: r.withField("cut", text.notice_cut(r["trimmed"])))
    df = _stage(df, "replies", lambda r: r.withField(
        "parts", text.split_notice(r["trimmed"], r["cut"]["start"], links)))
    # The rule flags, taken before rendering as a column of their own: a plan that
    # only needs the checks drops the rendering stages below entirely.
    df = df.withColumn("reply_checks", F.transform(F.col("replies"), lambda r: F.struct(
        fields.time_ok(r["bug_when"]).alias("time_ok"),
        ((r["cut"]["kinds"] < 2) & r["parts"]["well_formed"]).alias("notice_ok"))))
    df = _stage(df, "replies", lambda r: r.withField(
        "rendered", text.render_markdown(r["parts"]["text"], links, settings.wrap_width))
        .withField("mode", text.markdown_mode(r["parts"]["text"])))
    return _stage(df, "replies", lambda r: F.struct(
        r["pos"].alias("pos"), r["login"].alias("login"), r["who_name"].alias("who_name"),
        r["bug_when"].alias("bug_when"),
        fields.to_utc(r["bug_when"]).alias("created_at"),
        fields.to_utc(r["bug_when"]).alias("updated_at"),
        r["parts"]["text"].alias("text"), r["parts"]["notice"].alias("notice"),
        r["mode"].alias("mode"),
        text.join_body(r["rendered"], r["parts"]["notice"]).alias("body"),
        fields.time_ok(r["bug_when"]).alias("time_ok"),
        ((r["cut"]["kinds"] < 2) & r["parts"]["well_formed"]).alias("notice_ok"),
    ))


def with_attachment_comments(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``attachment_comments``: one comment announcing each attachment, in order.

    ``attachment_checks`` holds each one's time flag apart from the rendered body.
    """
    links = settings.links
    df = bugs.withColumn("attachment_comments", F.transform(F.col("attachment"), lambda a, i: F.struct(
        (i + 1).alias("pos"), a["attachid"].alias("attachid"), a["attacher"].alias("login"),
        fields.to_utc(a["date"]).alias("created_at"), fields.to_utc(a["delta_ts"]).alias("updated_at"),
        (fields.time_ok(a["date"]) & fields.time_ok(a["delta_ts"])).alias("time_ok"),
        fields.attachment_link(a, links).alias("link"),
        F.coalesce(a["desc"], F.lit("")).alias("desc"))))
    df = df.withColumn("attachment_checks", F.transform(F.col("attachment_comments"), lambda c: c["time_ok"]))
    return _stage(df, "attachment_comments", lambda c: c.withField("body", F.concat(
        F.lit("Attached "), c["link"], F.lit(": "),
        text.render_markdown(c["desc"], links, settings.wrap_width))).dropFields("desc"))


def attachment_notice(attachid: Column) -> Column:
    """The machine text announcing an attachment, as a reply body may contain it."""
    return F.concat(F.lit(_ATTACHMENT_NOTICE), F.coalesce(attachid, F.lit("None")))


def _entry(source: str, c: Column) -> Column:
    return F.struct(F.lit(source).alias("source"), c["pos"].alias("source_pos"),
                    c["login"].alias("login"), c["created_at"].alias("created_at"),
                    c["updated_at"].alias("updated_at"), c["body"].alias("body"))


def _attachments_by_id(atts: Column) -> Column:
    """Attachment ids ready for lookups: numeric ones in order with their places, and the rest."""
    known = F.transform(atts, lambda a, i: F.struct(a["attachid"].alias("id"), i.alias("place")))
    numeric = lambda a: F.coalesce(a["id"].rlike(r"\A[0-9]+\z"), F.lit(False))
    return F.struct(F.array_sort(F.filter(known, numeric)).alias("numeric"), F.filter(known, lambda a: ~numeric(a)).alias("others"))


def _announces(body: Column, ids: Column, after: Column) -> Column:
    """``body`` has the notice of an attachment that comes later than place ``after``.

    A notice counts for every id that its number begins with. Each number is taken from the
    body once, and each of its beginnings is looked up by halving the ordered ids.
    """
    numeric = ids["numeric"]
    steps = F.transform(F.sequence(F.lit(30), F.lit(0), F.lit(-1)), lambda k: F.power(F.lit(2), k).cast("int"))

    def is_later(value: Column) -> Column:
        # The last entry that is not above the value; equal ids are in order of place.
        at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            (at + step <= F.size(numeric)) & (F.get(numeric, at + step - 1)["id"] <= value), at + step).otherwise(at))
        found = F.get(numeric, at - 1)
        return F.coalesce((found["id"] == value) & (found["place"] > after), F.lit(False))

    numbers = F.regexp_extract_all(body, F.lit(_ATTACHMENT_NOTICE + "([0-9]+)"), 1)
    by_number = F.exists(numbers, lambda n: F.exists(F.sequence(F.lit(1), F.length(n)), lambda size: is_later(F.substr(n, F.lit(1), size))))
    by_text = F.exists(ids["others"], lambda a: (a["place"] > after) & body.contains(attachment_notice(a["id"])))
    return F.when(body.contains(_ATTACHMENT_NOTICE), by_number | by_text).otherwise(False)


def with_timeline(bugs: DataFrame) -> DataFrame:
    """Add ``merged``, ``kept`` and ``timeline`` from replies and attachment comments.

    ``merged`` is every reply then every attachment comment. ``kept`` drops each entry
    whose body mentions ``Created attachment <id>`` for an attachment that comes after
    it (any attachment, for replies), which is what folding the attachments over the
    thread in document order leaves. ``timeline`` is ``kept`` stably sorted by update
    time.
    """
    atts = F.col("attachment_comments")
    replies = F.col("replies")
    df = bugs.withColumn("merged", F.concat(
        F.transform(replies, lambda r: _entry("reply", r)),
        F.transform(atts, lambda c: _entry("attachment", c))))
    # The ids stand in an array of one, so that they are put in order once for each bug.
    df = df.withColumn("kept", F.transform(F.array(_attachments_by_id(atts)), lambda ids: F.concat(
        F.transform(F.filter(replies, lambda r: ~_announces(r["body"], ids, F.lit(-1))), lambda r: _entry("reply", r)),
        F.transform(F.filter(atts, lambda c, i: ~_announces(c["body"], ids, i)), lambda c: _entry("attachment", c))))[0])
    ordered = F.array_sort(F.transform(F.col("kept"), lambda e, i: F.struct(
        e["updated_at"].alias("k"), i.alias("i"), e.alias("e"))))
    return df.withColumn("timeline", F.transform(ordered, lambda s: s["e"]))


def with_status(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``status_text``, ``state`` and the status check flags."""
    res = F.col("resolution")
    status = F.col("bug_status")
    return bugs.select(
        "*",
        fields.status_text(status, res, F.col("dup_id"), settings.links).alias("status_text"),
        status.isin(*KNOWN_STATUSES).alias("status_ok"),
        (res.isNull() | res.isin(*KNOWN_RESOLUTIONS)).alias("resolution_ok"),
        (res.isNull() | (status == "RESOLVED")).alias("resolved_ok"),
        ((res != "DUPLICATE") | res.isNull()
         | fields.canonical_int(F.col("dup_id")).isNotNull()).alias("dup_id_ok"),
    ).withColumn("state", fields.issue_state(F.col("status_text")))


REF_FIELDS = ("blocked", "dependson", "see_also")


def with_refs(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``refs``: every blocks, depends-on and see-also value, classified and rendered.

    ``ref_checks`` tells, per value and apart from the rendering, whether it is a bug
    reference or an acceptable external link.
    """
    links = settings.links
    def classify(name: str):
        return lambda v, i: F.struct(
            F.lit(name).alias("field"), (i + 1).alias("pos"), v.alias("value"),
            fields.bug_ref_id(v, links).alias("bug_id"),
            fields.external_ref_ok(v, links).alias("ok"))

    per_field = [F.transform(F.col(name), classify(name)) for name in REF_FIELDS]
    df = bugs.withColumn("refs", F.concat(*per_field))
    df = df.withColumn("ref_checks", F.transform(F.col("refs"), lambda r: r["bug_id"].isNotNull() | r["ok"]))
    return _stage(df, "refs", lambda r: r.withField("ref", F.when(
        r["bug_id"].isNotNull(), fields.bug_link(r["bug_id"], links)).otherwise(
        text.render_markdown(F.coalesce(r["value"], F.lit("")), links, settings.wrap_width))))


def with_summary(bugs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``summary``, the metadata table; needs ``with_status`` and ``with_refs``."""
    links = settings.links

    def joined_refs(name: str) -> Column:
        return F.array_join(F.transform(F.filter(F.col("refs"), lambda r: r["field"] == name),
                                        lambda r: r["ref"]), ", ")

    def spaced(a: str, b: str) -> Column:
        return F.concat(F.coalesce(F.col(a), F.lit("")), F.lit(" "), F.coalesce(F.col(b), F.lit("")))

    values = [
        fields.bug_link(F.col("bug_id"), links),
        F.col("status_text"),
        spaced("priority", "bug_severity"),
        fields.display_name(F.col("reporter"), F.col("reporter_name")),
        F.col("creation_ts"),
        F.col("delta_ts"),
        F.col("bug_version"),
        spaced("rep_platform", "op_sys"),
        F.array_join(F.col("cc"), ", ", ""),
        fields.normalize_commit_refs(F.col("cf_fixed_by_commits"), links),
        F.array_join(F.transform(F.col("attachment"), lambda a: fields.attachment_link(a, links)), "<br/>"),
        joined_refs("blocked"),
        joined_refs("dependson"),
        joined_refs("see_also"),
    ]
    return bugs.withColumn("summary", fields.summary_table(values))


def _fails(flag: Column) -> Column:
    return ~F.coalesce(flag, F.lit(False))


# One attribute with its quoted value, which may hold any other character.
_ATTRIBUTE = r"""[A-Za-z_:][-A-Za-z0-9_.:]*+\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_ROOT = (r"(?s)^\x{FEFF}?\s*+(?:<!DOCTYPE[^>\[]*+(?:\[.*?\])?\s*+>\s*+)?"
         rf"<bugzilla((?:\s++{_ATTRIBUTE})*+)\s*+>")

# The start of an export as the old tracker writes it, up to the bug. A document that
# parsed has no attribute twice, so four known names are all four of them.
_USUAL_START = (r"""(?s)\A\s*+(?:<\?xml[^>]*+>\s*+)?(?:<!DOCTYPE[^>\[]*+>\s*+)?<bugzilla"""
                rf"""(?:\s++(?:{'|'.join(sorted(ENVELOPE_ATTRIBUTES))})\s*+=\s*+(?:"[^"]*+"|'[^']*+')){{{len(ENVELOPE_ATTRIBUTES)}}}"""
                r"""\s*+>\s*+<bug>""")


def envelope_ok(xml: Column, parsed: Column) -> Column:
    """The export's root is ``bugzilla`` with exactly the expected attributes and one bug.

    Comments, CDATA sections and processing instructions are not markup and do not count.
    That nothing stands beside the bug or after the root is checked for documents that
    parsed; one that was cut short has no end to check.

    Nearly all exports open alike and end with the first closing tag of a bug. Finding
    that tag is one plain search; only documents of another form are examined as a whole.
    """
    end = F.locate("</bug>", xml)
    usual = (parsed & (end > 0) & xml.rlike(_USUAL_START)
             & F.substr(xml, end + len("</bug>")).rlike(r"\A\s*+</bugzilla\s*+>\s*+\z"))
    return F.when(usual, True).otherwise(_examined_envelope(xml, parsed))


def _examined_envelope(xml: Column, parsed: Column) -> Column:
    markup = F.regexp_replace(xml, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", "")
    names = F.regexp_extract_all(
        F.regexp_extract(markup, _ROOT, 1), F.lit(r"""([A-Za-z_:][-A-Za-z0-9_.:]*+)\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""), 1)
    expected = F.array(*[F.lit(a) for a in sorted(ENVELOPE_ATTRIBUTES)])
    alone = markup.rlike(_ROOT + r"\s*+<bug[\s/>]") & markup.rlike(r"(?:</bug\s*+>|/>)\s*+</bugzilla\s*+>\s*+\z")
    return (markup.rlike(_ROOT) & (F.array_sort(names) == expected)
            & (F.regexp_count(markup, F.lit(r"<bug[\s/>]")) == 1) & (alone | ~parsed))


def rule_failures(settings: Settings = DEFAULT) -> dict[str, Column]:
    """Each data-quality rule as a column that is true when the bug breaks it.

    Needs the columns of ``with_replies``, ``with_attachment_comments``, ``with_status``
    and ``with_refs``; it reads only their check columns, never rendered text, so a plan
    that needs no more than the checks skips all rendering. Rules that need a parsed document are false for one that did not
    parse; the others are still checked.
    """
    parsed = F.col("corrupt").isNull()
    file_id = F.col("file_id")
    times_ok = (fields.time_ok(F.col("creation_ts")) & fields.time_ok(F.col("delta_ts"))
                & F.forall(F.col("reply_checks"), lambda r: r["time_ok"])
                & F.forall(F.col("attachment_checks"), lambda ok: ok))
    return {
        "file_name": file_id.isNull(),
        "well_formed": ~parsed,
        "envelope": _fails(envelope_ok(F.col("xml"), parsed)),
        "id_match": parsed & file_id.isNotNull()
        & F.col("bug_id").eqNullSafe(file_id.cast("string")).__invert__(),
        "status": parsed & _fails(F.col("status_ok")),
        "resolution": parsed & _fails(F.col("resolution_ok")),
        "resolved": parsed & _fails(F.col("resolved_ok")),
        "dup_id": parsed & _fails(F.col("dup_id_ok")),
        "timestamp": parsed & _fails(times_ok),
        "description": parsed & (F.size(F.col("long_desc")) == 0),
        "external_ref": parsed & F.exists(F.col("ref_checks"), lambda ok: ~ok),
        "notice": parsed & F.exists(F.col("reply_checks"), lambda r: ~r["notice_ok"]),
        "ever_confirmed": parsed & (F.col("bug_status") == "CONFIRMED")
        & ~F.col("everconfirmed").eqNullSafe(F.lit("1")),
    }


def with_violations(bugs: DataFrame, rule_set: str = "migration",
                    settings: Settings = DEFAULT) -> DataFrame:
    """Add ``violations``, the names of the rules of ``rule_set`` a bug breaks."""
    checks = rule_failures(settings)
    names = RULE_SETS[rule_set]
    flags = [F.when(checks[n], F.lit(n)) for n in names]
    return bugs.withColumn("violations", F.array_compact(F.array(*flags)))


def convert_bugs(parsed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parsed bugs with every conversion and the migration checks applied."""
    df = with_replies(parsed, settings)
    df = with_attachment_comments(df, settings)
    df = with_timeline(df)
    df = with_status(df, settings)
    df = with_refs(df, settings)
    df = with_summary(df, settings)
    return with_violations(df, "migration", settings)


def accepted(converted: DataFrame) -> DataFrame:
    """Bugs that break no migration rule."""
    return converted.where(F.size("violations") == 0)
