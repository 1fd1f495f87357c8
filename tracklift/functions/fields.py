"""Field conversions of exported bugs, as native Column expressions.

Each function maps exported text fields to what the new tracker shows: UTC instants,
logins and display names, status text, labels, canonical bug and commit links, and the
metadata table at the top of every migrated issue.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklift.config import Links
from tracklift.functions.text import render_markdown, link_mentions

# An exported local time with its UTC offset, e.g. "2021-12-31 20:30:00 -0800".
EXPORT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"


def to_utc(raw: Column) -> Column:
    """The UTC instant of an exported time; null when it does not parse.

    The offset is written into an ISO-8601 string before parsing, so the result does
    not depend on the session time zone.
    """
    iso = F.concat(F.substring(raw, 1, 10), F.lit("T"), F.substring(raw, 12, 8),
                   F.substring(raw, 21, 3), F.lit(":"), F.substring(raw, 24, 2))
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(raw.rlike(EXPORT_TIME), parsed)


def whole_hour_offset(raw: Column) -> Column:
    return raw.rlike(EXPORT_TIME) & (F.substring(raw, 24, 2) == "00")


def time_ok(raw: Column) -> Column:
    """True when the time converts and its offset is a whole number of hours."""
    return F.coalesce(to_utc(raw).isNotNull() & whole_hour_offset(raw), F.lit(False))


def display_name(login: Column, name: Column) -> Column:
    """How a person reads in the issue table: ``Name (login)``, the bare login, or ''."""
    return (F.when(login.isNull(), F.lit(""))
            .when(name.isNotNull(), F.concat(name, F.lit(" ("), login, F.lit(")")))
            .otherwise(login))


def canonical_int(text: Column) -> Column:
    """Decimal text of an integer written with an optional sign and leading zeros."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint").cast("string"))


def status_text(status: Column, resolution: Column, dup_id: Column, links: Links) -> Column:
    """Status as the issue table shows it; duplicates name and link their target."""
    duplicate = link_mentions(
        F.concat(F.lit("RESOLVED DUPLICATE of bug "), canonical_int(dup_id)), links)
    return (F.when(resolution.isNull(), status)
            .when(resolution == "DUPLICATE", duplicate)
            .otherwise(F.concat(F.lit("RESOLVED "), resolution)))


def issue_state(text: Column) -> Column:
    return F.when(text.startswith("RESOLVED"), F.lit("closed")).otherwise(F.lit("open"))


def label_names(keywords: Column) -> Column:
    """Keywords split on exactly comma-space, order and repeats kept; null gives []."""
    return F.coalesce(F.split(keywords, ", ", -1), F.array().cast("array<string>"))


def _bug_ref_pattern(links: Links) -> str:
    prefixes = "|".join(re.escape(p) for p in links.bug_ref_prefixes)
    return rf"(?d)^(?:PR|{prefixes})?([0-9]+)$"


def bug_ref_id(value: Column, links: Links) -> Column:
    """The bug id a reference value spells, or null when it is not a bug reference."""
    pattern = _bug_ref_pattern(links)
    return F.when(value.rlike(pattern), F.regexp_extract(value, pattern, 1))


def bug_link(bug_id: Column, links: Links) -> Column:
    prefix, suffix = links.split("bug")
    return F.concat(F.lit("[PR"), bug_id, F.lit("]("), F.lit(prefix), bug_id, F.lit(suffix + ")"))


def external_ref_ok(value: Column, links: Links) -> Column:
    """An unrecognised reference is acceptable when it is a URL off the home project."""
    return F.coalesce(value.startswith("http") & ~value.contains(links.project), F.lit(False))


def normalize_bug_ref(value: Column, links: Links) -> Column:
    """A blocks, depends-on or see-also value as a bug link or a rendered external link."""
    bug_id = bug_ref_id(value, links)
    return F.when(bug_id.isNotNull(), bug_link(bug_id, links)).otherwise(
        render_markdown(F.coalesce(value, F.lit("")), links))


def _template_pattern(template: str, id_pattern: str) -> str:
    prefix, suffix = template.split("{id}")
    return "(?d)^" + re.escape(prefix) + id_pattern + re.escape(suffix) + "$"


def _commit_link(kind: str, label: str, token: Column, pattern: str, links: Links) -> Column:
    prefix, suffix = links.split(kind)
    found = F.regexp_extract(token, pattern, 1)
    return F.concat(F.lit("[" + label), found, F.lit("]("), F.lit(prefix), found, F.lit(suffix + ")"))


def normalize_commit_ref(token: Column, links: Links) -> Column:
    """One fixed-by token as an SVN or Git link; anything unrecognised stays as it is.

    Patterns are whole-token matches in which ``$`` may also match before one final
    newline; ``(?d)`` keeps carriage returns and Unicode line separators from counting
    as that newline.
    """
    svn_review = _template_pattern(links.svn, "([123][0-9]{4,5})")
    git_review = _template_pattern(links.git, "([0-9a-f]+)")
    rules = [
        (r"(?d)^r?([123][0-9]{5})$", "svn", "rL"),
        (r"(?d)^rL([123][0-9]{4,5})$", "svn", "rL"),
        (svn_review, "svn", "rL"),
        (r"(?d)^([0-9a-f]+)$", "git", "rG"),
        (r"(?d)^rG([0-9a-f]+)$", "git", "rG"),
        (git_review, "git", "rG"),
    ]
    out = None
    for pattern, kind, label in rules:
        link = _commit_link(kind, label, token, pattern, links)
        out = F.when(token.rlike(pattern), link) if out is None else out.when(token.rlike(pattern), link)
    return out.otherwise(token)


def commit_tokens(field: Column) -> Column:
    """Fixed-by text split on runs of commas and spaces, empty edge tokens kept."""
    return F.split(field, "[, ]+", -1)


def normalize_commit_refs(field: Column, links: Links) -> Column:
    """All fixed-by tokens linked and rejoined with comma-space; null stays null."""
    return F.array_join(F.transform(commit_tokens(field), lambda t: normalize_commit_ref(t, links)), ", ")


def attachment_link(a: Column, links: Links) -> Column:
    """``[`file`](url) (size bytes, type)`` for an attachment struct; nulls print empty."""
    prefix, suffix = links.split("attachment")

    def text(c: str) -> Column:
        return F.coalesce(a[c], F.lit(""))

    return F.concat(F.lit("[`"), text("filename"), F.lit("`]("), F.lit(prefix), text("attachid"),
                    F.lit(suffix + ") ("), text("size"), F.lit(" bytes, "), text("type"), F.lit(")"))


# Labels of the issue metadata table, in row order.
SUMMARY_LABELS = (
    "Bugzilla Link", "Status", "Importance", "Reported by", "Reported on", "Last modified on",
    "Version", "Hardware", "CC", "Fixed by commit(s)", "Attachments", "Blocks", "Blocked by",
    "See also",
)
SUMMARY_HEADER = ("|                    |    |", "|--------------------|----|")


def summary_table(values: list[Column]) -> Column:
    """The 14-row Markdown metadata table; values in ``SUMMARY_LABELS`` order."""
    parts: list[Column] = [F.lit("\n".join(SUMMARY_HEADER))]
    for label, value in zip(SUMMARY_LABELS, values, strict=True):
        parts.append(F.lit(f"\n| {label:<18} | "))
        parts.append(F.coalesce(value, F.lit("")))
        parts.append(F.lit(" |"))
    return F.concat(*parts)
