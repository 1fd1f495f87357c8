"""Text rendering for migrated comments, as native Column expressions.

Everything here compiles to JVM regular expressions and string functions, so it runs
inside whole-stage code generation and inside array lambdas without a Python worker.
Each function reads its input column a few times; callers pass a plain column or a
lambda field, never a large expression, to keep the expression tree small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklift.config import Links

# Whitespace as Python's str.isspace() sees it, minus the newline.
WS = r"[\t\x0B\f\r\x1C-\x20\x85\p{Z}]"
# The same plus the newline.
WS_NL = r"[\t\n\x0B\f\r\x1C-\x20\x85\p{Z}]"

# Unicode word characters: letters, digits and underscore.
_WORD = r"[\p{L}\p{N}_]"
_BOUNDARY_BEFORE = rf"(?<!{_WORD})"
_BOUNDARY_AFTER = rf"(?!{_WORD})"
# One preceding character that is not an ASCII letter, digit, underscore or slash.
_SEPARATOR_BEFORE = r"(?<=[^_A-Za-z0-9/])"

FENCE = "```"


def _replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def _link(links: Links, kind: str, text_group: int, id_group: int) -> str:
    prefix, suffix = links.split(kind)
    return (f"[${text_group}]({_replacement_literal(prefix)}${id_group}"
            f"{_replacement_literal(suffix)})")


def mention_rules(links: Links) -> list[tuple[str, str]]:
    """The nine mention rules as (pattern, replacement) pairs, in the order applied.

    Each pattern opens with a lookahead for the literal its mention starts with. The
    match would have to start with that literal anyway, so the lookahead changes no
    result; it lets the engine reject almost every position on one character compare
    before it evaluates the boundary lookbehind, which is several times faster.
    """
    return [
        (rf"(?=revision ){_BOUNDARY_BEFORE}(revision ([0-9]{{4,5}})){_BOUNDARY_AFTER}", _link(links, "svn", 1, 2)),
        (rf"(?=commit ){_BOUNDARY_BEFORE}(commit ([0-9a-f]{{7,40}})){_BOUNDARY_AFTER}", _link(links, "git", 1, 2)),
        (rf"(?=[Bb]ug ){_BOUNDARY_BEFORE}([Bb]ug ([0-9]{{2,5}})){_BOUNDARY_AFTER}", _link(links, "bug", 1, 2)),
        (rf"(?=[0-9])(?<=uplicate of )(([0-9]{{2,5}})){_BOUNDARY_AFTER}", _link(links, "bug", 1, 2)),
        (rf"(?=PR){_SEPARATOR_BEFORE}(PR([0-9]{{3,5}})){_BOUNDARY_AFTER}", _link(links, "bug", 1, 2)),
        (rf"(?=rL){_SEPARATOR_BEFORE}(rL([123][0-9]{{5}})){_BOUNDARY_AFTER}", _link(links, "svn", 1, 2)),
        (rf"(?=r){_SEPARATOR_BEFORE}(r([123][0-9]{{5}})){_BOUNDARY_AFTER}", _link(links, "svn", 1, 2)),
        (rf"(?=rG){_SEPARATOR_BEFORE}(rG([0-9a-f]{{7,40}})){_BOUNDARY_AFTER}", _link(links, "git", 1, 2)),
        (rf"(?=D){_SEPARATOR_BEFORE}(D([0-9]{{4,6}})){_BOUNDARY_AFTER}", _link(links, "review", 1, 2)),
    ]


def link_mentions(text: Column, links: Links, rules: tuple[int, ...] | None = None) -> Column:
    """Rewrite bug, revision, commit and review mentions as Markdown links.

    Rules run in order; each rewrites all of its matches before the next one runs, so a
    later rule never re-links text that an earlier one wrapped (URLs carry a slash
    before the id and the separator-led rules refuse a slash). ``rules`` picks a subset
    by 1-based number; duplicate notices use rules 3 and 4 only.
    """
    out = text
    for number, (pattern, replacement) in enumerate(mention_rules(links), start=1):
        if rules is None or number in rules:
            out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return out


# Trailing whitespace of every line, matched from the start of its run.
_STRIP_LINE_ENDS = rf"(?<!{WS}){WS}++(?=\n|\z)"


def _break_pattern(width: int) -> str:
    # One break per match: from the start of a line, or from the end of the previous
    # break, take the text up to the last space or hyphen among the first `width`
    # characters, or else up to the first one after them. Lines that are short,
    # indented or space-free are never matched. A space break also eats the
    # whitespace that follows it.
    return (rf"(?d)(?:\G|(?<=\n))(?! )(?=.{{{width + 1}}})(?=[^ \n]*+ )"
            rf"((?>.{{0,{width - 1}}}[ -]|[^ \n-]*+[ -]))(?:(?<= ){WS}*+)?")


def wrap_text(text: Column, width: int = 80) -> Column:
    """Wrap lines longer than ``width`` code points at spaces and hyphens.

    Per line: trailing whitespace goes; a line of at most ``width`` characters, with no
    space, or starting with a space stays as it is. Otherwise it breaks at the last
    space or hyphen within the first ``width`` characters (else the first one after),
    dropping whitespace around a space break and keeping a hyphen on the left, and the
    rest is wrapped the same way.
    """
    stripped = F.regexp_replace(text, F.lit(_STRIP_LINE_ENDS), F.lit(""))
    broken = F.regexp_replace(stripped, F.lit(_break_pattern(width)), F.lit("$1\n"))
    return F.regexp_replace(broken, F.lit(_STRIP_LINE_ENDS), F.lit(""))


def strip_text(text: Column) -> Column:
    """Remove leading and trailing whitespace, newlines included."""
    return F.regexp_replace(text, F.lit(rf"^{WS_NL}++|(?<!{WS_NL}){WS_NL}++\z"), F.lit(""))


def rstrip_text(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(rf"(?<!{WS_NL}){WS_NL}++\z"), F.lit(""))


def _is_markdown(text: Column) -> Column:
    return text.contains("```\n") | (text.contains(" `") & text.contains("` "))


def _is_preformatted(text: Column) -> Column:
    odd_newline_run = F.replace(text, F.lit("\n\n"), F.lit("")).contains("\n")
    return (text.contains("\n\n ") | text.contains("*")
            | text.rlike(r"^<[a-zA-Z]*>") | odd_newline_run)


def markdown_mode(text: Column) -> Column:
    """``markdown``, ``preformatted`` or ``prose``: the first that applies."""
    return (F.when(_is_markdown(text), F.lit("markdown"))
            .when(_is_preformatted(text), F.lit("preformatted"))
            .otherwise(F.lit("prose")))


def render_markdown(text: Column, links: Links, width: int = 80) -> Column:
    """Render text for the new tracker.

    Text that already looks like Markdown, or like plain prose, gets its mentions
    linked; text that looks like code or hand-broken lines is wrapped and fenced,
    without links.
    """
    fenced = F.concat(F.lit(FENCE + "\n"), wrap_text(text, width), F.lit("\n" + FENCE + "\n"))
    return F.when(~_is_markdown(text) & _is_preformatted(text), fenced).otherwise(
        link_mentions(text, links))


# The three machine-written duplicate notices.
NOTICE_PATTERNS = (
    r"\*\*\* This bug has been marked as a duplicate of bug \p{Nd}+ \*\*\*",
    r"\*\*\* This bug has been marked as a duplicate of \p{Nd}+ \*\*\*",
    r"\*\*\* Bug \p{Nd}+ has been marked as a duplicate of this bug[^\n] \*\*\*",
)


def notice_cut(trimmed: Column) -> Column:
    """Where a trailing duplicate notice starts in already-trimmed text.

    Returns ``struct(start, kinds)``: the 1-based start of the first notice (0 when
    there is none, or when the text does not end in ``***``) and how many of the three
    notice kinds occur.
    """
    # position() counts characters, as substring() does; regexp_instr() counts an emoji twice.
    found = [F.coalesce(F.position(F.regexp_substr(trimmed, F.lit(p)), trimmed), F.lit(0)) for p in NOTICE_PATTERNS]
    ends = trimmed.endswith("***")
    first = F.coalesce(*[F.when(f > 0, f) for f in found], F.lit(0))
    kinds = sum((f > 0).cast("int") for f in found)
    return F.struct(
        F.when(ends, first).otherwise(F.lit(0)).alias("start"),
        F.when(ends, kinds).otherwise(F.lit(0)).alias("kinds"),
    )


def trim_reply(text: Column) -> Column:
    """Leading newlines and trailing whitespace removed, as notices are sought."""
    return rstrip_text(F.regexp_replace(F.coalesce(text, F.lit("")), F.lit(r"^\n++"), F.lit("")))


def split_notice(trimmed: Column, start: Column, links: Links) -> Column:
    """Split trimmed reply text at ``start`` into ``struct(text, notice, well_formed)``.

    The notice loses its ``***`` markers, has bug mentions linked and is italicised;
    the text before it is stripped. ``well_formed`` is false when the notice does not
    end in space plus ``***`` or the text before it still ends in ``***``.
    """
    has = start > 0
    before = strip_text(F.substring(trimmed, F.lit(1), start - 1))
    raw_notice = F.substring(trimmed, start, F.lit(1 << 30))
    inner = strip_text(F.substring(raw_notice, F.lit(5), F.char_length(raw_notice) - 8))
    notice = F.concat(F.lit("_"), link_mentions(inner, links, rules=(3, 4)), F.lit("_"))
    well_formed = raw_notice.endswith(" ***") & ~before.endswith("***")
    return F.struct(
        F.when(has, before).otherwise(trimmed).alias("text"),
        F.when(has, notice).otherwise(F.lit("")).alias("notice"),
        F.when(has, well_formed).otherwise(F.lit(True)).alias("well_formed"),
    )


def join_body(rendered: Column, notice: Column) -> Column:
    """A rendered reply and its notice, separated by a blank line when both exist."""
    both = (rendered != "") & (notice != "")
    return F.when(both, F.concat(strip_text(rendered), F.lit("\n\n"), notice)).otherwise(
        F.concat(rendered, notice))
