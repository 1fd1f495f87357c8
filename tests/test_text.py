import pytest
import random

from pyspark.sql import functions as F

from conftest import one_column
from tracklift.functions import text


def apply(spark, values, fn):
    df = one_column(spark, values).withColumn("i", F.monotonically_increasing_id())
    rows = df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


def test_link_mentions_golden(spark, settings):
    cases = {
        "see bug 42": "see [bug 42](B:42)",
        "bug 7, bug 123456": "bug 7, bug 123456",
        "PR1234 and PR1235": "PR1234 and [PR1235](B:1235)",
        "x/r254044 r254044 r454044": "x/r254044 [r254044](S:/254044) r454044",
        "revision 12345": "[revision 12345](S:/12345)",
        "commit abcdef1": "[commit abcdef1](G:/abcdef1)",
        "duplicate of 321": "duplicate of [321](B:321)",
        "in rL254044, rGabcdef1, D12345": "in [rL254044](S:/254044), [rGabcdef1](G:/abcdef1), [D12345](R:/12345)",
        "\u00e9bug 12": "\u00e9bug 12",
        "bug 12\u00e9": "bug 12\u00e9",
        "Bug 12 and bug 13_": "[Bug 12](B:12) and bug 13_",
        "": "",
    }
    out = apply(spark, list(cases), lambda c: text.link_mentions(c, settings.links))
    assert out == list(cases.values())


def test_link_mentions_default_urls(spark):
    from tracklift.config import Links

    out = apply(spark, ["see bug 42 and rG1234abc"], lambda c: text.link_mentions(c, Links()))
    assert out == ["see [bug 42](https://bugs.lathe.example/show_bug.cgi?id=42) and "
                   "[rG1234abc](https://review.lathe.example/rG1234abc)"]


def test_removing_links_restores_text(spark, settings):
    import re

    corpus = ["fixed in r254044 and rL154044, see bug 99 and PR1234, D4567 (commit abcdef12)",
              "x duplicate of 12345 and rGdeadbeef0"]
    out = apply(spark, corpus, lambda c: text.link_mentions(c, settings.links))
    for original, linked in zip(corpus, out, strict=True):
        assert re.sub(r"\[([^\]]*)\]\([^)]*\)", r"\1", linked) == original


def wrap_line(line, width=80):
    """Plain-Python statement of the wrapping rule, used as the brute-force check."""
    line = line.rstrip()
    if len(line) <= width or " " not in line or line.startswith(" "):
        return [line]
    head = line[:width]
    cut = max(head.rfind(" "), head.rfind("-"))
    if cut < 0:
        later = [i for i, ch in enumerate(line) if i >= width and ch in " -"]
        cut = later[0]
    if line[cut] == "-":
        return [line[:cut + 1]] + wrap_line(line[cut + 1:], width)
    return [line[:cut].rstrip()] + wrap_line(line[cut:].lstrip(), width)


def wrap_all(t):
    return "\n".join(piece for line in t.split("\n") for piece in wrap_line(line))


def test_wrap_golden(spark):
    a, b, c = "a", "b", "c"
    cases = [
        (a * 40 + " " + b * 39, a * 40 + " " + b * 39),
        (a * 40 + " " + b * 40, a * 40 + "\n" + b * 40),
        (" " + a * 50 + " " + b * 50, " " + a * 50 + " " + b * 50),
        (a * 50 + "-" + b * 50, a * 50 + "-" + b * 50),
        (a * 10 + " " + b * 40 + "-" + c * 40, a * 10 + " " + b * 40 + "-\n" + c * 40),
        (a * 90 + " " + b * 5, a * 90 + "\n" + b * 5),
        (a * 85 + "-" + b * 5 + " " + c, a * 85 + "-\n" + b * 5 + " " + c),
        (a * 79 + "- " + b * 50 + " " + c * 50, a * 79 + "-\n " + b * 50 + " " + c * 50),
        ("x \t \n y", "x\n y"),
        ("\U0001F600" * 40 + " " + b * 39, "\U0001F600" * 40 + " " + b * 39),
    ]
    out = apply(spark, [i for i, _ in cases], text.wrap_text)
    assert out == [e for _, e in cases]


def test_wrap_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", " ", " ", "-", "\t", "\u00a0", "\u00e9", "\U0001F600", "\n"]
    corpus = []
    for _ in range(300):
        n = rng.choice([5, 60, 81, 120, 250, 600])
        corpus.append("".join(rng.choice(alphabet) if rng.random() < 0.3 else "w" for _ in range(n)))
    corpus.append("word " * 4000)
    out = apply(spark, corpus, text.wrap_text)
    for t, o in zip(corpus, out, strict=True):
        assert o == wrap_all(t), repr(t)
        assert "".join(o.split()) == "".join(t.split())


def test_render_markdown_golden(spark, settings):
    fence = "```"
    cases = {
        "one\n\nbug 42": "one\n\n[bug 42](B:42)",
        "one\nbug 42": f"{fence}\none\nbug 42\n{fence}\n",
        "int *p": f"{fence}\nint *p\n{fence}\n",
        "<S> x": f"{fence}\n<S> x\n{fence}\n",
        "a\n\n b": f"{fence}\na\n\n b\n{fence}\n",
        "a\n\n\nb": f"{fence}\na\n\n\nb\n{fence}\n",
        "x <S>": "x <S>",
        "": "",
        "use `*p` for bug 42": "use `*p` for [bug 42](B:42)",
        "```\ncode bug 42\n```": "```\ncode [bug 42](B:42)\n```",
    }
    out = apply(spark, list(cases), lambda c: text.render_markdown(c, settings.links))
    assert out == list(cases.values())
    modes = apply(spark, ["```\nx", "a *", "plain", ""], text.markdown_mode)
    assert modes == ["markdown", "preformatted", "prose", "prose"]


def test_duplicate_notices(spark, settings):
    trimmed = F.col("trimmed")
    df = one_column(spark, [
        "*** Bug 55 has been marked as a duplicate of this bug. ***",
        "Same.\n\n*** This bug has been marked as a duplicate of bug 42 ***",
        "\n\nwow ***  \n",
        "*** This bug has been marked as a duplicate of 4242 ***",
        "a *** *** This bug has been marked as a duplicate of bug 42 ***",
        "*** This bug has been marked as a duplicate of bug 1 *** *** This bug has been marked as a duplicate of 2 ***",
        "x *** This bug has been marked as a duplicate of bug 42 ****",
    ]).withColumn("i", F.monotonically_increasing_id())
    df = df.withColumn("trimmed", text.trim_reply(F.col("t")))
    df = df.withColumn("cut", text.notice_cut(trimmed))
    df = df.withColumn("parts", text.split_notice(trimmed, F.col("cut.start"), settings.links))
    rows = df.orderBy("i").select("parts.*", "cut.kinds").collect()
    assert (rows[0].text, rows[0].notice) == ("", "_[Bug 55](B:55) has been marked as a duplicate of this bug._")
    assert (rows[1].text, rows[1].notice) == ("Same.", "_This bug has been marked as a duplicate of [bug 42](B:42)_")
    assert (rows[2].text, rows[2].notice, rows[2].well_formed) == ("wow ***", "", True)
    assert rows[3].notice == "_This bug has been marked as a duplicate of [4242](B:4242)_"
    assert rows[4].well_formed is False
    assert rows[5].kinds == 2
    assert rows[6].well_formed is False


def test_reply_body_joins_text_and_notice(spark, settings):
    from tracklift.operators.bugs import with_replies
    from tracklift.sources.exports import LONG_DESC_TYPE

    df = spark.createDataFrame(
        [(1, [("a", None, "2020-01-01 00:00:00 +0000", "first"),
              ("a", None, "2020-01-01 00:00:00 +0000", "Same.\n\n*** This bug has been marked as a duplicate of bug 42 ***"),
              ("b", None, "2020-01-01 00:00:00 +0000", "wow ***"),
              ("c", None, "2020-01-01 00:00:00 +0000", None)])],
        f"file_id bigint, long_desc array<{LONG_DESC_TYPE}>")
    rows = with_replies(df, settings).select(F.explode("replies").alias("r")).select("r.*").collect()
    assert [r.body for r in rows] == [
        "Same.\n\n_This bug has been marked as a duplicate of [bug 42](B:42)_",
        "```\nwow ***\n```\n",
        "",
    ]
    assert [r.pos for r in rows] == [1, 2, 3]


def test_mention_gates_change_no_result(spark, settings):
    # Random text built from mention fragments, separators and word characters, so
    # mentions land at the start, the end, after slashes and inside words.
    rng = random.Random(7)
    parts = ["bug ", "Bug ", "revision ", "commit ", "uplicate of ", "PR", "rL", "rG", "r", "D",
             "12", "254044", "abcdef1", "1234", "_", "/", " ", "\n", "é", "x", "-", "(", "3"]
    values = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    for pattern, replacement in text.mention_rules(settings.links):
        assert pattern.startswith("(?=")
        ungated = pattern[pattern.index(")") + 1:]
        gated_out = apply(spark, values, lambda c: F.regexp_replace(c, F.lit(pattern), F.lit(replacement)))
        plain_out = apply(spark, values, lambda c: F.regexp_replace(c, F.lit(ungated), F.lit(replacement)))
        assert gated_out == plain_out, pattern


@pytest.mark.parametrize("emoji", range(6))
def test_notices_split_exactly_after_emoji(spark, settings, emoji):
    before = "So it is " + "\N{PARTY POPPER}" * emoji + "!"
    notices = ["*** Bug 55 has been marked as a duplicate of this bug. ***",
               "*** This bug has been marked as a duplicate of bug 42 ***", "*** This bug has been marked as a duplicate of 42 ***"]
    df = one_column(spark, [f"{before}\n\n{n}" for n in notices]).withColumn("trimmed", text.trim_reply(F.col("t")))
    parts = text.split_notice(F.col("trimmed"), text.notice_cut(F.col("trimmed"))["start"], settings.links)
    for row, notice in zip(df.select(parts.alias("p")).collect(), notices):
        assert (row.p.text, row.p.well_formed) == (before, True)
        assert row.p.notice.startswith("_" + ("[Bug 55]" if "Bug 55" in notice else "This bug"))
