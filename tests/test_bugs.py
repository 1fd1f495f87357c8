import pytest
from pyspark.sql import functions as F

from conftest import one_column
from tracklift.functions import fields
from tracklift.operators.bugs import accepted, convert_bugs
from tracklift.operators.issues import assemble_issues, build_import_payloads, map_assignees
from tracklift.operators import views
from tracklift.sources.exports import parse_bug_xml, scan_bug_exports

# A made-up export used across the tests below.
WORKED = """<bugzilla version="5" urlbase="https://t.example/" maintainer="m@t.example" exporter="e@t.example">
<bug>
  <bug_id>101</bug_id><short_desc>Crash on empty input</short_desc>
  <creation_ts>2020-01-01 09:00:00 -0800</creation_ts><delta_ts>2020-01-03 09:00:00 -0800</delta_ts>
  <bug_status>RESOLVED</bug_status><resolution>FIXED</resolution><everconfirmed>1</everconfirmed>
  <priority>P1</priority><bug_severity>normal</bug_severity><version>2.0</version>
  <rep_platform>PC</rep_platform><op_sys>Linux</op_sys><keywords>crash, regression</keywords>
  <cf_fixed_by_commits>r254044</cf_fixed_by_commits><blocked>7</blocked>
  <reporter name="User A">a@t.example</reporter><assigned_to>b@t.example</assigned_to>
  <cc>b@t.example</cc><cc>c@t.example</cc>
  <long_desc><who>a@t.example</who><bug_when>2020-01-01 09:00:00 -0800</bug_when><thetext>Like bug 42.</thetext></long_desc>
  <long_desc><who>a@t.example</who><bug_when>2020-01-01 10:00:00 -0800</bug_when><thetext>Created attachment 12</thetext></long_desc>
  <long_desc><who>b@t.example</who><bug_when>2020-01-03 09:00:00 -0800</bug_when><thetext>Fixed in r254044.</thetext></long_desc>
  <long_desc><who>c@t.example</who><bug_when>2020-01-02 09:00:00 -0800</bug_when><thetext/></long_desc>
  <attachment><attachid>12</attachid><date>2020-01-01 10:00:00 -0800</date>
    <delta_ts>2020-01-03 09:00:00 -0800</delta_ts><desc>repro</desc><filename>a.c</filename>
    <type>text/plain</type><size>9</size><attacher>a@t.example</attacher></attachment>
</bug>
</bugzilla>
"""

EXPECTED_BODY = """|                    |    |
|--------------------|----|
| Bugzilla Link      | [PR101](B:101) |
| Status             | RESOLVED FIXED |
| Importance         | P1 normal |
| Reported by        | User A (a@t.example) |
| Reported on        | 2020-01-01 09:00:00 -0800 |
| Last modified on   | 2020-01-03 09:00:00 -0800 |
| Version            | 2.0 |
| Hardware           | PC Linux |
| CC                 | b@t.example, c@t.example |
| Fixed by commit(s) | [rL254044](S:/254044) |
| Attachments        | [`a.c`](A:12) (9 bytes, text/plain) |
| Blocks             | [PR7](B:7) |
| Blocked by         |  |
| See also           |  |


Like [bug 42](B:42)."""


def exports(spark, docs):
    return spark.createDataFrame(list(docs.items()), "file_name string, xml string")


def convert(spark, docs, settings):
    return convert_bugs(parse_bug_xml(scan_bug_exports(exports(spark, docs))), settings)


def variant(**changes):
    xml = WORKED
    for old, new in changes.values():
        assert old in xml
        xml = xml.replace(old, new)
    return xml


def test_worked_bug(spark, settings):
    from datetime import datetime

    conv = convert(spark, {"101.xml": WORKED}, settings)
    issue = assemble_issues(accepted(conv), settings).collect()[0]
    assert issue.body == EXPECTED_BODY
    assert issue.state == "closed" and issue.labels == ["crash", "regression"]
    assert issue.comment_count == 3
    assert [c.login for c in issue.comments] == ["c@t.example", "b@t.example", "a@t.example"]
    assert [c.body for c in issue.comments] == [
        "", "Fixed in [r254044](S:/254044).", "Attached [`a.c`](A:12) (9 bytes, text/plain): repro"]
    # Session time zone is not UTC; collected instants come back in local wall time.
    utc = [spark.createDataFrame([(c.created_at, c.updated_at)], "a timestamp, b timestamp")
           .select(F.date_format(F.to_utc_timestamp("a", "America/Los_Angeles"), "yyyy-MM-dd HH:mm"),
                   F.date_format(F.to_utc_timestamp("b", "America/Los_Angeles"), "yyyy-MM-dd HH:mm")).first()
           for c in issue.comments]
    assert [tuple(u) for u in utc] == [("2020-01-02 17:00", "2020-01-02 17:00"),
                                       ("2020-01-03 17:00", "2020-01-03 17:00"),
                                       ("2020-01-01 18:00", "2020-01-03 17:00")]
    login_map = spark.createDataFrame([("b@t.example", "bee")], "source_login string, target_login string")
    payload = build_import_payloads(map_assignees(assemble_issues(accepted(conv), settings), login_map)).first()
    assert len(payload.comments) == 2
    assert payload.issue.assignee == "bee" and payload.issue.closed is True
    assert payload.issue.closed_at == payload.issue.updated_at
    assert isinstance(payload.issue.created_at, datetime)


def test_every_migration_rule_has_a_failing_case(spark, settings):
    docs = {
        "1.xml": WORKED.replace("<bug_id>101</bug_id>", "<bug_id>1</bug_id>"),
        "bad name.xml": WORKED,
        "3.xml": WORKED.replace("</bugzilla>", "").replace("<bug_id>101", "<bug_id>3"),
        "4.xml": WORKED.replace(' exporter="e@t.example"', "").replace("<bug_id>101", "<bug_id>4"),
        "5.xml": WORKED.replace("<bug_id>101", "<bug_id>05"),
        "6.xml": WORKED.replace("<bug_id>101", "<bug_id>6").replace("RESOLVED</bug_status>", "VERIFIED</bug_status>"),
        "7.xml": WORKED.replace("<bug_id>101", "<bug_id>7").replace("FIXED</resolution>", "EXPIRED</resolution>"),
        "8.xml": WORKED.replace("<bug_id>101", "<bug_id>8").replace("RESOLVED</bug_status>", "NEW</bug_status>"),
        "9.xml": WORKED.replace("<bug_id>101", "<bug_id>9").replace("FIXED</resolution>", "DUPLICATE</resolution>"),
        "10.xml": WORKED.replace("<bug_id>101", "<bug_id>10").replace("2020-01-03 09:00:00 -0800</bug_when>", "2020-01-03 09:00:00 +0530</bug_when>"),
        "11.xml": WORKED.replace("<bug_id>101", "<bug_id>11").split("<long_desc>")[0] + "</bug></bugzilla>",
        "12.xml": WORKED.replace("<bug_id>101", "<bug_id>12").replace("<blocked>7</blocked>", "<blocked>see mail</blocked>"),
        "13.xml": WORKED.replace("<bug_id>101", "<bug_id>13").replace("Fixed in r254044.", "x *** This bug has been marked as a duplicate of bug 4 ****"),
    }
    conv = convert(spark, docs, settings)
    got = {r.file_name: set(r.violations) for r in conv.select("file_name", "violations").collect()}
    assert got["1.xml"] == set()
    assert "file_name" in got["bad name.xml"]
    assert got["3.xml"] == {"well_formed"}
    assert got["4.xml"] == {"envelope"}
    assert got["5.xml"] == {"id_match"}
    assert got["6.xml"] == {"status", "resolved"}
    assert got["7.xml"] == {"resolution"}
    assert got["8.xml"] == {"resolved"}
    assert got["9.xml"] == {"dup_id"}
    assert got["10.xml"] == {"timestamp"}
    assert "description" in got["11.xml"]
    assert got["12.xml"] == {"external_ref"}
    assert got["13.xml"] == {"notice"}


def test_missing_and_nul(spark, settings):
    from tracklift.sources.exports import split_missing_bugs

    raw = scan_bug_exports(exports(spark, {
        "1.xml": WORKED.replace("<bug_id>101", "<bug_id>1").replace("Like bug", "Like\u0000 bug"),
        "2.xml": '<bugzilla><bug error="NotFound"><bug_id>2</bug_id></bug></bugzilla>'}))
    kept, missing = split_missing_bugs(raw)
    assert [r.file_name for r in missing.collect()] == ["2.xml"]
    assert kept.count() + missing.count() == raw.count()
    conv = convert_bugs(parse_bug_xml(raw), settings)
    assert conv.first().violations == []
    assert conv.first().long_desc[0].thetext == "Like bug 42."


def test_attachment_notices_fold(spark, settings):
    two = WORKED.replace("<thetext>Created attachment 12</thetext>", "<thetext>Created attachment 123 and more</thetext>")
    two = two.replace("</attachment>", """</attachment><attachment><attachid>77</attachid><date>2020-01-01 10:00:00 -0800</date>
    <delta_ts>2020-01-03 09:00:00 -0800</delta_ts><desc>Created attachment 12</desc><filename>b.c</filename>
    <type>text/plain</type><size>1</size><attacher>a@t.example</attacher></attachment>""")
    two = two.replace("<desc>repro</desc>", "<desc>Created attachment 77</desc>")
    rows = views.drop_attachment_notices(convert(spark, {"101.xml": two}, settings)).orderBy("pos").collect()
    assert [(r.source, r.source_pos) for r in rows] == [("reply", 2), ("reply", 3), ("attachment", 2)]


def test_attachment_notices_match_a_plain_fold(spark):
    """Random threads, and one with thousands of replies and attachments."""
    import random

    from tracklift.operators.bugs import with_timeline

    random.seed(2)
    some_id = lambda: random.choice([None, "x7", "", *map(str, range(0, 130, 3))])
    text = lambda: " ".join(random.choice(["hello", f"Created attachment {some_id()}", "Created attachment 1Created attachment 12", "\n"])
                            for _ in range(random.randint(0, 4)))
    bugs = [([text() for _ in range(random.randint(0, 9))], [(some_id(), text()) for _ in range(random.randint(0, 9))]) for _ in range(150)]
    bugs.append(([f"Created attachment {i}" if i % 2 else "plain" for i in range(3000)], [(str(i), "Attached") for i in range(0, 9000, 3)]))

    def fold(replies, attachments):
        thread = [("reply", i, body) for i, body in enumerate(replies)]
        for i, (name, body) in enumerate(attachments):
            thread = [e for e in thread if f"Created attachment {name}" not in e[2]] + [("attachment", i, body)]
        return [(source, i) for source, i, _ in thread]

    entry = "pos:int,login:string,created_at:timestamp,updated_at:timestamp,body:string"
    rows = [(n, [(i, None, None, None, b) for i, b in enumerate(r)], [(i, None, None, None, b, a) for i, (a, b) in enumerate(atts)])
            for n, (r, atts) in enumerate(bugs)]
    df = spark.createDataFrame(rows, f"n int, replies array<struct<{entry}>>, attachment_comments array<struct<{entry},attachid:string>>")
    got = {r.n: [(e.source, e.source_pos) for e in r.kept] for r in with_timeline(df).select("n", "kept").collect()}
    assert got == {n: fold(*b) for n, b in enumerate(bugs)}


def test_fields_golden(spark, settings):
    links = settings.links
    df = one_column(spark, ["7", "PR7", "https://bugs.lathe.example/show_bug.cgi?id=9",
                            "https://other.example/1", "see mail"])
    out = [r.o for r in df.select(fields.normalize_bug_ref(F.col("t"), links).alias("o")).collect()]
    assert out == ["[PR7](B:7)", "[PR7](B:7)", "[PR9](B:9)", "https://other.example/1", "see mail"]
    ok = [r.o for r in df.select(fields.external_ref_ok(F.col("t"), links).alias("o")).collect()]
    assert ok[3:] == [True, False]
    commits = one_column(spark, ["r254044 abc123,", "454044", "r12345", None])
    got = [r.o for r in commits.select(fields.normalize_commit_refs(F.col("t"), links).alias("o")).collect()]
    assert got == ["[rL254044](S:/254044), [rGabc123](G:/abc123), ", "[rG454044](G:/454044)", "r12345", None]
    times = one_column(spark, ["2021-12-31 20:30:00 -0800", "2020-01-01 00:00:00 +0530",
                               "2021-02-30 00:00:00 +0000", "yesterday"])
    rows = times.select(F.date_format(F.to_utc_timestamp(fields.to_utc(F.col("t")), "America/Los_Angeles"),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("u"),
                        fields.time_ok(F.col("t")).alias("ok")).collect()
    assert [(r.u, r.ok) for r in rows] == [("2022-01-01T04:30:00Z", True), ("2019-12-31T18:30:00Z", False),
                                          (None, False), (None, False)]
    labels = one_column(spark, ["a, b,c", None]).select(fields.label_names(F.col("t")).alias("o")).collect()
    assert [r.o for r in labels] == [["a", "b,c"], []]
    status = spark.createDataFrame([("RESOLVED", "DUPLICATE", "42"), ("RESOLVED", None, None), ("RESOLVED", "DUPLICATE", "7")],
                                   "s string, r string, d string")
    texts = [r.o for r in status.select(fields.status_text(F.col("s"), F.col("r"), F.col("d"), links).alias("o")).collect()]
    assert texts == ["RESOLVED DUPLICATE of [bug 42](B:42)", "RESOLVED", "RESOLVED DUPLICATE of bug 7"]


def test_people(spark, settings):
    conv = parse_bug_xml(scan_bug_exports(exports(spark, {"101.xml": WORKED.replace(
        "<assigned_to>b@t.example</assigned_to>", "<assigned_to/>")})))
    rows = {(r.role, r.pos): (r.login, r.display) for r in views.normalize_people(conv).collect()}
    assert rows[("reporter", 1)] == ("a@t.example", "User A (a@t.example)")
    assert rows[("assigned_to", 1)] == (None, "")
    assert rows[("who", 3)] == ("b@t.example", "b@t.example")
    assert rows[("attacher", 1)] == ("a@t.example", "a@t.example")


def test_attachment_inventory(spark, settings):
    two = WORKED.replace("<thetext>Created attachment 12</thetext>", "<thetext>Created attachment 123 and more</thetext>")
    two = two.replace("</attachment>", """</attachment><attachment><attachid>77</attachid><date>2020-01-01 10:00:00 -0800</date>
    <delta_ts>2020-01-03 09:00:00 -0800</delta_ts><desc>Created attachment 12</desc><filename>b.c</filename>
    <type>text/plain</type><size> 1 </size><attacher>a@t.example</attacher></attachment>""")
    two = two.replace("<desc>repro</desc>", "<desc>Created attachment 77</desc>")
    rows = views.attachment_inventory(convert(spark, {"101.xml": two}, settings)).orderBy("pos").collect()
    # Reply 1 mentions attachment 12's notice (as a prefix of 123) and is folded away;
    # attachment 12's own comment quotes 77's notice, and 77 comes later, so it goes too.
    assert [(r.bug_id, r.pos, r.attachid, r.filename, r.size, r.login, r.announced,
             r.dropped_replies, r.dropped_chars) for r in rows] == [
        (101, 1, "12", "a.c", 9, "a@t.example", False, [1], len("Created attachment 123 and more")),
        (101, 2, "77", "b.c", 1, "a@t.example", True, [], 0)]
    assert str(rows[0].created_at) == str(rows[1].created_at)


def test_reference_patterns_end_like_whole_token_matches(spark, settings):
    # A final newline may precede the end of a token; a carriage return or a Unicode
    # line separator may not.
    values = ["r254044", "r254044\n", "r254044\r", "abc123\u2028", "42", "42\n", "42\r", "PR42\u0085"]
    df = one_column(spark, values).withColumn("i", F.monotonically_increasing_id())
    rows = df.select(
        "i", fields.normalize_commit_ref(F.col("t"), settings.links).alias("c"),
        fields.bug_ref_id(F.col("t"), settings.links).alias("b")).orderBy("i").collect()
    assert [r.c for r in rows[:4]] == ["[rL254044](S:/254044)", "[rL254044](S:/254044)", "r254044\r", "abc123\u2028"]
    assert [r.b for r in rows[4:]] == ["42", "42", None, None]


def test_export_file_names(spark):
    from tracklift.sources.exports import file_id_of

    names = ["12.xml", "012.xml", "12.xml\n", "12 (1).xml", "12.xml.part", "x12.xml", ".xml"]
    df = one_column(spark, names).withColumn("i", F.monotonically_increasing_id())
    got = [r.id for r in df.select("i", file_id_of(F.col("t")).alias("id")).orderBy("i").collect()]
    assert got == [12, 12, None, None, None, None, None]


_ROOT = '<bugzilla version="5" urlbase="u" maintainer="m" exporter="e">'


@pytest.mark.parametrize("xml, ok", [
    (f"{_ROOT}<bug><t>x</t></bug></bugzilla>", True),
    (f'{_ROOT}<bug><t><![CDATA[<bug id="7">]]></t></bug></bugzilla>', True),
    (f"{_ROOT}<bug><t><![CDATA[</bug></bugzilla>]]></t></bug></bugzilla>", True),
    (f'<?xml version="1.0"?>\n<!DOCTYPE bugzilla SYSTEM "d">\n{_ROOT}\n <bug>\n<t>x</t>\n </bug>\n\n</bugzilla>\n', True),
    (f"{_ROOT}<bug><t>x</t></bug></bugzilla><!-- <bug></bug></bugzilla> -->", True),
    (f"{_ROOT}<!-- <bug > --><bug><t>x</t></bug></bugzilla>\n", True),
    ("<bugzilla version='5' urlbase='a>b' maintainer='m' exporter='e'><bug><t>x</t></bug></bugzilla>", True),
    (f"{_ROOT}<bug><t>x</t></bug><note>y</note></bugzilla>", False),
    (f"{_ROOT}<note>y</note><bug><t>x</t></bug></bugzilla>", False),
    (f"{_ROOT}<bug><t>x</t></bug></bugzilla><more/>", False),
    (f"{_ROOT}<bug><t>x</t></bug><bug><t>y</t></bug></bugzilla>", False),
    ("<bugzilla version='5'><bug><t>x</t></bug></bugzilla>", False),
])
def test_envelope(spark, xml, ok):
    from tracklift.operators.bugs import envelope_ok

    df = spark.createDataFrame([(xml,)], "xml string")
    assert df.select(envelope_ok(F.col("xml"), F.lit(True))).first()[0] is ok
