import json

from tracklift.plans.retarget import linked_texts, retarget_bug_links

BUG = "https://bugs.lathe.example/show_bug.cgi?id="
NEW = "https://forge.example/lathe/lathe/issues/"


def links_table(spark, targets):
    """Made-up redirects from bugs to issue numbers; one of them is recorded twice."""
    archive = "https://forge.example/lathe-archive/bugs/issues/"
    rows = [r for bug, number in targets.items() for r in (
        (f"https://go.lathe.example/PR{bug}", 301, f"{archive}{bug}"), (f"{archive}{bug}", 302, f"{NEW}{number}"))]
    return spark.createDataFrame(rows + rows[:2], "url string, status_code int, location string")


def test_links_are_replaced_in_place(spark):
    old = "http://lathe.example/bugs/show_bug.cgi?id="
    cases = {   # made-up texts: what each becomes, and the number of links replaced
        f"see {BUG}7.": (f"see {NEW}407.", 1),
        f"\U0001f600 {BUG}7 {old}007,{BUG}12\r\n{BUG}7": (f"\U0001f600 {NEW}407 {NEW}407,{NEW}512\r\n{NEW}407", 4),
        f"| Bugzilla Link | {BUG}7 |\n| Bugzilla Link {BUG}7": None,
        f"a\n| Bugzilla Link | {BUG}7 |\n | Bugzilla Link {BUG}12": (f"a\n| Bugzilla Link | {BUG}7 |\n | Bugzilla Link {NEW}512", 1),
        f"{BUG}7#c3 {BUG}12&ctype=xml {BUG}77 {BUG}99999999999999999999": None,
        f"{BUG.upper()}7 {BUG}": None,
        f"({BUG}12)({BUG}77)": (f"({NEW}512)({BUG}77)", 1),
        "": None,
    }
    rows = [(1, i, text) for i, text in enumerate(cases)] + [(2, None, f"{BUG}7")]
    texts = spark.createDataFrame(rows, "number bigint, comment_id bigint, body string")
    got = {(r.number, r.comment_id): r for r in retarget_bug_links(texts, links_table(spark, {7: 407, 12: 512})).collect()}
    expected = {(1, i): out for i, out in enumerate(cases.values()) if out} | {(2, None): (f"{NEW}407", 1)}
    assert {k: (r.body, r.links) for k, r in got.items()} == expected
    assert got[1, 0].path == "/repos/lathe/lathe/issues/comments/0"
    assert got[2, None].path == "/repos/lathe/lathe/issues/2"
