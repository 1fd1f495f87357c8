"""Personal data in texts, found by patterns and by boosted trees over loose candidates.

Four strict patterns give spans that always count. Around them, several loose generators
propose runs, which may overlap, that could be a number or address somebody can be reached,
charged or identified by. Gradient-boosted trees score each candidate by its format and what
stands around it, and candidates above a calibrated threshold are reported as well. The trees
learn from invented data in many formats, and from harmless look-alikes, set into texts of
the corpus. Everything runs as column
expressions: spans stay in arrays inside their row, and the fitted trees become CASE
expressions, so a scan needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order used for spans that start at the same place.
KINDS = ("email", "ip", "card", "phone", "contact")

_LOCAL = "[A-Za-z0-9._%+-]"
# Each pattern finds the leftmost, longest match at every place. The look-behinds and
# possessive repeats only spare the engine hopeless starts in very long runs.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_EDGE, _STOP = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
_AT = r"(?:\x20?(?:@|[(\[{<]\x20?(?i:at)\x20?[)\]}>])\x20?|\x20(?i:at)\x20)"
_DOT = r"(?:\.|\x20?[(\[{<]\x20?(?i:dot)\x20?[)\]}>]\x20?|\x20(?i:dot)\x20)"
GENERATORS = (
    rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    rf"{_EDGE}[+(]?[0-9](?:[\x20().:/_-]{{0,2}}+[0-9]){{6,40}}+{_STOP}",            # numbers in a row
    rf"{_EDGE}[+(]?[0-9](?:[().:/_-]{{0,2}}+[0-9]){{6,40}}+{_STOP}",                # one number without blanks
    rf"{_EDGE}\(?[0-9]{{2,5}}\)?[\x20./-]{{0,2}}[0-9]{{3,4}}[\x20./-]?[0-9]{{3,4}}{_STOP}",   # area code and number
    rf"{_EDGE}[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[0-9]{{1,3}})?{_STOP}",    # bank accounts
    rf"{_EDGE}(?:[A-Z]{{1,3}}[0-9]{{6,9}}[A-Z]?|[0-9]{{7,9}}-?[A-Z]){_STOP}",       # papers
)
_CUES = r"(?i)\b(phone|tel|call|mobile|fax|contact|card|account|iban|ssn|passport|licen[cs]e|id|mail|e-mail|address|reach|text|write)\b"
_OTHER_CUES = r"(?i)\b(order|ticket|invoice|part|item|version|isbn|build|serial|total|about|page|on|since|revision|section)\b"

# Formats to learn from: # is a digit, ^ a capital and ~ a small letter.
_PHONES = ("(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "0## ########", "0### ######", "0## #### ####",
           "(0##) ####-####", "0# ## ## ## ##", "0###/######", "1-###-###-####")
_MAILS = ("~~~~ (at) ~~~~~.com", "~~~.~~~~~ [at] ~~~~~~.org", "~~~~~(at)~~~~.~~", "~~~~ at ~~~~~~ dot com", "~~~~~ [at] ~~~~ [dot] ~~~",
          "~~~~~~ @ ~~~~~.com", "~~~##(at)~~~~~~.net")
_IDS = ("###-##-####", "^^## #### #### #### #### ##", "^^####################", "^^##^^^^##############", "^^## ^^^^ #### #### #### ##")
_PAPERS = ("^########", "^^#######", "########^", "#########", "^#######^")
_HARMLESS = ("20##-0#-1#", "1#/0#/20##", "1#.0#.19##", "20##-0#-1# 1#:2#:3#", "20##0#1#", "17########", "17###########", "#######", "########",
             "#.#.###.####", "##.##.#####", "978-#-##-######-#", "978##########", "### ### ###", "#### #### #### ####", "################",
             "19## 19## 20##", "1###-1###", "#.########", "##.######", "3##.4##.5##.6##", "## ## ## ## ## ##", "# # # # # # # # #",
             "###:###:###", "####/####/##", "^#######", "^^######", "^^^########", "^^##^^^^####", "~~~@#.#.#", "~~~~~@#.##.#", "####-####-####", "#####_#####")
_INTRODUCED = ("phone: ", "call ", "tel. ", "mobile ", "contact ", "reach me: ")
_EXAMPLES = [(cue, form, personal) for cues, forms, personal in (
    (("", *_INTRODUCED), _PHONES, 1), (("", "mail ", "write to ", "contact: "), _MAILS, 1), (("", "account ", "SSN ", "IBAN: "), _IDS, 1),
    (("passport ", "ID: ", "license "), _PAPERS, 1),
    (("", "", "order ", "ticket ", "part ", "version ", "ISBN ", "total ", "on "), _HARMLESS, 0)) for form in forms for cue in cues]


_SPAN = "struct<start:int,end:int,match:string>"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, add) -> Column:
    """Running results of ``add`` over an array of whole numbers from 0 on.

    Each step of a fold copies what it has gathered, so the array is walked in runs of about
    the square root of its length, each from the result of the runs before it.
    """
    def walk(part: Column, start: Column) -> Column:
        first = F.struct(start.alias("now"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, first, lambda s, x: _bind(add(s["now"], x), lambda now: F.struct(now.alias("now"), F.array_append(s["all"], now).alias("all"))),
                           lambda s: s["all"])

    def by_runs(values: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
        runs = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.slice(values, i * size + 1, size))
        totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), add))
        starts = F.concat(F.array(F.lit(0)), walk(totals, F.lit(0)))
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), size), walk))

    return _bind(values, by_runs)


def _spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) for every match, counted in characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
        return F.zip_with(_running(steps, lambda a, b: a + b), matches, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    return _bind(matches, lambda m: F.when(F.size(m) == 0, F.array().cast(f"array<{_SPAN}>")).otherwise(placed(m)))


def _uncovered(spans: Column, others: Column, by_each_other: bool = False) -> Column:
    """``spans`` in order, each once, without those that lie inside one of ``others``.

    With ``by_each_other``, spans inside another one of their own go as well.
    """
    entry = lambda own, match: lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), F.lit(own).alias("own"), match(s).alias("match"))
    line = F.array_sort(F.concat(F.transform(others, entry(0, lambda s: F.lit(""))), F.transform(spans, entry(1, lambda s: s["match"]))))

    def keep(line: Column) -> Column:
        # In this order a span lies inside another if one before it ends no sooner.
        ends = F.transform(line, lambda x: F.when((x["own"] == 0) | F.lit(by_each_other), -x["back"]).otherwise(0))
        new = lambda x, i: (i == 0) | ((F.get(line, i - 1)["start"] != x["start"]) | (F.get(line, i - 1)["back"] != x["back"]))
        return _bind(_running(ends, lambda a, b: F.greatest(a, b)), lambda reach: F.filter(
            line, lambda x, i: (x["own"] == 1) & new(x, i) & ((i == 0) | (F.get(reach, i - 1) < -x["back"]))))

    return F.transform(_bind(line, keep), lambda x: F.struct(x["start"].alias("start"), (-x["back"]).alias("end"), x["match"].alias("match")))


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0),
                       lambda total, n: total + F.coalesce(n, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(match, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & passes_luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of one strict pattern; texts that cannot have any skip the search."""
    gate = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, F.rlike(text, F.lit("[0-9][\x20.-]?[0-9]")))
    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(gate, F.filter(_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"]))).otherwise(none)


_PAGE = 256


def _pages(text: Column) -> Column:
    """The text in pieces of ``_PAGE`` characters, so that looking at a place does not count from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))


def _features(pages: Column, span: Column) -> dict[str, Column]:
    """Format and context of a candidate, as numbers. ``pages`` are those of its text."""
    match = span["match"]
    page = F.floor(span["start"] / _PAGE).cast("int")
    near = F.concat(F.coalesce(F.get(pages, page - 1), F.lit("")), F.coalesce(F.get(pages, page), F.lit("")))
    at = span["start"] - F.greatest(F.lit(0), page - 1) * _PAGE
    before = F.substring(near, F.greatest(F.lit(1), at - 23), F.least(F.lit(24), at))
    count = lambda pattern: F.length(F.regexp_replace(match, f"[^{pattern}]", ""))
    return {
        "length": F.length(match), "digits": count("0-9"), "dots": count("."), "dashes": count("-"), "blanks": count("\\x20"),
        "brackets": count("()"), "colons": count(":/"), "letters": count("A-Za-z"), "ats": count("@"),
        "plus": F.startswith(match, F.lit("+")).cast("int"),
        "check_digit": (F.length(_digits(match)).between(12, 19) & passes_luhn(_digits(match))).cast("int"),
        "capitals": count("A-Z"), "groups": F.size(F.split(match, "[^A-Za-z0-9]+")),
        "first": F.length(F.regexp_extract(match, "^[^A-Za-z0-9]*([A-Za-z0-9]+)", 1)),
        "last": F.length(F.regexp_extract(match, "([A-Za-z0-9]+)$", 1)),
        "zero": F.rlike(match, F.lit(r"^\(?0")).cast("int"), "year": F.rlike(match, F.lit(r"\b(19|20)[0-9]{2}(\b|[01][0-9][0-3][0-9]\b)")).cast("int"),
        "cue": F.rlike(before, F.lit(_CUES)).cast("int"), "other_cue": F.rlike(before, F.lit(_OTHER_CUES)).cast("int"),
        "glued": F.rlike(before, F.lit("[A-Za-z0-9_/=#-]$")).cast("int"),
    }


@dataclass(frozen=True)
class ContactModel:
    """Fitted trees as an SQL expression over the feature names, and the threshold for reporting."""

    margin: str
    threshold: float


def _tree(node, names: list[str]) -> str:
    if node.numDescendants() == 0:
        return repr(float(node.prediction()))
    name, limit = names[node.split().featureIndex()], float(node.split().threshold())
    return f"CASE WHEN f.{name} <= {limit!r} THEN {_tree(node.leftChild(), names)} ELSE {_tree(node.rightChild(), names)} END"


def _candidates(text: Column, known: Column) -> Column:
    """Distinct spans of all generators that lie in no ``known`` span; they may overlap."""
    return F.when(F.rlike(text, F.lit(r"(?i)@|[(\[{<\x20]at[)\]}>\x20]|[0-9][^A-Za-z]{0,2}[0-9]")),
                  _uncovered(F.concat(*[_spans(text, g) for g in GENERATORS]), known)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _filled(form: Column, seed: Column) -> Column:
    """A format with its placeholders replaced by digits and letters that ``seed`` decides."""
    def one(c: Column, i: Column) -> Column:
        n = F.pmod(F.xxhash64(seed, i), F.lit(260))
        return (F.when(c == "#", (n % 10).cast("string")).when(c == "^", F.char(65 + n % 26))
                .when(c == "~", F.char(97 + n % 26)).otherwise(c))

    return F.array_join(F.transform(F.split(form, ""), one), "")


def train_contact_model(docs: DataFrame, max_rows: int = 20_000, precision: float = 0.99, trees: int = 15,
                        text_col: str = "text") -> ContactModel | None:
    """Fit the trees on examples set into at most about ``max_rows`` texts, picked by a hash.

    A candidate counts as personal if it is exactly an inserted piece of personal data.
    Parts of one and look-alikes do not count; what the texts hold themselves is not used. The
    threshold is the lowest score at which the held-out quarter of the sample reaches
    ``precision``. None if there are no texts.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    n = texts.count()
    share = min(1.0, max_rows / max(1, n))
    part = F.pmod(F.xxhash64(F.lit("contact"), "text"), F.lit(1_000_003))
    sample = texts.where(part < share * 1_000_003).distinct().withColumn("fold", F.pmod(F.hash("text"), F.lit(4)))
    examples = F.array(*[F.struct(F.lit(c).alias("cue"), F.lit(f).alias("form"), F.lit(p).alias("personal")) for c, f, p in _EXAMPLES])
    # Few texts take many examples each, so that every format is seen often.
    each = max(3, min(len(_EXAMPLES), 40_000 // max(1, n)))
    placed = (sample.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(each)))).withColumn("h", F.xxhash64("text", "i"))
              .withColumn("e", F.element_at(examples, (F.pmod("h", F.lit(len(_EXAMPLES))) + 1).cast("int")))
              .withColumn("at", (F.pmod(F.xxhash64("h"), F.length("text") + 1) + 1).cast("int"))
              .withColumn("before", F.concat(F.substring("text", F.col("at"), F.lit(40)), F.lit(" "), F.col("e.cue")))
              .withColumn("value", _filled(F.col("e.form"), F.col("h")))
              .select("fold", "e.personal", F.length("before").alias("from"), (F.length("before") + F.length("value")).alias("to"),
                      F.concat("before", "value", F.lit(" "), F.substring("text", F.col("at") + 40, F.lit(40))).alias("text")))
    found = (placed.withColumn("span", F.explode(_candidates(F.col("text"), F.array().cast(f"array<{_SPAN}>"))))
             .where((F.col("span.start") < F.col("to")) & (F.col("span.end") > F.col("from"))))
    features = _features(_pages(F.col("text")), F.col("span"))
    exact = (F.col("span.start") == F.col("from")) & (F.col("span.end") == F.col("to"))
    rows = found.select(*[c.cast("double").alias(k) for k, c in features.items()], "fold",
                        (exact & (F.col("personal") == 1)).cast("double").alias("label")).cache()
    try:
        if rows.where("fold > 0").select("label").distinct().count() < 2:
            return None
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=5, seed=1).fit(assembler.transform(rows.where("fold > 0")))
        margin = " + ".join(f"{w!r} * ({_tree(t._call_java('rootNode'), list(features))})" for t, w in zip(model.trees, model.treeWeights))
        held = rows.where("fold = 0").select(F.struct(*features).alias("f"), "label").select(
            F.round(F.expr(margin), 2).alias("score"), "label").groupBy("score").agg(F.sum("label"), F.count("*")).collect()
    finally:
        rows.unpersist()
    right = total = 0.0
    threshold = float("inf")
    for score, positive, size in sorted(held, reverse=True):
        right, total = right + positive, total + size
        if right / total >= precision and score > 0:
            threshold = score
    return ContactModel(margin, threshold)


def find_personal_data(docs: DataFrame, model: ContactModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts by kind, all spans, and a digest of the strict ones.

    Spans are ``kind:start:end`` in characters, end exclusive, by start and then kind. A
    candidate of the trees is reported as ``contact`` unless a strict span or another such
    candidate covers it. A null text counts as empty and has none. Repeated rows each give a row; other columns
    are ignored.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns({k: pattern_spans(text, k) for k in PATTERNS})
    ordered = lambda kind, spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    rows = rows.withColumn("base", F.array_sort(F.concat(*[ordered(k, F.col(k)) for k in PATTERNS])))
    more = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    if model and model.threshold < float("inf"):
        scored = _bind(_pages(text), lambda pages: F.transform(_candidates(text, F.col("base")), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.struct(*[c.cast("double").alias(k) for k, c in _features(pages, s).items()]).alias("f"))))
        rows = rows.withColumn("scored", scored)
        chosen = F.expr(f"transform(filter(scored, s -> {model.margin.replace('f.', 's.f.')} >= {model.threshold!r}), "
                        "s -> struct(s.start as start, s.end as end, '' as match))")
        rows = rows.withColumn("chosen", chosen)
        more = ordered("contact", _uncovered(F.col("chosen"), F.array().cast(f"array<{_SPAN}>"), by_each_other=True))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    return rows.withColumn("more", more).select(
        F.col("id").alias(id_col), *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(shown(F.col("base")), 256).alias("base_sha256"), shown(F.array_sort(F.concat("base", "more"))).alias("spans"),
        F.size("more").cast("long").alias("n_contact"))
