"""Landed bug exports: scanning, the missing-bug split and XML parsing.

An export is one XML document per bug, landed either as rows of a table
(``file_name``, ``xml``, ...) or as ``<id>.xml`` files in a folder. Both become the
same ``raw`` relation: ``file_id``, ``file_name``, ``xml``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PERSON = "STRUCT<_VALUE: STRING, _name: STRING>"

# What the parser reads from an export; attachment data is left out on purpose.
BUG_XML_SCHEMA = f"""
_exporter STRING, _maintainer STRING, _urlbase STRING, _version STRING,
bug STRUCT<
  bug_id: STRING, short_desc: STRING, creation_ts: STRING, delta_ts: STRING,
  bug_status: STRING, resolution: STRING, dup_id: STRING, everconfirmed: STRING,
  priority: STRING, bug_severity: STRING, version: STRING,
  rep_platform: STRING, op_sys: STRING, keywords: STRING, cf_fixed_by_commits: STRING,
  reporter: {_PERSON}, assigned_to: {_PERSON},
  cc: ARRAY<STRING>, blocked: ARRAY<STRING>, dependson: ARRAY<STRING>, see_also: ARRAY<STRING>,
  long_desc: ARRAY<STRUCT<who: {_PERSON}, bug_when: STRING, thetext: STRING>>,
  attachment: ARRAY<STRUCT<attachid: STRING, date: STRING, delta_ts: STRING, desc: STRING,
    filename: STRING, type: STRING, size: STRING, attacher: {_PERSON}>>>,
_corrupt_record STRING
"""

# The fields the labelling jobs need; a narrow schema keeps the parser from
# materialising comment threads it would throw away.
STATUS_XML_SCHEMA = """
_exporter STRING, _maintainer STRING, _urlbase STRING, _version STRING,
bug STRUCT<bug_id: STRING, bug_status: STRING, everconfirmed: STRING>,
_corrupt_record STRING
"""

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "nullValue": "",
    "ignoreSurroundingSpaces": "true",
}

# A landed export file name: ASCII digits then exactly ".xml".
EXPORT_FILE_NAME = r"^([0-9]+)\.xml\z"


def file_id_of(file_name: Column, pattern: str = EXPORT_FILE_NAME) -> Column:
    """The numeric id a file name carries, or null when the name is not ``<digits>.xml``."""
    return F.when(file_name.rlike(pattern),
                  F.regexp_extract(file_name, pattern, 1).try_cast("bigint"))


def scan_bug_exports(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per landed export: ``file_id`` from the name, ``file_name``, NUL-free ``xml``.

    ``keep`` names landed columns (such as ``fetched_at``) carried along unchanged.
    """
    return exports.select(
        file_id_of(F.col("file_name")).alias("file_id"),
        F.col("file_name"),
        F.replace(F.col("xml"), F.lit("\u0000"), F.lit("")).alias("xml"),
        *keep,
    )


def read_bug_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``*.xml`` export files, one whole document per row."""
    files = (spark.read.text(path, wholetext=True, pathGlobFilter="*.xml")
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("xml")))
    return scan_bug_exports(files)


def is_missing(xml: Column) -> Column:
    """An export without ``short_desc`` is a stub for a bug that could not be exported."""
    return ~xml.contains("short_desc")


def split_missing_bugs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): exports with and without ``short_desc``, each unchanged."""
    return raw.where(~is_missing(F.col("xml"))), raw.where(is_missing(F.col("xml")))


def parse_xml(raw: DataFrame, schema: str = BUG_XML_SCHEMA) -> DataFrame:
    """Add the parsed document as struct column ``doc``.

    The parse sits in a generator so that filters on parsed fields cannot be pushed
    below it and re-run the parser once per predicate.
    """
    parsed = F.from_xml(F.col("xml"), schema, XML_OPTIONS)
    return raw.select("*", F.explode(F.array(parsed)).alias("doc"))


def _login(p: Column) -> Column:
    return p["_VALUE"]


def _name(p: Column) -> Column:
    return p["_name"]


def _empty_if_null(arr: Column, ok: Column, element: str) -> Column:
    return F.when(ok, F.coalesce(arr, F.array().cast(f"array<{element}>")))


LONG_DESC_TYPE = "struct<who:string,who_name:string,bug_when:string,thetext:string>"
ATTACHMENT_TYPE = ("struct<attachid:string,date:string,delta_ts:string,desc:string,filename:string,"
                   "type:string,size:string,attacher:string,attacher_name:string>")


def flatten_bug(parsed: DataFrame) -> DataFrame:
    """Flat bug columns from ``doc``: people split into login and name, arrays never null.

    A document that did not parse keeps nulls in every bug column and its text in
    ``corrupt``.
    """
    doc = F.col("doc")
    bug = doc["bug"]
    ok = doc["_corrupt_record"].isNull()

    def leaf(name: str) -> Column:
        return F.when(ok, bug[name])

    long_desc = F.transform(bug["long_desc"], lambda c: F.struct(
        _login(c["who"]).alias("who"), _name(c["who"]).alias("who_name"),
        c["bug_when"].alias("bug_when"), c["thetext"].alias("thetext")))
    attachment = F.transform(bug["attachment"], lambda a: F.struct(
        a["attachid"].alias("attachid"), a["date"].alias("date"), a["delta_ts"].alias("delta_ts"),
        a["desc"].alias("desc"), a["filename"].alias("filename"), a["type"].alias("type"),
        a["size"].alias("size"), _login(a["attacher"]).alias("attacher"),
        _name(a["attacher"]).alias("attacher_name")))
    keep = [c for c in parsed.columns if c != "doc"]
    return parsed.select(
        *keep,
        F.when(ok, doc["_exporter"]).alias("exporter"),
        F.when(ok, doc["_maintainer"]).alias("maintainer"),
        F.when(ok, doc["_urlbase"]).alias("urlbase"),
        F.when(ok, doc["_version"]).alias("version"),
        *[leaf(n).alias(n) for n in (
            "bug_id", "short_desc", "creation_ts", "delta_ts", "bug_status", "resolution",
            "dup_id", "everconfirmed", "priority", "bug_severity")],
        leaf("version").alias("bug_version"),
        *[leaf(n).alias(n) for n in ("rep_platform", "op_sys", "keywords", "cf_fixed_by_commits")],
        F.when(ok, _login(bug["reporter"])).alias("reporter"),
        F.when(ok, _name(bug["reporter"])).alias("reporter_name"),
        F.when(ok, _login(bug["assigned_to"])).alias("assigned_to"),
        F.when(ok, _name(bug["assigned_to"])).alias("assigned_to_name"),
        *[_empty_if_null(bug[n], ok, "string").alias(n) for n in ("cc", "blocked", "dependson", "see_also")],
        _empty_if_null(long_desc, ok, LONG_DESC_TYPE).alias("long_desc"),
        _empty_if_null(attachment, ok, ATTACHMENT_TYPE).alias("attachment"),
        doc["_corrupt_record"].alias("corrupt"),
    )


PARSED_COLUMNS = (
    "file_id", "exporter", "maintainer", "urlbase", "version", "bug_id", "short_desc",
    "creation_ts", "delta_ts", "bug_status", "resolution", "dup_id", "everconfirmed", "priority",
    "bug_severity", "bug_version", "rep_platform", "op_sys", "keywords", "cf_fixed_by_commits",
    "reporter", "reporter_name", "assigned_to", "assigned_to_name", "cc", "blocked", "dependson",
    "see_also", "long_desc", "attachment", "corrupt",
)


def parse_bug_xml(raw: DataFrame) -> DataFrame:
    """Typed bug rows for the exports that are not missing (see ``PARSED_COLUMNS``).

    Carries ``file_name`` and ``xml`` along for envelope checks and reporting.
    """
    kept, _ = split_missing_bugs(raw)
    return flatten_bug(parse_xml(kept))


def parse_bug_status(raw: DataFrame) -> DataFrame:
    """The few parsed fields the labelling jobs read, with the same null rules."""
    kept, _ = split_missing_bugs(raw)
    doc = F.col("doc")
    ok = doc["_corrupt_record"].isNull()
    return parse_xml(kept, STATUS_XML_SCHEMA).select(
        "file_id", "file_name", "xml",
        F.when(ok, doc["bug"]["bug_id"]).alias("bug_id"),
        F.when(ok, doc["bug"]["bug_status"]).alias("bug_status"),
        F.when(ok, doc["bug"]["everconfirmed"]).alias("everconfirmed"),
        doc["_corrupt_record"].alias("corrupt"),
    )


# DuckDB statements of the scans above, over the landed table ``bug_exports``.
SCANNED_EXPORTS_SQL = r"""
SELECT CASE WHEN regexp_matches(file_name, '^[0-9]+\.xml$')
            THEN TRY_CAST(regexp_extract(file_name, '^([0-9]+)\.xml$', 1) AS BIGINT) END AS file_id,
       file_name,
       replace(xml, chr(0), '') AS xml
FROM bug_exports
"""

MISSING_EXPORTS_SQL = """
SELECT file_name, NOT contains(xml, 'short_desc') AS missing FROM bug_exports
"""

NUMBERED_EXPORTS_SQL = r"""
SELECT TRY_CAST(regexp_extract(file_name, '^([0-9]+)\.xml$', 1) AS BIGINT) AS file_id, file_name
FROM bug_exports
WHERE regexp_matches(file_name, '^[0-9]+\.xml$')
"""

EXPORTS_IN_ID_ORDER_SQL = r"""
SELECT TRY_CAST(regexp_extract(file_name, '^([0-9]+)\.xml$', 1) AS BIGINT) AS seq, file_name
FROM bug_exports
WHERE regexp_matches(file_name, '^[0-9]+\.xml$')
ORDER BY seq
"""
