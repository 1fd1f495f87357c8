"""Restarting the export crawl: which bug ids still have no usable export file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklift.operators.bugs import rule_failures
from tracklift.operators.sequence import number_in_order
from tracklift.sources.exports import STATUS_XML_SCHEMA, parse_xml


def crawled_ids(raw: DataFrame) -> DataFrame:
    """(``bug_id``, ``done``) for each id that has a file.

    ``raw`` are scanned exports with ``status_code``. An id is done when one of its files
    was fetched with status 200 and holds a whole document in the expected envelope. The
    answer that a bug does not exist is such a document; a cut-off file, an error page or
    an export made without a login is not.
    """
    fetched = raw.where(F.col("file_id").isNotNull()).select(
        "file_id", F.when(F.col("status_code") == 200, F.col("xml")).alias("xml"))
    parsed = parse_xml(fetched, STATUS_XML_SCHEMA).withColumn("corrupt", F.col("doc")["_corrupt_record"])
    broken = rule_failures()
    usable = F.col("xml").isNotNull() & ~broken["well_formed"] & ~broken["envelope"]
    return parsed.select(F.col("file_id").alias("bug_id"), usable.alias("done")).groupBy("bug_id").agg(F.max("done").alias("done"))


def unfinished_ranges(crawled: DataFrame, path: str, first: int = 1, last: int | None = None) -> DataFrame:
    """Longest runs of ids from ``first`` to ``last`` that are not done, and how many have a file.

    ``last`` is the highest id with a file unless given. A run lies between two ids that
    are done and follow each other, so the work depends on the number of files and not on
    how wide the gaps are. Both are found by numbering the ids in order and an equi-join
    on the number; ``path`` holds the intermediate tables, so ``crawled`` should be stored.
    """
    if last is None:
        last = crawled.agg(F.max("bug_id")).first()[0]
        last = first - 1 if last is None else last
    # The place before the range counts as done, so the first run has a start.
    edge = crawled.sparkSession.range(1).select(F.lit(first - 1).cast("bigint").alias("bug_id"), F.lit(True).alias("done"))
    ids = crawled.where(F.col("bug_id").between(first, last)).unionByName(edge)
    numbered = number_in_order(ids, "bug_id", 0, f"{path}/ids")
    total = numbered.count()
    done = number_in_order(numbered.where("done"), "bug_id", 0, f"{path}/done", "k")
    following = done.select((F.col("k") - 1).alias("k"), (F.col("bug_id") - 1).alias("end"), F.col("n").alias("end_n"))
    return (done.join(following, "k", "left")
            .withColumns({"end": F.coalesce("end", F.lit(last)), "end_n": F.coalesce("end_n", F.lit(total))})
            .where(F.col("bug_id") < F.col("end"))
            .select((F.col("bug_id") + 1).alias("first_id"), F.col("end").cast("bigint").alias("last_id"),
                    (F.col("end_n") - F.col("n") - 1).cast("bigint").alias("failed")))
