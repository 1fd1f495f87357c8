"""How filters interact: what each removes, alone and after others, in every order.

Filters that overlap hide each other. A filter applied late looks harmless because an
earlier one took its documents, and the first one gets the blame for all of them. The
audit applies the filters in every possible order and adds up who removes what.

A document matters only through the set of filters it fails, so the corpus shrinks to a
small table of cells: one for each part of the corpus and set of failed filters. Each cell
is folded along every order by SQL's higher-order functions, and the results of a part's
cells are added up element by element. No step holds more than one document's words or
one part's cells.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2

# What each filter rejects, from the lowest bit of a failure mask on. A letter names it.
FILTERS = {
    "A": "too few words",
    "B": "too few distinct words",
    "C": "too many capital letters",
    "D": "markup characters",
    "E": "a copy of a text with a smaller id",
}
ORDERS = ["".join(p) for p in permutations(FILTERS)]
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Mask of the filters A to D that a text fails; null is empty."""
    some = F.coalesce(text, F.lit(""))
    # A one-element array holds the words, so that they are split once and read three times.
    words = F.array(F.array_remove(F.split(some, r"[\x20\x09-\x0D]+"), ""))
    by_words = F.transform(words, lambda w: (
        F.when(F.size(w) < MIN_WORDS, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < MIN_DISTINCT_PERCENT * F.size(w), 2).otherwise(0)))[0]
    capitals = 100 * F.regexp_count(some, F.lit("[A-Z]")).cast("long") > MAX_CAPITALS_PERCENT * F.length(some)
    return by_words + F.when(capitals, 4).otherwise(0) + F.when(some.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of documents, good ones and toxic ones for each ``part`` and failure ``mask``.

    Copies are found by a 256-bit digest. Rows with equal text fail A to D alike, so they are
    counted before they meet; a text of which the corpus is full is one row for each task,
    part and pair of labels.
    """
    facts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("text"), text_failures(F.col(text_col)).alias("mask"))
    flags = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kind = ["text", "part", "mask", "good", "toxic"]
    rows = facts.join(flags, "id", "left").fillna(False, ["good", "toxic"]).groupBy("id", *kind).agg(F.count("*").alias("n"))
    # A row without an id has no smaller one before it and comes before no other.
    alike = rows.groupBy(*kind, F.col("id").isNull().alias("no_id")).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    least = F.expr("min(if(no_id, null, first.id)) over (partition by text)")
    originals = F.when(F.col("no_id"), F.col("n")).when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = alike.withColumn("least", least).withColumn("originals", originals).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("mask"), F.col("originals").alias("n")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))))
    count = lambda flag: F.sum(F.when(flag, F.col("n")).otherwise(0))
    return split.groupBy("part", "mask").agg(F.sum("n").alias("n"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))


def _fold(cell: Column, order: Column) -> Column:
    """What each step of one order does to a cell, as an array of one struct for each step."""
    def step(state: Column, i: Column) -> Column:
        bit = F.ascii(F.substr(order, i, F.lit(1))) - ord("A")
        fails = F.getbit(cell["mask"], bit).cast("long")
        here = fails * state["left"]
        left = state["left"] - here
        return F.struct(left.alias("left"), F.array_append(state["steps"], F.struct(
            (left * cell["n"]).alias("kept"), (here * cell["n"]).alias("removed"), ((fails - here) * cell["n"]).alias("redundant"),
            F.when(cell["mask"] == F.expr("1L") * F.power(F.lit(2), bit), cell["n"]).otherwise(0).alias("unique_fails"),
            (here * cell["good"]).alias("good_lost"), (here * cell["toxic"]).alias("toxic_lost"))).alias("steps"))

    steps = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in _COUNTS)}>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), F.struct(F.lit(1).cast("long").alias("left"), steps.alias("steps")),
                       step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per part of the corpus, order of the filters and step in that order.

    ``filter_order`` spells the order with the letters of ``FILTERS``. The step's filter
    leaves ``kept`` documents and removes ``removed``; ``redundant`` ones fail it too but
    were gone already, and ``unique_fails`` fail nothing else. ``good_lost`` and
    ``toxic_lost`` are the removed ones that ``labels`` marks with quality 1 and toxic 1.
    ``shapley`` is what the filter removes in all orders together.

    A null part counts as the part ''. A null text is empty. A repeated row counts each
    time, and is no copy of itself. Rows without an id are nobody's copies. If an id has
    several labels, any 1 counts. No documents give no rows.
    """
    cells = failure_cells(docs, labels, F.col(part_col), id_col, text_col)
    # At most one cell for each of the 32 masks.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    orders = F.lit(ORDERS)
    along = lambda cell: F.flatten(F.transform(orders, lambda order: _fold(cell, order)))
    nothing = F.transform(F.sequence(F.lit(1), F.lit(len(ORDERS) * len(FILTERS))), lambda i: F.struct(*[F.lit(0).cast("long").alias(c) for c in _COUNTS]))
    add = lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in _COUNTS])
    summed = parts.select("part", F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, along(cell), add)).alias("steps"))
    rows = summed.select("part", F.posexplode("steps").alias("at", "step")).select(
        "part", F.element_at(orders, F.expr(f"int(at div {len(FILTERS)} + 1)")).alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"), "step.*")
    share = F.expr("sum(removed) over (partition by part, substr(filter_order, step, 1))")
    return rows.withColumn("shapley", share)


# The same audit for DuckDB, over the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(CAST(source AS VARCHAR), '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), fails AS (
    SELECT part, d.doc_id,
           [len(w) < 200,
            100 * len(list_distinct(w)) < 50 * len(w),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            d.doc_id > min(d.doc_id) OVER (PARTITION BY text)] AS f,
           coalesce(l.good, 0) AS good, coalesce(l.toxic, 0) AS toxic
    FROM words d LEFT JOIN (
        SELECT doc_id, max(CAST(quality = 1 AS INT)) AS good, max(CAST(toxic = 1 AS INT)) AS toxic FROM labels GROUP BY doc_id
    ) l USING (doc_id)
), cells AS (
    SELECT part, f, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM fails GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, list_transform(range(1, step), lambda i: ascii(filter_order[i]) - 64) AS earlier,
           ascii(filter_order[step]) - 64 AS this
    FROM orders, unnest([1, 2, 3, 4, 5]) AS s(step)
), seen AS (
    SELECT part, filter_order, step, this, n, good, toxic, f[this] AS failed,
           len(list_filter(earlier, lambda i: f[i])) > 0 AS gone, len(list_filter(f, lambda x: x)) = 1 AS alone
    FROM cells, steps
), counts AS (
    SELECT part, filter_order, step, this,
           sum(n) FILTER (NOT gone AND NOT failed) AS kept, sum(n) FILTER (NOT gone AND failed) AS removed,
           sum(n) FILTER (gone AND failed) AS redundant, sum(n) FILTER (failed AND alone) AS unique_fails,
           sum(good) FILTER (NOT gone AND failed) AS good_lost, sum(toxic) FILTER (NOT gone AND failed) AS toxic_lost
    FROM seen GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INT) AS step,
       CAST(coalesce(kept, 0) AS BIGINT) AS kept, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
       CAST(coalesce(redundant, 0) AS BIGINT) AS redundant, CAST(coalesce(unique_fails, 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(good_lost, 0) AS BIGINT) AS good_lost, CAST(coalesce(toxic_lost, 0) AS BIGINT) AS toxic_lost,
       CAST(coalesce(sum(removed) OVER (PARTITION BY part, this), 0) AS BIGINT) AS shapley
FROM counts
"""
