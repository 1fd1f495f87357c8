"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

An anchor's positives are its nearest vectors with the same label. A hard negative has
another label and scores nearly as high as a positive, but not so high that its label is
probably wrong. For each positive this is a window of scores, and the best few vectors in
it are wanted.

Vectors are split into two halves, each with a small codebook. A pair of codewords is a
cell, and every vector lies in one. The score of a cell's vectors is at most the sum of
two half scores, each the codeword's own plus what its radius can add. Anchors visit cells
from the highest such bound down. They stop when no later cell can change the result, so
the result is that of a full comparison.

Both sides are dealt into groups of bounded size by a hash of the id, and every group of
anchors meets every group of vectors in a task of its own. A group keeps its best few
candidates, so a hot label or a vector with thousands of copies costs no more than others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.llm.ranks import stored

GROUP_ROWS = 1 << 18        # vectors, or anchors, that a task holds
CODEWORDS = 16              # of each half
SAMPLE_ROWS = 20_000        # vectors that the codebooks are learned from
SCALE = 256                 # components are compared as whole numbers of this fraction
_RUN = 512                  # vectors to score at a time


def fit_codebooks(sample: np.ndarray, codewords: int = CODEWORDS, rounds: int = 10, seed: int = 0) -> list[np.ndarray]:
    """Codewords of the first and the second half of the vectors, by k-means."""
    rng, books = np.random.default_rng(seed), []
    for half in np.split(sample, [sample.shape[1] // 2], axis=1):
        book = half[rng.permutation(len(half))[:codewords]].astype(float)
        for _ in range(rounds):
            code = _nearest(half, book)
            size = np.bincount(code, minlength=len(book))
            sums = np.stack([np.bincount(code, half[:, i], len(book)) for i in range(half.shape[1])], 1) if half.shape[1] else book
            book = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], book)
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book ** 2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)


class MultiIndex:
    """Vectors by cell, with the radius of every codeword."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        halves = np.split(vectors, [vectors.shape[1] // 2], axis=1)
        codes = [_nearest(h, b) for h, b in zip(halves, books)]
        cell = codes[0] * len(books[1]) + codes[1]
        self.books, self.order = books, np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.first = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.radius = []
        for half, book, code in zip(halves, books, codes):
            far = np.zeros(len(book))
            np.maximum.at(far, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radius.append(far)

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """Cells as (highest score, lowest score, cell), highest first, from a heap that
        joins the two codebooks' sorted half scores."""
        high, low, names = [], [], []
        for half, book, far in zip(np.split(query, [len(query) // 2]), self.books, self.radius):
            middle, reach = book @ half, far * np.sqrt(half @ half)
            order = np.argsort(-(middle + reach), kind="stable")
            high.append((middle + reach)[order].tolist())
            low.append((middle - reach)[order].tolist())
            names.append(order.tolist())
        width = len(names[1])
        heap = [(-high[0][0] - high[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, low[0][i] + low[1][j], names[0][i] * width + names[1][j]
            if j + 1 < width:
                heapq.heappush(heap, (-high[0][i] - high[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(names[0]):
                heapq.heappush(heap, (-high[0][i + 1] - high[1][0], i + 1, 0))

    def best(self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the ``k`` best (score, id) of the allowed vectors.

        ``allowed`` and ``ids`` follow ``order``. Equal scores go by smaller id.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        waiting, size, top = [], 0, max(high for _, high in windows)
        for bound, least, cell in self.cells(query):
            bound, least = bound + 1, least - 1     # more than rounding can change
            if size >= _RUN or (waiting and self._certified(bound, windows, found, k)):
                self._score(query, waiting, allowed, ids, windows, found, k)
                waiting, size = [], 0
            if not waiting and self._certified(bound, windows, found, k):
                return found
            a, b = self.first[cell], self.first[cell + 1]
            if a < b and least <= top:
                waiting.append((a, b))
                size += b - a
        if waiting:
            self._score(query, waiting, allowed, ids, windows, found, k)
        return found

    @staticmethod
    def _certified(bound: float, windows: list[tuple[float, float]], found: list[list[tuple[int, int]]], k: int) -> bool:
        """No vector that scores at most ``bound`` can change what was found."""
        return all(bound < low or (len(best) == k and bound < best[-1][0]) for (low, _), best in zip(windows, found))

    def _score(self, query: np.ndarray, ranges: list[tuple[int, int]], allowed: np.ndarray, ids: np.ndarray,
               windows: list[tuple[float, float]], found: list[list[tuple[int, int]]], k: int) -> None:
        at = np.concatenate([np.arange(a, b) for a, b in ranges])
        at = at[allowed[at]]
        scores = self.vectors[at] @ query
        for n, (low, high) in enumerate(windows):
            floor = max(low, found[n][-1][0]) if len(found[n]) == k else low
            some = np.flatnonzero((scores >= floor) & (scores <= high))
            if len(some) > k:       # the k best scores, and all that tie with the last of them
                some = some[scores[some] >= np.partition(scores[some], len(some) - k)[len(some) - k]]
                some = some[np.lexsort((ids[at[some]], -scores[some]))[:k]]
            if len(some):
                more = [(int(s), int(i)) for s, i in zip(scores[some], ids[at[some]])]
                found[n] = sorted(found[n] + more, key=lambda x: (-x[0], x[1]))[:k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(float)


def _search(vectors: DataFrame, anchors: DataFrame, books: list[np.ndarray], groups: tuple[int, int], k: int, same: bool) -> DataFrame:
    """(``anchor_id``, ``window``, ``found_id``, ``found_score``): the ``k`` best of every group of vectors.

    Anchors carry ``windows``, each with a ``low`` and a ``high`` score. Only vectors with
    the anchor's label are found, or with ``same`` false only others.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            index = MultiIndex(_matrix(left["vector"]), shared.value)
            ids = left["id"].to_numpy()[index.order]
            _, label = np.unique(np.concatenate([left["label"].to_numpy(), right["wanted"].to_numpy()]), return_inverse=True)
            own, wanted = label[:len(left)][index.order], label[len(left):]
            queries = _matrix(right["query"])
            for n, (anchor, windows) in enumerate(zip(right["anchor_id"].to_pylist(), right["windows"].to_pylist())):
                allowed = (own == wanted[n]) & (ids != anchor) if same else own != wanted[n]
                best = index.best(queries[n], allowed, ids, [(w["low"], w["high"]) for w in windows], k)
                rows += [(anchor, w, i, s) for w, some in enumerate(best) for s, i in some]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["anchor_id", "window", "found_id", "found_score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select("id", "label", "vector", group(groups[0]).alias("g"), every(groups[1]).alias("a"))
    # Both sides may come from one table; new names keep their columns apart.
    right = anchors.select(F.col("id").alias("anchor_id"), F.col("label").alias("wanted"), F.col("vector").alias("query"), "windows",
                           every(groups[0]).alias("g"), group(groups[1]).alias("a"))
    return left.groupBy("g", "a").cogroup(right.groupBy("g", "a")).applyInArrow(
        run, "anchor_id long, window int, found_id long, found_score long")


def _first(df: DataFrame, k: int, *keys: str) -> DataFrame:
    """Add ``rank`` and keep the ``k`` best of each key; each group of vectors gave no more than ``k``."""
    order = f"row_number() over (partition by {', '.join(keys)} order by found_score desc, found_id)"
    return df.withColumn("rank", F.expr(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its first positives, the first ``negatives`` hard negatives.

    ``anchor`` marks the anchors. Scores are inner products of components in whole 256ths,
    rounded down, exact while they stay below 2**53. Higher ones come first, then smaller
    ids. Positives are other rows with the anchor's label. A hard negative has another
    label and scores from ``low`` to ``high`` percent of the positive.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part, nor do vectors that are not as long as most. Rows that repeat an id count once, as
    the one with the smallest label, then vector. Anchors without positives, and positives
    without a hard negative, give no rows. Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite).groupBy(
        F.col(id_col).cast("long").alias("id")).agg(F.min(F.struct(F.col(label_col).alias("label"), whole.alias("vector"), anchor.alias("anchor"))).alias("row"))
    rows = stored(rows.select("id", "row.*"))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"))
    usual = lengths.orderBy(F.desc("n"), "size").first()
    if usual is None:
        size, n, anchor_rows, books = 0, 0, 0, []
    else:
        size, n, anchor_rows = usual
        share = F.pmod(F.xxhash64(F.lit("codebook"), "id"), F.lit(1 << 20)) < round(min(1.0, SAMPLE_ROWS / n) * (1 << 20))
        sample = rows.where((F.size("vector") == size) & share).select("vector").toPandas()["vector"]
        books = fit_codebooks(np.stack(sample) if len(sample) else np.zeros((1, size)))
    rows = rows.where(F.size("vector") == size)
    groups = max(-(-n // GROUP_ROWS), vectors.sparkSession.sparkContext.defaultParallelism), max(1, -(-anchor_rows // GROUP_ROWS))
    window = lambda a, b: F.struct(a.cast("double").alias("low"), b.cast("double").alias("high"))
    anchors = rows.where("anchor")

    everything = anchors.withColumn("windows", F.array(window(F.lit(float("-inf")), F.lit(float("inf")))))
    near = stored(_first(_search(rows, everything, books, groups, positives, same=True), positives, "anchor_id").select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("found_score").alias("positive_score")))

    # Positives with equal scores share a window; windows are numbered from the lowest score on.
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_set("positive_score")).alias("scores"))
    lowest = lambda p: F.ceil(p * low / 100)
    highest = lambda p: F.floor(p * high / 100)
    limited = anchors.join(wanted, "id").withColumn("windows", F.transform("scores", lambda p: window(lowest(p), highest(p))))
    hard = _first(_search(rows, limited, books, groups, negatives, same=False), negatives, "anchor_id", "window")
    scores = wanted.select(F.col("id").alias("anchor_id"), F.posexplode("scores").alias("window", "positive_score"))
    return near.join(scores, ["anchor_id", "positive_score"]).join(hard, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("found_score").alias("negative_score"))


# The same by full comparison in DuckDB, over the table ``embeddings``, with every 50th
# vector an anchor and every 7th label moved on by one.
HARD_NEGATIVES_SQL = """
WITH rows AS (
    SELECT vec_id AS id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS v
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), pairs AS (
    SELECT a.id AS anchor_id, b.id, a.label = b.label AS same, CAST(list_dot_product(a.v, b.v) AS BIGINT) AS score
    FROM rows a, rows b
    WHERE a.id % 50 = 0 AND a.id <> b.id
), positives AS (
    SELECT anchor_id, id AS positive_id, score AS positive_score
    FROM pairs WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positive_id,
       CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, id) AS INT) AS rank,
       id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN pairs USING (anchor_id)
WHERE NOT same AND 50 * positive_score <= 100 * score AND 100 * score <= 95 * positive_score
QUALIFY rank <= 3
"""
