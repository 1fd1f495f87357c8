"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Candidates come from partition-and-enumerate signatures. Sets are put into bands by size,
and for each band the domain of shingles is split into ``n`` partitions. Two sets with a
Jaccard similarity of 0.8 differ in at most a quarter of the smaller one's shingles, each
of which spoils one partition, so their contents agree on all the others. The hash of a
partition's content is a signature: similar sets share many of them, and a set that shares
too few with all others has no partner and drops out.

Sets that share enough signatures form families; a phrase that many texts have in common is
not enough. Only within a family are shingles compared, by counting exact intersections; a
large family is cut into blocks, and every pair of blocks is a group of bounded size. Texts with equal sets count as one throughout, and only the
links that join groups are written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklift.llm.ranks import stored
from tracklift.llm.words import Words, distinct, mix, power_tables, split_words, text_slices

SHINGLE = 5
SMALLEST_BAND = 64
GROUP_SHINGLES = 1 << 21        # shingles of a block of a family
FEW_SETS = 16                   # sets with a signature that are still counted pair by pair
FILTER_BITS = 26
_SLICE = 4 << 20


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, and each text's start and the end.

    A text with fewer words than a shingle has one, its whole word sequence.
    """
    total, counts = len(words.hash), words.counts
    power, inverse = power_tables(total + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:total], dtype=np.uint64)])
    n = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), n)
    start = words.first[:-1][row] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(counts[row], SHINGLE)
    h = mix((sums[start + size] - sums[start]) * inverse[start] + size.astype(np.uint64))
    _, where = distinct(h ^ mix(row.astype(np.uint64) + np.uint64(1)))
    return h[where], np.searchsorted(row[where], np.arange(len(n) + 1))


def _totals(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[start[1:]] - sums[start[:-1]]


def set_keys(shingles: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for each set that depends on its members only; 0 for the empty set."""
    key = mix(_totals(mix(shingles + np.uint64(0x51ED)), start) ^ mix(_totals(mix(shingles ^ np.uint64(0xA5A5)), start)))
    return np.where(np.diff(start) > 0, key, 0).view(np.int64)


def signatures(shingles: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set number, signature, and how many signatures the set must share to have a partner.

    A band holds the sizes from ``low`` up to twice that. Sets a little larger than a band
    also take part in it, because they can have a partner there; their requirement is
    negative to tell the two apart. Sets below ``SMALLEST_BAND`` use single shingles.
    """
    sizes = np.diff(start)
    band = np.where(sizes < SMALLEST_BAND, -1, np.log2(np.maximum(sizes, 1) / SMALLEST_BAND).astype(np.int64))
    out = []
    for lower in (0, 1):
        level = band - lower
        low = SMALLEST_BAND << np.maximum(level, 0)
        # Three shingles or fewer cannot differ and still be similar enough.
        joins = (sizes >= 4) if not lower else (level >= -1) & (sizes <= 2.5 * np.where(level < 0, SMALLEST_BAND / 2, low))
        some = np.flatnonzero(joins & (level >= -1))
        if not len(some):
            continue
        single = level[some] < 0
        n = np.where(single, sizes[some], (0.56 * low[some]).astype(np.int64) + 8)
        cell_start = np.concatenate([[0], np.cumsum(n)])
        of = np.repeat(np.arange(len(some)), sizes[some])
        at = np.arange(len(of)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
        h = shingles[start[:-1][some][of] + at]
        part = np.where(single[of], at, ((h >> np.uint64(32)) * n[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64))
        cells = np.zeros(cell_start[-1], np.uint64)
        np.add.at(cells, cell_start[of] + part, mix(h))
        owner = np.repeat(np.arange(len(some)), n)
        number = np.where(single[owner], 0, np.arange(len(cells)) - cell_start[owner]).astype(np.uint64)
        full = cells != 0
        differ = np.minimum(sizes[some] // 4, low[some] // 2)
        need = np.where(single, -(-4 * sizes[some] // 5), np.maximum(1, np.bincount(owner[full], minlength=len(some)) - differ))
        sig = mix(cells + mix(number * np.uint64(64) + (level[some][owner] + 2).astype(np.uint64)))
        out.append((some[owner][full], sig[full].view(np.int64), (np.where(lower, -need, need)[owner])[full]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*out))


def similar_links(keys: np.ndarray, shingles: np.ndarray, start: np.ndarray, side: np.ndarray,
                  group: np.ndarray | None = None) -> tuple[list, list]:
    """Links that join sets of similarity 0.8 or more into groups, leaving out redundant ones.

    ``side`` splits the sets in two; pairs within side 0 or within side 1 are left out if
    both sides have members, since another group compares those. Sets with the same number
    in ``group`` are known to be connected. Sets that have most in common with the others
    come first: they collect their near copies, which then need no comparison.
    """
    number, where = distinct(shingles)
    frequency = np.bincount(number, minlength=len(where))
    sizes, both = np.diff(start), side.any() and not side.all()
    owner = np.repeat(np.arange(len(keys)), sizes)
    shared = frequency[number] > 1
    number, owner = number[shared], owner[shared]
    begin = np.searchsorted(owner, np.arange(len(keys) + 1))
    usable = np.diff(begin)             # shingles that any other set has
    central = np.bincount(owner, frequency[number], minlength=len(keys)) ** 2 / np.maximum(sizes, 1)
    waiting = np.flatnonzero((5 * usable >= 4 * sizes) & (sizes > 0))
    waiting = waiting[np.argsort(-central[waiting], kind="stable")]
    group = np.arange(len(keys)) if group is None else np.unique(group, return_inverse=True)[1]
    marked = np.zeros(len(where), bool)
    left, right = [], []
    for turn, i in enumerate(waiting):
        others = waiting[turn + 1:]
        fits = (group[others] != group[i]) & (9 * np.minimum(usable[others], usable[i]) >= 4 * (sizes[others] + sizes[i]))
        if both:
            fits &= side[others] != side[i]
        others = others[fits]
        if not len(others):
            continue
        mine = number[begin[i]:begin[i + 1]]
        marked[mine] = True
        first = np.cumsum(usable[others]) - usable[others]
        entries = np.repeat(begin[others] - first, usable[others]) + np.arange(usable[others].sum())
        common = np.add.reduceat(marked[number[entries]], first, dtype=np.int64)
        marked[mine] = False
        similar = others[9 * common >= 4 * (sizes[others] + sizes[i])]
        joined, at = np.unique(group[similar], return_index=True)
        left += [keys[i]] * len(at)
        right += list(keys[similar[at]])
        group[np.isin(group, joined)] = group[i]
    return left, right


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``group``) for every node of the links (``a``, ``b``).

    Each round moves every node to the neighbour that comes first in a random order and
    keeps the links between the places that remain, until none do.
    """
    moves, turn = [], 0
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("r"), F.col(c).alias("to"))
        both = links.select(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("best")).unionAll(
            links.select(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("best")))
        move = stored(both.groupBy("node").agg(F.min("best").alias("best")).select("node", F.col("best.to").alias("to")))
        moves.append(move)
        links = stored(links.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                       .join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x != y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    # Follow the moves from the last round to the first.
    final = moves[-1].withColumnRenamed("to", "group")
    for move in reversed(moves[:-1]):
        final = stored(move.join(final.select(F.col("node").alias("to"), "group"), "to", "left")
                       .select("node", F.coalesce("group", "to").alias("group")))
    return final


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more are
    linked; ``component_id`` is the smallest id reachable by links. Words are compared in
    lower case (A-Z only). A null text, or one without words, has an empty set and is alone.
    Repeated rows each give a row; null ids never name a component that has another id.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=_SLICE):
            shingles, start = shingle_sets(split_words(part.column("text"), fold_case=True))
            yield pa.record_batch([part.column("id"), pa.array(np.diff(start)), pa.array(set_keys(shingles, start))], ["id", "n", "key"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=_SLICE):
            shingles, start = shingle_sets(split_words(part.column("text"), fold_case=True))
            keys = set_keys(shingles, start)
            first = np.zeros(len(keys), bool)
            first[distinct(keys)[1]] = True             # copies in the slice are signed once
            of, sig, need = signatures(shingles, start)
            once = first[of]
            yield pa.record_batch([pa.array(sig[once]), pa.array(keys[of[once]]), pa.array(need[once].astype(np.int32))], ["sig", "key", "need"])

    described = stored(rows.mapInArrow(describe, f"id {kind}, n long, key long"))
    families = _families(rows.select("text").mapInArrow(sign, "sig long, key long, need int"))
    links = _links(rows, described, families)
    groups = connected(links)

    classes = described.where("n > 0").groupBy("key").agg(F.min("id").alias("first"))
    named = classes.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("group", "key"))
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    of_key = named.select("key", "group").join(names, "group").select("key", "component_id")
    return described.join(of_key, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _families(signed: DataFrame) -> DataFrame:
    """(``node``, ``group``) for the sets that may have a partner; similar sets are in one group.

    Each set leaves out half as many signatures as it must share, the most frequent ones. Two
    similar sets still share the other half. Pairs are counted over signatures of few sets,
    and a pair with too small a count is not linked. A signature of many sets links them all.
    """
    bucket, own = Window.partitionBy("sig"), Window.partitionBy("key", "need")
    shared = stored(signed.withColumns({"low": F.min("key").over(bucket), "high": F.max("key").over(bucket), "uses": F.count("*").over(bucket)})
                    .where("low != high").select("sig", "key", "need", "uses").distinct())
    rare = (shared.withColumns({"turn": F.row_number().over(own.orderBy(F.desc("uses"), "sig")), "n": F.count("*").over(own)})
            .where("n >= abs(need) and turn > abs(need) div 2")
            .select("sig", "key", F.expr("abs(need) - abs(need) div 2").alias("rest")))
    later = F.collect_list(F.struct("key", "rest")).over(bucket.orderBy("key").rowsBetween(1, FEW_SETS - 1))
    first = F.array(F.struct(F.min("key").over(bucket).alias("key"), F.lit(0).cast("long").alias("rest")))
    pairs = (rare.withColumn("other", F.when(F.count("*").over(bucket) <= FEW_SETS, later).otherwise(first))
             .select("key", "rest", F.explode("other").alias("other"))
             .groupBy(F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b"))
             .agg(F.count("*").alias("common"), F.min(F.when(F.col("other.rest") > 0, F.greatest("rest", "other.rest")).otherwise(0)).alias("rest")))
    # A set that is linked with none has no partner.
    return connected(pairs.where("common >= rest").select("a", "b"))


def _bitmap(values: DataFrame) -> np.ndarray:
    """A bit for each of 2**``FILTER_BITS`` remainders, set if one of the 64-bit ``value`` has it.

    Its size is the same for any number of values; a wrongly set bit only costs time.
    """
    size = 1 << FILTER_BITS - 3 - 12        # 4,096 rows, each with its part of the bits

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(size * 8, bool)
        bits[table.column("bit").to_numpy() % (size * 8)] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bit = F.pmod("value", F.lit(1 << FILTER_BITS))
    rows = values.select(bit.alias("bit"), F.floor(bit / (size * 8)).alias("part")).groupBy("part").applyInArrow(pack, "part long, bits binary").collect()
    whole = np.zeros((4096, size), np.uint8)
    for r in rows:
        whole[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return whole.ravel()


def _links(rows: DataFrame, described: DataFrame, families: DataFrame) -> DataFrame:
    """Links between similar sets of each family."""
    member = (described.join(families.withColumnRenamed("node", "key"), "key")
              .groupBy("key").agg(F.min("n").alias("n"), F.min("group").alias("family"), F.min(F.struct("id")).alias("who")))
    size = member.groupBy("family").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    # One document stands for each set; its tag tells it from copies.
    member = stored(member.join(size, "family").select("key", "family", "blocks", F.xxhash64("who.id").alias("tag")))
    wanted = rows.sparkSession.sparkContext.broadcast(_bitmap(member.select(F.col("key").bitwiseXOR(F.col("tag")).alias("value"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = wanted.value
        for part in text_slices(batches, limit=_SLICE):
            shingles, start = shingle_sets(split_words(part.column("text"), fold_case=True))
            keys, tags = set_keys(shingles, start), part.column("tag").to_numpy()
            bit = (keys ^ tags) & ((1 << FILTER_BITS) - 1)
            some = np.flatnonzero((bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
            parts = [shingles[start[i]:start[i + 1]].tobytes() for i in some]
            yield pa.record_batch([pa.array(keys[some]), pa.array(tags[some]), pa.array(parts, pa.binary())], ["key", "tag", "shingles"])

    found = (rows.select("text", F.xxhash64("id").alias("tag")).mapInArrow(sets, "key long, tag long, shingles binary")
             .join(member, ["key", "tag"]).dropDuplicates(["key", "tag"]))
    dealt = (found.withColumn("mine", F.pmod("key", "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "key", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        start = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        side = table.column("mine").to_numpy() != table.column("i")[0].as_py()
        left, right = similar_links(table.column("key").to_numpy(), np.concatenate(parts), start, side)
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return dealt.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs``, with all its columns, from each group of near-duplicates.

    It is the row with the smallest id; rows alike in id and text count as one.
    """
    who = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("h"))
    grouped = group_near_duplicates(docs.select(who.alias("_who"), F.col(text_col).alias("text")), "_who")
    chosen = grouped.where(F.col("_who") == F.col("component_id")).select(F.col("_who.h").alias("_chosen")).distinct()
    marked = docs.select(F.struct("*").alias("_doc"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("_h"))
    return marked.join(chosen, F.col("_h") == F.col("_chosen"), "left_semi").dropDuplicates(["_h"]).select("_doc.*")
