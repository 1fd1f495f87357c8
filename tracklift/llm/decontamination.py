"""Find benchmark passages in documents, with small edits allowed.

Texts are compared by their letters and digits in lower case. By the q-gram lemma a
passage of ``m`` characters with at most ``k`` edits still shares ``m - q + 1 - k * q``
q-grams with the text, all near one diagonal. Shared q-grams are counted in overlapping
diagonal bands, and only regions that reach the bound are aligned.

Items often open with the same phrase. Q-grams that many passages have are left out of a
passage's count as far as the bound allows: it falls by one for each, down to ``SPARE``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tracklift.llm.words import mix, power_tables, text_slices

Q = 10
PIECE = 120                 # long items are searched for in pieces of at least this length
BLOCK_BYTES = 2 << 20       # benchmark text that is searched for in one pass over the documents
COMMON = 16                 # q-grams of more pieces than this are left out where possible
SPARE = 8                   # shared q-grams that a region has at least, if its piece allows it
_PAIRS = 1 << 21            # shared q-grams that are counted at a time
_FILTER_BITS = 23
_SLICE = 4 << 20

_KEPT = np.zeros(256, bool)
_KEPT[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _plain(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of all texts in lower case, and each text's start and the end."""
    raw = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    kept = _KEPT[data]
    count = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])
    return data[kept], count[np.concatenate([[0], np.cumsum([len(r) for r in raw], dtype=np.int64)])]


def _grams(data: np.ndarray) -> np.ndarray:
    """Rolling hash of every ``Q`` bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    h = np.zeros(len(data) - Q + 1, np.uint64)
    power = power_tables(Q)[0]
    for i in range(Q):
        h += data[i:len(data) - Q + 1 + i] * power[i]
    return mix(h)


@dataclass
class Passages:
    """An index of the q-grams of a bounded set of benchmark pieces."""

    items: list                 # item id of each piece
    text: np.ndarray            # all pieces end to end
    start: np.ndarray           # where each piece starts, and the end
    budget: np.ndarray          # edits allowed in each piece
    bound: np.ndarray           # q-grams that a piece with so many edits still shares
    grams: np.ndarray           # sorted q-gram hashes, with the piece and offset of each
    piece: np.ndarray
    offset: np.ndarray
    filter: np.ndarray

    @staticmethod
    def build(items: list, texts: list[str | None], edit_share: float) -> "Passages":
        text, start = _plain(texts)
        names, cuts = [], [0]
        for item, a, b in zip(items, start[:-1].tolist(), start[1:].tolist()):
            n = max(1, (b - a) // PIECE)
            cuts += [a + (b - a) * (i + 1) // n for i in range(n)]
            names += [item] * n
        cut = np.array(cuts, np.int64)
        size = np.diff(cut)
        h = _grams(text)
        at = np.arange(len(h))
        piece = np.searchsorted(cut, at, "right") - 1
        whole = at + Q <= cut[piece + 1]
        order = np.argsort(h[whole], kind="stable")
        grams, at, piece = h[whole][order], at[whole][order], piece[whole][order]
        budget = np.floor(size * edit_share).astype(np.int64)
        bound = np.maximum(1, size - Q + 1 - budget * Q)
        # The most common q-grams of each piece go first, as many as its bound can spare.
        _, group, count = np.unique(grams, return_inverse=True, return_counts=True)
        count = count[group]
        rank = np.empty(len(piece), np.int64)
        order = np.lexsort((-count, piece))
        rank[order] = np.arange(len(piece)) - np.searchsorted(piece[order], piece[order])
        spared = (count > COMMON) & (rank < bound[piece] - SPARE)
        bound -= np.bincount(piece[spared], minlength=len(bound))
        grams, at, piece = grams[~spared], at[~spared], piece[~spared]
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return Passages(names, text, cut, budget, bound, grams, piece, at - cut[piece], seen)

    def regions(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and text positions where enough q-grams are shared near one diagonal."""
        h = _grams(data)
        hit = np.flatnonzero(self.filter[h >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.grams, h[hit], "left"), np.searchsorted(self.grams, h[hit], "right")
        hit, low, n = hit[high > low], low[high > low], (high - low)[high > low]
        row = np.searchsorted(start, hit, "right") - 1
        inside = hit + Q <= start[row + 1]
        hit, low, n = hit[inside], low[inside], n[inside]
        # Hits are counted in stretches of text that overlap by a whole region.
        reach = int(np.diff(self.start).max(initial=0) + 2 * self.budget.max(initial=0) + 2)
        pairs, found, begin = np.cumsum(n), [np.zeros((0, 3), np.int64)], 0
        while begin < len(hit):
            stop = int(np.searchsorted(pairs, pairs[begin] - n[begin] + _PAIRS, "right"))
            stop = min(len(hit), max(stop, int(np.searchsorted(hit, hit[begin] + 2 * reach))))
            found += self._bands(hit[begin:stop], low[begin:stop], n[begin:stop])
            begin = stop if stop == len(hit) else int(np.searchsorted(hit, hit[stop] - reach))
        p, first, inside_at = np.unique(np.concatenate(found), axis=0).T
        return p, np.stack([first, inside_at], 1)

    def _bands(self, hit: np.ndarray, low: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        """(piece, where its text may begin, a shared position) of bands that reach the bound."""
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, piece = np.repeat(hit, n), self.piece[entry]
        diagonal = at - self.offset[entry] + len(self.text)          # never negative
        width = self.budget[piece] + 1
        found = []
        for shift in (0, 1):         # bands of twice the width, half overlapping
            band = (diagonal // width + shift) // 2
            order = np.lexsort((at, band, piece))
            key, where = np.stack([piece, band], 1)[order], at[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]).any(axis=1)
            fresh = new.copy()
            fresh[1:] |= where[1:] != where[:-1]                     # a text position counts once
            first = np.flatnonzero(new)
            count = np.add.reduceat(fresh.astype(np.int64), first)
            good = first[count >= self.bound[key[first, 0]]]
            p, b = key[good, 0], key[good, 1]
            found.append(np.stack([p, (2 * b - shift) * (self.budget[p] + 1) - len(self.text), where[good]], 1))
        return found

    def edits(self, data: np.ndarray, start: np.ndarray, piece: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Fewest edits between each piece and the text near its region, by banded alignment."""
        row = np.searchsorted(start, where[:, 1], "right") - 1
        out = np.zeros(len(piece), np.int64)
        size = np.diff(self.start)[piece]
        for m in np.unique(size):
            some = np.flatnonzero(size == m)
            k = int(self.budget[piece[some[0]]])
            lane = np.arange(2 * (k + 1) + 2 * k + 1)
            begin = where[some, 0] - k
            cost = np.zeros((len(some), len(lane)), np.int64)
            for i in range(m):
                at = begin[:, None] + i + lane
                outside = (at < start[row[some]][:, None]) | (at >= start[row[some] + 1][:, None])
                letter = data[np.clip(at, 0, len(data) - 1)]
                step = cost + ((letter != self.text[self.start[piece[some]] + i][:, None]) | outside)
                step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
                cost = np.minimum.accumulate(step - lane, axis=1) + lane
            out[some] = cost.min(axis=1)
        return out

    def search(self, texts: list[str | None]) -> list[tuple[int, object, int]]:
        """(text number, item, edits) for every item with a piece in a text."""
        data, start = _plain(texts)
        piece, where = self.regions(data, start)
        best: dict[tuple[int, object], int] = {}
        for some in np.array_split(np.arange(len(piece)), max(1, math.ceil(len(piece) / 4096))):
            if len(some):
                edits = self.edits(data, start, piece[some], where[some])
                rows = np.searchsorted(start, where[some, 1], "right") - 1
                for r, p, e in zip(rows.tolist(), piece[some].tolist(), edits.tolist()):
                    if e <= self.budget[p]:
                        best[r, self.items[p]] = min(e, best.get((r, self.items[p]), e))
        return [(r, item, e) for (r, item), e in best.items()]


def _indexes(benchmark: DataFrame, edit_share: float, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """The benchmark's passages, in blocks of bounded size."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / BLOCK_BYTES))
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(
            Passages.build([r["item"] for r in rows], [r["text"] for r in rows], edit_share))


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row (id, item id, ``edits``) for each row of ``docs`` and benchmark item found in it.

    An item is found when it, or for long items a piece of at least ``PIECE`` letters and
    digits, occurs with at most ``edit_share`` edits per character. Case, blanks and
    punctuation do not matter. Null and empty texts have no matches, and items with fewer
    than ``Q`` letters and digits are never found. Repeated rows each give their matches;
    other columns are ignored. The benchmark is taken in blocks of bounded size, each
    searched for in one pass over the documents.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item = benchmark.schema[item_col].dataType
    item_type = to_arrow_type(item)
    found = None
    for index in _indexes(benchmark, edit_share, item_col, item_text_col):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, limit=_SLICE):
                hits = index.value.search(part.column("text").to_pylist())
                row, items, edits = zip(*hits) if hits else ((), (), ())
                yield pa.record_batch([part.column("id").take(pa.array(row, pa.int64())), pa.array(items, item_type),
                                       pa.array(edits, pa.int64())], ["id", "item", "edits"])

        part = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, item {item.simpleString()}, edits long")
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose text no benchmark item is found."""
    for index in _indexes(benchmark, edit_share, item_col, item_text_col):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, text_col, _SLICE):
                clean = np.ones(len(part), bool)
                clean[[row for row, _, _ in index.value.search(part.column(text_col).to_pylist())]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
