"""A learned quality score: word and character n-gram vectors, averaged over a text.

Every word, and every run of three to five characters in it, has a vector in a hashed
table. Pairs of neighbouring words have two more: one for equal words, one for others. A
text is the mean of its vectors, and a softmax over two classes turns the mean into the
probability that a reader would call the text good. Vectors and classes are learned
together by stochastic gradient descent.

The classes only see the mean, so the model scores a text as the mean of one number for each
word. Applying it needs a small table of numbers and one pass over the text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.llm.ranks import stored
from tracklift.llm.words import Words, distinct, mix, power_tables, split_words, sums_by_text, text_slices, _LETTER_CODES

BUCKET_BITS = 17
CHARS = (3, 4, 5)
OTHER_PAIR, EQUAL_PAIR = 1 << BUCKET_BITS, (1 << BUCKET_BITS) + 1
_PIECE = 1 << 20


def _buckets(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_features(words: Words, where: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the word in ``where``, bucket) of the words and their character n-grams.

    A word is read with a blank at either side, so beginnings and endings have n-grams of
    their own. They come in pieces of about a million characters, however long a word is.
    """
    yield np.arange(len(where)), _buckets(words.hash[where])
    size = words.end[where] - words.start[where]
    ends = np.cumsum(size + 1)
    for first, last in _pieces(ends):
        part = slice(first, last)
        at = np.cumsum(size[part] + 1) - size[part]
        line = np.full(at[-1] + size[last - 1] + 1, 0x20, np.uint8)
        steps = np.arange(size[part].sum())
        shift = np.cumsum(size[part]) - size[part]
        line[steps + np.repeat(at - shift, size[part])] = words.data[steps + np.repeat(words.start[where[part]] - shift, size[part])]
        for begin in range(0, len(line), _PIECE):
            yield from _char_grams(line, begin, min(len(line), begin + _PIECE), first)


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its pairs of neighbouring words that differ, and those that are equal."""
    equal = np.zeros(len(words.hash), np.int64)
    equal[1:] = words.hash[1:] == words.hash[:-1]
    equal[words.first[:-1][words.counts > 0]] = 0
    equal = sums_by_text(equal, words.first)
    return np.maximum(words.counts - 1, 0) - equal, equal


def _pieces(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold about ``_PIECE`` characters, at least one word each."""
    first = 0
    while first < len(ends):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + _PIECE, "right")))
        yield first, last
        first = last


def _char_grams(line: np.ndarray, begin: int, stop: int, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams that begin in [begin, stop) of blank-separated words, numbered from ``first``."""
    part = line[begin:stop + 4 * max(CHARS)]
    start = np.flatnonzero((part & 0xC0) != 0x80)
    blank = part[start] == 0x20
    word = np.cumsum(blank) + (np.count_nonzero(line[:begin] == 0x20) + first - 1)
    power, inverse = power_tables(len(part))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER_CODES[part] * power[:len(part)], dtype=np.uint64)])
    edge = np.append(start, len(part))
    for n in CHARS:
        i = np.arange(np.searchsorted(start, stop - begin))
        i = i[i + n <= len(start) - (len(part) < len(line) - begin)]      # the last character may be cut
        inner = np.zeros(len(i), bool)
        for k in range(1, n - 1):
            inner |= blank[i + k]
        i = i[~inner]
        a, b = edge[i], edge[i + n]
        yield word[i + 1], _buckets(mix((sums[b] - sums[a]) * inverse[a] + np.uint64(n)))


@dataclass
class QualityModel:
    """What each bucket adds to the log odds of a good text, and the odds of an empty one."""

    table: np.ndarray
    bias: float

    @staticmethod
    def fit(texts: list[str], good: list[bool], dimensions: int = 16, steps: int = 600, rate: float = 30.0,
            batch: int = 64, seed: int = 0) -> "QualityModel":
        """Learn vectors and classes from labelled texts."""
        bags, rng = _Bags(texts), np.random.default_rng(seed)
        vectors = rng.uniform(-1, 1, (EQUAL_PAIR + 1, dimensions)).astype(np.float32) / dimensions
        classes = np.zeros((2, dimensions), np.float32)
        classes[1] = rng.uniform(-1, 1, dimensions) / dimensions
        bias = np.zeros(2)
        truth = np.eye(2)[np.asarray(good, int)]
        order = np.zeros(0, np.int64)
        for step in range(steps):
            if len(order) < batch:
                order = np.concatenate([order, rng.permutation(len(texts))])
            rows, order = order[:batch], order[batch:]
            row, here, weight = bags.rows(rows)
            by_class = classes @ vectors.T
            logits = np.stack([np.bincount(row, weight * by_class[c][here], len(rows)) for c in (0, 1)], 1) + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - truth[rows]) / len(rows)
            pull = np.stack([np.bincount(here, weight * error[row, c], len(vectors)) for c in (0, 1)]).astype(np.float32)
            now = rate * (1 - step / steps)
            change = pull @ vectors
            vectors -= now * pull.T @ classes
            classes -= now / 10 * change
            bias -= now / 10 * error.sum(axis=0)
        odds = vectors @ (classes[1] - classes[0])
        return QualityModel(odds.astype(np.float64), float(bias[1] - bias[0]))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; one without words gets that of an empty text."""
        words = split_words(texts)
        number, where = distinct(words.hash)
        total, count = np.zeros(len(where)), np.zeros(len(where))
        for word, bucket in word_features(words, where):
            total += np.bincount(word, self.table[bucket], len(where))
            count += np.bincount(word, minlength=len(where))
        other, equal = word_pairs(words)
        total = sums_by_text(total[number], words.first) + other * self.table[OTHER_PAIR] + equal * self.table[EQUAL_PAIR]
        mean = total / np.maximum(sums_by_text(count[number], words.first) + other + equal, 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -500, 500)))


class _Bags:
    """The features of many texts: each text's different words, and each word's buckets.

    Texts are read about two megabytes at a time, which numbers words within such a piece.
    """

    def __init__(self, texts: list[str]):
        buckets, features, mine, times, words, pairs, known = [], [], [], [], [], [], 0
        for part in text_slices([pa.record_batch([pa.array(texts, pa.large_string())], ["text"])], limit=2 << 20):
            found = split_words(part.column("text"))
            number, where = distinct(found.hash)
            word, bucket = (np.concatenate(x) for x in zip(*word_features(found, where)))
            buckets.append(bucket[np.argsort(word, kind="stable")].astype(np.int32))
            features.append(np.bincount(word, minlength=len(where)))
            each, count = np.unique(found.row * max(1, len(where)) + number, return_counts=True)
            text, word = np.divmod(each, max(1, len(where)))
            mine.append((word + known).astype(np.int32))
            times.append(count.astype(np.int32))
            words.append(np.bincount(text, minlength=len(part)))
            pairs.append(np.stack(word_pairs(found), 1))
            known += len(where)
        starts = lambda sizes: np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        self.bucket, self.features = np.concatenate(buckets), starts(features)
        self.word, self.times, self.words = np.concatenate(mine), np.concatenate(times), starts(words)
        self.pairs = np.concatenate(pairs)

    def rows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``texts``, bucket, share of the text's features), with repeats."""
        mine, row = _ranges(self.words, texts)
        at, place = _ranges(self.features, self.word[mine])
        n = np.arange(len(texts))
        row = np.concatenate([row[place], n, n])
        count = np.concatenate([self.times[mine][place], *self.pairs[texts].T])
        bucket = np.concatenate([self.bucket[at], np.full(len(n), OTHER_PAIR), np.full(len(n), EQUAL_PAIR)])
        return row, bucket, count / np.maximum(np.bincount(row, count, len(texts)), 1)[row]


def _ranges(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``first[i]`` to ``first[i + 1]`` for each chosen ``i``, and whose they are."""
    size = first[chosen + 1] - first[chosen]
    return np.arange(size.sum()) + np.repeat(first[chosen] - np.cumsum(size) + size, size), np.repeat(np.arange(len(chosen)), size)


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 6000, max_bytes: int = 32 << 20,
                        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """A model from a sample of at most about ``rows`` labelled texts and ``max_bytes`` of text.

    The sample is picked by a hash of the id. Equal texts with the same label count once. A
    null text is empty; rows with a null label are not used. None if there is no labelled text.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).dropna()
    share = lambda most, of: F.pmod(F.xxhash64(F.lit(most), "id"), F.lit(1 << 20)) < round(min(1.0, most / max(1, of)) * (1 << 20))
    picked = known.where(share(rows, known.count()))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .join(F.broadcast(picked), "id"))       # no more than about ``rows`` ids
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = sorted(texts.where(share(max_bytes, size)).select("text", "good").distinct().collect())
    return QualityModel.fit([r["text"] for r in sample], [r["good"] for r in sample]) if sample else None


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id and ``score``, from 0 to 1, higher for better texts.

    A null text, or one without words, gets what the model says of an empty text; without a
    model every score is 0.5. ``keep`` adds columns to the result. Repeated rows each give
    a row; other columns are ignored.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = shared.value.score(part.column("text")) if shared.value else np.full(len(part), 0.5)
            kept = part.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, pa.array(score)], [*kept.schema.names, "score"])

    chosen = docs.select(F.col(id_col).alias("id"), *[c.alias(name) for name, c in keep.items()], F.col(text_col).alias("text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, fields + "score double").withColumnRenamed("id", id_col)
