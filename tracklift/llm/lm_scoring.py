"""Score whole texts with a language model built from the training part of a corpus.

A word's probability blends two estimates: an attention model that spells it out in
subwords from what came before, and its share of all training words. Word counts cover
the whole training part. They reach the texts block by block: documents are dealt into
blocks of a few megabytes, each block asks only for its own distinct words, and a block's
texts and counts then meet in one group of bounded size.

The attention model learns from every training text. A short start on a few texts gives all
tasks the same model to go on from; each learns from its part of the corpus, and the weights
are then averaged, each by how much the tasks used it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.llm.attention_model import END, START, WIDTH, AttentionModel, subwords
from tracklift.llm.ranks import stored
from tracklift.llm.words import Words, distinct, split_words, sums_by_text, text_slices

BLOCK_BYTES = 6 << 20
ATTENTION_SHARE = 0.8       # weight of the attention model in the blend
_END = 0                    # stands for the end of a text among the word hashes


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _block_words(table: pa.Table) -> pa.Table:
    """Distinct words of a block and how often its training texts use them."""
    words = split_words(table.column("text").combine_chunks(), fold_case=True)
    training = table.column("training").to_numpy()
    number, where = distinct(words.hash)
    count = np.bincount(number, np.repeat(training, words.counts), len(where)).astype(np.int64)
    hashes = np.concatenate([_signed(words.hash[where]), [_END]])
    block = table.column("block")[0].as_py()
    return pa.table({"block": pa.array(np.full(len(hashes), block, np.int64)), "word": pa.array(hashes),
                     "n": pa.array(np.concatenate([count, [training.sum()]]).astype(np.int64))})


def _subword_counts(texts: DataFrame, ranks: bytes) -> dict[int, int]:
    """How often each subword occurs in all texts; at most as many rows as the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), fold_case=True)
            number, where = distinct(words.hash)
            ids, start = subwords(ranks, [w.lower() for w in words.strings(where)])
            n = np.bincount(ids, np.repeat(np.bincount(number, minlength=len(where)), np.diff(start))).astype(np.int64)
            some = np.flatnonzero(n)
            yield pa.record_batch([pa.array(some), pa.array(n[some])], ["subword", "n"])

    return {r["subword"]: r["n"] for r in texts.mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).collect()}


def fit_attention_model(docs: DataFrame, ranks_file: str, start_rows: int = 1000, start_passes: int = 3, text_col: str = "text") -> AttentionModel:
    """Learn from every text of ``docs`` once; null texts are left out.

    The common start goes ``start_passes`` times over about ``start_rows`` texts, picked by a
    hash of the text, so that copies count once. What the tasks send back has one row for each vector of the model.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    model = AttentionModel.new(ranks, _subword_counts(texts, ranks))
    share = min(1.0, start_rows / max(1, texts.count()))
    picked = texts.where(F.pmod(F.xxhash64(F.lit("attention"), "text"), F.lit(1_000_003)) < share * 1_000_003).distinct()
    for turn, part in product(range(start_passes), list(text_slices(picked.orderBy(F.xxhash64("text")).toArrow().to_batches()))):
        model.train(_stream(model, split_words(part.column("text"), fold_case=True)), seed=turn)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"w{i}" for i in range(WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = shared.value
        mine = replace(first, weights=first.weights.copy(), squares=first.squares.copy(), uses=np.zeros_like(first.uses))
        for part in text_slices(batches):
            mine.train(_stream(mine, split_words(part.column("text"), fold_case=True)))
        used = np.flatnonzero(mine.uses)
        yield pa.record_batch([pa.array(used), pa.array(mine.uses[used]), *map(pa.array, mine.weights[used].T.astype(np.float64))], ["row", "n", *names])

    learned = (texts.mapInArrow(learn, f"row long, n double, {', '.join(f'{w} double' for w in names)}")
               .groupBy("row").agg(*[(F.sum(F.col("n") * F.col(w)) / F.sum("n")).alias(w) for w in names]).toPandas())
    weights = model.weights.copy()
    weights[learned["row"].to_numpy()] = learned[names].to_numpy(np.float32)
    return replace(model, weights=weights)


def score_texts(docs: DataFrame, training: Column, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its text.

    Tokens are words in lower case (A-Z only) and one end. ``base_score`` uses add-one
    shares of the training tokens alone, ``score`` the blend. A null text counts as empty
    and has only its end. ``training`` marks the rows to count words in; null is no.
    Repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    keyed = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, math.ceil(size / BLOCK_BYTES)))))
    words = stored(keyed.groupBy("block").applyInArrow(_block_words, "block long, word long, n long"))
    # Counts are summed before a word's blocks meet, and a join can split a word that all blocks use.
    counted = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("count")))
    total, kinds = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    known = words.select("block", "word").join(counted, "word")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        model = shared.value
        if not len(texts):
            return None
        words = split_words(texts.column("text").combine_chunks(), fold_case=True)
        tokens, first, where = _tokens(words)
        known, count = counts.column("word").to_numpy(), counts.column("count").to_numpy()
        order = np.argsort(known)
        known, count = np.append(known[order], np.iinfo(np.int64).max), np.append(count[order], 0)
        asked = np.append(_signed(words.hash[where]), _END)
        at = np.searchsorted(known, asked)
        count = np.where(known[at] == asked, count[at], 0)
        base = np.log10((count + 1) / (total + kinds + 1))

        symbols, rare, start = _spelled(model, words.strings(where))
        spread, bounds = _spread(start, tokens)
        logs = model.log_probabilities(symbols[spread], bounds[first])
        spelled = np.add.reduceat(logs, bounds[:-1], dtype=np.float64) + np.add.reduceat(rare, start[:-1])[tokens]
        # Long words have probabilities below the smallest float, so only logs are added up.
        counted = np.where(count > 0, math.log(1 - ATTENTION_SHARE) + base * math.log(10), -np.inf)
        blended = np.logaddexp(math.log(ATTENTION_SHARE) + spelled, counted[tokens]) / math.log(10)
        n = np.diff(first)
        return pa.table({"id": texts.column("id"), "n_tokens": pa.array(n), "n_known": pa.array(sums_by_text((count > 0).astype(np.int64)[tokens], first)),
                         "train_tokens": pa.array(np.full(len(n), total, np.int64)), "base_score": pa.array(sums_by_text(base[tokens], first)),
                         "score": pa.array(sums_by_text(blended, first))})

    kind = rows.schema["id"].dataType.simpleString()
    return (keyed.drop("training").groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each token, where each text starts among them, and where each word first appears.

    A text is its words and then its end, which gets the last number.
    """
    number, where = distinct(words.hash)
    return np.insert(number, words.first[1:], len(where)), words.first + np.arange(len(words.first)), where


def _spelled(model: AttentionModel, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols and rare-subword logs of each word and of the end, and where each starts."""
    ids, start = subwords(model.ranks, [w.lower() for w in words])
    return np.append(model.symbol_of[ids], END), np.append(model.rare_log[ids], 0.0), np.append(start, start[-1] + 1)


def _spread(start: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the subwords of all tokens in order, and where each token starts among them."""
    sizes = np.diff(start)[tokens]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return np.repeat(start[:-1][tokens] - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds


def _stream(model: AttentionModel, words: Words) -> np.ndarray:
    """Symbols of all texts end to end, each after a start."""
    tokens, first, where = _tokens(words)
    symbols, _, start = _spelled(model, words.strings(where))
    spread, bounds = _spread(start, tokens)
    return np.insert(symbols[spread], bounds[first[:-1]], START)
