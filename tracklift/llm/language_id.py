"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney n-gram model over the letters of a word and the
blank after it. All models share sorted arrays of n-gram hashes with a column of values
per language, so one search serves every language. A text gets the language whose model
needs the fewest bits per character; texts that even the best model finds unusually hard
are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.llm.words import mix, text_slices

ORDER = 4
UNKNOWN = "und"
_CHUNK = 1 << 20
_SALT = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts as numbers, 0 for everything else, and each text's start and the end."""
    lowered = [(t or "").lower() + "\n" for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters()[codes], codes, 0).astype(np.uint64), starts


def _grams(symbols: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions in [start, stop) that a model predicts, and what stands before each.

    Predicted are letters and the first blank after a letter. The history of a position
    is its previous ``ORDER - 1`` symbols, with nothing from before the word.
    """
    at = np.arange(start, stop)
    before = symbols[np.maximum(at - 1, 0)] * (at > 0)
    at = at[(symbols[start:stop] > 0) | (before > 0)]
    past, open_ = [], np.ones(len(at), bool)
    for k in range(1, ORDER):
        open_ = open_ & (at >= k)
        past.append(np.where(open_, symbols[np.maximum(at - k, 0)], 0))
        open_ = open_ & (past[-1] > 0)
    return at, past


def _keys(symbol: np.ndarray | None, past: list[np.ndarray], n: int) -> np.ndarray:
    """Hash of the ``n``-gram ending in ``symbol``, or of its history when that is None."""
    h = np.full(len(past[0]), n, np.uint64)
    for k in range(n - 2, -1, -1):
        h = (h + past[k]) * _SALT
    return mix(h) if symbol is None else mix((h + symbol) * _SALT + np.uint64(1))


def _table(columns: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted union of each language's keys, and a value for each key and language."""
    keys = np.unique(np.concatenate([k for k, _ in columns]))
    values = np.full((len(keys), len(columns)), default, np.float32)
    for i, (k, v) in enumerate(columns):
        values[np.searchsorted(keys, k), i] = v
    return keys, values


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
    known, values = table
    where = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where((known[where] == keys)[:, None], values[where], np.float32(default))


@dataclass
class LanguageModels:
    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]      # for each order: discounted probability
    backoff: list[tuple[np.ndarray, np.ndarray]]    # for each order: weight of the shorter n-gram
    floor: float                                    # probability of a symbol never seen
    sharpness: float = 1.0                          # turns bits per character into a probability
    hardest: float = np.inf                         # more bits per character are rejected

    @staticmethod
    def fit(texts: dict[str, list[str]]) -> "LanguageModels":
        """Estimate the models from texts by language."""
        languages, parts, alphabet = sorted(texts), [], set()
        for language in languages:
            symbols, _ = _symbols(texts[language])
            at, past = _grams(symbols, 0, len(symbols))
            here = symbols[at]
            alphabet.update(np.unique(here).tolist())
            orders = []
            for n in range(ORDER, 0, -1):
                key, first, count = np.unique(_keys(here, past, n), return_index=True, return_counts=True)
                history, group = np.unique(_keys(None, [p[first] for p in past], n), return_inverse=True)
                ones, twos = (count == 1).sum(), (count == 2).sum()
                discount = min(0.95, max(0.1, ones / max(1, ones + 2 * twos)))
                total = np.bincount(group, count, len(history))
                kinds = np.bincount(group, minlength=len(history))
                orders.append(((key, (count - discount) / total[group]), (history, discount * kinds / total)))
                # A shorter n-gram counts once for each distinct longer one that ends in it.
                here, past = here[first], [p[first] for p in past]
            parts.append(orders[::-1])
        return LanguageModels(languages, [_table([p[n][0] for p in parts], 0.0) for n in range(ORDER)],
                              [_table([p[n][1] for p in parts], 1.0) for n in range(ORDER)], 1 / (len(alphabet) + 1))

    def bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and each text's number of letters."""
        import pandas as pd

        symbols, starts = _symbols(texts)
        total = np.zeros((len(texts), len(self.languages)))
        length, letters = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for begin in range(0, len(symbols), _CHUNK):
            at, past = _grams(symbols, begin, min(len(symbols), begin + _CHUNK))
            here = symbols[at]
            number, values = pd.factorize(_keys(here, past, ORDER))
            where = np.empty(len(values), np.int64)
            where[number[::-1]] = np.arange(len(number) - 1, -1, -1)
            some, before = here[where], [p[where] for p in past]
            p = np.full((len(where), len(self.languages)), self.floor, np.float32)
            for n in range(ORDER):
                p = _find(self.grams[n], _keys(some, before, n + 1), 0.0) + _find(self.backoff[n], _keys(None, before, n + 1), 1.0) * p
            cost = -np.log2(p)
            row = np.searchsorted(starts, at, "right") - 1
            for i in range(len(self.languages)):
                total[:, i] += np.bincount(row, cost[number, i], len(texts))
            length += np.bincount(row, minlength=len(texts))
            letters += np.bincount(row[here > 0], minlength=len(texts))
        return total / np.maximum(length, 1)[:, None], letters

    def calibrate(self, texts: list[str], languages: list[str]) -> "LanguageModels":
        """Set sharpness and the rejection limit from labelled texts that ``fit`` did not see."""
        bits, letters = self.bits(texts)
        known = np.array([letters[i] > 0 and lang in self.languages for i, lang in enumerate(languages)], bool)
        if known.any():
            bits, truth = bits[known], np.array([self.languages.index(x) for x, k in zip(languages, known) if k])
            losses = {s: -np.log(np.maximum(self._shares(bits, s)[np.arange(len(truth)), truth], 1e-12)).mean()
                      for s in (1, 2, 4, 8, 16, 32)}
            self.sharpness = min(losses, key=losses.get)
            self.hardest = float(np.quantile(bits.min(axis=1), 0.995)) * 1.1
        return self

    @staticmethod
    def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
        weight = np.exp2(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
        return weight / weight.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, and whether the text was too hard for every model."""
        bits, letters = self.bits(texts)
        best, some = bits.argmin(axis=1), letters > 0
        share = self._shares(bits, self.sharpness)[np.arange(len(best)), best]
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best, some)]
        return names, np.where(some, share, 0.0), some & (bits.min(axis=1) > self.hardest)


def train_language_models(docs: DataFrame, rows_per_language: int = 500, id_col: str = "doc_id",
                          text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Models from a sample of about ``rows_per_language`` labelled rows for each language.

    Rows are picked by a hash of id and text, one in five for calibration. Rows without a
    text or a language are not used; None if there are no others.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                           F.xxhash64(F.lit("language"), id_col, text_col).alias("h")).dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    picked = labelled.where(F.pmod("h", F.lit(1_000_003)) / F.lit(1_000_003.0) < share[F.col("lang")])
    rows = sorted(picked.select("h", "lang", "text").distinct().collect())
    fold = lambda r: (r["h"] >> 21) % 5 == 0
    texts: dict[str, list[str]] = {}
    for r in rows:
        if not fold(r) or sizes[r["lang"]] < 10:
            texts.setdefault(r["lang"], []).append(r["text"])
    held = [r for r in rows if fold(r)]
    return LanguageModels.fit(texts).calibrate([r["text"] for r in held], [r["lang"] for r in held]) if texts else None


def identify_languages(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id",
                       text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text, or one without a letter, gets ``und`` and score 0, as does every text
    when there are no models. ``keep`` adds columns to the result. Repeated rows each give
    a row; other columns are ignored.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            texts = part.column("text").to_pylist()
            names, score, rejected = shared.value.predict(texts) if shared.value else (
                [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool))
            kept = part.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                  [*kept.schema.names, "lang_pred", "score", "rejected"])

    chosen = docs.select(F.col(id_col).alias("id"), *[c.alias(name) for name, c in keep.items()], F.col(text_col).alias("text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, fields + "lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)
