"""Quality rules for documents, centred on how much of a text repeats itself.

Rolling hashes of several n-gram lengths find n-grams that occur twice or more in the
same text. What counts is the share of the text's characters inside such n-grams, and
inside repeated lines: a short phrase that recurs covers little, a looping text covers
nearly everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklift.llm.words import Words, mix, power_tables, split_words, sums_by_text, text_slices

_BLANKS = " \t\n\v\f\r"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRules:
    """A text is rejected when it breaks any of these.

    The limits leave room for a passage or line that a good text quotes twice.
    """

    min_words: int = 20
    max_repeated_word_share: float = 0.30           # words inside repeated 8-word windows
    # n-gram length in words -> largest share of characters inside repeated n-grams
    max_repeated_chars: dict[int, float] = field(default_factory=lambda: {5: 0.35, 8: 0.30, 10: 0.30})
    max_repeated_line_chars: float = 0.30
    max_symbols_per_word: float = 0.10              # of # * $ % & | < >


WINDOW = 8


def repeated_words(words: Words, n: int) -> np.ndarray:
    """For each word, whether it lies in an ``n``-word window found twice or more in its text."""
    import pandas as pd

    total = len(words.hash)
    inside = np.zeros(total + 1, np.int32)
    if total >= n:
        power, inverse = power_tables(total)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:total], dtype=np.uint64)])
        row = words.row
        start = np.arange(total - n + 1)
        start = start[row[start] == row[start + n - 1]]
        windows = mix((sums[start + n] - sums[start]) * inverse[start]) ^ mix(row[start].astype(np.uint64) + np.uint64(1))
        number, _ = pd.factorize(windows)
        again = start[np.bincount(number)[number] > 1] if len(start) else start
        np.add.at(inside, again, 1)
        np.add.at(inside, again + n, -1)
    return np.cumsum(inside[:-1]) > 0


def repeated_lines(text: str | None) -> tuple[int, int]:
    """Number of non-blank lines equal to an earlier one, and the characters in their words."""
    seen: set[str] = set()
    lines = chars = 0
    for line in (text or "").split("\n"):
        if line in seen:
            lines += 1
            chars += sum(len(w) for w in line.translate(_TO_SPACE).split(" "))
        elif line.strip(_BLANKS):
            seen.add(line)
    return lines, chars


_TO_SPACE = {ord(c): " " for c in _BLANKS}


def _measure(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    words = split_words(texts)
    n_words = words.counts
    chars = sums_by_text(words.chars, words.first)
    some = np.maximum(chars, 1)
    inside = {n: repeated_words(words, n) for n in {*rules.max_repeated_chars, WINDOW}}
    n_repeat = sums_by_text(inside[WINDOW].astype(np.int64), words.first)
    shares = {f"repeated_chars_{n}": sums_by_text(words.chars * inside[n], words.first) / some for n in sorted(rules.max_repeated_chars)}
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data], dtype=np.int64)])
    n_symbols = symbols[words.offsets[1:]] - symbols[words.offsets[:-1]]
    lines = np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    line_share = lines[:, 1] / some
    failed = (n_words < rules.min_words) | (100 * n_repeat > round(100 * rules.max_repeated_word_share) * n_words)
    kept = ~failed & (line_share <= rules.max_repeated_line_chars) & (n_symbols <= rules.max_symbols_per_word * n_words)
    for n, limit in rules.max_repeated_chars.items():
        kept &= shares[f"repeated_chars_{n}"] <= limit
    return {"n_words": n_words, "word_chars": chars, "n_symbols": n_symbols, "n_dup_lines": lines[:, 0].copy(), "n_repeat_words": n_repeat,
            "base_failed": failed, "kept": kept, **shares, "repeated_line_chars": line_share}


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules(),
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its repetition measures and the verdict ``kept``.

    ``base_failed`` is true for texts with too few words or too many words in repeated
    windows; ``kept`` also needs every coverage and symbol limit. A null or blank text
    has no words, so it fails. Repeated rows each give a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = _measure(part.column("text"), rules)
            yield pa.record_batch([part.column("id"), *map(pa.array, found.values())], ["id", *found])

    kind = docs.schema[id_col].dataType.simpleString()
    shares = "".join(f", repeated_chars_{n} double" for n in sorted(rules.max_repeated_chars))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                             f"n_repeat_words long, base_failed boolean, kept boolean{shares}, repeated_line_chars double")
            .withColumnRenamed("id", id_col))


def keep_good_texts(docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes every rule."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            yield part.filter(pa.array(_measure(part.column(text_col), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)
