"""Exact token counts of whole texts under a lower-casing word BPE vocabulary.

Most words of a text are, alone, one token. Which vocabulary strings have that property
is proved once by encoding each of them; a pre-token found in that set counts as one
without running any merges. Only distinct remaining pre-tokens go through the tokenizer,
and words in which its normalisation could do more than lower-case Latin letters are
encoded whole. Blanks never join words in this family of vocabularies, so the count of
a text is the sum over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklift.llm.words import distinct, split_words, sums_by_text, text_slices

# Latin letters and digits, where lower-casing and composition act on single characters.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-įı-ɏ"
_NUMBERS = "0-9²³¹¼-¾"
_PLAIN = re.compile("[!-~¡-įı-ɏ]+")
_PRE_TOKEN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
_REMEMBERED = 200_000


class WordCounter:
    """Counts tokens of single words; remembers a bounded number of merged pre-tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = self._prove_whole()
        self._merged: dict[str, int] = {}

    def _prove_whole(self) -> frozenset[str]:
        strings = {s.removesuffix("</w>") for s in self._tokenizer.get_vocab(with_added_tokens=False)}
        plain = [s for s in strings if _PLAIN.fullmatch(s) and _PRE_TOKEN.fullmatch(s) and s == s.lower()]
        return frozenset(s for s, n in zip(plain, self._encode(plain)) if n == 1)

    def _encode(self, texts: list[str]) -> list[int]:
        out = []
        for at in range(0, len(texts), 4096):
            out += [len(e) for e in self._tokenizer.encode_batch_fast(texts[at:at + 4096], add_special_tokens=False)]
        return out

    def count(self, words: list[str]) -> np.ndarray:
        if len(self._merged) > _REMEMBERED:
            self._merged.clear()
        whole, merged = self._whole, self._merged
        totals = np.zeros(len(words), np.int64)
        rest: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            if _PLAIN.fullmatch(word) and not any(s in word for s in self._special):
                parts = _PRE_TOKEN.findall(word.lower())
            else:
                parts = (word,)
            n = 0
            for part in parts:
                if part in whole:
                    n += 1
                elif part in merged:
                    n += merged[part]
                else:
                    rest.setdefault(part, []).append(i)
            totals[i] = n
        for (part, where), n in zip(rest.items(), self._encode(list(rest))):
            merged[part] = n
            for i in where:
                totals[i] += n
        return totals


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> WordCounter:
    return WordCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts equal those of the ``tokenizers`` library without added start or end tokens.
    A null text counts as empty (0 bytes, 0 tokens); repeated rows each give a row;
    other columns are ignored. ``tokenizer_file`` is read once where the job is
    planned and sent along, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for part in text_slices(batches):
            counter = counter or _counter(tokenizer_json)
            words = split_words(part.column("text"))
            number, where = distinct(words.hash)
            each = counter.count([w.decode() for w in words.strings(where)])
            tokens = sums_by_text(each[number], words.first)
            yield pa.record_batch([part.column("id"), pa.array(np.diff(words.offsets)), pa.array(tokens),
                                   pa.array(tokens > limit)],
                                  ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))
