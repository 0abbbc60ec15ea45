"""Exact token counts of a byte-level BPE vocabulary, without producing the tokens.

The count of a piece of text is its number of initial symbols minus the merges
done in it: a heap holds the adjacent pairs by merge rank, a linked list the
symbols that are left, and each pop of the lowest-ranked pair that still stands
joins two symbols. Texts repeat their words, so each task remembers the counts
of those it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words remembered per task, and the longest one that is worth it.
REMEMBERED, LONGEST = 400_000, 40

#: A space before more white space: only there can a token span two space-separated words.
WIDE_SPACE = re.compile(r" (?:\s|\Z)")
#: Latin letters and perhaps a full stop or comma, which is a token of its own.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)\Z")


def merged_length(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left of ``symbols`` once no adjacent pair has a merge rank."""
    end = len(symbols)
    held: list[str | None] = list(symbols)
    following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
    pairs = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(pairs)
    merges = 0

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < end and (held[i], held[j]) in ranks:
            heapq.heappush(pairs, (ranks[held[i], held[j]], i, held[i], held[j]))

    while pairs:
        _, i, left, right = heapq.heappop(pairs)
        j = following[i]
        if held[i] != left or j >= end or held[j] != right:
            continue  # an earlier merge took one of the two
        held[i], held[j] = left + right, None
        following[i] = following[j]
        if following[j] < end:
            previous[following[j]] = i
        merges += 1
        offer(previous[i], i)
        offer(i, following[i])
    return end - merges


class _Remembered(dict):
    """Counts by text, worked out by ``count`` when first asked for."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> int:
        n = self.count(text)
        if len(self) < REMEMBERED and len(text) <= LONGEST:
            self[text] = n
        return n


class TokenCounter:
    """Token counts of the byte-level BPE tokenizer in the JSON file ``path``."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.specials = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.specials else None
        self.pieces = _Remembered(lambda piece: merged_length(piece, ranks))
        self.spaced_words = _Remembered(self._count_spaced)
        letters = [char for char in map(chr, range(256)) if char.isalpha()]
        self.symbols = str.maketrans({char: self.split(char)[0][0] for char in [" ", *letters]})

    def _count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return sum(1 if part in self.specials else sum(self.pieces[piece] for piece, _ in self.split(part))
                   for part in parts if part)

    def _count_spaced(self, word: str) -> int:
        """Tokens of ``word`` after a space."""
        plain = PLAIN_WORD.match(word)
        if not plain:
            return self._count(f" {word}")
        return self.pieces[f" {plain[1]}".translate(self.symbols)] + len(plain[2])

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if WIDE_SPACE.search(text):
            return self._count(text)
        first, *rest = text.split(" ")
        return self._count(first) + sum(map(self.spaced_words.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str, tokenizer_dir: str | None = None) -> Column:
    """Tokens of ``text`` (null: 0) under the tokenizer file ``vocabulary``, as a bigint.

    The file lies in ``tokenizer_dir``, by default the folder that
    ``TOKENIZER_DIR`` names on each executor. No begin or end tokens are added;
    the strings of special tokens inside a text count as one token each.
    """
    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
        for texts in batches:
            yield texts.map(counter).astype("int64")

    return counted(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, *, text: str = "text", vocabulary: str = "byte_bpe_50k.json",
                      limit: int = 512, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One output row per input row, repeated rows included; a null text has no
    bytes and no tokens. Input columns of these three names are replaced.
    """
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"),
        "n_tokens": token_count(F.col(text), vocabulary, tokenizer_dir),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
