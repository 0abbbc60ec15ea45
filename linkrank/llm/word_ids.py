"""Token ids of texts under a BPE vocabulary with word ends, and texts from ids.

Exact merging is slow, and a longest match is nearly always right. So a longest
match proposes the tokens of all words that a task has not seen yet, at once.
The proposal is exact if no two adjacent tokens would have merged across their
border at any time, which is tested for all adjacent pairs together with array
operations. Only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
#: Symbols are bytes; the last one of a word is a symbol of its own, numbered this much higher.
LAST = 256
#: Strings between white space that a task remembers, and characters of text that it works on at once.
REMEMBERED, AT_ONCE = 400_000, 1 << 20
#: Words with more symbols are merged one by one, shorter ones together.
LONG = 40
WHITE_SPACE = re.compile(r"[\t-\r ]+")
#: Characters outside ASCII and the Latin letters of Western Europe, whose words the tokenizer splits itself.
OTHER_CHARACTER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]")
#: What counts as a word in other, lower-case text: letters (À to ÿ start with the byte C3), an English ending, a
#: digit, a run of other signs. A line feed ends each string.
WORD = re.compile(rb"(?:[a-z]|\xc3.)+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[!-/:-@\[-`{-~]+|\n")


def merged(symbols: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """``symbols`` after merging the adjacent pair of lowest rank (``merges[pair]``, also its token) until none is left."""
    held: list[int | None] = list(symbols)
    following, previous = list(range(1, len(held) + 1)), list(range(-1, len(held) - 1))
    waiting = [(merges[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(waiting)
    while waiting:
        token, i, left, right = heappop(waiting)
        j = following[i]
        if held[i] != left or j == len(held) or held[j] != right:
            continue  # an earlier merge took one of the two
        held[i], held[j], following[i] = token, None, following[j]
        if following[j] < len(held):
            previous[following[j]] = i
        for a, b in ((previous[i], i), (i, following[i])):
            if a >= 0 and b < len(held) and (held[a], held[b]) in merges:
                heappush(waiting, (merges[held[a], held[b]], a, held[a], held[b]))
    return [token for token in held if token is not None]


class WordVocabulary:
    """The tokenizer file ``path``: lower case, white space dropped, each merge makes the next token id."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.normalized, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.specials = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile(f"({'|'.join(map(re.escape, self.specials))})")
        hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
        self.byte_of = {256 + i: byte for i, byte in enumerate(hidden)}  # characters that stand for these bytes
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.tokens = {i: token for token, i in (model["vocab"] | self.specials).items()}
        pairs = np.array([[model["vocab"][part] for part in pair] for pair in model["merges"]], dtype=np.int64)
        made = np.array([model["vocab"]["".join(pair).replace(END, "", "".join(pair).count(END) - 1)]
                         for pair in model["merges"]], dtype=np.int64)
        if not (np.diff(made) > 0).all():
            raise ValueError(f"the token ids of {path} do not follow its merges")
        self.merges = dict(zip(map(tuple, pairs.tolist()), made.tolist()))

        self.size = len(model["vocab"])
        self.born = np.full(self.size, -1)  # tokens are numbered in the order in which they merge
        self.born[made] = made
        self.parts = np.zeros((self.size, 2), dtype=np.int64)
        self.parts[made] = pairs
        codes = pairs @ [self.size, 1]
        order = np.argsort(codes)
        self.codes, self.made = codes[order], made[order]

        reached = np.ones(self.size, dtype=bool)
        reached[made] = self.stay_apart(pairs[:, 0], pairs[:, 1], made)
        for token, (a, b) in zip(made.tolist(), pairs.tolist()):
            reached[token] &= reached[a] & reached[b]
        self.longest = Automaton()
        self.symbols = np.zeros(2 * LAST, dtype=np.int64)
        for token, i in model["vocab"].items():
            data = np.frombuffer(self._bytes(token.removesuffix(END)), dtype=np.uint8).astype("<u4")
            data[-1] += LAST * token.endswith(END)
            if reached[i]:
                self.longest.add_word(_as_string(data), i)
            if len(data) == 1:
                self.symbols[data[0]] = i
        self.longest.make_automaton()
        self.known: dict[str, bytes] = {}

    def _bytes(self, word: str) -> bytes:
        """The bytes that ``word`` stands for, with one character for each."""
        return word.translate(self.byte_of).encode("latin-1")

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens merge to, or :attr:`size` if they don't."""
        code = left * self.size + right
        place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[place] == code, self.made[place], self.size)

    def stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int | None = None) -> np.ndarray:
        """Whether exact merging leaves the border between each two tokens, up to the merge ``before``.

        Merges are undone from the latest on. At each time, two symbols meet at
        the border. They would have merged if their merge comes before the one
        that takes the left symbol, and not after the one that takes the right
        symbol (of equal merges the left one goes first).
        """
        apart, at = np.ones(len(left), dtype=bool), np.arange(len(left))
        left_until = np.broadcast_to(self.size if before is None else before, len(left))
        right_until = left_until - 1
        while len(at):
            merge = self._merge(left, right)
            crossed = (merge < left_until) & (merge <= right_until)
            apart[at[crossed]] = False
            on = ~crossed & ((self.born[left] >= 0) | (self.born[right] >= 0))
            at, left, right, left_until, right_until = (x[on] for x in (at, left, right, left_until, right_until))
            later = self.born[right] >= self.born[left]
            left_until, right_until = (np.where(later, left_until, self.born[left]),
                                       np.where(later, self.born[right], right_until))
            left, right = np.where(later, left, self.parts[left, 1]), np.where(later, self.parts[right, 0], right)
        return apart

    def _merged(self, tokens: np.ndarray, word: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Exact merging of many words at once: tokens with their ends, in parts.

        Takes the symbols of all words, the number of the word of each, and where
        each ends. Each turn makes the first merge of every word.
        """
        merge = np.full(len(tokens), self.size)  # of each token with the next one of its word
        same = np.flatnonzero(word[1:] == word[:-1])
        merge[same] = self._merge(tokens[same], tokens[same + 1])
        while len(tokens):
            n = len(tokens)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.minimum.reduceat(merge * n + np.arange(n), starts)
            done = np.repeat(first >= self.size * n, np.diff(starts, append=n))
            yield tokens[done], ends[done]
            token, at = np.divmod(first[first < self.size * n], n)
            tokens[at], ends[at] = token, ends[at + 1]
            merge[at] = merge[at + 1]
            left = ~done
            left[at + 1] = False
            at = (np.cumsum(left) - 1)[at]
            tokens, ends, word, merge = tokens[left], ends[left], word[left], merge[left]
            for i in (at[at > 0] - 1, at[at < len(tokens) - 1]):
                i = i[word[i] == word[i + 1]]
                merge[i] = self._merge(tokens[i], tokens[i + 1])

    def _learn(self, strings: list[str]) -> None:
        """Add the ids of ``strings``, which hold no white space, to those known."""
        odd = [string for string in strings if OTHER_CHARACTER.search(string)]
        plain = list(set(strings).difference(odd))
        words = WORD.findall("\n".join([*plain, ""]).lower().encode())
        for string in odd:
            words += [self._bytes(word) for word, _ in self.split(self.normalized(string))] + [b"\n"]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer(b"".join(words), dtype=np.uint8).astype("<u4")
        stops = np.cumsum(sizes)
        symbols[stops - 1] += LAST
        word_of = np.repeat(np.arange(len(words)), sizes)

        ends, tokens = np.array(list(self.longest.iter_long(_as_string(symbols))), dtype=np.int64).reshape(-1, 2).T
        word = word_of[ends]
        inner = np.flatnonzero(word[1:] == word[:-1])
        failing = np.zeros(len(words), dtype=bool)
        failing[word[inner[~self.stay_apart(tokens[inner], tokens[inner + 1])]]] = True
        parts = [(tokens[~failing[word]], ends[~failing[word]])]
        for i in np.flatnonzero(failing & (sizes > LONG)).tolist():
            first = stops[i] - sizes[i]
            exact = np.array(merged(self.symbols[symbols[first:stops[i]]].tolist(), self.merges))
            parts.append((exact, first + np.arange(len(exact))))  # places that keep the order
        at = np.flatnonzero((failing & (sizes <= LONG))[word_of])
        parts += self._merged(self.symbols[symbols[at]], word_of[at], at)

        tokens, ends = map(np.concatenate, zip(*parts))
        tokens = tokens[np.argsort(ends, kind="stable")]
        breaks = np.flatnonzero(tokens == self.symbols[LAST + ord("\n")]).tolist()
        data = tokens.astype("<u4").tobytes()
        self.known.update((string, data[4 * a + 4:4 * b]) for string, a, b in zip(plain + odd, [-1, *breaks], breaks))

    def _strings(self, text: str) -> list[str]:
        """``text`` without its white space; special tokens are strings of their own."""
        parts = self.special.split(text)
        if len(parts) > 1:
            return [string for part in parts for string in ([part] if part in self.specials else self._strings(part))]
        if not OTHER_CHARACTER.search(text):
            return text.split()
        return [string for string in WHITE_SPACE.split(text) if string]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for some in _in_runs(texts):
            split = [self._strings(text) for text in some]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update((special, i.to_bytes(4, "little")) for special, i in self.specials.items())
            unknown = set().union(*split).difference(self.known)
            if unknown:
                self._learn(list(unknown))
            for strings in split:
                yield b"".join(map(self.known.__getitem__, strings))


def decode(ids: bytes, tokens: dict[int, str]) -> str:
    """The tokens of ``ids`` with spaces between them; ids without a token are left out."""
    numbers = np.frombuffer(ids, dtype="<u4").tolist()
    try:
        return " ".join(map(tokens.__getitem__, numbers))
    except KeyError:
        return " ".join(tokens[i] for i in numbers if i in tokens)


def _as_string(symbols: np.ndarray) -> str:
    return symbols.tobytes().decode("utf-32-le")


def _in_runs(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about :data:`AT_ONCE` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, str]:
    return {i: token for token, i in Tokenizer.from_file(path).get_vocab().items()}


def encoded(docs: DataFrame, *, text: str = "text", vocabulary: str = VOCABULARY, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with token ``ids`` in place of their texts, and the text ``decoded`` from these.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null or empty
    text has none. No begin or end tokens are added; the strings of special
    tokens inside a text count as these tokens. The file ``vocabulary`` lies in
    ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names on each
    executor. Input columns ``ids`` and ``decoded`` are replaced.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
        for batch in batches:
            start = 0
            for run in _in_runs(text.as_py() for text in batch.column("text")):
                ids = list(words.encode(run))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(start, len(run)), pa.array(ids, pa.binary()),
                    pa.array([decode(value, words.tokens) for value in ids], pa.string())], ["row", "ids", "decoded"])
                start += len(run)

    others = F.struct(*[name for name in docs.columns if name.lower() not in (text.lower(), "ids", "decoded")])
    rows = docs.select(others.alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return rows.mapInArrow(encode, schema).select("row.*", "ids", "decoded")


def text_of(ids: Column, vocabulary: str = VOCABULARY, tokenizer_dir: str | None = None) -> Column:
    """The text that stored ``ids``, as :func:`encoded` gives them, decode to; null ids give an empty text."""
    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
        for values in batches:
            yield pd.Series([decode(value, tokens) for value in values], dtype=object)

    return decoded(F.coalesce(ids, F.lit(b"")))
