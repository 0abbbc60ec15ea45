"""Packing tokenized documents into fixed-length training sequences.

Only the number of pieces of each length matters for how they fit together, and
a sequence of ``capacity`` tokens has at most that many lengths. So the plan is
made on that small table of counts, whatever the number of documents:

1. Large pieces are sorted by length and cut into groups of equal cardinality;
   each counts as long as the longest of its group.
2. With so few sizes, the best mix of sequence configurations is a small linear
   program, solved by generating configurations as they pay off.
3. The actual pieces take the places of their group, which leaves more room
   than planned.
4. Small pieces, and large ones left over by rounding, go to the sequence with
   the least room that still takes them.

The plan says for each range of ranks (pieces numbered from the longest) which
sequences they go to, and Spark looks up each piece's place by its rank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from linkrank.llm.frames import as_rows, stored, with_results

CAPACITY = 2048
#: Pieces longer than this share of a sequence are large; they form at most this many groups.
LARGE_SHARE, GROUPS = 1 / 4, 200
#: Characters of words that are tokenized fast: ASCII and the Latin letters of Western Europe; and white space.
OTHER_CHARACTER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]")
WHITE_SPACE = re.compile(r"[\t-\r ]+")
#: What is tokenized apart from the letters around it: a digit, an English ending, or a run of other signs.
#: It starts with a plain set of characters, which is searched for much faster than alternatives are.
APART = re.compile(r"([!-@\[-`{-~](?:(?<=[0-9])|(?<=')(?:s|t|re|ve|m|ll|d)|(?<![0-9])[!-/:-@\[-`{-~]*))")


class _TokenIds:
    """Token ids of texts, for a vocabulary in lower case whose tokens may end a word (``</w>``).

    Its ids must follow the order of its merges. The end of a word is written as
    a zero byte here, which plain text does not hold.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        shown = [byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "]
        hidden = [byte for byte in range(256) if byte not in shown]
        as_byte = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        ranks = {bytes(as_byte[char] for char in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): rank
                 for token, rank in self.tokenizer.get_vocab().items() if token not in special}
        self.plain = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> list[int]:
        """The ids of ``text``; words with other characters or special strings go through the tokenizer itself."""
        if _is_plain(text):
            return self._of_plain(text)
        ids = []
        for plain, words in groupby(WHITE_SPACE.split(text), _is_plain):
            run = " ".join(words)
            ids += self._of_plain(run) if plain else self.tokenizer.encode(run, add_special_tokens=False).ids
        return ids

    def _of_plain(self, text: str) -> list[int]:
        ended = "\0".join(APART.split(text.lower()))
        for white in "\t\n\v\f\r ":
            ended = ended.replace(white, "\0")
        return self.plain.encode_ordinary(ended + "\0")


def _is_plain(text: str) -> bool:
    return "<|" not in text and not OTHER_CHARACTER.search(text)


@lru_cache(maxsize=2)
def _token_ids(path: str) -> _TokenIds:
    return _TokenIds(path)


def token_pieces(docs: DataFrame, *, text: str = "text", capacity: int = CAPACITY, end_id: int = 0,
                 vocabulary: str = "word_bpe_49k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: the document's columns, ``piece``, ``start``, ``length``, ``ids``.

    A document's ids end with ``end_id``, so an empty or null text is one piece
    of one token. Only longer documents are cut. ``ids`` holds little-endian
    unsigned 32-bit integers. The vocabulary must drop white space, so that
    words can be tokenized apart from each other.
    """

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = _token_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)).of
        for texts in batches:
            pieces = []
            for value in texts:
                ids = np.array(ids_of(value) + [end_id], dtype="<u4").tobytes()
                pieces.append([ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)])
            yield pd.Series(pieces)

    rows = as_rows(docs).withColumn("pieces", cut(F.coalesce(F.col("row").getField(text), F.lit(""))))
    rows = rows.select("row", F.posexplode("pieces").alias("piece", "ids"))
    rows = rows.withColumns({"start": F.col("piece").cast("bigint") * capacity,
                             "length": (F.octet_length("ids") / 4).cast("bigint")})
    return with_results(rows, "piece", "start", "length", "ids")


class Places(NamedTuple):
    """Where the pieces ranked ``first`` and on go: ``each`` to a sequence, from sequence ``sequence`` and ``offset`` on."""

    first: int
    each: int
    sequence: int
    offset: int
    length: int


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (pieces of each size in a sequence) and how often to use each, at most ``counts`` in all.

    Solves the linear relaxation by column generation: the prices of the sizes
    under the present configurations show, through a knapsack, whether another
    configuration pays. Fractions are rounded down.
    """
    if not len(sizes):
        return []
    columns = np.diag(capacity // sizes).astype(float)
    used = np.linalg.solve(columns, counts)
    room_left = np.arange(capacity + 1) - sizes[:, None]  # after one more piece of each size
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        worth, added = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            values = np.where(room_left >= 0, worth[room_left] + prices[:, None], -1)
            top = values.argmax(axis=0)
            gains = values.max(axis=0) > worth + 1e-12
            added.append(np.where(gains, top, -1))
            worth = np.maximum(worth, values.max(axis=0))
        if worth[capacity] <= 1 + 1e-9:
            break
        column, room = np.zeros(len(sizes)), capacity
        for step in reversed(added):
            if step[room] >= 0:
                column[step[room]] += 1
                room -= sizes[step[room]]
        change = np.linalg.solve(columns, column)
        limits = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(limits.argmin())
        used = np.maximum(used - limits[leaving] * change, 0)
        used[leaving] = limits[leaving]
        columns[:, leaving] = column
    return [(columns[:, i].astype(int), int(times + 1e-6)) for i, times in enumerate(used) if times >= 1 - 1e-6]


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[Places]:
    """Places for ``counts[length]`` pieces of each length, ranked from the longest; they cover every rank once."""
    lengths = np.flatnonzero(counts)[::-1]
    lengths = lengths[lengths > 0]
    ends = np.cumsum(counts[lengths])
    firsts = ends - counts[lengths]
    places: list[Places] = []
    left: list[tuple[int, int, int]] = []  # length, first rank, count

    def runs(first: int, last: int) -> Iterator[tuple[int, int, int]]:
        """The ranks ``first`` to ``last`` (exclusive) by actual length."""
        i = int(np.searchsorted(ends, first, side="right"))
        while first < last:
            upto = min(last, int(ends[i]))
            yield int(lengths[i]), first, upto - first
            first, i = upto, i + 1

    is_large = lengths > capacity * LARGE_SHARE
    n_large = int(counts[lengths[is_large]].sum())
    bounds = np.unique(np.linspace(0, n_large, min(GROUPS, n_large) + 1).astype(int))
    groups: dict[int, list[int]] = {}  # rounded length: first rank, end; groups of the same length are one
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        size = next(runs(first, last))[0]
        groups.setdefault(size, [first, last])[1] = last
    sizes = np.array(list(groups), dtype=int)
    spans = list(groups.values())

    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences, as first and count
    made = 0
    for column, times in configurations(sizes, np.array([b - a for a, b in spans]), capacity):
        fills = [(made, times, 0)]  # runs of sequences filled alike: first, count, tokens
        for group in np.flatnonzero(column):
            for _ in range(column[group]):
                span, filled = spans[group], []
                for first_seq, n, tokens in fills:
                    n_here = min(n, span[1] - span[0])
                    for length, first, count in runs(span[0], span[0] + n_here):
                        places.append(Places(first, 1, first_seq, tokens, length))
                        filled.append((first_seq, count, tokens + length))
                        first_seq += count
                    span[0] += n_here
                    if n > n_here:
                        filled.append((first_seq, n - n_here, tokens))
                fills = filled
        for first_seq, n, tokens in fills:
            room.setdefault(capacity - tokens, []).append((first_seq, n))
        made += times

    for first, last in spans:
        left.extend(runs(first, last))
    left.extend(runs(n_large, int(ends[-1]) if len(ends) else 0))
    free = list(room)
    for length, first, count in sorted(left, reverse=True):
        fitting = [size for size in free if size >= length and room[size]]
        heapify(fitting)
        while count:
            if fitting:
                size = fitting[0]
                sequence, n = room[size].pop()
                if not room[size]:
                    heappop(fitting)
            else:
                size, sequence, n = capacity, made, -(-count // (capacity // length))
                made += n
            each = size // length
            whole = min(n, count // each)
            if whole:
                places.append(Places(first, each, sequence, capacity - size, length))
                _put(room, free, fitting, length, size - each * length, sequence, whole)
                first, count, sequence, n = first + whole * each, count - whole * each, sequence + whole, n - whole
            if n and count and count < each:
                places.append(Places(first, count, sequence, capacity - size, length))
                _put(room, free, fitting, length, size - count * length, sequence, 1)
                first, count, sequence, n = first + count, 0, sequence + 1, n - 1
            if n:
                _put(room, free, fitting, length, size, sequence, n)
    return sorted(places)


def _put(room: dict, free: list, fitting: list, length: int, size: int, sequence: int, n: int) -> None:
    """Note ``n`` sequences from ``sequence`` on with ``size`` free tokens."""
    if size not in room:
        room[size] = []
        free.append(size)
    if not room[size] and size >= length:
        heappush(fitting, size)
    room[size].append((sequence, n))


def pack(pieces: DataFrame, *, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence each goes to, and where in it.

    Sequences hold at most ``capacity`` tokens and have no gaps. Every row with a
    length from 1 to ``capacity`` gets a place, repeated rows too; others raise
    an error. Only the counts by length reach Spark's driver.
    """
    rows = stored(as_rows(pieces).select("row", F.col("row").getField(length).cast("bigint").alias("tokens"),
                                         F.monotonically_increasing_id().alias("at")), "pieces")
    rows = rows.withColumn("part", F.shiftright("at", 33))  # the task that wrote the row
    by_part = rows.groupBy("tokens", "part").count()
    by_length = dict(by_part.groupBy("tokens").agg(F.sum("count")).collect())
    if any(n is None or not 0 < n <= capacity for n in by_length):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for tokens, n in by_length.items():
        counts[tokens] = n
    longer = counts[::-1].cumsum()[::-1] - counts
    table = np.array(plan(counts, capacity), dtype=np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(rank: pd.Series) -> pd.DataFrame:
        ranks = rank.to_numpy()
        first, each, sequence, offset, size = table[np.searchsorted(table[:, 0], ranks, side="right") - 1].T
        turn, slot = np.divmod(ranks - first, each)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + slot * size})

    before = Window.partitionBy("tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("tokens", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    base = F.element_at(F.lit(longer.tolist()), (F.col("tokens") + 1).cast("int"))
    within = F.row_number().over(Window.partitionBy("tokens", "part").orderBy("at"))
    ranked = rows.withColumn("within", within).join(starts, ["tokens", "part"])
    placed = ranked.withColumn("place", place(base + F.col("before") + F.col("within") - 1))
    return with_results(placed.select("row", "place.*"), "sequence_id", "offset")

