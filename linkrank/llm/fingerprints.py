"""Short fingerprints of documents that tell how alike two texts are.

One-permutation MinHash: each shingle is hashed once, the top bits of the hash
choose a bin, and each bin keeps its smallest hash. An empty bin takes the value
of a bin that has one, chosen at random but alike for all texts. Of each bin only
the lowest bits are stored; that they agree by chance is corrected for.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.llm.shingles import mixed, shingle_hashes

#: Bins (a power of 2), bits kept of each, and words in a shingle.
BINS, BITS, WIDTH = 512, 4, 5
#: For an empty bin (row), the bins that may give its value: the first one that is filled does.
GIVERS = mixed(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS).argsort(1).astype(np.uint16)


def fingerprint_of(text: str | None) -> str:
    """The fingerprint in hexadecimal digits, one for each bin; empty for a text without words."""
    hashes = shingle_hashes(text or "", WIDTH)
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)  # hashes are sorted: the first of a bin is its smallest
    values = np.empty(BINS, dtype=np.uint8)
    values[filled] = (hashes[first] & np.uint64(2 ** BITS - 1)).astype(np.uint8)
    is_filled = np.zeros(BINS, dtype=bool)
    is_filled[filled] = True
    empty = np.flatnonzero(~is_filled)
    for at in range(0, BINS, 8):  # most find a filled bin among the first few
        if not len(empty):
            break
        givers = GIVERS[empty, at:at + 8]
        first = is_filled[givers].argmax(axis=1)
        giver = givers[np.arange(len(empty)), first]
        values[empty] = values[giver]
        empty = empty[~is_filled[giver]]
    return (values[::2] << BITS | values[1::2]).tobytes().hex()


def likeness_of(left: str, right: str) -> float:
    """Estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints.

    Two texts without words are alike (1); one without and one with words are not (0).
    """
    if not left or not right:
        return float(left == right)
    a, b = np.frombuffer(left.encode(), np.uint8), np.frombuffer(right.encode(), np.uint8)
    by_chance = 2.0 ** -BITS
    return max(0.0, (float((a == b).mean()) - by_chance) / (1 - by_chance))


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text (null: empty). Equal texts have equal fingerprints."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint_of), "string")(F.coalesce(text, F.lit("")))


@lru_cache(maxsize=4)
def _recent(text: str) -> str:
    """The fingerprint of ``text``, remembered for a few texts, as neighbouring rows often share one."""
    return fingerprint_of(text)


def compared(text: Column, *others: Column) -> Column:
    """Struct of the ``fingerprint`` of each text and, in array ``others``, the ``fingerprint`` and ``likeness`` of the others.

    All is worked out in one pass, which takes the texts one at a time: with long
    texts, that needs much less memory than separate columns of :func:`fingerprint`
    and :func:`likeness`. Null texts count as empty.
    """
    found = pa.struct({"fingerprint": pa.string(), "others": pa.list_(pa.struct(
        {"fingerprint": pa.string(), "likeness": pa.float64()}))})

    @F.arrow_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def compare(*texts: pa.Array) -> pa.Array:
        rows = []
        for row in zip(*texts):
            own, *rest = (_recent(text.as_py()) for text in row)
            rows.append({"fingerprint": own, "others": [{"fingerprint": x, "likeness": likeness_of(own, x)} for x in rest]})
        return pa.array(rows, found)

    return compare(*(F.coalesce(each, F.lit("")) for each in (text, *others)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity of two texts, given their fingerprints."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype="float64")

    return F.pandas_udf(compare, "double")(left, right)
