"""Hashes of a text's word shingles as NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 64-bit integers, applied to each value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Distinct 64-bit hashes, sorted, of the runs of ``width`` words in ``text``.

    Words are separated by ASCII white space, and A-Z count as lower case. A
    text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = hashes[:len(hashes) - width + 1]
    for at in range(1, width):
        total = mixed(total) + hashes[at:len(hashes) - width + 1 + at]
    return np.unique(mixed(total))
