"""Rolling hashes of word windows over many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in a row, and the number of words of each text.

    Words are separated by ASCII white space; a null text has none.
    """
    words = [(text or b"").split() for text in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.empty(int(counts.sum()), dtype=object)
    flat[:] = [word for text in words for word in text]
    return pd.util.hash_array(flat, categorize=False).astype(np.uint64), counts


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` neighbours, modulo 2**64.

    All windows come from one running sum of hash * BASE**position; dividing by
    BASE**start makes equal windows equal wherever they start. The final mixing
    spreads the sum over all bits.
    """
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    power = np.cumprod(np.full(len(hashes), BASE))
    back = np.cumprod(np.full(len(hashes) - size + 1, INVERSE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * power)])
    return mixed((sums[size:] - sums[:-size]) * back)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` neighbours, by doubling the reach."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def later_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether a smaller owner has the same key, and the smallest owner that has it.

    ``owners`` must be in ascending order.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    first = np.empty_like(owners)
    first[order] = owners[order[np.nonzero(new)[0]]][np.cumsum(new) - 1] if len(keys) else owners
    return owners > first, first
