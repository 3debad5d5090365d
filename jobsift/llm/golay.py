"""Fuzzy hash keys for 64-bit fingerprints from the perfect (23, 12) binary Golay code.

Every 23-bit word lies within 3 bits of exactly one codeword. A word at distance 3
also gets the five codewords at distance 4, so that any two words differing in at
most 2 bits share a codeword, and the nearest codeword of either is among the
other's if they differ in 1 bit. `block_keys` builds join keys from that.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, permutations

import numpy as np

GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
MAX_DISTANCE = 4  # the bit distance up to which block_keys promises a shared key
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (lowest bit, width); each fits one 23-bit word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parity bits of each 12-bit message, and for each syndrome its error patterns and which of them count."""
    parity = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        parity ^= ((parity >> bit) & 1) * (GENERATOR << (bit - 11))
    errors = np.zeros((2048, 6), np.int64)
    used = np.zeros(2048, np.int64)
    weight = np.zeros(2048, np.int64)
    for size in range(5):
        for bits in combinations(range(23), size):
            error = sum(1 << b for b in bits)
            syndrome = (error & 2047) ^ parity[error >> 11]
            if size < 4:
                weight[syndrome] = size
            if size < 4 or weight[syndrome] == 3:
                errors[syndrome, used[syndrome]] = error
                used[syndrome] += 1
    return parity, errors, np.arange(6) < used[:, None]


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages of the codewords near each 23-bit word, nearest first, six columns; and which columns count."""
    parity, errors, valid = _tables()
    syndrome = (words & 2047) ^ parity[words >> 11]
    return (words[:, None] ^ errors[syndrome]) >> 11, valid[syndrome]


def block_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints (int64): (row, key) arrays, at most 102 different keys for each fingerprint.

    Two fingerprints within 4 bits share a key. Their at most 4 differing bits fall into three segments. If
    some segment is equal, another differs in 2 bits at most: the key holds the equal segment and a codeword
    of the other. Otherwise the segments differ in 1, 1 and 2 bits: of the two with one bit, half of the first
    is equal, and each side's nearest codeword is among the other side's codewords.
    """
    values = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = [codewords(v) for v in values]
    rows, keys = [], []

    def add(tag: int, exact: np.ndarray, first: np.ndarray, second: np.ndarray, valid: np.ndarray) -> None:
        key = (((exact[:, None] << 12 | first) << 12) | second) << 5 | tag
        rows.append(np.nonzero(valid)[0])
        keys.append(key[valid])

    for tag, (i, j) in enumerate(permutations(range(3), 2)):
        add(tag, values[i], np.zeros((1, 1), np.int64), *near[j])
    for n, (i, j) in enumerate(combinations(range(3), 2)):
        (first, first_valid), (second, second_valid) = near[i], near[j]
        for half, exact in enumerate((values[i] & 2047, values[i] >> 11)):
            tag = 6 + 2 * n + half
            add(tag, exact, first[:, :1], second, second_valid)
            add(tag, exact, first[:, 1:], second[:, :1], first_valid[:, 1:])
    return np.concatenate(rows), np.concatenate(keys)
