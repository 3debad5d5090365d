"""Lempel-Ziv phrase fingerprints: how much of one text's dictionary another text shares.

A text is parsed into dictionary phrases as a compressor would do it: each phrase is the
shortest piece not seen before. The phrase set is hashed, and the smallest hash in each
of 128 ranges makes the fingerprint. The share of equal ranges estimates the overlap of
two phrase sets, which is high for texts that would compress well together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RANGES = 128
EMPTY = 0xFFFF  # a range without a phrase
_SPREAD = np.uint64(0xD6E8FEB86659FD93)  # an odd multiplier that spreads the bits of a hash


def phrases(data: bytes) -> set[bytes]:
    """The dictionary after parsing `data`: each phrase is the shortest piece from there on that it lacks.
    The last piece may be one that it has."""
    known: set[bytes] = set()
    start = 0
    for end in range(1, len(data) + 1):
        if (piece := data[start:end]) not in known:
            known.add(piece)
            start = end
    return known


@lru_cache(maxsize=2)
def phrase_print(text: str | None) -> np.ndarray:
    """The fingerprint: 16 bits for each range of hashes, taken from the phrase with the smallest hash there."""
    found = np.full(RANGES, EMPTY, np.uint16)
    known = phrases((text or "").encode())
    if known:
        hashes = np.fromiter(map(crc32, known), np.uint64, len(known)) + np.uint64(1)
        hashes = np.sort((hashes ^ (hashes << np.uint64(31))) * _SPREAD)
        ranges, first = np.unique(hashes >> np.uint64(57), return_index=True)
        chosen = (hashes[first] ^ (hashes[first] >> np.uint64(32))) * _SPREAD
        found[ranges.astype(int)] = np.minimum(chosen >> np.uint64(48), EMPTY - 1)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1. Two texts without phrases are alike."""
    used = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def compare_texts(rows: DataFrame, others: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns doc_id and `keep`, then fingerprint, and for each column of `others` fingerprint_<name> and near_<name>.

    Column `text` and the columns named in `others` hold texts; near_<name> is the likeness of `text` to the
    other text. Fingerprints are written as hexadecimal digits; equal texts have equal ones, and a null text
    counts as empty. Repeated rows come back as often as they came.
    """
    rows = rows.select("text", *others, "doc_id", *keep)
    fields = [*rows.dtypes[1 + len(others):], ("fingerprint", "string")]
    fields += [x for name in others for x in ((f"fingerprint_{name}", "string"), (f"near_{name}", "double"))]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = []
            for texts in batch[["text", *others]].itertuples(index=False, name=None):
                own, *rest = map(phrase_print, texts)
                prints.append([own.tobytes().hex(), *(x for other in rest for x in (other.tobytes().hex(), likeness(own, other)))])
            found = pd.DataFrame(prints, columns=[name for name, _ in fields[1 + len(keep):]], index=batch.index)
            yield pd.concat([batch[["doc_id", *keep]], found], axis=1)

    return rows.mapInPandas(compared, ", ".join(map(" ".join, fields)))
