"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
reference text. The fewer phrases it takes, the closer the text is to that
language. A suffix automaton of the reference finds each longest match; it is
kept as a dense transition table, so one task follows thousands of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import excerpts, limit_batches, read_corpus, split_hash

REFERENCE_DOCS = 100  # labelled documents taken per language
REFERENCE_CHARS, REFERENCE_PIECES = 200, 4  # characters taken from each, in pieces from all over the text
UNKNOWN = "und"
SEGMENT = 512  # characters parsed in a row; a phrase ends where a segment does
SPACE, ABSENT, PADDING = 0, 1, 2  # symbols before those of the letters


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _symbols(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Letters as symbols of the alphabet, everything between them as one space."""
    symbols = alphabet[codes]
    return symbols[(symbols != SPACE) | (np.roll(symbols, 1) != SPACE)]


def suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """Transitions (states x symbols, -1 for none) of the automaton that accepts all substrings of `symbols`."""
    moves, length, link = [[-1] * size], [0], [-1]

    def add(row: list[int], long: int, back: int) -> int:
        moves.append(row)
        length.append(long)
        link.append(back)
        return len(moves) - 1

    last = 0
    for c in symbols:
        new, at = add([-1] * size, length[last] + 1, 0), last
        while at >= 0 and moves[at][c] < 0:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            old = moves[at][c]
            if length[old] != length[at] + 1:
                split = add(moves[old].copy(), length[at] + 1, link[old])
                link[old] = split
                while at >= 0 and moves[at][c] == old:
                    moves[at][c] = split
                    at = link[at]
                old = split
            link[new] = old
        last = new
    return np.array(moves, np.int32)


@lru_cache(maxsize=1)
def _parsers(references: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The alphabet of all references, and for each a flat table of (next state << 1 | a phrase starts here)."""
    seen = sorted({c for _, text in references for c in text.lower() if c.isalpha()})
    alphabet = np.where(_letters(), ABSENT, SPACE).astype(np.uint16)
    alphabet[[ord(c) for c in seen]] = np.arange(PADDING + 1, PADDING + 1 + len(seen))
    size = PADDING + 1 + len(seen)
    tables = []
    for _, text in references:
        moves = suffix_automaton(_symbols(_code_points(text.lower()), alphabet).tolist(), size)
        restart = np.maximum(moves[0], 0) << 1 | 1  # a letter that the reference lacks is a phrase of its own
        table = np.where(moves < 0, restart, moves << 1)
        table[0] = restart
        table[:, PADDING] = np.arange(len(moves)) << 1
        tables.append(table.ravel())
    return alphabet, tables


def count_phrases(texts: list[str], references: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases each text takes in each language (texts x languages), and whether it has a letter."""
    alphabet, tables = _parsers(references)
    size = max(int(alphabet.max()), PADDING) + 1
    coded = [_symbols(_code_points(t.lower()), alphabet) for t in texts]
    letters = np.array([bool((s != SPACE).any()) for s in coded], bool)
    pieces = [-(-len(s) // SEGMENT) for s in coded]
    owner = np.repeat(np.arange(len(texts)), pieces)
    grid = np.full((len(owner), SEGMENT), PADDING, np.uint16)
    flat, at = grid.ravel(), 0
    for symbols, n in zip(coded, pieces):
        flat[at:at + len(symbols)] = symbols
        at += n * SEGMENT
    phrases = np.zeros((len(texts), len(tables)))
    for lane in range(0, len(owner), 4096):
        columns = np.ascontiguousarray(grid[lane:lane + 4096].T)
        for k, table in enumerate(tables):
            state = np.zeros(columns.shape[1], np.int32)
            starts = np.zeros(columns.shape[1], np.int32)
            for column in columns:
                step = table[state * size + column]
                starts += step & 1
                state = step >> 1
            phrases[:, k] += np.bincount(owner[lane:lane + 4096], starts, len(texts))
    return phrases, letters


def reference_texts(labelled: DataFrame, docs: int = REFERENCE_DOCS, chars: int = REFERENCE_CHARS) -> tuple[tuple[str, str], ...]:
    """(language, reference text) learned from columns doc_id, text and lang, in the order of the languages.

    Takes `chars` characters from all over the texts of at most `docs` documents a language, chosen by a hash of their
    id, so what reaches the driver is bounded by the number of languages. Null texts and languages are left out.
    """
    limit_batches(labelled.sparkSession)
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "excerpt")
    chosen = known.select("lang", "doc_id", excerpts(F.col("text"), chars, REFERENCE_PIECES).alias("excerpt")) \
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= docs)
    found: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r["lang"], r["nth"])):
        found.setdefault(row["lang"], []).append(row["excerpt"])
    return tuple((lang, " ".join(parts)) for lang, parts in found.items())


def identify(text: Column, references: tuple[tuple[str, str], ...]) -> Column:
    """struct<lang_pred string, score double> for a text column.

    The language with the fewest phrases wins, phrases weighing as much as it takes to point into its
    reference; the first in order wins a tie. `score` is the winner's probability if each bit saved doubles
    the odds. A null text, a text without letters, and any text where no language is known, is `und` with 0.
    """
    names = np.array([lang for lang, _ in references] + [UNKNOWN], object)
    weight = np.log2([2 + len(text) for _, text in references])

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), 1000):
            phrases, letters = count_phrases([t or "" for t in texts.iloc[at:at + 1000]], references)
            bits = phrases * weight
            best = bits.argmin(1)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            out.append(pd.DataFrame({"lang_pred": names[np.where(letters, best, -1)], "score": np.where(letters, 1 / odds, 0.0)}))
        return pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "score": []})

    # Marked so that Spark computes it once, also when a filter uses it.
    return of.asNondeterministic()(text) if references else F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, tables_dir)
    held_out = F.coalesce(split_hash(F.col("doc_id"), 4) == 2, F.lit(False))
    found = identify(F.col("text"), reference_texts(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
