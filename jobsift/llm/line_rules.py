"""Line-first cleaning: judge every line, remove the bad ones, then judge what is left.

A line fails if it lacks the punctuation of prose, reads like navigation, or holds
boilerplate. A document stays if enough of its words are left. Rules on the whole text
(too short, too repetitive) come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read_corpus, split_words

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words inside repeated three-word windows
MAX_LOST = 0.5  # share of words on removed lines
MAX_SYMBOLS = 0.3  # symbols per word of a line
MAX_SHOUTS = 0.3  # exclamation and question marks per word of a line
LONG_LINE = 40  # words after which a line must hold a sentence end
# Latin, Greek and Chinese marks, then Armenian, Hebrew, Arabic and Urdu, Syriac, Indic, Burmese, Ethiopic, Khmer, Mongolian and Tibetan ones.
SENTENCE_END = re.compile(
    r"[.!?:;…。！？．：；｡\u037E\u0589\u05C3\u061B\u061F\u06D4\u0700-\u0702\u0964\u0965\u104A\u104B\u1362\u1367\u1368\u17D4\u17D5\u1803\u1809\u0F0D\u0F0E]")
SEPARATORS = re.compile(r"(?:^|\s)[|»›>•·/](?:\s|$)")
MAX_SEPARATORS = 0.2  # menu separators per word of a line
# Phrases found on pages around a text, not in it.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies|enable javascript|"
    r"click here|read more|sign up|log in|subscribe to our newsletter|share on (?:facebook|twitter)|lorem ipsum", re.IGNORECASE)
BOILERPLATE_WORDS = 30  # a longer line may mention such a phrase


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with words breaks a rule."""
    if sum(map(line.count, SYMBOLS)) > MAX_SYMBOLS * n_words:
        return True
    if line.count("!") + line.count("?") > max(1, MAX_SHOUTS * n_words):
        return True
    if n_words > LONG_LINE and not SENTENCE_END.search(line):
        return True
    if len(SEPARATORS.findall(line)) > MAX_SEPARATORS * n_words:
        return True
    return n_words <= BOILERPLATE_WORDS and bool(BOILERPLATE.search(line))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text, its first place included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = np.concatenate((counts[windows] > 1, [False, False]))
    return int((again | np.roll(again, 1) | np.roll(again, 2)).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int, str]:
    """Words, characters in words, symbols, repeated lines, repeated words, words on kept lines, and the kept lines."""
    text = text or ""
    words = split_words(text)
    seen: set[str] = set()
    again, left, kept = 0, 0, []
    for line in text.split("\n"):
        if n := len(split_words(line)):
            again += line in seen
            seen.add(line)
            if line_fails(line, n):
                continue
            left += n
        kept.append(line)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), again,
            repeated_words(words), left, "\n".join(kept))


def clean_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, text) for each row.

    `text` holds the lines that pass. `base_failed` marks texts under 50 words or with over half of their words
    repeated; `kept` is false for them, and for texts that lose over half of their words with their lines. A
    null text counts as empty. Repeated rows come back as often as they came; other columns are not read.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "left", "text"]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measure(t) for t in batch["text"]], columns=names, index=batch.index)
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    kinds = [docs.select("doc_id").dtypes[0], *((n, "string" if n == "text" else "long") for n in names)]
    rows = docs.select("doc_id", "text").mapInPandas(measured, ", ".join(map(" ".join, kinds)))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    enough = F.col("left") >= (1 - MAX_LOST) * F.col("n_words")
    return rows.select("doc_id", *names[:5], failed.alias("base_failed"), (~failed & enough).alias("kept"), "text")


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict for every document."""
    return clean_lines(read_corpus(spark, tables_dir)).drop("text")
