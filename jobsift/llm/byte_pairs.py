"""Byte-level BPE: texts to token ids and back.

Merging pairs by rank looks at a whole word before it knows its first token. The same
tokens can be read off from left to right: a sequence of tokens is the encoding of a word
exactly if no merge ever crosses the border between two neighbours. That makes encoding
the work of a transducer. It follows every way to cut the bytes read so far and writes a
token as soon as all ways that are still open begin with it, a bounded number of bytes
later. Its states are built when a text first leads to them.

Decoding is the way back in a stream: tokens may end inside a character, so a UTF-8 state
machine holds the bytes of an unfinished character until the next tokens complete it.
"""

from __future__ import annotations

import codecs
import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from os.path import commonprefix

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read_corpus
from .token_counts import SPLIT_PATTERN, load_ranks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MOST_STATES = 1 << 17  # states kept at a time; a full table is emptied and built again as texts need it
MOST_PAIRS = 1 << 18  # pairs of tokens kept with the answer whether the second may follow the first, the latest used
MOST_WORDS = 1 << 18  # encoded words kept at a time, the latest used
LONGEST_KEPT_WORD = 64  # characters
DECODED_AT_ONCE = 1 << 12  # tokens


class Merges:
    """The merge rules behind a rank table, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.halves = lru_cache(maxsize=None)(self._halves)  # at most one entry for each token
        self.follows = lru_cache(maxsize=MOST_PAIRS)(self._follows)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes `token`; None for a single byte and for a token that no merge makes."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the border of two tokens.

        Goes back in time through the pairs of tokens that touched there: each time the later of the two merges
        that made them is undone. Of equal merges the left one came first.
        """
        ranks, left_ends, right_ends = self.ranks, math.inf, math.inf
        while True:
            crossing = ranks.get(left + right)
            if crossing is not None and crossing < left_ends and crossing <= right_ends:
                return False
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                left_ends, left = ranks[left], self.halves(left)[1]
            elif len(right) > 1:
                right_ends, right = ranks[right], self.halves(right)[0]
            else:
                return True

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether merges make `token` and leave it apart from the token before it, empty at the start of a word."""
        return bool(len(token) == 1 or self.halves(token)) and (not last or self.apart(last, token))


class Transducer:
    """Reads bytes and writes token ids. A state is the set of open cuts: the last whole token, the bytes after it, and
    the ids not yet written. The table of moves fills up as words are read."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self._reset()

    def _reset(self) -> None:
        start = ((b"", b"", ()),)
        self._numbers, self._states = {start: 0}, [start]
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        cuts, added = [], bytes((byte,))
        ranks, beginnings, follows = self.merges.ranks, self.merges.beginnings, self.merges.follows
        for last, part, ids in self._states[state]:
            part += added
            if part in ranks and follows(last, part):
                cuts.append((part, b"", (*ids, ranks[part])))
            if part in beginnings:
                cuts.append((last, part, ids))
        sure = cuts[0][2]
        if sure and len(cuts) > 1:
            sure = commonprefix([ids for _, _, ids in cuts])
        after = tuple((last, part, ids[len(sure):]) for last, part, ids in cuts) if sure else tuple(cuts)
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
        self._moves[state << 8 | byte] = number, sure
        return number, sure

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word. A word that is a token as a whole is that token."""
        if word in self.merges.ranks:
            return [self.merges.ranks[word]]
        if len(self._states) > MOST_STATES:
            self._reset()
        state, out, moves = 0, [], self._moves
        for byte in word[:-1]:
            state, ids = moves.get(state << 8 | byte) or self._move(state, byte)
            if ids:
                out += ids
        ranks, follows, end = self.merges.ranks, self.merges.follows, word[-1:]
        for last, part, ids in self._states[state]:  # one cut ends with the word; most words end in a state of their own, not worth keeping
            if part + end in ranks and follows(last, part + end):
                return [*out, *ids, ranks[part + end]]
        raise ValueError(f"the rank table lacks the byte {end!r}")


class Codec:
    """Encodes and decodes texts by one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._words = regex.compile(pattern)
        self._transducer = Transducer(Merges(ranks))
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._known_word = lru_cache(maxsize=MOST_WORDS)(self._word)

    def _word(self, word: str) -> tuple[int, ...]:
        return tuple(self._transducer.encode(word.encode()))

    def encode(self, text: str) -> list[int]:
        words = self._words.findall(text)
        if max(map(len, words), default=0) <= LONGEST_KEPT_WORD:
            return list(chain.from_iterable(map(self._known_word, words)))
        return list(chain.from_iterable((self._known_word if len(word) <= LONGEST_KEPT_WORD else self._word)(word) for word in words))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text in pieces. Bytes that are no UTF-8 come back as U+FFFD."""
        utf8, parts = codecs.getincrementaldecoder("utf-8")("replace"), map(self._tokens.__getitem__, ids)
        while held := b"".join(islice(parts, DECODED_AT_ONCE)):
            yield utf8.decode(held)
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    return Codec(load_ranks(path))


def encode(text: Column, path: str) -> Column:
    """array<int> of token ids by the rank file at `path`, which every executor must be able to open. Special tokens
    count as plain text. A null or empty text has no tokens."""
    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        codec = load_codec(path)
        return pd.Series([codec.encode(t) if t else [] for t in texts], dtype=object)

    return of.asNondeterministic()(text)  # marked so that Spark encodes a text once, however often the ids are used


def decode(ids: Column, path: str) -> Column:
    """The text that token ids stand for; null ids give null. An id that the rank file lacks is an error."""
    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        codec = load_codec(path)
        return pd.Series([None if row is None else "".join(codec.decode(row.tolist())) for row in rows], dtype=object)

    return of(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """`docs` with the token ids of column `text` as column `tokens`; an incoming column of that name is replaced. Every row
    comes back, repeated ones as often as they came."""
    return docs.withColumn("tokens", encode(F.col("text"), path))


def encoded_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Number and SHA-256 of every document's token ids, and the SHA-256 of the text decoded from them."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = encode_documents(read_corpus(spark, tables_dir).select("doc_id", "text"), path)
    digits = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return found.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("tokens"), path), 256).alias("decoded_sha256"))
