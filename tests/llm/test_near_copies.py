"""Near copies and repeated passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from jobsift.llm import golay, near_copies
from jobsift.llm.components import connected_components
from jobsift.llm.near_copies import near_copy_groups, simhash
from jobsift.llm.repeats import remove_repeats

DOCS = "doc_id long, text string, id string, n_words string"  # the last two clash with names used inside


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(30))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "one two three four", "é ü", "x " * 3000]
    texts += [" ".join(word() for _ in range(rng.randrange(1, 120))) for _ in range(n)]
    for text in rng.sample(texts[8:], n // 2):
        words = text.split()
        words[rng.randrange(len(words))] = word()
        texts += [text, " ".join(words), "start " + text + " end"]
    return texts


def table(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], DOCS)


def test_close_words_share_codewords():
    words = np.random.default_rng(1).integers(0, 1 << 23, 300)
    near, used = golay.codewords(words)
    for bits in (c for size in (1, 2) for c in combinations(range(23), size)):
        other, other_used = golay.codewords(words ^ sum(1 << b for b in bits))
        shared = (near[:, :, None] == other[:, None, :]) & used[:, :, None] & other_used[:, None, :]
        assert shared.any((1, 2)).all()


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(4)
    prints = rng.integers(-2**63, 2**63 - 1, 3000)
    flipped = prints ^ np.bitwise_xor.reduce(np.left_shift(1, rng.integers(0, 64, (4, len(prints)))), axis=0)
    (row, key), (other_row, other_key) = golay.block_keys(prints), golay.block_keys(flipped)
    own = set(zip(row.tolist(), key.tolist()))
    assert len(own) == len(row)
    assert {r for r, k in zip(other_row.tolist(), other_key.tolist()) if (r, k) in own} == set(range(len(prints)))


def test_groups_equal_brute_force(spark):
    texts = made_up_texts(3, 60)
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_copy_groups(table(spark, texts)).collect()}
    assert got == {i: (p % 2**64, g) for i, (p, g) in enumerate(zip(prints, group))}


@pytest.mark.parametrize("crowded", [1 << 12, 5])
def test_many_near_copies_that_differ_need_few_links(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_copies, "CROWDED", crowded)
    rng = np.random.default_rng(8)
    flips = lambda most: int(np.bitwise_xor.reduce(np.left_shift(1, rng.integers(0, 64, rng.integers(0, most + 1))), initial=0))
    centres = rng.integers(-2**63, 2**63 - 1, 12).tolist()
    prints = np.array(sorted({centre ^ flips(3) for centre in centres[:2] for _ in range(700)} | {centre ^ flips(9) for centre in centres for _ in range(60)}))
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    want = np.arange(len(prints))
    while (want != (want := np.where(close, want, len(prints)).min(1))).any():
        pass
    links = near_copies.near_prints(spark.createDataFrame([(int(p),) for p in prints], "print long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 or ((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in links)
    place, got = {int(p): i for i, p in enumerate(prints)}, np.arange(len(prints))
    for _ in range(len(prints)):
        before = got.copy()
        for r in links:
            got[place[r.a]] = got[place[r.b]] = min(got[place[r.a]], got[place[r.b]])
        if (before == got).all():
            break
    assert (got == want).all() and len(links) < close.sum() / 2


def test_a_key_may_span_batches():
    rows = pd.DataFrame({"key": [1, 1, 2, 2, 2, 2, 2, 3, 3], "print": [0, 1, 0, 3, 7, 8, 1 << 40, 5, 4]})
    whole = {(a, b) for part in near_copies._connected(iter([rows])) for a, b in part.itertuples(index=False)}
    for size in (1, 2, 3, 5):
        cut = near_copies._connected(iter([rows[at:at + size] for at in range(0, len(rows), size)]))
        assert {(a, b) for part in cut for a, b in part.itertuples(index=False)} == whole


def test_chains_stars_and_loops_become_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (130, 129)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 131)}, 200: 200}


@pytest.mark.parametrize("length", [3, 20])
def test_repeats_equal_brute_force(spark, length):
    texts, seen, want = made_up_texts(5, 60), set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            if window in seen:
                gone[at:at + length] = [True] * length
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode() if any(gone) else text
        want[i] = (kept, len(words), sum(gone), "a")
    got = remove_repeats(table(spark, texts), length)
    assert got.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed, r.id) for r in got.collect()} == want


def test_null_ids_repeated_rows_and_empty_tables(spark):
    long = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, long, "a", "b"), (4, long, "a", "b"), (4, long, "a", "b")], DOCS)
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 30), (4, 0), (4, 0)]
    assert [r.component_id for r in near_copy_groups(docs).collect()] == [4, 4, 4]
    assert near_copy_groups(docs.limit(0)).count() == remove_repeats(docs.limit(0)).count() == 0
