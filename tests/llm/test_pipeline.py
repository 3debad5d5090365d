"""The corpus pipeline and each of its stages on made-up documents, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from jobsift.llm.packing import VOCABULARY
from jobsift.llm.token_counts import load_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, words string, id string"  # the last three clash with names used inside
WORDS = {"en": "the of and house river stone green walk thing other", "de": "der und nicht strasse zwischen grün gehen schnell wäre auch"}
PASSAGE = " ".join(f"shared{i}the" for i in range(60))


def made_up_rows() -> list[tuple]:
    rng = random.Random(7)
    prose = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) + rng.choice("abcdefgh") * rng.randrange(3) for _ in range(n))
    texts = [(i, prose(lang := ("en", "de")[i % 2], rng.randrange(30, 200)), lang, ("a", "a", "b", None)[i % 4]) for i in range(1, 81)]
    texts += [(100 + i, texts[i][1], "en", "a") for i in range(10)]  # exact copies
    texts += [(200, prose("en", 150) + " " + PASSAGE, "en", "b"), (201, PASSAGE + " " + prose("de", 150), "de", "b")]
    texts += [(300, prose("de", 20000), None, "a"), (None, prose("en", 90), None, None), (None, None, None, None)]
    texts += [(400, "", "en", "a"), (401, " \n\t", None, "b"), (402, "12 !?", "en", "b"), (403, None, "de", "a")]
    texts += [texts[4], texts[4], (6, prose("en", 70), "en", "a")]  # repeated rows, and another text of the same doc_id
    return [(*row, len(row[1] or ""), "x", "y", "z") for row in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def test_each_stage_takes_odd_rows_and_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, "")
            assert name == "pack" or out.columns == docs.columns, name
            assert (out.count() > 0) == (table is docs), name


def test_stages_drop_what_they_should_and_keep_the_rest(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, "")
    dropped = {r.doc_id for r in docs.select("doc_id").subtract(known.select("doc_id")).collect()}
    assert dropped == {400, 401, 402, 403}
    single = stages["near_copies"](spark, known, "")
    ids = [r.doc_id for r in single.select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted([*range(1, 81), 6, 200, 201, 300, None], key=str)
    before = {r.doc_id: r.text for r in single.where("doc_id <> 6").collect()}
    texts = {r.doc_id: r.text for r in stages["repeated_passages"](spark, single, "").collect()}
    assert PASSAGE in texts[200] and PASSAGE + " " + texts[201] == before[201]
    assert all(texts[i] == before[i] for i in before if i != 201)


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encode = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode_ordinary
    assert rows and all(len(encode(r.text)) == r.n_tokens <= r.bucket for r in rows)
    assert len({(r.batch, r.slot) for r in rows}) == len(rows)
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
