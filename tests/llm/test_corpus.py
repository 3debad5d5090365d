"""The other corpus operations on small made-up rows: exact properties, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import language, line_rules, mixing, packing, page_text, phrase_prints, quality, token_counts

DOCS = "doc_id long, text string, lang string, source string, shard string"
ODD = [(None, None, None, None, "x"), (1, "", "en", "a", "x"), (2, " \n ", None, "a", "x"), (3, "12 !?", "en", None, "x"), (3, "12 !?", "en", None, "x")]
WORDS = {"en": "the of and house river stone green walk thing other", "de": "der und nicht strasse zwischen grün gehen schnell wäre auch"}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."


def token_length(text):
    return len(token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).encode_ordinary(text))


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang := ("en", "de")[i % 2], rng.randrange(5, 90)), lang, "abc"[i % 3], "x") for i in range(10, 130)]
    return spark.createDataFrame(ODD + rows + [(999, prose(rng, "de", 9000), "de", "a", "x")], DOCS)


def test_language(spark, docs):
    references = language.reference_texts(docs.where("doc_id % 4 <> 2"))
    rows = docs.select("doc_id", "lang", "text", language.identify(F.col("text"), references).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang for r in rows if (r.doc_id or 0) > 3)
    assert all(r.p == ("und", 0.0) for r in rows if (r.doc_id or 0) <= 3)
    assert docs.select(language.identify(F.col("text"), ()).alias("p")).where("p.lang_pred <> 'und'").count() == 0


def test_phrases_are_greedy_longest_matches():
    reference, text = "abracadabra alakazam", "cadabra zamba qq abra"
    want, at = 0, 0
    while at < len(text):
        size = max([n for n in range(1, len(text) - at + 1) if text[at:at + n] in reference] or [1])
        want, at = want + 1, at + size
    assert language.count_phrases([text], (("x", reference),))[0][0, 0] == want


def test_share_out_and_tree():
    targets = mixing.share_out([10, 100, 1000], [5, 2, 1], 1.5 * 1110)
    assert targets == [20, 200, 1445] and mixing.share_out([], [], 0) == []
    blocks = np.array([7, 0, 50, 13])
    parts = [mixing.shard_quotas(blocks, 5, k) for k in range(5)]
    assert (sum(n for _, n in parts) == blocks).all() and [int(n.sum()) for _, n in parts] == [14, 14, 14, 14, 14]
    for (first, n), (following, _) in zip(parts, parts[1:]):
        assert (first + n == following).all()


def test_mix(docs):
    plan = mixing.plan_mix(docs).collect()
    for source in (None, "a", "b", "c"):
        own = [r for r in plan if r.source == source]
        assert abs(sum(d.words * r.copies for r in own for d in r.draws) - own[0].target) <= 2
        assert all(sum(d.words for d in r.draws) <= 2 * r["size"] for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert words == sum(d.words * r.copies for r in plan for d in r.draws)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_bucket_lengths_are_optimal():
    rng = random.Random(2)
    lengths = sorted(rng.sample(range(1, 60), 9))
    counts = [rng.randrange(1, 50) for _ in lengths]
    waste = lambda ends: sum(n * (min(e for e in ends if e >= size) - size) for size, n in zip(lengths, counts))
    best = min(waste((*ends, lengths[-1])) for ends in combinations(lengths[:-1], 3))
    assert waste(packing.bucket_lengths(lengths, counts, 4)) == best


def test_pack_round_trip(spark, docs):
    # Made-up texts without spaces, whose characters take one to four tokens.
    odd = spark.createDataFrame([(1001, "äb漢🙂x" * 300), (1002, "一" * 500 + " and so on" * 90 + "\n\n \t" * 80)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(odd)
    rows = packing.pack(docs, max_tokens=64, buckets=4, batch_tokens=256).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id in (10, 11, 999, 1001, 1002):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.first_token)
        assert "".join(r.text for r in own) == texts[doc_id]
        assert [r.first_token for r in own] == [sum(r.n_tokens for r in own[:i]) for i in range(len(own))]
    assert all(token_length(r.text) == r.n_tokens <= r.bucket <= 64 for r in rows)
    assert len({(r.batch, r.slot) for r in rows}) == len(rows) and all((r.slot + 1) * r.bucket <= 256 for r in rows)
    assert {r.doc_id for r in rows} == {i for i, text in texts.items() if (text or "").split()}
    assert packing.pack(docs.limit(0)).count() == 0


def test_phrase_prints(spark):
    rng = random.Random(4)
    a, b = prose(rng, "en", 400), prose(rng, "de", 400)
    rows = spark.createDataFrame([(1, a, a), (2, a, a[:1500] + b[:300]), (3, a, b), (4, None, ""), (5, "", a)], "doc_id long, text string, other string")
    near = {r.doc_id: r.near_other for r in phrase_prints.compare_texts(rows, ["other"]).collect()}
    assert near[1] == near[4] == 1 and near[1] > near[2] > near[3] and near[5] == 0
    assert phrase_prints.phrases(b"aababcabcd") == {b"a", b"ab", b"abc", b"abcd"}


def test_quality(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, "en", 80) if i % 3 else "BUY NOW $$$ %d !!! " % i * 20) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.train(docs, labels.where("doc_id % 5 > 0 AND doc_id < 400"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.score(F.col("text"), model).alias("score")).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == (i % 3 > 0) for i in range(0, 400, 5)) and 0 <= scores[900] == scores[901] <= 1
    assert quality.train(docs, labels.limit(0)) is None


def test_line_rules(spark, docs):
    good = "\n".join(" ".join(f"word{i}x{k}" for k in range(9)) + "." for i in range(12))
    menu = "Home | News | Sport | Weather\n"
    texts = {1: good, 2: menu + good, 3: menu * 3 + "a b c d. " * 30, 4: "\n".join(f"w{i} | v{i} |" for i in range(60)), 5: None}
    rows = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert rows[2].text == good and rows[3].n_dup_lines == 2 and rows[3].base_failed and not rows[4].base_failed
    assert line_rules.repeated_words(b"a b c x a b c a b".split()) == 6 and line_rules.repeated_words(b"a a a a".split()) == 4
    assert line_rules.clean_lines(docs).count() == docs.count()


@pytest.mark.parametrize("words, end", [("यह नदी के पास का पुराना घर है", "।"), ("یہ دریا کے پاس پرانا گھر ہے", "\u06d4")])
def test_long_lines_of_hindi_and_urdu_prose_stay(words, end):
    line = " ".join([words] * 7)  # made up for the test
    n = len(line.split())
    assert n > line_rules.LONG_LINE and line_rules.line_fails(line, n) and not line_rules.line_fails(line + end, n)


def test_page_text(spark):
    page = lambda slogan, body, tail="": f"<html><head><title>t</title></head><body><nav>Menu</nav><div>{slogan}</div>{body}{tail}</body>"
    rows = [
        (1, "http://a.example/x/1", page("Our   slogan", "<p>First <b>te</b>xt &amp; more</p>", '<div class="comments"><div>Nice</div></div>')),
        (2, "http://a.example/x/2", page("Our slogan", "<p>Second text</p>", "<script>var a='<p>no</p>'</script>")),
        (3, "http://b.example/", page("Alone", "<article><header>Head</header><p>Same</p></article>", "<footer>End</footer>")),
        (4, "http://b.example/?p=2", page("Another", "<article><p>Same</p></article>")),
        (5, None, None), (6, "no url", "plain"), (6, "no url", "plain")]
    got = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 7 and [texts[i] for i in range(1, 6)] == ["First text & more", "Second text", "Alone Head Same", "Another Same", ""]


def test_near_copies_of_a_page_keep_their_text(spark):
    story = lambda name, edit="": [f"Paragraph {i} of the {name} story{edit if i == 3 else ''}." for i in range(12)]
    bodies = {f"/a/{i}": story("first", f", edition {i}") for i in range(5)} | {"/b/1": story("second"), "/b/2": story("second"), "/c": story("third")}
    rows = [(i, f"http://{host}.example{path}", "".join(f"<p>{line}</p>" for line in ["Our slogan", *body, "All about us"]))
            for host, pages in (("many", bodies), ("copies", {k: v for k, v in bodies.items() if k < "/b"})) for i, (path, body) in enumerate(pages.items(), len(host) * 10)]
    texts = {r.url: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {url: text for url, text in texts.items() if "many" in url} == {f"http://many.example{path}": " ".join(body) for path, body in bodies.items()}
    assert all(text == " ".join(["Our slogan", *bodies[url[len("http://copies.example"):]], "All about us"]) for url, text in texts.items() if "copies" in url)


@pytest.mark.parametrize("start", [
    '<div class="layout has-sidebar">', '<div class="content no-sidebar">', '<div aria-label="The hidden cost of coal">', "<div data-note='a class=ad b'>",
    '<div class="sidebar">', "<form>", "<div hidden>"])
def test_wrappers_of_an_article_stay(start):
    end = f"</{start[1:].split()[0].strip('>')}>"
    assert page_text.text_lines(f"{start}<article><p>Text</p></article>{end}")[0] == ["Text"]
    beside = start in ('<div class="sidebar">', "<form>", "<div hidden>")
    assert page_text.text_lines(f"{start}<p>Text</p>{end}<p>More</p>")[0] == (["More"] if beside else ["Text", "More"])


@pytest.mark.parametrize("attributes", ['class="x ad"', "id=site-footer", 'class="cookie-banner"', "role='navigation'", "hidden=''", 'style="display: none"'])
def test_elements_beside_the_text_go(attributes):
    assert page_text.text_lines(f"<p>Text</p><div {attributes}><div>Gone</div></div><p>More</p>")[0] == ["Text", "More"]


def test_token_ledger(spark, tmp_path):
    count = lambda text: F.coalesce(F.length(text), F.lit(0))
    doc = "struct<source string, lang string, text string>"
    changes = lambda *rows: spark.createDataFrame(rows, f"before {doc}, after {doc}")
    ledger = token_counts.TokenLedger(spark, str(tmp_path / "ledger"))
    assert ledger.totals().count() == 0
    first = token_counts.signed_totals(changes((None, ("a", "en", "xx")), (None, ("a", "en", "yyy")), (None, (None, None, None))), "v1", count)
    assert ledger.commit("day/1", first) and not ledger.commit("day/1", first)
    second = token_counts.signed_totals(changes((("a", "en", "xx"), None), (("a", "en", "yyy"), ("a", "de", "yyyy"))), "v1", count)
    assert ledger.commit("day/2", second)
    assert sorted(map(tuple, ledger.totals().collect()), key=str) == [("a", "de", "v1", 1, 4), (None, None, "v1", 1, 0)]
