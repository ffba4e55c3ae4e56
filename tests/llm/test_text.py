import os
import random
import time

import numpy as np
import pytest

from staykit.llm import bpe, decontaminate, html, quality, queries
from staykit.llm.bpe import TreeEncoder

DOCS = "doc_id long, text string, score string, item_id string"


@pytest.fixture(scope="module")
def encoder():
    return TreeEncoder(queries.rank_file(), leaf=16)


def odd_texts():
    rng = random.Random(5)
    yield from ("", " ", "\n" * 100, "a" * 999, "é" * 300, "don't we'll " * 40, "漢字かな" * 99, "x1!?" * 99, " \t \n" * 50, "🙂🙃" * 60)
    for _ in range(300):
        yield "".join(rng.choice("aeht  \n'sI.,1é漢") for _ in range(rng.randrange(400)))


def test_tree_encoding_equals_encoding_at_once(encoder):
    for text in odd_texts():
        ids = encoder.encode(text)
        assert ids == encoder.base.encode_ordinary(text), text[:50]
        assert encoder.decode(ids).decode() == text


def test_halves_of_ordinary_texts_are_joined_at_a_window(encoder, monkeypatch, sf001, spark):
    windows = []
    plain = TreeEncoder._encode_window
    monkeypatch.setattr(TreeEncoder, "_encode_window", lambda self, text: windows.append(len(text)) or plain(self, text))
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").where("length(text) < 6000").limit(200).collect()]
    for text in texts:
        assert encoder.encode(text) == encoder.base.encode_ordinary(text)
    assert len(windows) > 10 * len(texts) and sorted(windows)[len(windows) // 2] < 40


@pytest.mark.parametrize("unbroken", ["x9" * 4500, "漢字" * 4500])
def test_words_before_a_long_unbroken_text(unbroken):
    encoder = TreeEncoder(queries.rank_file())
    text = "word " * 1500 + unbroken
    assert encoder.encode(text) == encoder.base.encode_ordinary(text)


def test_encode_texts_handles_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "s", "i"), (1, "a b", "s", "i"), (None, "", "s", "i")], DOCS)
    rows = bpe.encode_texts(docs, queries.rank_file()).collect()
    assert sorted(r["n_tokens"] for r in rows) == [0, 0, 2]
    assert bpe.encode_texts(docs.limit(0), queries.rank_file()).count() == 0


def edits(a: str, b: str) -> int:
    """Fewest edits between ``a`` and any part of ``b``, by the full table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        nxt = [i + 1]
        for j, y in enumerate(b):
            nxt.append(min(row[j] + (x != y), row[j + 1] + 1, nxt[j] + 1))
        row = nxt
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        b = "".join(rng.choice("abc") for _ in range(rng.randrange(120)))
        assert decontaminate.best_match(a, b)[0] == edits(a, b)


def test_items_are_found_with_edits_and_nothing_else(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion of great strength."
    changed = item.replace("quick", "quik").replace("wizards", "wizzards")
    docs = spark.createDataFrame([
        (1, f"before {item.upper()} after", "", ""), (2, f"x\n{changed}", "", ""), (3, item[:60], "", ""), (4, None, "", ""),
        (5, "yes", "", ""), (6, "yes and no", "", ""), (7, "", "", "")], DOCS)
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, "Yes"), (7, None), (6, "")], "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 9, 0), (2, 9, 2), (5, 8, 0)]
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_between_other_words_only(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "yes"), (3, "to be"), (4, "one two three"), (5, "x" * 30)]
    texts = ["word " * 9000 + "so:  who WROTE\nhamlet? " + "word " * 9000, "who wrote hamlet?", "oh yes", "yes", "To be", "to be or not",
             "none two three", "one two threes", "(one two three)", "who wrote hamlets?", "y" + "x" * 30]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts + texts[1:2])], DOCS)
    found = decontaminate.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [
        (0, 1, 0), (1, 1, 0), (3, 2, 0), (4, 3, 0), (8, 4, 0), (11, 1, 0)]


def test_search_equals_trying_every_place(spark):
    rng = random.Random(11)
    items = [(i, "".join(rng.choice("ab cd") for _ in range(60)).strip().ljust(60, "e")) for i in range(12)]
    texts = []
    for i in range(60):
        chars = list(rng.choice(items)[1])
        for _ in range(rng.randrange(7)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "f", "gh"])
        texts.append("zz " * rng.randrange(9) + "".join(chars) + " yy" * rng.randrange(9))
    plain = [decontaminate.normal_form(t) for t in texts]
    want = {(d, i) for d, text in enumerate(plain) for i, item in items if edits(decontaminate.normal_form(item), text)
            <= len(decontaminate.normal_form(item)) // 20}
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    found = decontaminate.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and want


def test_quality_model_separates_held_out_rows():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5) | (x[:, 2] > 0.9)).astype(float)
    model = quality.fit_additive_model(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert quality.fit_additive_model(x[:0], y[:0]).score(x[:3]).tolist() == [0.5] * 3


def test_quality_scores_held_out_documents(spark, sf001):
    scored = queries.score_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    rows = scored.collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    docs = spark.createDataFrame([(1, None, "s", ""), (2, "", "s", ""), (3, "word " * 90000, "s", "")], DOCS)
    out = quality.score_quality(docs, quality.fit_additive_model(np.zeros((0, 12)), np.zeros(0)))
    assert [r["score"] for r in out.collect()] == [0.5] * 3


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">Home</a></ul></nav><div class="ad-top">Buy now, it is cheap!</div>
<div class="cookie-notice"><p>We use cookies, as all do.</p></div>%s
<section id="comments"><p>First! A comment, of some length, by a reader.</p></section><footer>&copy; x</footer></body></html>"""
BODY = "<h1>A &amp; B</h1><p>Long text, with <b>bold</b>\n words. And   more, of it.<br>Next<p>Ok.</p><ul><li>1 &lt; 2</li></ul><!-- x -->"
TEXT = "A & B\nLong text, with bold words. And more, of it. Next\nOk.\n1 < 2"


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<main><div>%s</div></main>", '<div id="content">%s</div>'])
def test_article_text_without_page_furniture(wrap):
    assert html.main_text(PAGE % (wrap % BODY)) == TEXT


@pytest.mark.parametrize("wrap", [
    '<form action="/p"><select><option>One</select><article>%s</article></form>', "<form><div>%s</div></form>",
    '<div class="sidebar-right"><main>%s</main></div>', '<form><div class="header-fixed"><div>%s</div></div></form>'])
def test_content_inside_a_form_or_a_wrapper_named_like_furniture(wrap):
    assert html.main_text(PAGE % (wrap % (BODY + "<p>" + "More text, and more. " * 9))) == TEXT + "\n" + ("More text, and more. " * 9).strip()


def test_heading_beside_the_text_of_an_unmarked_article():
    entry = "".join(f"<p>{'Words of a sentence, and more of it. ' * 12}</p>" for _ in range(3))
    page = PAGE % f"<div><div class='post'><h1>A heading of the article</h1><div class='entry'>{entry}</div></div><p>Elsewhere.</p></div>"
    text = html.main_text(page).split("\n")
    assert text[0] == "A heading of the article" and len(text) == 4


@pytest.mark.parametrize("page", ["<div>a, b. " * 100_000, "<b>a " * 100_000, "<div>x" * 50_000 + "</p></i></section>" * 50_000,
                                  "<article>" + "<ul><li>a" * 60_000, "<form><div class=ad>" * 30_000 + "text"])
def test_very_long_malformed_pages_take_seconds(page):
    start = time.monotonic()
    html.main_text(page)
    assert time.monotonic() - start < 20


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None, "t"), (2, None, "", "t"), (3, "u", "<p", "t"), (3, "u", "a < b", "t")],
                                  "page_id long, url string, html string, text string")
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in html.extract_main_text(pages).collect()) == [
        (1, "", 0), (2, "", 0), (3, "<p", 2), (3, "a < b", 5)]


def test_rank_file_folder_is_a_parameter():
    assert queries.rank_file(os.environ["TOKENIZER_DIR"]) == queries.rank_file()
