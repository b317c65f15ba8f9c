import random
import re
import time

import numpy as np
import pytest

from reelstats.llm import block_labels, main_text
from reelstats.llm.page_blocks import blocks
from tests.conftest import data_dir


def test_blocks():
    page = blocks("<div id=x><p>a <b>b</p>\n&amp;c<br>d<script>'</p>'</script><a href='>'>e\n f</a><!-- g --><ul><li>h<li>i</ul>j")
    assert [(b.text, b.path, b.link_chars) for b in page] == [
        ("a b", ("div", "x", "p"), 0), ("&c de f", ("div", "x"), 4), ("h", ("div", "x", "ul", "li"), 0),
        ("i", ("div", "x", "ul", "li"), 0), ("j", ("div", "x"), 0)]


@pytest.mark.parametrize("quote", ["'", '"'])
def test_attribute_values_of_any_length_are_no_text(quote):
    value = "<p>no text</p> a > b " * 5000
    page = blocks(f"<article><div data-state={quote}{value}{quote} class=x>a</div><p>b</p></article>")
    assert [(b.text, b.path) for b in page] == [("a", ("article", "div", "x")), ("b", ("article", "p"))]


@pytest.mark.parametrize("bad", ["<", '<a "', "<p>", "<script>", "<!--", '<div class="', "</div>", "&", "<b", "<div>x", "<script ", "<!",
                                 '<a" "', """<a '"'""", """<a "'""", """<a b="" '"""])
def test_bad_markup_takes_no_longer_than_good(bad):
    start = time.process_time()
    blocks(bad * 50_000)
    assert time.process_time() - start < 5


def test_errors_are_passed_back_rightly():
    model, rng = block_labels.Labeller.fresh(1), random.Random(3)
    pages, labels = zip(*[block_labels.labelled(rng) for _ in range(3)], strict=True)
    labels = np.concatenate(labels)
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}

    def loss():
        scores = np.concatenate(model.scores(list(pages)))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, change in model.changes(list(pages), labels).items():
        weight, at = model.weights[name], np.unravel_index(np.abs(change).argmax(), change.shape)
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        assert (above - loss()) / 2e-3 == pytest.approx(change[at], rel=1e-3)
        weight[at] += 1e-3


def test_unseen_pages_are_labelled_rightly():
    rng = random.Random(99)
    pages, labels = zip(*[block_labels.labelled(rng) for _ in range(300)], strict=True)
    scores = np.concatenate(block_labels.learnt().scores(list(pages)))
    assert ((scores >= main_text.THRESHOLD) == np.concatenate(labels)).mean() > 0.995


def test_articles_of_whole_pages(spark):
    folder = data_dir("sf0.01")
    html = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = main_text.page_texts(spark, folder).collect()
    assert len(got) == len(html)
    for row in got:
        article = re.search("<article>.*</article>", html[row.page_id], re.S)
        assert row.text == " ".join(b.text for b in blocks(article[0] if article else ""))
        assert row.n_chars == len(row.text)


def test_odd_rows(spark):
    long = "<nav><a>menu</a></nav><article>" + "<p>A long story, told in full.</p>" * 20_000 + "</article>"
    rows = [(1, None, "x"), (1, "", None), (None, "<p>", "x"), (2, long, "x"), (2, long, "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = main_text.with_main_text(df).collect()
    assert sorted(len(r.text) for r in got) == [0, 0, 0, 20_000 * 28 - 1, 20_000 * 28 - 1]
    assert main_text.with_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("html,texts", [
    ("<title-card>Kept</title-card><object-card>Too</object-card>", ["Kept", "Too"]),
    ("<svg><title>a</title><text>Axis label</text></SVG ><p>After</p>", ["After"]),
    ("<script>if (a) '</style>'; b</script>After", ["After"]), ("<p>Before<style>p {}", ["Before"])])
def test_hidden_elements_end_at_their_own_end_tag(html, texts):
    assert [block.text for block in blocks(html)] == texts
