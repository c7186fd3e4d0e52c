"""Main text of web pages."""

import html
import re
import time

import numpy as np

from podium.llm.html_blocks import leaf_blocks
from podium.llm.main_text import BlockLabeller, _padded, block_vectors, extract_main_text, trained_labeller
from podium.llm.page_examples import PageWriter
from tests.conftest import data_dir
from tests.llm.helpers import parquet


def test_blocks_of_broken_pages():
    page = '<p>a&amp;b &lt;i&gt; <b>c<br>d<p>e\n f&nbsp;<!-- x --><script>var t="</p>"</script>g<li>h<li>i</ul><img alt="x>y">j < k <style>'
    assert [b.text for b in leaf_blocks(page)] == ["a&b <i> c d", "e f g", "h", "i", "j < k"]
    assert leaf_blocks(None) == leaf_blocks("") == leaf_blocks("<p> </p>") == []
    assert leaf_blocks('<div class="Side-bar" id=x><p>t')[0].path == ("div.side.bar.x", "p")


def test_gradients_by_differences():
    draw = np.random.default_rng(1)
    model = BlockLabeller()
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    pages = [draw.random((n, block_vectors([]).shape[1])) for n in (4, 2)]
    inputs, mask = _padded(pages)
    labels = (draw.random(mask.shape[:2]) < 0.5).astype(float)

    def loss():
        p = model.probabilities(inputs, mask)
        return -(mask[..., 0] * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    found = model.gradients(inputs, mask, labels)
    for name, weights in model.weights.items():
        at = tuple(draw.integers(0, n) for n in weights.shape)
        weights[at] += 1e-3
        above = loss()
        weights[at] -= 2e-3
        below = loss()
        weights[at] += 1e-3
        assert abs((above - below) / 2e-3 - found[name][at]) < 1e-3


def test_labels_of_unseen_pages():
    writer, model, right = PageWriter(seed=99), trained_labeller(), []
    for _ in range(200):
        page, labels = writer.page()
        blocks = leaf_blocks(page)
        kept = {id(b) for b in model.main_blocks([blocks])[0]}
        right += [(id(b) in kept) == label for b, label in zip(blocks, labels, strict=True)]
    assert np.mean(right) > 0.99


def test_articles_of_the_pages_table(spark):
    source = parquet("sf0.01", "pages").set_index("page_id").html
    for r in extract_main_text(spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")).collect():
        article = re.search("<article>(.*)</article>", source[r["page_id"]], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]+>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(b for b in blocks if b) and r["n_chars"] == len(r["text"])


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<nav>menu</nav>"), (4, "u", "<article>" + "<p>some words</p>" * 3000 + "</article>"), (4, "u", "<article><p>x y</p></article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' AS text")
    found = sorted((r["page_id"] or 0, r["n_chars"]) for r in extract_main_text(pages).collect())
    assert found == [(0, 0), (1, 0), (2, 0), (4, 3), (4, 3000 * 11 - 1)]
    assert extract_main_text(pages.where("false")).count() == 0


def test_long_broken_pages_are_read_once():
    """Pages of a megabyte, made up of tags that never end, stray quotes and nested blocks."""
    begun = time.process_time()
    for broken in ("<a ", "<!", "<script", "<a '\"", "</b", "<!-", "<a>x</i>"):
        leaf_blocks("<p>text</p>" + broken * (1_000_000 // len(broken)))
    assert [b.text for b in leaf_blocks("<p>one<a href='x>two</a><p>three <a ")] == ["onetwo", "three"]
    blocks = leaf_blocks("<div>x" * 170_000)
    assert len(blocks) == 170_000 and block_vectors(blocks[-2:]).any()
    assert time.process_time() - begun < 20
