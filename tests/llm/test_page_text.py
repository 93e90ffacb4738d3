"""Main text of web pages: blocks, the network's slopes, and held-out and real pages."""

import os
import random
import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from capcast.llm.page_blocks import composed_page, read_blocks
from capcast.llm.page_text import Labeller, describe, extract_main_text, train_labeller

# a made-up page with unclosed tags, hidden text and several kinds of side matter
PAGE = """<!DOCTYPE html><html><head><title>Shop &amp; more</title><style>p{}</style></head><body class="home">
<header><a href="/">River News</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">World</a></ul></nav>
<div id="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<main><article><h1>Bridge&nbsp;opens <b>today</b></h1><p>The new   bridge<br>opened on <a href="/m">Monday</a> &amp; crowds came.
<p>It took nine years.<div class="advert"><p>Buy lamps now!</p></div><ul><li>First point<li>Second point</ul><script>var p = "<p>no</p>"</script>
</article><section class="comments"><h3>2 comments</h3><p>Anna says: I was there and it was a lovely day for everyone.</p></section></main>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/x">Old mill sold</a></li></ul></aside>
<form class="newsletter"><label>Your email</label></form><footer>&copy; River News</footer>"""
ARTICLE = "Bridge opens today\nThe new bridge opened on Monday & crowds came.\nIt took nine years.\nFirst point\nSecond point"


def test_blocks():
    blocks = read_blocks(PAGE)
    assert [b.text for b in blocks if "article" in b.path.split() and "advert" not in b.path.split()] == ARTICLE.split("\n")
    home = next(b for b in blocks if b.text == "Home")
    assert home.path == " html body home nav ul li in:li" and home.linked == 1
    assert read_blocks("") == [] and [b.text for b in read_blocks("a &lt b<p>c &am")] == ["a < b", "c &am"]
    assert [b.text for b in read_blocks("<div>" * 5000 + "deep" + "<li>x" * 3)] == ["deep", "x", "x", "x"]


def test_slopes_match_differences():
    draw = random.Random(3)
    made = sorted((composed_page(draw) for _ in range(4)), key=lambda page: -len(page[0]))
    pages, labels = describe([blocks for blocks, _ in made]), np.array([label for _, own in made for label in own], np.float32)
    model = Labeller()
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}

    def loss() -> float:
        score = model.scores(pages)
        return -np.log(np.where(labels == 1, score, 1 - score)).mean()

    for name, slope in model.slopes(pages, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight, step = model.weights[name][at], 1e-2
        model.weights[name][at] = weight + step
        above = loss()
        model.weights[name][at] = weight - step
        below = loss()
        model.weights[name][at] = weight
        assert slope[at] == pytest.approx((above - below) / (2 * step), rel=0.02)


def test_held_out_composed_pages():
    draw = random.Random(99)
    made = sorted((composed_page(draw) for _ in range(300)), key=lambda page: -len(page[0]))
    labels = np.array([label for _, own in made for label in own])
    assert ((train_labeller().scores(describe([blocks for blocks, _ in made])) >= 0.5) == labels).mean() > 0.98


def test_main_text(spark):
    rows = [(0, PAGE, "kept", "replaced"), (1, None, "kept", None), (2, "", None, None), (0, PAGE, "kept", "replaced"),
            (None, "<nav><a href='/'>Home</a></nav>", "kept", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    found = extract_main_text(pages, train_labeller())
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (0, ARTICLE), (0, ARTICLE), (1, ""), (2, "")]
    assert extract_main_text(pages.limit(0), train_labeller()).count() == 0


def test_stored_pages(spark):
    """These pages mark their article, which the network isn't told."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    for row in extract_main_text(pages.withColumn("source", F.col("html")), train_labeller()).collect():
        article = re.search("<article>(.*)</article>", row.source, re.S)[1]
        lines = [" ".join(unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(line for line in lines if line)
