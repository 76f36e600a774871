import itertools
import random
import time

import numpy as np
import pytest

from syncsmith.llm.main_text import BlockTagger, default_tagger, extract_main_text
from syncsmith.llm.page_blocks import Block, leaf_blocks
from syncsmith.llm.sample_pages import labelled_pages


def test_held_out_accuracy():
    right = total = 0
    for page in labelled_pages(200, seed=99):
        blocks = leaf_blocks(page)
        labels = default_tagger().label(blocks)
        right += sum(b.marked == label for b, label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.98


def test_viterbi_finds_the_best_labels():
    rng = random.Random(4)
    for _ in range(30):
        tagger = BlockTagger({f"f{k}": rng.gauss(0, 2) for k in range(6)}, [[rng.gauss(0, 2) for _ in "ab"] for _ in "ab"])
        blocks = [Block("x", [f"f{rng.randrange(6)}", "unknown"], False) for _ in range(rng.randint(1, 7))]

        def score(labels):
            own = sum(tagger.weights[b.features[0]] for b, main in zip(blocks, labels) if main)
            return own + sum(tagger.steps[a][b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product([False, True], repeat=len(blocks)), key=score)
        assert tagger.label(blocks) == list(best)


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div id="cookie-notice">We use cookies on this site.</div><header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<article><h1>The &amp; title</h1><p>First   part with <b>bo</b>ld&nbsp;text &lt;here&gt; 1 < 2.<br>Next line of it.</p>
<div class="ad">Buy this now, it is very good and cheap for you.</div><p>A second paragraph of the article, long enough.
<script>var x = "</p>";</script></article>
<aside class="sidebar"><p>Other stories.</p></aside><section id="comments"><p>I do not agree with this at all, says a reader.</p></section>
<form>Your mail <input></form><footer>&copy; 2024 Someone</footer></body></html>"""


def test_page_parts(spark):
    pages = [(1, PAGE, "old"), (2, None, None), (3, "", None), (4, "<div><p", None), (5, "<article>" + "<p><b>One line.<br>" * 20_000, None), (1, PAGE, None)]
    df = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = extract_main_text(df)
    assert got.columns == ["page_id", "text"]
    rows = got.collect()
    text = {r.page_id: r.text for r in rows}
    assert len(rows) == 6
    assert text[1] == "The & title First part with bold text <here> 1 < 2. Next line of it. A second paragraph of the article, long enough."
    assert text[2] == text[3] == "" and text[5] == " ".join(["One line."] * 20_000)
    assert extract_main_text(df.limit(0)).collect() == []


def test_malformed_markup_never_becomes_text():
    """Made-up pages with stray quotes, cut-off tags, odd comments and a formula."""
    texts = lambda html: [b.text for b in leaf_blocks(html)]
    assert texts('<p title="5" disk">one</p><p a=\'x>y\' b="\'>">two</p><p c=d"e>three</p>') == ["one", "two", "three"]
    assert texts("<p>a<!-->b<!--->c<!-- > --!>d</ x>e<?php 1?>f 1 < 2</p><p unclosed='") == ["abcdef 1 < 2"]
    assert texts("<p>Let <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='t'>x=2</annotation></math> hold.</p>") == ["Let x=2 hold."]


@pytest.mark.parametrize("part", ["<a b ", "<a b='", "<!", "<svg>", "<!--", "</", "<div>x", "<p class=c%d>x</p>", "<annotation>"])
def test_time_grows_with_the_page(part):
    html = "".join(part % k if "%" in part else part for k in range(1_000_000 // len(part)))
    start = time.process_time()
    leaf_blocks(html)
    assert time.process_time() - start < (1 if part == "<a b " else 10)
