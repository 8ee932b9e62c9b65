"""Tests for main-text extraction on held-out pages. The HTML in this module is synthetic."""

import html
import random
import re
from itertools import compress, product

import numpy as np
import pytest

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.dom import DomForest
from tallyhouse.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    generate_training_pages,
)
from tallyhouse.llm.layouts import generate_synthetic_page
from tallyhouse.llm.tables import PAGES
from tests.llm.corpus import random_words, collect_by_id, sample_dir
from tests.support import make_dataframe, to_records

TITLE = "Harbour wall to be rebuilt"
ONE, TWO, THREE, OTHER, CHATTER = (
    " ".join(random_words(n, 25 + 7 * n)) + "." for n in range(5)
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"

LAYOUTS = {
    "semantic": f"""<header><a href=/>Daily</a><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<aside><p>{OTHER}</aside><p>{THREE}</p>
        <footer>Filed under <a href=/t>ports</a></footer></article>
        <section id=comments><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
        <footer><p>&copy; Daily. {OTHER}</p></footer>""",
    "named boxes": f"""<div class="cookie-banner"><p>{OTHER}</p><button>Accept</button></div>
        <div id="topMenu"><ul>{LINKS}</ul></div><div class="wrap has-sidebar">
        <div class="post"><h1>{TITLE}</h1><div class="entry-content">{BODY}
        <div class="ad-slot">Buy two, pay for three. Offer ends soon.</div>
        <p>{THREE}</p></div></div>
        <div class="comment-list">
        {f'<div class="comment"><b>Kim</b><p>{CHATTER}</p></div>' * 9}</div>
        <div class="sidebar"><h3>About us</h3><p>{OTHER}</p></div></div>
        <div class="site-footer">All rights reserved.</div>""",
    "nameless boxes": f"""<div class=x1><ul>{LINKS}</ul></div><div class=x2><div class=x3>
        <h1>{TITLE}</h1><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div>
        <div class=x4><h3>Most read</h3><ul>{LINKS}</ul></div></div>
        <form><label>Your address</label><input><button>Send</button></form>
        <div class=x5>&copy; Daily <a href=/p>Privacy</a></div>""",
    "table": f"""<table><tr><td><a href=/>Home</a><br><a href=/a>Archive</a>
        <td><h1>{TITLE}</h1><p>{ONE}<p>{TWO}<p>{THREE}<tr><td colspan=2>&copy; Daily</table>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}<p>{THREE}",
}


@pytest.fixture(scope="module")
def extract(spark):
    """Return a text extractor trained only on the sample pages with even IDs."""
    model = fit_extractor(
        generate_training_pages(
            PAGES.read(spark, sample_dir()).filter("page_id % 2 = 0")
        )
    )

    def extract_texts(pages):
        pages_df = make_dataframe(
            spark, PAGES, [(page_id, None, page) for page_id, page in enumerate(pages)]
        )
        rows_by_id = collect_by_id(extract_main_text(pages_df, model), "page_id")
        return [rows_by_id[page_id]["text"] for page_id in range(len(pages))]

    return extract_texts


def test_extracts_exact_article_text_from_held_out_pages(spark, extract):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    held_out_df = PAGES.read(spark, sample_dir()).filter("page_id % 2 = 1")
    pages = [row["html"] for row in to_records(held_out_df)]
    assert extract(pages) == list(map(get_article_text, pages))


def test_extracts_exact_article_text_from_handwritten_layouts(extract):
    expected = "\n\n".join([TITLE, ONE, TWO, THREE])
    assert dict(zip(LAYOUTS, extract(list(LAYOUTS.values())))) == dict.fromkeys(
        LAYOUTS, expected
    )


def test_high_precision_and_recall_on_held_out_random_layouts(extract):
    blocks = [" ".join(random_words(n, 3 + n * 37 % 90)) + "." for n in range(30)]
    pages, expected_texts = zip(
        *(generate_synthetic_page(blocks, seed) for seed in range(10**6, 10**6 + 300))
    )
    correct_chars = extracted_chars = expected_chars = 0
    for text, expected_text in zip(extract(pages), expected_texts):
        extracted = set(text.split("\n\n"))
        expected = set(expected_text.split("\n\n"))
        correct_chars += sum(map(len, extracted & expected))
        extracted_chars = extracted_chars + sum(map(len, extracted))
        expected_chars = expected_chars + sum(map(len, expected))
    assert (
        correct_chars / extracted_chars >= 0.97
        and correct_chars / expected_chars >= 0.97
    )


def test_handles_empty_long_and_deeply_nested_pages(extract):
    long_page = (
        f"<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1>{BODY * 5000}</article>"
    )
    nested_page = "<div>" * 20_000 + f"<article><h1>{TITLE}</h1>{BODY}"
    expected = ["\n\n".join([TITLE, *[ONE, TWO] * repeats]) for repeats in (5000, 1)]
    assert extract([None, "", "<script>x</script>", long_page, nested_page]) == [
        "",
        "",
        "",
        *expected,
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#x20AC;&#0000000065; \n\t c<br>d<b>e</b>",
            ["a &lt; b€A c de"],
        ),
        (
            "<p>a<script>'</p><p>x'</script> b<!-- <p>y --><style>p{}</style></P>c",
            ["a b", "c"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>1 < 2", ["a", "b", "c", "1 < 2"]),
        ('<p title="a>b">c<span hidden>x<span>y</span>z</span>d<svg/>e', ["cde"]),
        (
            '<div style="display: none"><p>x</div><select><option>y</select>z<!-- open',
            ["z"],
        ),
        ("&#" + "9" * 5000 + ";" + "<a " * 50_000, ["�"]),
    ],
    ids=["references", "scripts", "open ends", "inline", "unseen", "hostile"],
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert list(filter(None, DomForest([page]).text)) == blocks


def test_decode_finds_optimal_selection_without_orphan_nodes():
    rng = random.Random(1)
    for _ in range(200):
        parents = [rng.randint(0, node) for node in range(7)]
        log_odds = [rng.gauss(0, 1) for _ in parents]
        masks = product([False, True], repeat=7)
        valid_masks = [
            mask
            for mask in masks
            if all(mask[node] for node in compress(parents, mask))
        ]
        assert tuple(decode(parents, log_odds)) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(1).normal(size=(6, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > -0.2)
    model = BoostedTrees.fit(features[:, :4000].copy(), labels[:4000].astype(float))
    assert (
        np.mean((model.log_odds(features[:, 4000:].copy()) > 0) == labels[4000:]) > 0.96
    )
