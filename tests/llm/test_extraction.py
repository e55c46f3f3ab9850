"""Tests for main-text extraction. All pages and their reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.dom import DomForest
from scorebook.llm.extraction import (
    decode_tree,
    extract_main_text,
    extract_page_texts,
    starter_model,
    train_extractor,
)
from scorebook.llm.layouts import generate_training_pages
from scorebook.llm.queries import page_texts
from tests.llm.support import prose
from tests.support.compare import collect_sorted_rows
from tests.support.datasets import read_rows

FIRST = prose(60, 1)
SECOND = prose(45, 2)
REMARK = prose(50, 3)
ARTICLE_HTML = f"<h1>Tides &amp; times</h1><p>{FIRST}</p><h2>Later</h2><p>{SECOND}</p>"
MAIN_TEXT = f"Tides & times\n{FIRST}\nLater\n{SECOND}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/>Harbour news</a><li><a href=/>About</a></ul>"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <a> <br> <svg> <x-ad> </x-ad> <!-- < > = ' x".split()
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">The Quay</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main>
        <article>{ARTICLE_HTML}<div class="share-bar">Share this story</div></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><form><p>Sign up</p><input></form><footer>© 2020</footer>""",
    "classes": f"""<div id="cookieNotice">We use cookies.</div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class="row"><div class="col post-body">{ARTICLE_HTML}<div class="ad-slot">Buy now</div></div>
        <div class="col sidebar"><p>{REMARK}</p></div></div>
        <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div>""",
    "custom": f"""<cookie-notice>{REMARK}</cookie-notice><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}
        <span class="ad"><span>Buy</span> the best boots now at half price</span>
        <comment-list><p>{REMARK}</p></comment-list></article><footer>© 2020</footer>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© 2020 The Quay</div>",
}


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P>a <b>b</B>c\n d<br>e<p>&lt;f&gt; &#233;&nbsp;g",
            ["a bc d", "e", "<f> é g"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style>a",
            ["a"],
        ),
        (
            '<div title="a>b">x<p>y</p>z</div></div></span>1 < 2',
            ["x", "y", "z", "1 < 2"],
        ),
        (
            "<div><div hidden>a<div>b</div>c</div>d<i style='display: none'>e</div>f",
            ["d", "f"],
        ),
        (
            "<ul><li>a<li>b</ul><select><option>c</select><svg/>d<a href='",
            ["a", "b", "d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        (
            "<div><p hidden>a<p>b</p><ul><li hidden><p>c<li>d<li>e</ul></div>",
            ["b", "d", "e"],
        ),
        ("<html hidden><body style='display:none'><p>a</p></body></html>", ["a"]),
        (f"a&#{'9' * 5000};b&#{'0' * 5000}233;", ["a\N{REPLACEMENT CHARACTER}bé"]),
    ],
    ids=[
        "inline",
        "unshown",
        "stray",
        "hidden",
        "unclosed",
        "deep",
        "implied",
        "veiled",
        "huge",
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [text for text in DomForest([markup]).texts if text] == blocks


def test_inline_boilerplate_classes_do_not_split_text_blocks():
    markup = '<pre><i class="comment"># a</i> b</pre><div>c <span class="meta">d</span> e</div>'
    assert [text for text in DomForest([markup]).texts if text] == ["# a b", "c d e"]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_features_are_finite_for_arbitrary_html(fragments):
    forest = DomForest(["".join(fragments), None])
    assert np.isfinite(forest.features()).all() and len(forest.features()) == len(
        forest.texts
    )


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-9, 9)), min_size=1, max_size=9)
)
def test_decode_tree_finds_optimal_valid_selection(nodes):
    parents = [raw_parent % max(i, 1) for i, (raw_parent, _) in enumerate(nodes)]
    odds = np.array([value for _, value in nodes], float)
    valid_masks = [
        list(mask)
        for mask in product([False, True], repeat=len(nodes))
        if all(mask[parent] for i, parent in enumerate(parents) if mask[i])
    ]
    selected = decode_tree(parents, odds)
    assert selected in valid_masks and odds[selected].sum() == max(
        odds[mask].sum() for mask in valid_masks
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(layout):
    assert extract_page_texts([LAYOUTS[layout]], starter_model()) == [MAIN_TEXT]


def test_starter_model_generalizes_to_held_out_layouts():
    pages, expected = zip(*list(generate_training_pages(1400))[1000:])
    assert np.mean(np.equal(extract_page_texts(pages, starter_model()), expected)) > 0.9


def test_extractor_learns_site_specific_layout_from_labelled_pages(spark):
    def make_page(seed):
        text = prose(30 + seed, seed)
        return (
            f"<nav>{NAV_LINKS_HTML}</nav><dialog><aside><p>{text}</p></aside></dialog>",
            text,
        )

    rows = [*map(make_page, range(60)), (None, "x")]
    labelled_df = spark.createDataFrame(rows, "html string, text string")
    markup, text = make_page(61)
    assert extract_page_texts([markup], train_extractor(labelled_df, max_pages=50)) == [
        text
    ]


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5000
    rows = [(1, None), (2, ""), *[(3, LAYOUTS["semantic"])] * 2, (None, long_page)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    texts = [
        (None, "\n".join([FIRST] * 5000)),
        (1, ""),
        (2, ""),
        (3, MAIN_TEXT),
        (3, MAIN_TEXT),
    ]
    actual = collect_sorted_rows(
        extract_main_text(pages_df.coalesce(2)), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in texts]


def test_page_texts_query_returns_article_text(spark, large_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*?)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_rows(large_dir, "pages")
    expected = sorted(
        (row["page_id"], extract_article_text(row["html"])) for row in pages
    )
    assert (
        collect_sorted_rows(page_texts(spark, large_dir), "page_id", "text") == expected
    )
