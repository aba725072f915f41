"""Tests for HTML parsing, tree decoding and extraction accuracy on held-out layouts. All pages are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlens.llm.dom import DomForest
from faultlens.llm.html_extraction import (
    decode_tree,
    fit_default_extractor,
    extract_main_text,
    fit_extractor,
)
from faultlens.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpus import generate_text, table
from tests.rows import values

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
OTHER = generate_text(3, 45)
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a><li><a href="/c">Sport</a></ul>'
STORY = f"<h1>The title</h1><p>{FIRST}<p>No.<p>{SECOND}</p>"
STORY_TEXT = f"The title\n{FIRST}\nNo.\n{SECOND}"
PAGES = {
    "semantic": f"<header><p>The Daily</p><nav>{MENU}</nav></header><main><article>{STORY}</article>"
    f'<section id="comments"><h2>Replies</h2><article><p>{OTHER}</p></article></section></main>'
    f"<aside><p>{OTHER}</p></aside><footer>All rights reserved.</footer>",
    "named boxes": f'<div id="cookieNotice"><p>{OTHER}</p></div><div class="page with-sidebar"><div class="menu">{MENU}'
    f'</div><div class="post-body">{STORY}</div><div class="sidebar"><p>{OTHER}</p></div></div>',
    "bare boxes": f"<div>{MENU}</div><div><div>{STORY}</div><div><h3>More</h3>{MENU}</div></div><div>© Site</div>",
    "layout table": f"<table><tr><td>{MENU}</td><td>{STORY}</td></tr><tr><td>© Site</td></tr></table>",
    "inserts": f'<nav>{MENU}</nav><article><h1>The title</h1><p>{FIRST}</p><div class="ad-slot">Buy {OTHER}</div><p>No.'
    f"<p>{SECOND}</p><form><p>Get our letter</p><button>Go</button></form>"
    f'<div class="comments"><div class="comment"><p>{OTHER}</p><p>{OTHER} {OTHER}</p></div></div></article>',
    "unclosed link": f'<div>{MENU}<a href="/d">Weather</div><div>{STORY}</div><div>© Site</div>',
    "nothing else": STORY,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_extractor(spark)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t&amp;lt;&nbsp;&#x41;<br>d<p>e", ["a bc &lt; A", "d", "e"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT >a<!-- <p> --><style>p{}</style>b<script>',
            ["ab"],
        ),
        ('<a title="x > y" href=z>1 < 2</a></div></p>3<p', ["1 < 2", "3"]),
        (
            '<div hidden><p>no</div>yes <span style="display: none">no</span><input hidden>too',
            ["yes too"],
        ),
        ("&#" + "1" * 5_000 + ";", ["\ufffd"]),
        (
            "a<svg><svg/><svg>no</svg><text>no</text></SVG>b<template><template></template>no</template>c",
            ["abc"],
        ),
    ],
    ids=["inline", "raw text", "broken", "hidden", "endless number", "nested pictures"],
)
def test_parses_markup_into_clean_text_blocks(page, blocks):
    assert list(filter(None, DomForest([page]).texts)) == blocks


def test_link_spans_nested_blocks_and_closes_with_parent_block():
    forest = DomForest(
        ['<a href="/"><h3>ab</h3><p>cde</p></a><ul><li><a href="/">f<li>gh</ul><p>ijk']
    )
    assert [
        link_chars for text, link_chars in zip(forest.texts, forest.link_chars) if text
    ] == [2, 3, 1, 0, 0]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_finds_highest_scoring_valid_selection(nodes):
    parents = [draw % (node + 1) for node, (draw, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid_masks = [
        mask
        for mask in masks
        if all(mask[parent] >= selected for selected, parent in zip(mask, parents))
    ]
    totals = {
        mask: sum(score * selected for score, selected in zip(scores, mask))
        for mask in valid_masks
    }
    assert totals[tuple(decode_tree(parents, scores))] == max(totals.values())


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    extracted = extract_main_text(
        table(spark, "name string, html string", PAGES.items()), model
    )
    assert dict(values(extracted, "name", "text")) == dict.fromkeys(PAGES, STORY_TEXT)


def test_high_precision_and_recall_on_held_out_layouts(spark, model):
    pairs = values(
        extract_main_text(
            generate_synthetic_pages(spark, 300, first_seed=10**6), model
        ),
        "text",
        "main_text",
    )
    actual, expected = (
        {line for pair in pairs for line in pair[index].split("\n")} for index in (0, 1)
    )
    correct_chars = sum(map(len, actual & expected))
    assert correct_chars > 0.97 * sum(map(len, actual)) and correct_chars > 0.98 * sum(
        map(len, expected)
    )


def test_handles_edge_case_and_very_long_pages(spark, model):
    long_page = f"<nav>{MENU}</nav><article><h1>Title</h1>{f'<p>{SECOND}</p>' * 6_000}</article>"
    pages = [
        None,
        "",
        "<html><body>",
        f"<nav>{MENU}</nav>",
        long_page,
        long_page,
        "<div>" * 20_000 + STORY,
    ]
    pages_df = table(
        spark,
        "n long, html string, text string",
        ((n, page, "mine") for n, page in enumerate(pages)),
    )
    texts = [
        text for _, text in values(extract_main_text(pages_df, model), "n", "text")
    ]
    assert texts == ["", "", "", "", *["Title" + f"\n{SECOND}" * 6_000] * 2, STORY_TEXT]
    assert values(extract_main_text(pages_df.limit(0), model)) == []


def test_keeps_all_text_without_training_examples(spark):
    untrained_model = fit_extractor(
        table(spark, "html string, main_text string", [(None, "a"), ("<p>a", None)])
    )
    page_df = table(spark, "html string", [("<nav>a</nav>b",)])
    assert values(extract_main_text(page_df, untrained_model), "text") == [("a\nb",)]
