"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re
import time
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, stored, with_clashing_columns
from tests.support import rows
from wardmill.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from wardmill.llm.jobs import run_main_text
from wardmill.llm.min_cut import find_source_partition

PAGES_SCHEMA = "page_id long, url string, html string"

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower streets of the town stood under water."
SECOND_PARAGRAPH = "Volunteers carried sandbags to the old bridge, where the current had begun to eat at the piers."
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} No one was hurt {SECOND_PARAGRAPH}"
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>No one was hurt</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
COMMENT_HTML = "<p>I have lived here for forty years and never seen anything like it, and the council did nothing.</p>"
FRAGMENTS = "< > </ <p <a <div> </div> <svg> <![ <!-- <script> \" ' = / &# 9 x hidden <li>".split()
PATHOLOGICAL_FRAGMENTS = [
    "<a ",
    "<!--",
    "<div>x",
    "</p>",
    "<p a='",
    "<script>",
    "&#" + "9" * 5000,
]

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{LINKS_HTML}</ul></nav></header><main><article>
        <header><h1>Flood</h1></header>{BODY_HTML}<div class="share-bar">Share this</div><footer>Filed under news</footer>
        </article><section id="comments"><article>{COMMENT_HTML * 9}</article></section></main><aside>{COMMENT_HTML}</aside>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-notice">We use cookies to improve the site.</div>
        <div id="content"><div class="post"><h1>Flood</h1><div class="entry">{BODY_HTML}</div></div>
        <div class="commentList"><div class="content">{COMMENT_HTML * 5}</div></div></div>
        <div id="sidebar">{COMMENT_HTML}</div><div id="footer">All rights reserved.</div>""",
    "unmarked": f"""<div><div><ul>{LINKS_HTML}</ul></div><div><div>Save 20% on garden chairs today.</div></div>
        <div><h1>Flood</h1>{BODY_HTML}</div><div><h3>More</h3><ul>{LINKS_HTML}</ul></div><div>© The Daily, 2024</div></div>""",
    "table": f"""<table><tr><td><a href="/">Home</a><br><a href="/a">About</a>
        <td><b>Flood</b><br>{FIRST_PARAGRAPH}<br><br>No one was hurt<br>{SECOND_PARAGRAPH}<tr><td colspan=2>© The Daily</table>""",
    "one form": f"""<form id="page"><div class="menu">{LINKS_HTML}</div><div class="content-sidebar-wrap"><div><h1>Flood</h1>
        {BODY_HTML}</div></div></form><form><label>Your address</label><input><button>Send</button></form>""",
    "interrupted": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad">{COMMENT_HTML}</div><p>No one was hurt
        <script>document.write("<p>x</p>")</script><p hidden>Gone<p>{SECOND_PARAGRAPH}<ul>{LINKS_HTML}</ul></article>""",
    "unmarked remarks": f"""<div><article><h1>Flood</h1>{BODY_HTML}</article><div>{COMMENT_HTML * 6}</div></div>""",
    "remarks under a heading": f"""<div><div><h1>Flood</h1>{BODY_HTML}</div>
        <div><h3>12 Comments</h3>{f"<div><b>Kim</b>{COMMENT_HTML * 2}</div>" * 2}{COMMENT_HTML * 8}</div></div>""",
    "flat": f"""<body><div><a href="/">Home</a> | <a href="/a">About</a></div><div>Chairs are on sale today.</div>
        <h1>Flood</h1>{BODY_HTML}<hr><div>© The Daily, which reserves all rights.</div>""",
    "nested": f"""<div>{LINKS_HTML}</div><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>No one was hurt</div>
        <div class="cookieBanner">{COMMENT_HTML}</div><ul><li>{SECOND_PARAGRAPH}</ul></div><div id="userComments">{COMMENT_HTML}</div>""",
    "misleading class": f"""<article class="post comments-open"><h1>Flood</h1>{BODY_HTML}</article><aside>{COMMENT_HTML * 9}""",
    "teasers": f"""<article><h1>Flood</h1>{BODY_HTML}</article>
        <div>{f'<article><h2><a href="/next">Read on</a></h2>{COMMENT_HTML}</article>' * 4}</div>""",
    "sections": f"""<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}<p>No one was hurt</section><section><p>{SECOND_PARAGRAPH}</section>
        </div><div><a href="/imprint">Imprint</a></div>""",
}


@settings(deadline=None, max_examples=500)
@given(st.data())
def test_min_cut_finds_optimal_labelling(data):
    gains = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    node_strategy = st.integers(0, len(gains) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 9)), max_size=12
        )
    )

    def score_subset(subset):
        cut_cost = sum(
            cost for src, dst, cost in edges if (src in subset) != (dst in subset)
        )
        return sum(gains[node] for node in subset) - cut_cost

    subsets = [
        set(subset)
        for size in range(len(gains) + 1)
        for subset in combinations(range(len(gains)), size)
    ]
    assert find_source_partition(gains, edges) == max(subsets, key=score_subset)


@pytest.fixture(scope="module")
def fitted(spark, corpus_dir):
    return fit_block_classifier(spark.read.parquet(f"{corpus_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, fitted):
    assert fitted != PRIOR_WEIGHTS
    assert (
        main_text(LAYOUTS[layout].encode())
        == main_text(LAYOUTS[layout].encode(), fitted)
        == ARTICLE_TEXT
    )


def test_ambiguous_blocks_are_labelled_by_their_neighbours():
    link = '<p><a href="/map">See the map</a></p>'
    page = f"<div>{link}</div><article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
    assert (
        main_text(page.encode()) == f"{FIRST_PARAGRAPH} See the map {SECOND_PARAGRAPH}"
    )


def test_decodes_entities_once_and_inline_tags_do_not_split_words():
    page = """<title>a <b></title><article title="1 > 0"><p> un<b>bro</b>ken<!-- <p>no --> &amp;lt;\n\t&eacute;&#x1F642;
        1 < 2<br>next<svg><text>no</text></svg><span style="display: none">no <span>no</span> no</span> end"""
    assert main_text(page.encode()) == "unbroken &lt; é🙂 1 < 2 next end"


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(main_text(" ".join(fragments).encode()), str)
    assert isinstance(main_text("".join(fragments).encode() + b"\xff"), str)


@pytest.mark.parametrize(
    "piece", PATHOLOGICAL_FRAGMENTS, ids=range(len(PATHOLOGICAL_FRAGMENTS))
)
def test_pathological_pages_take_linear_time(piece):
    start_time = time.process_time()
    main_text((piece * (150_000 // len(piece))).encode())
    assert time.process_time() - start_time < 5


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_html = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>Home</nav>"),
        (None, "u", long_html),
    ]
    pages += [(4, "u", LAYOUTS["table"])] * 2
    pages = with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA))
    long_text = " ".join([FIRST_PARAGRAPH] * 20_000)
    assert rows(
        extract_main_text(pages, fit_block_classifier(pages, sample_blocks=500))
    ) == [
        *[(1, None, "", 0), (2, "u", "", 0), (3, "u", "", 0)],
        *[(4, "u", ARTICLE_TEXT, len(ARTICLE_TEXT))] * 2,
        (None, "u", long_text, len(long_text)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert fit_block_classifier(create_df(spark, [], PAGES_SCHEMA)) == PRIOR_WEIGHTS
    assert rows(extract_main_text(create_df(spark, [], PAGES_SCHEMA))) == []


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (page_id, extract_article(page))
        for page_id, page in stored(corpus_dir, "pages", "page_id", "html")
    ]
    assert rows(run_main_text(spark, corpus_dir), "page_id", "text") == sorted(expected)
