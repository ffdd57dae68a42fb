import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cohortcast.llm.main_text import extract_main_text, html_to_main_text
from tests.llm.support import sort_rows, prose, collect_sorted_rows

FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3)
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>News of the day</a></ul>"
)
HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <a > <main> <h1> <nav> <header> </b> <b> <li> <!-- ' &".split(),
    FIRST,
]

PAGE_CASES = {
    "short blocks between prose stay": (
        f"<p>{FIRST}<p>Yes<p>No<p>{SECOND}",
        [FIRST, "Yes", "No", SECOND],
    ),
    "short blocks between links go": (
        f"{NAV_LINKS_HTML}<div>Welcome</div>{NAV_LINKS_HTML}<p>{FIRST}",
        [FIRST],
    ),
    "the nearer neighbour in the tree decides": (
        f"<div>{NAV_LINKS_HTML}<b>Log in</b></div><div><h2>Title</h2><p>{FIRST}</p><p>Fin</p></div><div>Imprint{NAV_LINKS_HTML}</div>",
        ["Title", FIRST, "Fin"],
    ),
    "keywords without stop words go": (
        f"<p>{FIRST}</p><div>{'cheap watches pills ' * 20}</div>",
        [FIRST],
    ),
    "named furniture goes however good": (
        f"<div class='cookie-notice'>{OTHER}</div><p>{FIRST}</p><div id=readerComments><p>{OTHER}</div>"
        f"<aside><article><h1>Teaser</h1><p>{OTHER}</article></aside><form><p>{OTHER}</form><footer>{OTHER}",
        [FIRST],
    ),
    "adverts and link lists inside the article go": (
        f"<article><header><h1>Title</h1>By us</header><p>One<div class=ad>{OTHER}</div><p>{FIRST}{NAV_LINKS_HTML}</article>",
        ["Title", "One", FIRST],
    ),
    "a tiny article stays": (
        f"{NAV_LINKS_HTML}<article><h1>Hi</h1><p>a | b</article><div>{OTHER}</div>",
        ["Hi", "a | b"],
    ),
    "a form around the page is no furniture": (
        f"<form>{NAV_LINKS_HTML}<main><p>{FIRST}</main></form>",
        [FIRST],
    ),
    "scripts, styles and comments are not text": (
        "<title>t</title><main><script>a='</p><p>x'</script><style>p{}</style><!-- <p>y --><p hidden>z</p><p>Text",
        ["Text"],
    ),
    "references and white space": (
        "<main><p title='a > b'> 1 < 2 &amp;amp; <b>bo</b>ld\n\t&lt;i&gt;<br>&#x1F600;&nbsp;x<br> <br>next",
        ["1 < 2 &amp; bold <i> 😀 x", "next"],
    ),
    "a headline anchors a page without prose": (
        f"{NAV_LINKS_HTML}<div><h1>Hi</h1><p>a | b</div><div>Imprint",
        ["Hi", "a | b"],
    ),
    "a layout named after its sidebar may hold the article": (
        f"<div class=sidebar-left><article class=comments-open><h1>Hi</h1><p>Text</article></div><div>{OTHER}",
        ["Hi", "Text"],
    ),
    "a reference beyond all characters": (f"<main>&#{'9' * 5000};", ["\ufffd"]),
    "no article": (f"<nav>{FIRST}</nav>{NAV_LINKS_HTML}", []),
}


@pytest.mark.parametrize(("page", "blocks"), PAGE_CASES.values(), ids=PAGE_CASES)
def test_extracts_expected_blocks(page, blocks):
    assert html_to_main_text(page) == "\n\n".join(blocks)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_normalized_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a x='", "<!--", "</b>", "<p a=b ", "<script>"]
)
def test_parses_long_runs_of_unclosed_markup_in_one_pass(unit):
    assert html_to_main_text(f"<main><p>{FIRST}</p>" + unit * 100_000) == FIRST


def test_extracts_main_text_for_every_row(spark):
    long_page = "<main>" + f"<p>{FIRST}" * 3000
    rows = [
        (1, None, 0),
        (2, "", 0),
        (None, f"<p>{FIRST}", 0),
        (3, "<main>x", 0),
        (3, "<main>x", 0),
        (4, long_page, 0),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    expected = [
        (1, ""),
        (2, ""),
        (None, FIRST),
        (3, "x"),
        (3, "x"),
        (4, "\n\n".join([FIRST] * 3000)),
    ]
    assert collect_sorted_rows(extract_main_text(pages)) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).count() == 0
