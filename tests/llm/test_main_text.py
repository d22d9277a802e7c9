"""Test main-text extraction on synthetic HTML pages with different layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellferry.llm import queries
from cellferry.llm.main_text import extract_main_text, main_text
from tests.helpers import read_rows
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 300)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(8)) + "</ul>"
)

LAYOUTS = {
    "declared": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "unnamed boxes": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>See also {NAV_LINKS_HTML}</div></div><div>{NAV_LINKS_HTML} Us</div>",
    "unnamed notices": f"<nav>{NAV_LINKS_HTML}</nav><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>Made by us.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a></table>",
    "bare": ARTICLE_HTML,
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div>Title<br>{ONE}<br><br>{TWO}</div>",
    "long comments": f"<div class='post'>{ARTICLE_HTML}</div><div id='userComments'><article><p>{OTHER}</article></div>",
    "clutter inside": (
        f"<article><header><h1>Title</h1></header><p>{ONE}</p><div class='ad-slot'>{OTHER}</div><!-- note -->"
        f"<script>write('</p>')</script><form>Mail<input></form><p hidden>No</p><p>{TWO}</p>{NAV_LINKS_HTML}</article>"
    ),
    "split body": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div></div>",
    "headline above": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p><p>{TWO}</p></div></div>",
    "page in a form": f"<form><div>{NAV_LINKS_HTML}</div><div class='has-sidebar'>{ARTICLE_HTML}</div></form>",
    "wrapper named like furniture": f"<div class='sidebar-layout'><main>{ARTICLE_HTML}</main><aside>{OTHER}</aside></div>",
    "unclosed tags": f"<title>Tab</title><body><article><h1>Title</h2><p><b>{ONE}<br><p>{TWO}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"Title {ONE} {TWO}"


def test_handles_html_entities_inline_tags_and_whitespace():
    page = "<p> caf&eacute;\n &amp;amp;  <b>bo</b>ld <a href='/'>link</a>&#33; 1 < 2<![odd]></p><ul><li>a<li>b</ul>"
    assert main_text(page) == "café &amp; bold link! 1 < 2 a b"


def test_handles_deep_nesting_and_long_pages():
    assert main_text("<div>" * 20_000 + ONE) == ONE
    assert main_text(f"<p>{TWO}" * 5000) == " ".join([TWO] * 5000)


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- --> <p> </p> <a href=x> <li> <td> </div> &# ; x".split()
        )
    )
)
def test_accepts_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, ARTICLE_HTML),
        (2, ARTICLE_HTML),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
    ]
    schema = "page_id long, html string"
    actual = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, schema), "text")
    ).collect()
    assert [row.text for row in actual] == ["", "", *[f"Title {ONE} {TWO}"] * 2, ""]
    assert extract_main_text(create_df(spark, [], schema)).collect() == []


def test_html_extraction_query_returns_each_article(spark, data_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.html_extraction(spark, data_dir).collect()
    }
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_page_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
