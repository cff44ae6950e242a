"""Test main-text extraction on stored pages and on synthetic pages with other layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import read_column_by_id, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tillwise.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    html_to_main_text,
    two_means_threshold,
)
from tillwise.llm.queries import page_texts
from tillwise.runtime import create_local_df

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MENU_HTML = "<ul>" + "<li><a href='/'>Some page</a></li>" * 6 + "</ul>"


def extract_declared_article(page):
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    ]
    return "\n".join(filter(None, lines))


def test_job_extracts_full_text_of_every_article(spark, medium_dir):
    urls = read_column_by_id(medium_dir, "pages", "url")
    texts = {
        page_id: extract_declared_article(page)
        for page_id, page in read_column_by_id(medium_dir, "pages", "html").items()
    }
    assert_rows_equal(
        page_texts(spark, medium_dir),
        [(page_id, urls[page_id], text, len(text)) for page_id, text in texts.items()],
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU_HTML}</div><div>Buy our shoes</div><div>{ARTICLE_HTML}</div><div>Imprint and contact</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather: fine</table>",
        f"<div><div>Site</div><div><h1>A title</h1><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div></div>",
        f"<div><h1>A title</h1></div><div>{FIRST}<br>Short.<br>{SECOND}</div>{MENU_HTML}",
        f"<body class='sidebar'><header>Site</header><div class='post has-sidebar'>{ARTICLE_HTML}</div><aside>{FIRST}</aside>",
        f"<article>{ARTICLE_HTML}<div id='readerComments'><article><p>{generate_text(3, 900)}</p></article></div></article>",
        f"<form><div class='cookie-notice'>{FIRST}</div><main>{ARTICLE_HTML}<form><label>Name</label></form></main></form>",
        f"<article><header><h1>A title</h1>By us</header><p>{FIRST}<div class=ad>Buy</div><p>Short.<p>{SECOND}{MENU_HTML}",
        f"<title>T</title><script>'<p>x</p>'</script><!-- <p>y</p> --><p hidden>z</p><![what]>{ARTICLE_HTML}<style>p{{}}",
    ],
    ids=[
        "divs",
        "table",
        "div paragraphs",
        "breaks",
        "marked",
        "comments",
        "forms",
        "unclosed",
        "unseen",
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert html_to_main_text(page) == f"A title\n{FIRST}\nShort.\n{SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{MENU_HTML}<article>{ARTICLE_HTML}<div class=ad>Buy</div></article><footer>{FIRST}</footer></form>",
        f"<div>Site</div><div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article><aside>{FIRST}</aside></div>",
        f"<form><div class='content-sidebar-wrap'><div>{ARTICLE_HTML}</div><div class=sidebar>{FIRST}</div></div></form>",
        f"<article>Read next</article>{MENU_HTML}<div>{ARTICLE_HTML}</div>",
    ],
    ids=["page-wide form", "wrapper class", "two wrappers", "teaser"],
)
def test_text_density_overrides_misleading_markup(page):
    assert html_to_main_text(page) == f"A title\n{FIRST}\nShort.\n{SECOND}"


def test_page_with_only_sparse_boilerplate_returns_empty_text():
    assert (
        html_to_main_text(
            "<div class=ad>Buy our shoes</div><article></article><footer>Imprint and contact</footer>"
        )
        == ""
    )


def test_handles_inline_markup_entities_and_whitespace():
    page = (
        "<p> Fish&nbsp;&amp;\n <a href=x>ch</a><b>ips</b> &lt;p&gt; &#233;&#x1F642; &#"
        + "0" * 5_000
        + "65; </p>"
    )
    assert html_to_main_text(page) == "Fish & chips <p> é🙂 A"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 5.0), 1.0) == pytest.approx([5, 5])
    assert gaussian_smooth(np.eye(15)[7], 1.0)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert 3 < two_means_threshold(np.array([1, 80, 2, 3, 90, 2_000])) < 80


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- &# x <p> </p> <div> </div> <td> <li> <b> <nav> <main> <br/>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(html_to_main_text("".join(fragments)), str)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 100_000)
    nested_html = "<div>" * 20_000 + "deep" + "</span>" * 20_000
    expected = [
        (None, ""),
        ("", ""),
        (MENU_HTML, ""),
        ("plain", "plain"),
        ("plain", "plain"),
        (long_text, long_text),
        (nested_html, "deep"),
    ]
    rows = [(page, None) for page, _ in expected]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "html string, text string")
    )
    assert_rows_equal(extract_main_text(pages).select("html", "text"), expected)
    assert_rows_equal(extract_main_text(pages.limit(0)), [])
