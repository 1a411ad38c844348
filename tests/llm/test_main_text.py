"""Tests for main text extraction. All pages, including the malformed HTML, are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import queries
from tallyward.llm.main_text import extract_main_text, main_text
from tallyward.session import create_local_dataframe
from tests.comparison import assert_rows
from tests.llm.corpus import find_changed_columns, with_conflicting_columns

PARAGRAPHS = [
    f"Paragraph {number} runs on, with commas, clauses and enough words to be prose."
    for number in range(4)
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n\n".join(PARAGRAPHS)
COMMENTS_HTML = (
    "<p>Well, I think, on the whole, that this, too, is a long, winding, and wordy remark.</p>"
    * 6
)
HTML_FRAGMENTS = """< > </ <! <![ ]]> <!-- --> <p> </p> <a href> <li> <h1> </h2> <svg/> <script> &# x , = ' " """.split()
LINKS = "".join(
    f'<li><a href="/{n}">Another story, with a long, tempting headline</a></li>'
    for n in range(12)
)


@pytest.mark.parametrize(
    "surroundings",
    [
        *[
            f"<{tag}>{COMMENTS_HTML}</{tag}>"
            for tag in (
                "header",
                "footer",
                "aside",
                "nav",
                "form",
                "noscript",
                "template",
            )
        ],
        *[
            f'<div class="{name}">{COMMENTS_HTML}</div>'
            for name in ("ad", "cookie-notice", "left sidebar", "userComments")
        ],
        f'<section id="comments"><article>{COMMENTS_HTML}</article></section>',
        f'<div role="navigation">{COMMENTS_HTML}</div>',
        f'<div style="display: none">{COMMENTS_HTML}</div><div hidden>{COMMENTS_HTML}</div>',
        f"<div><ul>{LINKS}</ul></div>",
        "<div>Copyright, all rights reserved</div>",
        f'<script>var text = "{COMMENTS_HTML}";</script><style>p {{ margin: 0 }}</style><!-- {COMMENTS_HTML} -->',
    ],
)
@pytest.mark.parametrize("container", ["article", "div", "td"])
def test_removes_boilerplate_around_article(surroundings, container):
    page = f"<title>Tab</title><body>{surroundings}<{container}>{BODY}</{container}>{surroundings}"
    assert main_text(page) == ARTICLE


def test_removes_only_boilerplate_inside_article():
    page = (
        f'<article><header><h1>Title</h1><p>Share this</p></header>{BODY}<div class="advert">Buy</div><ul>{LINKS}</ul>'
        '<h2>Part</h2><ul><li>one<li>two</ul><p>Ok.<p>See <a href="/">the full report</a>.<table><tr><td>a<td>b</table>'
    )
    expected = [
        "Title",
        *PARAGRAPHS,
        "Part",
        "one",
        "two",
        "Ok.",
        "See the full report.",
        "a",
        "b",
    ]
    assert main_text(page).split("\n\n") == expected


def test_keeps_content_siblings_in_document_order():
    page = f"<div><h1>Title</h1><div>{BODY}</div><div>Tiny</div><div>{BODY * 2}</div><p>The end.</p></div>"
    assert main_text(page) == "\n\n".join(
        ["Title", ARTICLE, ARTICLE, ARTICLE, "The end."]
    )


def test_treats_text_divs_as_paragraphs():
    long_text = " ".join(PARAGRAPHS * 3)
    page = f'<div>Home</div><div><div class="post-header"><h1>Title</h1></div><div>{long_text}</div><div>Short.</div></div>'
    assert main_text(page) == f"Title\n\n{long_text}\n\nShort."


def test_includes_all_article_sections():
    page = f"<article><section><p>Short.</p></section><section><div>{BODY}</div></section></article>"
    assert main_text(page) == f"Short.\n\n{ARTICLE}"


@pytest.mark.parametrize(
    "wrapper", ['<div class="with-sidebar">', "<form>", '<body class="has-menu">']
)
def test_page_wrapper_is_not_boilerplate(wrapper):
    assert main_text(f"{wrapper}<main>{BODY}</main><aside>Links</aside>") == ARTICLE


@pytest.mark.parametrize(
    "names", ["sidebar-layout", "content has-sidebar", "comments-open"]
)
def test_keeps_article_wrapper_despite_long_comment_section(names):
    page = f'<div class="{names}"><h1>Title</h1>{BODY}</div><div id="comments">{COMMENTS_HTML * 5}</div>'
    assert main_text(page) == f"Title\n\n{ARTICLE}"


def test_topic_classes_and_heading_ids_do_not_mark_content_as_boilerplate():
    page = f'<article class="post category-social tag-cookies"><h2 id="the-menu">The menu</h2>{BODY}</article>'
    assert main_text(page) == f"The menu\n\n{ARTICLE}"


def test_trailing_slash_in_unquoted_attribute_does_not_self_close_tag():
    links = (
        "<ul><li><a href=/one/>Another story</a><li><a href=/two/>And one more</a></ul>"
    )
    assert (
        main_text(
            f'<article><svg id="a"/>{BODY}<script src=/js/>track(1, 2);</script>{links}</article>'
        )
        == ARTICLE
    )


def test_unmatched_end_tags_separate_words_like_a_browser():
    assert (
        main_text(f"<article>{BODY}one</p>two</br>three</article>")
        == f"{ARTICLE}\n\none\n\ntwo three"
    )


def test_selects_first_container_on_score_tie():
    def make_container(word: str) -> str:
        return f"<div><div>{BODY.replace('Paragraph', word)}</div><div>x</div></div>"

    assert main_text(
        make_container("Former") + make_container("Latter")
    ) == ARTICLE.replace("Paragraph", "Former")


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p>  Fish &amp; chips,\n\t&lt;b&gt; &#233;&#x41;&nbsp;un<b>broken</b><br>line<br> <br>next &amp;amp; </p>"
    assert main_text(page) == "Fish & chips, <b> éA unbroken line\n\nnext &amp;"


def test_parses_deeply_nested_long_and_malformed_pages_without_truncation():
    assert main_text("<div>" * 20_000 + BODY) == ARTICLE
    assert main_text(BODY + "<a " * 300_000) == ARTICLE
    assert main_text(BODY * 10_000) == "\n\n".join([ARTICLE] * 10_000)
    assert main_text(f"<p>x &#{'9' * 5_000};") == "x \ufffd"


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert all(
        block == block.strip() for block in main_text("".join(fragments)).split("\n\n")
    )


def test_returns_empty_text_without_main_content_and_preserves_other_columns(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, f"<ul>{LINKS}</ul>"), (3, "plain text")]
    pages_df = create_local_dataframe(spark, rows, "page_id long, html string")
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    assert_rows(
        extracted_df.select("page_id", "text"),
        [(None, ""), (1, ""), (1, ""), (2, ""), (3, "plain text")],
    )
    assert not find_changed_columns(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_element_from_every_page(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, medium_data), expected)
