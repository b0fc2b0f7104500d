"""Test main-text extraction on synthetic pages with common layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.extraction import extract_main_text, extract_page_text
from tests.llm.samples import make_df, read_rows, with_clashing_columns

TITLE = "The river in spring"
FIRST_PARAGRAPH = "The river rose in March, as it does every year, and the meadows went under. Nobody was surprised."
SECOND_PARAGRAPH = "By April, the water had gone. The herons stayed, and so did the mud; both were welcome."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = [TITLE, FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another story, number {n}.</a>' for n in range(12))
    + "</ul>"
)
COMMENT_HTML = "<p>I was there, and I must say, it was wetter than this. Much wetter, really, believe me.</p>"
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{COMMENT_HTML}</header><nav>{LINKS}</nav><main><article><header><h1>{TITLE}</h1></header>"
        f"{BODY}<footer>Filed under: rivers.</footer></article><aside>{COMMENT_HTML * 5}</aside></main><footer>{COMMENT_HTML}"
    ),
    "named boxes": (
        f'<div id="cookieNotice">{COMMENT_HTML}</div><div class="page has-sidebar"><div class="post"><h1>{TITLE}</h1>'
        f'<div class="text">{BODY}</div></div><div class="sidebar">{LINKS}</div></div>'
    ),
    "long comment thread": (
        f'<article><h1>{TITLE}</h1>{BODY}<section id="comments"><h2>Replies</h2>{f"<article>{COMMENT_HTML}</article>" * 40}'
        "<form><label>Your name, please.</label><textarea>Write here.</textarea></form></section></article>"
    ),
    "meaningless names": (
        f'<div class="a">{LINKS}</div><div class="b"><div class="c"><h1>{TITLE}</h1>{BODY}</div>'
        f'<div class="d">{f"<div class=e><b>ann</b>{COMMENT_HTML}</div>" * 12}</div></div><div class="f">{COMMENT_HTML}</div>'
    ),
    "unmarked comments in the article": (
        f'<article><h2>{TITLE}</h2>{BODY}{f"<div class=e><b>ann</b>{COMMENT_HTML * 3}</div>" * 9}</article>'
    ),
    "a lesser heading above the text's box": f'<div class="a"><h2>{TITLE}</h2><div class="b">{BODY}</div></div>',
    "a lead beside the title": (
        f'<div class="a"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="b"><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div>'
    ),
    "no names": (
        f"<div><div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div><div>{COMMENT_HTML}</div></div><div>© Site.</div>"
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}<td>{COMMENT_HTML}<tr><td>All rights reserved.</table>"
    ),
    "form around the page": f"<form><div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div><button>Send</button></form>",
    "straight in the body": f"<div>{LINKS}</div><h1>{TITLE}</h1>{BODY}<div>Served in 3 ms.</div>",
    "interrupted": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">{COMMENT_HTML}</div><p>Yes.<script>var a="<p>b.";</script>'
        f'<p hidden>No.<div style="display: none">{COMMENT_HTML}</div><!-- <p>Old.</p> --><p>{SECOND_PARAGRAPH}{LINKS}</article>'
    ),
    "a box for each paragraph": (
        f'<div class="x"><h1>{TITLE}</h1>{BODY.replace("<p>", "<div class=y>").replace("</p>", "</div>")}</div>'
        f'<div class="z">{COMMENT_HTML}</div>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page).split("\n\n") == ARTICLE


def test_keeps_short_blocks_between_article_paragraphs():
    short_blocks = "<h2>Birds</h2><ul><li>heron<li>coot</ul><blockquote><p>Wet</blockquote><table><tr><td>1<td>2</table>"
    actual = extract_page_text(
        f"<div>{LINKS}</div><div><p>{FIRST_PARAGRAPH}</p>{short_blocks}<div><p>Boxed</p></div><p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert actual.split("\n\n") == [
        FIRST_PARAGRAPH,
        "Birds",
        "heron",
        "coot",
        "Wet",
        "1",
        "2",
        "Boxed",
        SECOND_PARAGRAPH,
    ]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;amp; <b>ch</b>ips,\n\t<a href=x>caf&eacute;</a>&nbsp; &#x41;<br>&lt;p&gt;.</p>"
    page += "<p> </p><p><i>B.<p>C."
    assert extract_page_text(page) == "Fish &amp; chips, café A <p>.\n\nB.\n\nC."


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<nav>{LINKS}</nav><div class=ad>{COMMENT_HTML}</div><article></article><footer>{COMMENT_HTML}"
        )
        == ""
    )


TAGS = "a b p div li ul td tr table h1 article main form nav script svg section header".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FRAGMENTS += ["text, ", "<![x", "<!--", "&#", "<", "<b hidden>"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS + ["words. "] * 10), max_size=40))
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    pages = {
        None: "",
        "": "",
        "bare text": "bare text",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        "<div class=a>Same.</div><div class=b>Tied.</div>": "Same.",
        f"<p>a &#{'9' * 5000}; b": "a � b",
    }
    pages_df = with_clashing_columns(
        make_df(spark, zip([*pages, ""]), "html string"), "text"
    )
    actual = extract_main_text(pages_df).collect()
    assert [(row.text, row["odd.name"]) for row in actual] == [
        (text, "extra") for text in [*pages.values(), ""]
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_pages(spark, small_dir):
    expected = []
    for page_id, url, page in read_rows(small_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(map(tuple, queries.page_texts(spark, small_dir).collect())) == sorted(
        expected
    )
