"""Tests for main-text extraction on synthetic pages with a range of layouts."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.llm.extraction import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.corpus import to_multiset, generate_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 14)
ARTICLE_HTML = f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><h2>Part two</h2><p>{SECOND}</p><p>End.</p>"
EXPECTED = f"Headline\n{FIRST}\nShort.\nPart two\n{SECOND}\nEnd."
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(6)) + "</ul>"
COMMENTS_HTML = "".join(
    f'<div><div><a href="/u">reader{n}</a></div><p>{generate_text(n + 9, 25)}</p></div>'
    for n in range(4)
)
BODY = ARTICLE_HTML.removeprefix("<h1>Headline</h1>")

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><aside>{FIRST}</aside>",
    "named": f'<div id="topMenu">{MENU}</div><div class="post">{ARTICLE_HTML}</div><div class="comments">{COMMENTS_HTML * 3}</div>',
    "unmarked": f"<div>{MENU}</div><div>{ASIDE}</div><div>{ARTICLE_HTML}</div><div>{MENU}{COMMENTS_HTML}</div><div>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{ASIDE}<tr><td>{ASIDE}</table>",
    "bare": f"<body>{MENU}{ARTICLE_HTML}{MENU}<div>(c) Site</div></body>",
    "divs only": f"<div>{MENU}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{ASIDE}</div>",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div><div class="sidebar">{ASIDE}</div></div></form>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f'<div class="ad">{ASIDE}</div>{MENU}<form>Join</form><h2>'
    ),
    "own header": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>")
    + f"<footer>{ASIDE}</footer>",
    "split": "<main>"
    + ARTICLE_HTML.replace("</h1>", "</h1><section>").replace(
        "<h2>", "</section><section><h2>"
    )
    + "</main>",
    "boxed": f"<div>{ASIDE}</div><div>"
    + re.sub("<(p|h2)>.*?</(p|h2)>", r"<div>\g<0></div>", ARTICLE_HTML)
    + "</div>",
    "titled replies": f"<div>{ARTICLE_HTML}<div><h3>12 Comments</h3>{COMMENTS_HTML * 3}</div></div>",
    "replies as articles": f"<div>{ARTICLE_HTML}</div><div><article><p>{ASIDE}</p></article></div>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h3>Next</h3><p>{ASIDE}</p></article>",
    "hidden": f'<div role="main">{ARTICLE_HTML}<p hidden>{FIRST}</p><script>"</p>"</script><![odd]><!-- <p>x --></div>',
    "unclosed": f"<title>Tab</title><article>{ARTICLE_HTML.replace('</p>', '')}<a href='/cut",
    "header of a post": f'<header><h1>Site</h1></header><div class="post"><header><h1>Headline</h1></header>{BODY}',
    "named header": f'<div class="entry-header"><h1>Headline</h1></div><div class="entry-content">{BODY}</div>',
    "header of the site": f'<body class="post"><header><h1>Site</h1></header><div>{ARTICLE_HTML.replace("h1>", "h2>")}</div>',
    "labelled replies": f'<article>{ARTICLE_HTML}<div aria-label="Comments">{COMMENTS_HTML}</div><div itemprop="comment">{ASIDE}',
    "replies under a heading": f"<article>{ARTICLE_HTML}<h3>4 Comments</h3>{COMMENTS_HTML}<h4>reader</h4><p>{ASIDE}</article>",
    "links under a heading": "<article>"
    + ARTICLE_HTML.replace("<h2>", f"<h3>Related posts</h3><p>{ASIDE}</p><h2>"),
    "links in a box": "<article>"
    + ARTICLE_HTML.replace(
        "<p>S", f"<div>{MENU}<h3>Related posts</h3>{ASIDE}</div><p>S"
    ),
    "nested replies": f"<article>{ARTICLE_HTML}<section><article><p>{generate_text(4, 900)}</p></article></section></article>",
    "nested story": f"<article><article>{ARTICLE_HTML}</article></article>",
    "named headings": "<article>"
    + ARTICLE_HTML.replace("<h2>", "<h2 id=menu class=header>")
    + "<h3 class=share>Tell</h3>",
}


@pytest.mark.parametrize("shape", PAGES)
def test_extracts_article_text(shape):
    assert extract_page_text(PAGES[shape]) == EXPECTED


@pytest.mark.parametrize("label", ["", "Filed under: ", "Share on "])
def test_removes_short_link_lists_inside_article(label):
    links = ", ".join(
        f'<a href="/{name}">{name}</a>' for name in ("chirper", "mail", "pinboard")
    )
    link_block = f"<p>{label}{links}</p>"
    assert (
        extract_page_text(
            f"<article>{link_block}{ARTICLE_HTML.replace('<h2>', link_block + '<h2>')}{link_block}</article>"
        )
        == EXPECTED
    )


def test_preserves_article_sentences_and_headings_with_links():
    sources_html = (
        "<h2><a href=x>Sources</a></h2><p>See <a href=y>the full report</a>.</p>"
    )
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}{sources_html}</article>")
        == f"{EXPECTED}\nSources\nSee the full report."
    )


def test_normalises_inline_markup_entities_and_whitespace():
    page = "<article><p> Fish\n &amp;&nbsp;<b>ch</b>ips, <a href=x>see</a> &#8364;5 &lt;b&gt; <ul><li>one<li>two</ul>"
    assert extract_page_text(page) == "Fish & chips, see €5 <b>\none\ntwo"


def test_decodes_arbitrarily_long_character_references():
    nines, zeros = "9" * 5_000, "0" * 5_000
    assert (
        extract_page_text(f"<p title='&#{nines};'>a&#{nines};b&#{zeros}99;&#{zeros};")
        == "a\ufffdbc\ufffd"
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(9)[4], 1.0)[3:6] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0, 1, 1, 9, 11.0])) == 5


TAGS = "p div article main section nav header li td tr h1 svg a body form br".split()
MARKUP = [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*MARKUP, *["text", ASIDE] * 6, "<h2>Comments</h2>", "<", "&"])
    )
)
def test_arbitrary_markup_produces_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_returns_text_for_every_input_row(frame):
    deeply_nested_html = "<div>" * 5_000 + f"<p>{FIRST}</p>" * 1_000
    cases = [(1, PAGES["semantic"], EXPECTED)] * 2 + [
        (None, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU}</nav>", ""),
    ]
    cases += [
        (4, "plain text", "plain text"),
        (5, deeply_nested_html, "\n".join([FIRST] * 1_000)),
    ]
    rows = [(page_id, None, html, 0) for page_id, html, _ in cases]
    pages_df = frame("page_id long, url string, html string, text int", rows)
    assert to_multiset(extract_main_text(pages_df).collect()) == to_multiset(
        (page_id, None, text) for page_id, _, text in cases
    )
