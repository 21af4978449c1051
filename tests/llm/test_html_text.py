"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatsweep.llm import queries
from seatsweep.llm.html_text import extract_main_text, extract_page_text
from tests.builders import make_df, sorted_values
from tests.llm.corpora import (
    read_generated_values,
    generated_folder,
    random_text,
    with_conflicting_columns,
)

FIRST, SECOND, THIRD, NOISE = (random_text(seed, 60) for seed in range(4))
LEAD = " ".join(FIRST.split()[:4])
STORY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND} <a href=/x>a link</a></p>"
EXPECTED = f"Title {FIRST} Short. {SECOND} a link"
LINKS = "".join(f"<li><a href=/{n}>Some other page {n}</a>" for n in range(12))

LAYOUTS = {
    "anonymous divs": f"<div><ul>{LINKS}</ul></div><div>We use cookies.</div>"
    f"<div><div><h1>Title</h1>{STORY}</div><div><h3>Popular</h3><ul>{LINKS}</ul></div></div>"
    "<div>All rights reserved. <a href=/>Imprint</a></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{STORY}<tr><td>Imprint</table>",
    "semantic": f"<header><h1>Site</h1><p>Motto</p></header><nav>{LINKS}</nav><main><article>"
    f"<header><h1>Title</h1></header><div>{STORY}</div><footer>Tags</footer></article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "long comments": f"<div class='post has-comments'><h1>Title</h1>{STORY}</div>"
    f"<section id=readerComments>{f'<article><p>{NOISE}</p></article>' * 9}</section>",
    "furniture inside": f"<article><h1>Title</h1><div class=ad-slot>{NOISE}</div>{STORY}"
    f"<ul>{LINKS}</ul><form><label>Mail</label><button>Send</button></form>"
    f"<p hidden>{NOISE}</p><div style='display: none'>{NOISE}</div></article>",
    "headline apart": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div>{STORY}</div></div>",
    "lead apart": f"<div><h1>Site</h1></div><div><div class=post-header><h1>Title</h1></div>"
    f"<p>{LEAD}</p><div>{STORY.replace(LEAD, '')}</div></div>",
    "sections": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><section><p>{FIRST}</p></section>"
    f"<section>{STORY.partition('</p>')[2]}</section></div>",
    "unnamed prompts": f"<div><p>{NOISE} {NOISE}</p><button>Accept</button></div>"
    f"<div><h1>Title</h1><div><a href=/buy>Buy our things</a></div>{STORY}</div>",
    "unnamed comments": f"<div><h1>Title</h1>{STORY}</div><div><h3>3 thoughts</h3>"
    + f"<div><a href=/u>Reader</a> <i>today</i><p>{NOISE[:150]}</p><a href=/r>Answer</a></div>"
    * 3,
    "wrapped in a form": f"<form><div class=sidebar-left><div><h1>Title</h1>{STORY}</div></div>",
    "teasers": f"<article><h1>Title</h1>{STORY}</article>"
    + "<article><h2><a href=/y>Read on</a></h2><p>A few words.</p></article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>x='</p><p>no'</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- no -->{LAYOUTS[layout]}"
        )
        == EXPECTED
    )


def test_extracts_short_article_among_unlabelled_boilerplate():
    boilerplate = f"<div>{NOISE[:90]}</div>"
    page = f"{boilerplate}{boilerplate}<div><h1>Title</h1><p>{FIRST[:120]}</p></div>{boilerplate}"
    assert extract_page_text(page) == f"Title {FIRST[:120]}".strip()


def test_includes_second_dense_content_block():
    blocks = [
        f"<div><div><p>{paragraph}</p><p>{THIRD}</p></div></div>"
        for paragraph in (FIRST, SECOND)
    ]
    page = f"<div><ul>{LINKS}</ul></div>".join(blocks)
    assert extract_page_text(page) == f"{FIRST} {THIRD} {SECOND} {THIRD}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;", "a&b <i> é😀 &amp;"),
        (
            "<p> un<b>bro</b>ken\n\t words<br>line<p><b>open<p>next",
            "unbroken words line open next",
        ),
        ("just text, 1 < 2 &copy", "just text, 1 < 2 ©"),
        ("<p>cut off<a href='x", "cut off"),
        ("<p>before<!-- never closed <p>after", "before"),
        ("<![odd]><p>text</div></span>", "text"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("&#" + "9" * 5000, "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_handles_entities_whitespace_and_malformed_html(page, expected):
    assert extract_page_text(page) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-='\" ax9", "<p>", "</p>", "<td>", "<a>", "<nav>"])
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>😀"),
        (None, "<p>😀"),
        (3, "<p>word " * 50_000),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, html string", rows), "text n_chars"
    )
    assert sorted_values(extract_main_text(pages), "page_id text n_chars") == [
        (None, "😀", 1),
        (None, "😀", 1),
        (1, "", 0),
        (2, "", 0),
        (3, " ".join(["word"] * 50_000), 249_999),
    ]


def test_extracts_articles_from_generated_pages():
    for page in read_generated_values("pages", "page_id", "html").values():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert extract_page_text(page) == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_text_density_finds_generated_articles_without_semantic_tags(spark):
    def strip_semantic_markup(page):
        return re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)

    pages = read_generated_values("pages", "page_id", "html")
    expected = sorted_values(
        queries.html_main_text(spark, generated_folder()), "page_id text"
    )
    matches = [
        extract_page_text(strip_semantic_markup(pages[page_id])) == text
        for page_id, text in expected
    ]
    assert sum(matches) > 0.95 * len(matches)
