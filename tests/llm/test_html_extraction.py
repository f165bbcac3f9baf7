"""Tests for main text extraction from synthetic HTML pages with a variety of layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwear.llm import html_extraction
from cellwear.llm.html_extraction import (
    extract_main_text,
    high_cluster,
    extract_page_text,
    smooth,
)
from cellwear.llm.queries import page_texts
from tests.llm.corpus import collect_by_id, generate_prose, with_extra_columns
from tests.support import read_stored_rows, make_df

TITLE, *PARAGRAPHS = ARTICLE = [
    "A headline",
    generate_prose(60, 1),
    "Yes.",
    generate_prose(80, 2),
    generate_prose(40, 3),
    "End.",
]
BODY = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
STORY = f"<h1>{TITLE}</h1>{BODY}"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(6)) + "</ul>"
)
UNRELATED_TEXT = generate_prose(25, "other")
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_prose(70, seed)}</p></div>"
    for seed in range(10, 15)
)
THREAD = (
    "<ol>"
    + "".join(
        f"<li><b>reader</b><p>{generate_prose(90, seed)}" for seed in range(20, 26)
    )
    + "</ol>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article></main><aside><p>{UNRELATED_TEXT}</aside>",
    "headline in a header": f"<article><header><h1>{TITLE}</h1>by x</header>{BODY}<footer>{UNRELATED_TEXT}</footer></article>",
    "blog post": f"<div id='header'><h1>Site</h1></div><div class='post comments-open'><div class='entry-header'>"
    f"<h1>{TITLE}</h1>by x</div><div class='entry-content'>{BODY}</div></div>",
    "named blocks": f"<div class='cookieNotice'>{UNRELATED_TEXT}</div><div>{STORY}</div><div id='comments'>{COMMENTS}</div>",
    "unnamed blocks": f"<div class='a'>{MENU}</div><div class='b'>{UNRELATED_TEXT}</div><div class='c'>{STORY}</div>"
    f"<div class='d'>{COMMENTS}</div><div class='e'>© Site <a href='/'>Home</a></div>",
    "bare blocks": f"<div>{MENU}</div><div>{UNRELATED_TEXT}</div><div>{STORY}</div><div>{COMMENTS}</div><div>{UNRELATED_TEXT}</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td><a href='/x'>More</a></table>",
    "flat": f"<body>{MENU}{STORY}<div><a href='/a'>Imprint</a> | <a href='/b'>Privacy</a></div>",
    "line breaks": f"{MENU}<div><h1>{TITLE}</h1>{'<br><br>'.join(PARAGRAPHS)}</div>{MENU}",
    "paragraphs as blocks": f"{MENU}<div><h1>{TITLE}</h1>{''.join(f'<div>{paragraph}</div>' for paragraph in PARAGRAPHS)}</div>",
    "wrapper named after furniture": f"<form><div class='with-sidebar'>{MENU}<div>{STORY}</div></div></form>",
    "interruptions": f"<article><h1>{TITLE}</h1><div class='ad'>{UNRELATED_TEXT}</div><script>x='<p>no'</script>{BODY}{MENU}"
    f"<p hidden>{UNRELATED_TEXT}</p><!-- {UNRELATED_TEXT} --><form><label>{UNRELATED_TEXT}</label></form></article>",
    "sections": f"{MENU}<h1>{TITLE}</h1><div><section><p>{PARAGRAPHS[0]}<p>Yes.</section><aside>{UNRELATED_TEXT}</aside>"
    f"<section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}<p>End.</section></div>",
    "unnamed comments in main": f"{MENU}<main><div class='a'>{STORY}</div><div class='b'>{COMMENTS}</div></main>",
    "main alone": f"{MENU}<main>{STORY}</main><div>{UNRELATED_TEXT}</div>",
    "thread longer than the article": f"{MENU}<div class='a'>{STORY}</div><div class='b'>{THREAD}</div>",
    "unnamed sidebar of prose": f"{MENU}<div class='a'>{STORY}</div><div class='b'><p>{generate_prose(120, 4)}</p></div>",
    "announced comments": f"<article>{STORY}<section><h2>6 Comments</h2>{THREAD}</section></article>",
    "titled links": f"<article>{STORY}<h2>Read on</h2>{MENU}</article>",
    "lead and section": f"{MENU}<div>{STORY.replace('<p>Yes.', '<section><p>Yes.')}</section></div>",
    "lead beside the body": f"{MENU}<div class=a>{STORY.replace('<p>Yes.', '</div><div class=b><p>Yes.')}</div>",
    "closing section in main": f"{MENU}<main>{STORY.replace('<p>End.', '<section><p>End.')}</section></main>",
    "landmarks on paragraphs": f"<h1>{TITLE}</h1><article>{BODY.replace('<p>', '<p role=main>')}</article>",
    "filed under furniture words": f"<article class='post category-social tag-cookies'>{STORY}</article>"
    f"<div id=comments>{THREAD}</div>",
    "body that mentions its adverts": f"{MENU}<h1>{TITLE}</h1><div class='text text--with-ads no-sidebar'>{BODY}</div>",
    "labelled advert": f"<article><h1>{TITLE}</h1><div><p>- Advertisement -<p>{UNRELATED_TEXT}</div>{BODY}</article>",
    "label above the body": f"<article><h1>{TITLE}</h1><div><p>Anzeige</p>{BODY}</div></article>",
    "comment as a second article": f"<main><article>{STORY}</article><article><p>{generate_prose(400, 5)}</article></main>",
    "comment nested in the article": f"<article>{STORY}<article><p>{UNRELATED_TEXT}</article></article>",
    "lead in the header": f"<article><header>{STORY.replace('<p>Yes.', '</header><p>Yes.')}</article>",
    "short doubtful block": f"<article>{STORY}<div class='promo-summer'>{UNRELATED_TEXT}</div></article>",
    "closing table": f"{MENU}<div>{STORY.replace('<p>End.</p>', '<table><tr><td>End.</table>')}</div>{MENU}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == ARTICLE


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<section id='related-work'><h2>Related work</h2><p>Little.</section>",
            ["Related work", "Little."],
        ),
        (
            f"<div class='social-impact'><h2>Impact</h2><p>{PARAGRAPHS[2]}</div>",
            ["Impact", PARAGRAPHS[2]],
        ),
        ("<table><tr class='header'><th>Year<tr><td>2024</table>", ["Year", "2024"]),
        (
            "<p>It closed at <span class='share-price'>$5</span> today.",
            ["It closed at $5 today."],
        ),
        ("<p>Mind the <span class='notice'>gap</span> here.", ["Mind the gap here."]),
        (
            "<ul><li>A first point<li>See <a href=x>the full report</a></ul>",
            ["A first point", "See the full report"],
        ),
    ],
)
def test_keeps_article_text_with_links_or_boilerplate_like_attributes(markup, lines):
    page = f"{MENU}<article>{STORY}{markup}</article><footer>{UNRELATED_TEXT}</footer>"

    assert extract_page_text(page).split("\n") == [*ARTICLE, *lines]


@pytest.mark.parametrize(
    "layout", ["semantic", "named blocks", "unnamed blocks", "short doubtful block"]
)
def test_clustering_determines_extracted_regions(monkeypatch, layout):
    monkeypatch.setattr(html_extraction, "high_cluster", lambda values: values >= 0)
    assert UNRELATED_TEXT in extract_page_text(LAYOUTS[layout])
    monkeypatch.setattr(
        html_extraction, "high_cluster", lambda values: ~high_cluster(values)
    )
    assert PARAGRAPHS[0] not in extract_page_text(LAYOUTS[layout])


def test_keeps_comments_heading_inside_article():
    page = f"<div>{STORY}<h2>Comments</h2><p>{UNRELATED_TEXT}</p></div>"

    assert extract_page_text(page).split("\n") == [*ARTICLE, "Comments", UNRELATED_TEXT]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<title>no</title><style>p{}</style><p>  Fish &amp;\n\tchips&#33; <i>wo</i>rd <a href=x>&lt;b&gt;</a> </p>"

    assert extract_page_text(page) == "Fish & chips! word <b>"


def test_smoothing_and_cluster_threshold():
    assert smooth(np.array([0, 0, 0, 10.0, 0, 0, 0]), 1.0)[2:5] == pytest.approx(
        [2.42, 3.99, 2.42], abs=0.01
    )
    assert high_cluster(np.array([1, 9, 2, 8, 1.5])).tolist() == [
        False,
        True,
        False,
        True,
        False,
    ]


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div class=ad>",
    "</div>",
    "<a href>",
    "</a>",
    "<h1>",
    "<article>",
    "<li>",
    "<td>",
    "<br>",
]
HTML_FRAGMENTS += ["<main>", "<p role=main>", "<div>", "<h2>"]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                "</html>",
                "<svg/>",
                "<![x",
                "<!--",
                "<",
                "&#xD800;",
                "&",
                "text",
                " ",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))

    assert all(
        line == line.strip() != "" for line in text.encode().decode().splitlines()
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_prose(30, seed) for seed in range(5000)]
    nested_html = "<div>" * 5000 + "".join(
        f"<p>{paragraph}" for paragraph in paragraphs
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}"),
        (None, "u", nested_html),
        *[(5, "u", "bare")] * 2,
    ]
    pages = with_extra_columns(
        make_df(spark, rows, "page_id long, url string, html string"), "text", "a.b"
    )

    result = extract_main_text(pages)

    assert [row.text for row in result.collect()] == [
        "",
        "",
        "",
        "\n".join(paragraphs),
        "bare",
        "bare",
    ]
    assert result.columns == pages.columns
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_stored_page_text_matches_article_element(spark, small_dir):
    actual = collect_by_id(page_texts(spark, small_dir), "page_id")

    for page in read_stored_rows(small_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>",
            page["html"].partition("<article>")[2].partition("</article>")[0],
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(actual[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            expected,
            len(expected),
        )
