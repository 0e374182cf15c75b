import random

import pytest

from edgeloom.llm.extraction import extract_articles
from tests.helpers import bag
from tests.llm.corpus import generate_text

# All pages, notices and reader comments in this module are synthetic.
ONE, TWO, THREE, NOISE = (
    f"{generate_text(14, seed)}, {generate_text(12, seed + 10)}, {generate_text(9, seed + 20)}."
    for seed in range(4)
)
BODY_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE_TEXT = f"Title {ONE} {TWO} {THREE}"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page, to read</a>" * 9 + "</ul>"
COMMENTS_HTML = f"<div><b>Reader</b><p>{NOISE}</p></div>" * 5

LAYOUTS = {
    "semantic tags": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
        f"<section id='comments'><article><p>{NOISE * 9}</p></article></section></main>"
        f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
        ARTICLE_TEXT,
    ),
    "class names": (
        f"<div class='cookieNotice'><p>{NOISE}</p></div><div class='page has-sidebar'><div class='post'>{BODY_HTML}"
        f"<div class='ad-slot'>{NOISE}</div><form><p>{NOISE}</p><button>Go</button></form></div>"
        f"<div class='sidebar'><p>{NOISE}</p></div></div>",
        ARTICLE_TEXT,
    ),
    "run-together names": (
        f"<div><h1 id='related-work'>Title</h1><p>{ONE}</p><div id='cookiebar'>{NOISE}</div>"
        f"<ol class='commentlist'><li>{NOISE * 5}</ol></div>",
        f"Title {ONE}",
    ),
    "parts around a body": (
        f"<main><h1>Title</h1><p>Lead.</p><div><p>{ONE}<p>{TWO}<p>{THREE}</div><ul><li>End</ul></main>{NOISE}",
        f"Title Lead. {ONE} {TWO} {THREE} End",
    ),
    "no names at all": (
        f"<div>{LINKS_HTML}</div><div>{BODY_HTML}{LINKS_HTML}</div><div>{COMMENTS_HTML}</div><div>{NOISE}</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS_HTML}<td>{ONE}<br><br>{TWO}<tr><td>All rights reserved</table>",
        f"{ONE} {TWO}",
    ),
    "a form around everything": (
        f"<form><div>{LINKS_HTML}</div><div>{BODY_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "siblings": (
        f"<h1>Title</h1><div class='x'><p>{ONE}<p>{TWO}</div><div>{LINKS_HTML}</div><div class='x'><p>{THREE}</div>"
        "<div>Small print</div>",
        ARTICLE_TEXT,
    ),
    "lists and quotations": (
        f"<div><h2>Title</h2><ul><li>{ONE}<li>{TWO}</ul><blockquote>{THREE}</blockquote></div><div>{LINKS_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "a very short article": (
        f"<div>{NOISE}</div><article><h1>So</h1><p>Yes.</p></article>",
        "So Yes.",
    ),
    "references and white space": (
        "<p> a&amp;b\n\t&lt;c&gt;&nbsp;&#233;&#x1F600; wo<i>r</i>d <a href='/'>link</a></p><p>next",
        "a&b <c> é😀 word link next",
    ),
    "what is not shown": (
        "<script>x = '</p><p>no'</script><style>p {}</style><!-- no --><![odd[ no ]]>"
        "<p>yes<span hidden>no</span></p><p style='display: none'>no</p>",
        "yes",
    ),
    "only furniture": (
        f"<nav>{LINKS_HTML}</nav><div class='ad'>{NOISE}</div><article></article>",
        "",
    ),
    "unclosed tags": (
        f"<article><p><b>{ONE}<br><p>{TWO}</b></article><footer>{NOISE}",
        f"{ONE} {TWO}",
    ),
    "deep nesting": ("<div>" * 20_000 + ONE, ONE),
    "a very long page": (f"<p>{ONE}</p>" * 10_000, " ".join([ONE] * 10_000)),
    "plain text": ("just words", "just words"),
    "a tie": (
        f"<div>{LINKS_HTML}<div><p>first</p></div></div><div>{LINKS_HTML}<div><p>other</p></div></div>",
        "first",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [(name, html) for name, (html, _) in LAYOUTS.items()],
        "name string, html string",
    )
    return {
        row.name: (row.text, row.n_chars) for row in extract_articles(pages).collect()
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(extracted, layout):
    assert extracted[layout] == (LAYOUTS[layout][1], len(LAYOUTS[layout][1]))


def test_handles_malformed_html(spark):
    rng = random.Random(0)
    tags = "p div li td tr a b svg script h1 form table article nav button pre".split()
    fragments = [
        f"<{slash}{tag}>" for tag in tags for slash in ("", "/")
    ] + "< > <! <![ <? &# &#x110000; ' word".split()
    pages = [("".join(rng.choices(fragments, k=40)),) for _ in range(2_000)] + [
        ("&#" + "9" * 9_000,)
    ]
    texts = [
        row.text
        for row in extract_articles(
            spark.createDataFrame(pages, "html string")
        ).collect()
    ]
    assert len(texts) == len(pages) and all(
        text == " ".join(text.split()) for text in texts
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages = spark.createDataFrame(
        [(None, "<p>a", "old", 9)] * 2,
        "page_id int, html string, text string, n_chars int",
    )
    assert bag(extract_articles(pages)) == {(None, "a", 1): 2}
    assert extract_articles(pages.limit(0)).count() == 0
