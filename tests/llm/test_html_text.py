"""Test article extraction with and without semantic markup. The pages built here are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetkeeper.llm import queries
from fleetkeeper.llm.html_lines import (
    AMBIGUOUS_WORDS,
    BOILERPLATE_WORDS,
    extract_page_lines,
)
from fleetkeeper.llm.html_text import LineBlockConfig, extract_main_text
from tests.llm.support import create_df, prose, add_conflicting_columns
from tests.support import to_multiset

BLOCKS = [
    "A title",
    *prose(120, 1, line_words=40).split("\n"),
    "Yes.",
    "No.",
    "So.",
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
WITH_ADVERTS = ARTICLE.replace("<p>", "<div class=ad>Buy</div><p>")
MENU = "<ul>" + "<li><a href='/x'>A rather long menu entry</a>" * 30 + "</ul>"
COMMENT_TEXT = prose(200, 2, line_words=200)
NOTE = prose(15, 3)
COMMENTS = f"<p>{COMMENT_TEXT}</p>" * 6
DIV_WRAPPED_ARTICLE = f"<div><h1>{BLOCKS[0]}</h1></div>" + "".join(
    f"<div><p>{b}</p></div>" for b in BLOCKS[1:]
)

main_text = LineBlockConfig().main_text


def wrap_paragraphs(opening_tag, closing_tag):
    return ARTICLE.replace("<p>", f"{opening_tag}<p>").replace(
        "</p>", f"</p>{closing_tag}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU}</div><div>We use biscuits.</div><div>{ARTICLE}</div><div>Imprint, 2025</div>",
        f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>Buy now!</table>",
        f"<header><h1>Site</h1></header><main>{ARTICLE}</main><aside>{COMMENT_TEXT}</aside>",
        f"<div>{COMMENT_TEXT}</div><article>{ARTICLE}<form><p>Your name</form></article>",
        f"<div class='has-sidebar'>{ARTICLE}<div id=userComments><article>{COMMENT_TEXT}</article>",
        f"<main><article>{ARTICLE}</article><section><p>{COMMENT_TEXT}</section></main>",
        f"<div class='content-with-sidebar'>{ARTICLE}</div>",
        f"<form><nav>{MENU}</nav><article>{WITH_ADVERTS}</form>",
        f"<div>{ARTICLE}<p hidden>{COMMENT_TEXT}</p><p style='display: none'>{COMMENT_TEXT}</div>",
        "<div>" + "<br> <br/>".join(BLOCKS) + "</div>",
        f"<div class='content sidebar-right'>{ARTICLE}</div><div>{NOTE}</div>",
        f"<div class='sidebar-right'>{ARTICLE}</div><div>{NOTE}</div>",
        f"<form><div>{MENU}</div><div>{ARTICLE}</div></form><div>{NOTE}</div>",
        f"<h1>Site</h1><article class='post comments-open'>{ARTICLE.replace('h1', 'h2')}</article>",
        f"<article>{wrap_paragraphs('<section id=related-work>', '</section>')}</article>",
        f"<article>{wrap_paragraphs('<section id=binary-search>', '</section>')}</article>",
        f"<article>{wrap_paragraphs('<div id=ad-hoc-networks>', '</div>')}</article>",
        f"<div>{MENU}</div><div>{DIV_WRAPPED_ARTICLE}</div><div>{NOTE}</div>",
        f"<body><div>{MENU}</div>{DIV_WRAPPED_ARTICLE}</body>",
        f"<div>{ARTICLE}</div><div>{NOTE}</div><div>{COMMENTS}</div>",
        f"<body>{ARTICLE}<div><p>{NOTE}</p></div><div>{COMMENTS}</div><p>Imprint</body>",
        f"<article>{ARTICLE}<section id=comments><h2>Replies</h2>{COMMENTS}</section></article>",
        f"<article>{ARTICLE.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}",
        f"<main><div>{ARTICLE}</div><article><h2>Next</h2><p>{COMMENT_TEXT}</article></main>",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page).split("\n\n") == BLOCKS


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 5, 90, 250]), max_size=20), st.integers(1, 4))
def test_runs_match_naive_sliding_window_sums(lengths, window):
    page = "".join(f"<p>{'x' * n}" if n else "<p><a href=x>link</a>" for n in lengths)
    expected, current_run = [], None
    for start in range(1 - window, len(lengths) + 1):
        window_indices = [
            i for i in range(start, start + window) if 0 <= i < len(lengths)
        ]
        if total := sum(lengths[i] for i in window_indices):
            nonempty_indices = [i for i in window_indices if lengths[i]]
            first, _, peak = current_run or (nonempty_indices[0], 0, 0)
            current_run = first, nonempty_indices[-1], max(peak, total)
        elif current_run:
            expected = [*expected, current_run]
            current_run = None
    runs = LineBlockConfig(window).runs(extract_page_lines(page))
    assert [(run.first.number, run.last.number, run.peak) for run in runs] == expected


def test_text_density_locates_article_in_uniform_markup():
    links = "<p><a href=x>A link</a>" * 3
    body = "".join(f"<p>{block}" for block in BLOCKS)
    page = f"<p>We use biscuits.{links}{body}{links}<p>{NOTE}"
    assert main_text(page).split("\n\n") == BLOCKS
    assert LineBlockConfig(window=4).main_text(page).startswith("We use biscuits.")
    assert LineBlockConfig(surge_chars=50).main_text(page).endswith(NOTE)


def test_extracts_multi_section_article_without_semantic_tags():
    parts = [
        [f"Part {n}", prose(words, n, words)] for n, words in enumerate((5, 90, 4))
    ]
    sections = "".join(
        f"<div><h2>{heading}</h2><p>{text}</div>" for heading, text in parts
    )
    page = (
        f"<div>{MENU}</div><div><h1>Title</h1>{sections}<p>Bye.</div><div>{NOTE}</div>"
    )
    assert main_text(page).split("\n\n") == ["Title", *sum(parts, []), "Bye."]


@pytest.mark.parametrize("word", BOILERPLATE_WORDS + AMBIGUOUS_WORDS)
def test_keeps_article_with_boilerplate_or_ambiguous_class(word):
    for article, blocks in (
        (ARTICLE, BLOCKS),
        (ARTICLE.partition("</h1>")[2], BLOCKS[1:]),
    ):
        assert (
            main_text(f"{MENU}<div class={word}>{article}</div>").split("\n\n")
            == blocks
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &#233;&#x1F600;&nbsp; b\n\tc", "a &lt; é😀 b c"),
        (
            "<p>un<b>broken</b> <a href=x title='a>b'>link</a>, 1 < 2<br>3",
            "unbroken link, 1 < 2 3",
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT><!-- <p>no --><style>p{}</style>one",
            "one",
        ),
        (
            "<article><h1><a href=x>Linked</a></h1><p>&lt;b&gt;</article>",
            "Linked\n\n<b>",
        ),
        ("<p>a <span class=ad>b <span>c</span> d</span> e<script>never closed", "a e"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (MENU, ""),
        (
            f"<div class=ad>{COMMENT_TEXT}</div><article></article><footer>{NOTE}</footer>",
            "",
        ),
    ],
)
def test_markup_is_stripped(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#;x", "p", "div", "nav", "article", "a href", "!--", "br"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<div>x", "</div>", "<!--", "<script ", "&", "<main>"],
)
def test_adversarial_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_articles_from_sample_pages(spark, larger_sample_dir):
    pages = {
        r.page_id: r.html
        for r in queries.read_table(spark, larger_sample_dir, "pages").collect()
    }
    matches_without_hints = 0
    for row in queries.page_texts(spark, larger_sample_dir).collect():
        page = pages[row.page_id]
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [" ".join(html.unescape(fragment).split()) for fragment in fragments]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
        page_without_hints = re.sub(
            "<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page
        )
        matches_without_hints += main_text(page_without_hints) == row.text
    assert matches_without_hints >= 0.95 * len(pages)


def test_handles_null_long_and_duplicate_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, "<p>long line" * 50_000),
    ]
    input_df = add_conflicting_columns(
        create_df(spark, rows, "page_id long, html string"), "TEXT"
    )
    assert to_multiset(extract_main_text(input_df), "page_id", "text") == to_multiset(
        [
            (None, ""),
            (1, ""),
            (2, "twice"),
            (2, "twice"),
            (3, "\n\n".join(["long line"] * 50_000)),
        ]
    )
    assert extract_main_text(input_df.limit(0)).count() == 0
