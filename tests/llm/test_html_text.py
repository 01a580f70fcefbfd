"""Tests for article text extraction on synthetic HTML pages."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import in_order, prose
from wardpulse.llm.corpus import read_corpus_table
from wardpulse.llm.html_text import extract_article_text, extract_articles
from wardpulse.llm.queries import page_articles

A, B, C, OTHER = (prose(seed, 40).replace(" ka ", ", ") for seed in range(4))
LINKS_HTML = "".join(
    f"<li><a href='/{seed}'>{prose(seed, 9)}</a>" for seed in range(10, 40)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <nav> < > & x , <br> </b>".split()


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{C}",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>© Someone</div>",
        f"<main>{ARTICLE_HTML}<div id='readerComments'>{f'<p>{OTHER}</p>' * 30}</div></main>",
        f"<article>{ARTICLE_HTML}<aside>{OTHER}</aside><form><label>{OTHER}</label></form></article>",
        f"<div class='cookie-notice'><p>{OTHER}</div><div class=post>{ARTICLE_HTML}</div>",
        f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div></div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<body>{ARTICLE_HTML}<p hidden>{OTHER}<p style='display: none'>{OTHER}",
        f"<title>x</title><script>a = '</p><p>{OTHER}'</script><!-- <p>{C} -->{ARTICLE_HTML}<style>p{{",
        f"<article><header><h1>Title</h1></header><div><p>{A}<p>Short.<p>{B}</div></article><p>{C}",
        f"<div><h1>Title</h1><div><p>{A}</p></div><p>Short.</p><div><p>{B}</p></div><ul>{LINKS_HTML}",
        f"<form id=page><div>{ARTICLE_HTML.replace('h1', 'h2')}</div></form>",
        f"<div class='content-and-sidebar'>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
        f"<div>{ARTICLE_HTML}</div><ol class=commentlist>{f'<li class=text>{OTHER}' * 9}</ol>",
        f"<section>Title</section><section><p>{A}<p>Short.<p>{B}</section><div>Imprint</div>",
        f"<DIV title='a > b'>Title<BR><br>{A}<hr>Short.<br/> <br/>{B}</DIV>",
    ],
)
def test_extracts_article_and_drops_boilerplate(page):
    assert extract_article_text(page) == f"Title\n{A}\nShort.\n{B}"


def test_preserves_block_order_and_strips_inline_markup():
    page = (
        f"<article><p>{A}</p><h2>x &lt;y&gt; &amp;amp; &#233;&#x1F600;</h2>"
        "<ul><li>one<li>t<b>w</b>o\n\t <a href=x>and</a>&nbsp;more<br>still</ul>loose"
        "<blockquote><p>1 < 2</blockquote></article>"
    )
    lines = [A, "x <y> &amp; é😀", "one", "two and more still", "loose", "1 < 2"]
    assert extract_article_text(page).split("\n") == lines


def test_tie_selects_first_container_and_keeps_its_siblings():
    first, second = (f"<article><p>{A}{n}</article>" for n in (1, 2))
    assert extract_article_text(f"<div>{first}x</div><div>{second}x</div>") == f"{A}1"
    assert extract_article_text(first + second) == f"{A}1\n{A}2"


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>x",
        "<",
        "<a href='",
        "<!--",
        "</x>",
        "<script ",
        "&#99999",
        '<p a="b ',
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(piece * 50_000 + "&#" + "9" * 5000)
    assert time.process_time() - start_time < 5


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join([A] * 5000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "plain"),
        (3, "u", f"<nav>{A}</nav>"),
    ]
    rows += [(4, "u", "<p>" + long_text.replace("\n", "<p>"))] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.selectExpr("*", "1 AS text", "'x' AS n_chars")
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "plain", 5),
        (3, "u", "", 0),
    ]
    expected += [(4, "u", long_text, len(long_text))] * 2
    assert in_order(extract_articles(pages).collect()) == in_order(expected)
    assert extract_articles(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    actual = {
        row.page_id: row.text for row in page_articles(spark, sample_dir).collect()
    }
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        lines = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert actual[page.page_id] == "\n".join(lines)
