"""Extract the main text of web pages by scoring their DOM elements.

Paragraphs are scored by length and comma count, and each score propagates to the ancestors with a
weight that decays per level. An element's score is then discounted by its link density. The
highest-scoring element is kept, along with siblings that appear to belong to the same article.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.arrays import make_text_udf
from wardpulse.llm.corpus import configure_arrow_batch_size, sanitize_text


def _parse_name_set(names: str) -> set[str]:
    return set(names.split())


# HTML element categories, and the open elements that each start tag implicitly closes.
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _parse_name_set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "tfoot thead tr ul"
)
CONTAINER_TAGS = _parse_name_set(
    "article aside center details dialog div fieldset footer form header hr main menu nav section "
    "td th"
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
IMPLIED_END_TAGS = {"a": {"a"}, "li": {"li"}, "tr": {"td", "th", "tr"}}
IMPLIED_END_TAGS |= {
    tag: set(pair) for pair in (("dd", "dt"), ("td", "th")) for tag in pair
}

# Tags that indicate boilerplate, and tokens or substrings that do so in classes, ids and roles.
BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer header menu nav object select svg template video"
)
BOILERPLATE_WORDS = _parse_name_set(
    "ad ads alert alertdialog complementary consent contentinfo copyright dialog disclaimer disqus "
    "foot gdpr header login masthead modal nav notice pager pagination paywall recommended replies "
    "reply respond search share sharing side signup subscribe teaser toolbar topbar trending widget"
)
BOILERPLATE_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|navbar|navigation|newsletter|popup"
    "|promo|related|sidebar|social|sponsor"
)
ARTICLE_TAGS = _parse_name_set("article main")
ARTICLE_WORDS = _parse_name_set("article body content entry main post story text")

# Every alternative can also end at end of input, so unterminated markup never causes a rescan.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

LEAST_PARAGRAPH, LEAST_ARTICLE = 25, 250
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MIN_SIBLING_SCORE_RATIO = 0.2


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    attributes: str = ""
    parent: "_Element | None" = None
    is_furniture: bool = False
    is_suspect: bool = False
    is_article: bool = False
    has_landmark: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        return self.points * (1 - self.link_density()) * (2 if self.is_article else 1)


def _build_element(
    tag: str, attributes: str, parent: _Element, in_article: bool
) -> _Element:
    """Build an element classified by its markup. A header inside an article is not boilerplate."""
    exempt_names = {"header"} if in_article else set()
    element = _Element(tag, attributes, parent)
    element.is_furniture, element.is_suspect = (
        tag in BOILERPLATE_TAGS - exempt_names,
        tag == "form",
    )
    element.is_article, element.has_landmark = tag in ARTICLE_TAGS, tag in (
        "h1",
        "main",
    )
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role") and not (
            name == "id" and tag in HEADING_TAGS
        ):
            words = {
                word.lower() for word in NAME_TOKEN_PATTERN.findall(value)
            } - exempt_names
            boilerplate_match = words & BOILERPLATE_WORDS or BOILERPLATE_PATTERN.search(
                value.lower()
            )
            element.is_suspect |= bool(boilerplate_match)
            element.is_article |= bool(words & ARTICLE_WORDS)
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            element.is_furniture = True
    return element


def _parse_html(page: str) -> tuple[list[_Element], list[list[tuple[_Element, str]]]]:
    """Return the elements, parents first, and text blocks as lists of (element, text fragment)."""
    stack = [_Element("body")]
    blocks = [[]]
    open_tags = Counter()
    elements, follows_break = stack[:], False

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    parts = [*MARKUP_PATTERN.split(page), None, None, None, None]
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text = html.unescape(
                re.sub(r"(?<=&#\d{20})\d+", "", text) if "&#" in text else text
            )
            blocks[-1].append((stack[-1], text))
            num_chars = len(text.strip())
            stack[-1].chars += num_chars
            stack[-1].link_chars += num_chars if open_tags["a"] else 0
            follows_break &= not num_chars
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if blocks[-1] and (tag in BLOCK_TAGS or (tag == "br" and follows_break)):
            blocks.append([])
        elif blocks[-1] and tag == "br":
            blocks[-1].append((stack[-1], " "))
        follows_break = tag == "br"
        if is_end_tag:
            close_tag(tag)
            continue
        if tag in BLOCK_TAGS:
            close_tag("p")
        while stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            close_tag(stack[-1].tag)
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            in_article = open_tags["article"] + open_tags["main"] > 0
            stack.append(_build_element(tag, attributes, stack[-1], in_article))
            elements.append(stack[-1])
            open_tags[tag] += 1
    return elements, blocks


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate with ``is_furniture`` and sum the remaining character counts up the tree.

    A form or an element with a boilerplate-like name is exempt if it wraps the headline and most of
    the page, or if it wraps nearly the whole page and is a form or also has an article-like name.
    """
    subtree_chars = {element: element.chars for element in elements}
    for element in elements[:0:-1]:
        if not element.is_furniture:
            subtree_chars[element.parent] += subtree_chars[element]
            element.parent.has_landmark |= element.has_landmark
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture
        if element.is_suspect:
            text_ratio = subtree_chars[element] / max(subtree_chars[elements[0]], 1)
            is_long = subtree_chars[element] > LEAST_ARTICLE
            may_wrap = is_long and (element.tag == "form" or element.is_article)
            is_wrapper = (element.has_landmark and text_ratio > 0.5) or (
                may_wrap and text_ratio > 0.8
            )
            element.is_furniture |= not is_wrapper
    for element in elements[:0:-1]:
        if not element.is_furniture:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _propagate_score(element: _Element, text: str, containers: dict) -> None:
    num_commas = text.count(",") + text.count("，") + text.count("、")
    is_paragraph = len(text) >= LEAST_PARAGRAPH
    points = 1 + num_commas + len(text) / 100 if is_paragraph else len(text) / 1000
    for weight in ANCESTOR_SCORE_WEIGHTS:
        element = containers[element]
        element.points += weight * points
        if not (element := element.parent):
            return


def _should_include_sibling(sibling: _Element, best: _Element) -> bool:
    if sibling.link_density() >= 0.33:
        return False
    if best.tag in ARTICLE_TAGS:
        return sibling.tag == "h1" or (
            sibling.is_article and sibling.score() >= best.score() / 2
        )
    same_markup = (
        (sibling.tag, sibling.attributes) == (best.tag, best.attributes) != ("div", "")
    )
    is_prose = (
        sibling.tag in PROSE_TAGS
        or sibling.has_landmark
        or (same_markup and best.tag != "td")
    )
    return is_prose or sibling.score() >= MIN_SIBLING_SCORE_RATIO * best.score()


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    """Select the best container, qualifying siblings and their descendants, except link lists."""
    best = ancestor = max(elements, key=_Element.score)
    while ancestor.parent and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        best = ancestor
    ancestor = best
    while ancestor.parent and ancestor.parent.chars == ancestor.chars:
        ancestor = ancestor.parent
    selected = {ancestor}
    for element in elements[1:]:
        if element.parent in selected:
            if (
                element.tag not in ("div", "section", "ul", "ol")
                or element.link_density() < 0.8
            ):
                selected.add(element)
        elif element.parent is ancestor.parent and _should_include_sibling(
            element, best
        ):
            selected.add(element)
    return selected


def extract_article_text(page: str) -> str:
    """Return a page's article text, one block per line, with HTML entities decoded."""
    elements, blocks = _parse_html(page)
    _mark_boilerplate(elements)
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        containers[element] = (
            element if element.tag in CONTAINER_TAGS else containers[element.parent]
        )
    lines = []
    for block in blocks:
        content = [fragment for fragment in block if not fragment[0].is_furniture]
        if text := " ".join("".join([fragment for _, fragment in content]).split()):
            lines.append((content[0][0], text))
            _propagate_score(content[0][0], text, containers)
    selected = _select_article_elements(elements)
    return "\n".join([text for element, text in lines if element in selected])


def extract_main_text(html_col: Column) -> Column:
    """Extract article text from an HTML column; empty if the HTML is null or has no article."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page or "") for page in pages.to_pylist()],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(html_col)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every page, without a shuffle.

    Null ids, null URLs and duplicate rows are preserved. Malformed HTML is parsed on a best-effort
    basis in linear time. Ties between containers are broken by document order.
    """
    configure_arrow_batch_size(pages.sparkSession)
    articles = pages.select(
        "page_id", "url", extract_main_text(sanitize_text("html")).alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))
