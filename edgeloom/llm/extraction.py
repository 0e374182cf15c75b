"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
A container's score is discounted by its link density. The article is the highest-scoring container, plus any siblings
that look like a continuation of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import column
from edgeloom.llm.html_tree import (
    COMMENT_WORDS,
    BOILERPLATE_WORDS,
    HEADINGS,
    Block,
    Element,
    parse_page,
)
from edgeloom.llm.text import decode, make_batch_udf, encode_utf8

# The fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Commas in Latin, Arabic and East Asian scripts.
_COMMAS = ",،，、"
# Keywords that mark an element as main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "li", "dd", "dt", "blockquote", "figcaption"}
# Elements that can be part of an article but never its root.
_PART_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl", "figure", "table", "tbody", "tr"}
_LINK_BOX_TAGS = frozenset(["div", "section", "ul", "ol", "dl", "table"])
_SENTENCE_CHARS = 25
_PARAGRAPH_CHARS = 80
_MIN_ARTICLE_SCORE = 25
_MIN_SIBLING_SCORE = 10
_SIBLING_SCORE_RATIO = 0.25


@dataclass
class _ElementStats:
    """Text statistics and content scores for an element, including its descendants."""

    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    blocks: int = 0
    has_headline: bool = False
    has_content: bool = False
    points: float = 0.0
    # The score from paragraphs directly inside the element.
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def extract_main_text(html: Column) -> Column:
    """Extract a page's article text, without menus, headers, footers, sidebars, notices, adverts, forms or comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined by single spaces in document
    order. Malformed, truncated and deeply nested markup is parsed on a best-effort basis. If containers tie, the first
    is used. Null, empty and textless pages return an empty string.
    """
    return make_batch_udf(_extract_main_texts, "string")(encode_utf8(html))


def extract_articles(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Replace the HTML column with ``text`` from :func:`extract_main_text` and its length, ``n_chars``.

    Existing columns with these names are overwritten. All rows are kept, including duplicates.
    """
    passthrough_columns = [
        column(name)
        for name in pages.columns
        if name.lower() not in (html_column.lower(), "text", "n_chars")
    ]
    extracted = pages.select(
        *passthrough_columns, extract_main_text(column(html_column)).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_main_texts(pages: Iterable[bytes]) -> Iterator[str]:
    for page in pages:
        elements, blocks = parse_page(decode(page))
        blocks = _remove_boilerplate(elements, blocks)
        if not blocks:
            yield ""
            continue
        element_stats = _compute_element_stats(elements, blocks)
        _accumulate_content_scores(blocks, element_stats)
        root = _find_article_root(
            max(
                elements,
                key=lambda element: _score_element(element, element_stats[element]),
            ),
            element_stats,
        )
        article_elements = {root}
        for element in elements[1:]:
            stats = element_stats[element]
            if element.parent in article_elements:
                if element.tag not in _LINK_BOX_TAGS or stats.link_density <= 0.5:
                    article_elements.add(element)
            elif element.parent is root.parent and _is_article_sibling(
                element, stats, root, element_stats[root]
            ):
                article_elements.add(element)
        yield " ".join(
            block.text for block in blocks if block.element in article_elements
        )


def _compute_element_stats(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _ElementStats]:
    element_stats: dict[Element, _ElementStats] = defaultdict(_ElementStats)
    for element, text, link_chars in blocks:
        stats = element_stats[element]
        stats.chars += len(text)
        stats.link_chars += link_chars
        stats.prose_chars += 0 if element.tag in HEADINGS else len(text) - link_chars
        stats.blocks += 1
    for element in reversed(elements[1:]):
        stats = element_stats[element]
        parent_stats = element_stats[element.parent]
        if stats.blocks:
            stats.has_headline |= element.tag == "h1"
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.prose_chars += stats.prose_chars
            parent_stats.blocks += stats.blocks
            parent_stats.has_headline |= stats.has_headline
            stats.has_content |= not element.words.isdisjoint(_CONTENT_WORDS)
            stats.has_content &= element.words.isdisjoint(COMMENT_WORDS)
            parent_stats.has_content |= stats.has_content
    return element_stats


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks under boilerplate elements, except article wrappers such as a ``form`` or ``has-sidebar``."""
    element_stats = _compute_element_stats(elements, blocks)
    boilerplate = set()
    for element in elements[1:]:
        stats = element_stats[element]
        has_most_prose = 2 * stats.prose_chars > element_stats[elements[0]].prose_chars
        is_wrapper = has_most_prose and (stats.has_headline or stats.has_content)
        if element.parent in boilerplate or not (
            is_wrapper or element.words.isdisjoint(BOILERPLATE_WORDS)
        ):
            boilerplate.add(element)
    return [block for block in blocks if block.element not in boilerplate]


def _accumulate_content_scores(
    blocks: list[Block], element_stats: dict[Element, _ElementStats]
) -> None:
    for element, text, _ in blocks:
        score = (
            min(len(text) / _SENTENCE_CHARS, 1)
            + len(text) / 100
            + sum(map(text.count, _COMMAS))
        )
        is_paragraph_like = element_stats[
            element
        ].blocks == 1 and element.words.isdisjoint(_CONTENT_WORDS)
        if element.parent and (element.tag in _PARAGRAPH_TAGS or is_paragraph_like):
            element = element.parent
        element_stats[element].own_points += score
        for weight in _ANCESTOR_WEIGHTS:
            element_stats[element].points += weight * score
            if not (element := element.parent):
                break


def _score_element(element: Element, stats: _ElementStats) -> float:
    if not stats.points:
        return -1.0
    score = stats.points + (
        _MIN_ARTICLE_SCORE if element.tag == "article" and stats.has_headline else 0
    )
    for has_signal in (
        stats.has_headline,
        not element.words.isdisjoint(_CONTENT_WORDS),
    ):
        # Boost only the element's own paragraphs; otherwise every wrapper around the article would get the bonus too.
        score += stats.own_points if has_signal else 0
    return score * (1 - stats.link_density)


def _find_article_root(
    candidate: Element, element_stats: dict[Element, _ElementStats]
) -> Element:
    """Return the candidate's enclosing ``article``, or else walk up past ``_PART_TAGS`` and wrappers that add no text.

    If the resulting container has no content keyword or headline, prefer a parent that has both.
    """
    enclosing = candidate
    while enclosing and enclosing.tag != "article":
        enclosing = enclosing.parent
    if enclosing:
        return enclosing
    while candidate.parent and (
        candidate.tag in _PART_TAGS
        or element_stats[candidate.parent].chars == element_stats[candidate].chars
    ):
        candidate = candidate.parent
    if (
        candidate.parent
        and candidate.words.isdisjoint(_CONTENT_WORDS)
        and not candidate.parent.words.isdisjoint(_CONTENT_WORDS)
    ):
        return (
            candidate.parent
            if element_stats[candidate.parent].has_headline
            and not element_stats[candidate].has_headline
            else candidate
        )
    return candidate


def _is_article_sibling(
    sibling: Element, stats: _ElementStats, root: Element, root_stats: _ElementStats
) -> bool:
    """Return whether a sibling of the article root also belongs to the article."""
    if not stats.blocks or stats.link_density > 0.25:
        return False
    has_same_markup = (sibling.tag, sibling.classes) == (root.tag, root.classes)
    has_high_score = stats.own_points >= max(
        _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * root_stats.points
    )
    if root.tag in ("article", "main"):
        return has_same_markup and has_high_score
    is_headline = sibling.tag == "h1" and not root_stats.has_headline
    is_paragraph = sibling.tag == "p" and stats.chars >= _PARAGRAPH_CHARS
    return (
        has_high_score
        or is_headline
        or is_paragraph
        or (has_same_markup and (root.tag == "section" or bool(root.classes)))
    )
