"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han 2010).

1. Split the page into *lines*, one per text block, using the standard library's HTML parser, so the result does
   not depend on line breaks in the source.
2. Compute each line's ratio: its non-link character count divided by the number of tags since the previous line.
3. Group lines into *regions*: the candidate article and each remaining container. Markup hints only weight a
   region's ratios: explicitly marked boilerplate and text outside the article are down-weighted.
4. Apply Gaussian smoothing within each region, then split the ratios into low and high clusters with a two-means
   threshold. Regions with any line in the high cluster are kept as content, including their short lines.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cellwear.llm.frames import map_texts
from cellwear.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

# A short article with a headline should outrank a long comment thread.
_HEADLINE_WEIGHT = 5
_OUTSIDE_ARTICLE_WEIGHT = 0.002
# Ratio cap: a line at this ratio is clearly text, and extra length adds no evidence.
_FULL_RATIO = 500
# A page is treated as all boilerplate if no weighted, smoothed ratio exceeds this threshold.
_MARKUP_RATIO = 0.02
# Prose with at most this fraction of non-link text is treated as navigation.
_NAVIGATION_SHARE = 0.1


class _ArticleCandidate(NamedTuple):
    """A candidate article's headline and body lines, the lead prose between them, and its top-scoring container."""

    lines: set[Line]
    lead: set[Line]
    core: Element | None


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, without a shuffle.

    ``sigma`` is the standard deviation of the smoothing kernel, in lines.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. Null or empty HTML and boilerplate-only pages yield an empty string. Unclosed and unmatched
    tags are tolerated. Ties between containers go to the first one, and long pages are never truncated.

    All rows (including duplicates) and other columns are preserved, and empty input produces empty output. An
    existing ``text`` column is overwritten.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    return pages.withColumn(
        "text",
        map_texts(
            "html",
            lambda batch: [extract_page_text(html, sigma) for html in batch],
            "string",
        ),
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines = parse_lines(html)
    regions = _weight_regions(lines)
    # Zero-pad between regions so that smoothing does not cross region boundaries.
    padding = [0.0] * math.ceil(3 * sigma)
    ratios = np.array(
        [*(ratio for region in regions for ratio in [*region.values(), *padding]), 0.0]
    )
    smoothed = smooth(ratios, sigma) * (ratios > 0)
    if smoothed.max() <= _MARKUP_RATIO:
        return ""
    in_high_cluster = high_cluster(np.log1p(smoothed))

    content_lines, start = set(), 0
    for region in regions:
        if in_high_cluster[start : start + len(region)].any():
            content_lines.update(_drop_navigation(list(region)))
        start += len(region) + len(padding)
    return "\n".join(line.text for line in lines if line in content_lines)


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian moving average, with zero padding (pure markup) at both ends."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask for the upper cluster of a two-means split whose lower centroid is fixed at zero.

    If the lower centroid were fitted too, a page that is nearly all article would be split within the article.
    """
    descending = np.sort(values)[::-1]
    return (
        values
        >= descending[
            (np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)).argmax()
        ]
    )


def _weight_regions(lines: list[Line]) -> list[dict[Line, float]]:
    """Group lines into regions, each mapping its lines to their weighted text-to-tag ratios."""
    article_lines, lead_lines, main_container = _find_article_candidate(
        [line for line in lines if not line.furniture]
    )
    regions = defaultdict(dict)
    for line in lines:
        if line in article_lines and line.block.doubt in (None, main_container.doubt):
            region, weight = None, 1.0
        else:
            is_outside_article = (
                article_lines and line not in article_lines and line not in lead_lines
            )
            region = line.block.doubt or line.block.container
            weight = line.weight * (
                _OUTSIDE_ARTICLE_WEIGHT if is_outside_article else 1
            )
        regions[region, weight][line] = weight * min(
            line.plain_chars / max(line.tags, 1), _FULL_RATIO
        )
    return list(regions.values())


def _find_article_candidate(lines: list[Line]) -> _ArticleCandidate:
    """Locate the likely article from the container with the most weighted text and any that continue it."""
    lines = _select_article_lines(lines)
    weights = Counter()
    for line in lines:
        weights[line.block.container] += line.plain_chars * line.weight
    if not weights.total():
        return _ArticleCandidate(set(), set(), None)
    main_container = max(
        weights,
        key=lambda container: weights[container]
        * (_HEADLINE_WEIGHT if container.titled else 1),
    )
    # Divs without a class share a style only by coincidence, unless the page uses them as paragraphs.
    is_single_paragraph = (
        sum(line.block.container is main_container for line in lines) == 1
    )
    style = (
        main_container.style
        if is_single_paragraph or not main_container.is_bare
        else None
    )

    def is_article_container(element: Element) -> bool:
        is_sibling = (
            element.parent is main_container.parent
            and element.titled == main_container.titled
        )
        return (
            element is main_container
            or element.style == style
            or (is_sibling and 2 * weights[element] >= weights[main_container])
        )

    def is_article_line(line: Line) -> bool:
        if is_article_container(line.block.container):
            return (
                not line.is_link
                or line.is_prose
                or line.block.container is main_container
            )
        return line.block.host is main_container and main_container.tag not in (
            "html",
            "body",
        )

    # Do not select an entire ``main`` if one of its descendants contains both the headline and the body.
    if (
        main_container.article
        and main_container.article.titled == main_container.titled
    ):
        articles = {
            container.article for container in filter(is_article_container, weights)
        } - {None}
        in_article = [line.block.container.article in articles for line in lines]
    else:
        in_article = list(map(is_article_line, lines))
    start = in_article.index(True)
    end = len(lines) - in_article[::-1].index(True)
    headline_indices = [
        index for index, line in enumerate(lines[:end]) if line.block.tag == "h1"
    ]
    if (
        headline_indices
        and headline_indices[-1] < start
        and not lines[headline_indices[-1]].is_link
    ):
        lead_lines = {
            line for line in lines[headline_indices[-1] + 1 : start] if line.is_prose
        }
        return _ArticleCandidate(
            {lines[headline_indices[-1]], *lines[start:end]}, lead_lines, main_container
        )
    return _ArticleCandidate(set(lines[start:end]), set(), main_container)


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Return the lines of ``article`` elements with a headline and body, falling back to ``main``, then all lines."""

    def has_headline_and_body(candidate_lines: Iterable[Line]) -> bool:
        tags = [line.block.tag for line in candidate_lines]
        return "h1" in tags and len(tags) > 1

    landmark_lines = [line for line in lines if line.block.article]
    lines_by_article = defaultdict(list)
    for line in landmark_lines:
        lines_by_article[line.block.article].append(line)
    articles = {
        article
        for article, group in lines_by_article.items()
        if article.tag == "article" and has_headline_and_body(group)
    }
    if articles:
        return [line for line in landmark_lines if line.block.article in articles]
    return landmark_lines if has_headline_and_body(landmark_lines) else lines


def _drop_navigation(region: list[Line]) -> list[Line]:
    """Drop link-heavy lines and trailing headings that only introduced them. List items are scored per list."""
    groups = [line.block.parent if line.block.tag == "li" else line for line in region]
    excess_plain_chars = Counter()
    for line, group in zip(region, groups):
        excess_plain_chars[group] += line.plain_chars - _NAVIGATION_SHARE * len(
            line.text
        )
    content_lines = [
        line
        for line, group in zip(region, groups)
        if not line.is_link
        or line.block.tag in HEADING_TAGS
        or (line.is_prose and excess_plain_chars[group] > 0)
    ]
    while (
        len(content_lines) > 1
        and content_lines[-1].block.tag in HEADING_TAGS
        and content_lines[-1] is not region[-1]
    ):
        content_lines.pop()
    return content_lines
