"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio, while menus and link lists have a low one. Per-line ratios are smoothed
with a Gaussian kernel and split into two clusters by a threshold. The lines in the upper cluster determine
the content region: the element that contains most of their text. Extracting the whole region preserves headings
and short paragraphs that per-line classification would drop. If the content is in an ``<article>`` element, that
element is the region, and the threshold separates its text from its low-density link rows.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.llm.batches import Columns, map_slices
from lintel.llm.page_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    ARTICLE_KEYWORDS,
    Block,
    Line,
    tokenize_class_names,
    parse_lines,
)

# A line with at least this fraction of its text inside links is navigation, unless it is a paragraph or heading.
LINK_DENSITY_THRESHOLD = 0.7
# Stricter threshold for lines with a low text-to-tag ratio inside an article. Also applies to paragraphs.
THIN_LINK_DENSITY_THRESHOLD = 0.5
# A matching sibling of the top-scoring element joins the region if it has at least this fraction of the top score.
SIBLING_SHARE = 0.2
# Score multiplier for the container of the page's headline.
HEADLINE_WEIGHT = 3
# Maximum number of lines by which a headline may precede its article.
HEADLINE_REACH = 3

# Titles of sections that follow an article, and the broader set of titles that mark a section as boilerplate.
_CLOSING_TITLE = re.compile(
    r"(\d+ |reader |leave a )(comments?|responses|reply|replies):?|comments( \(\d+\))?:?|related (articles|posts)",
    re.IGNORECASE,
)
_BOILERPLATE_TITLE = re.compile(
    rf"{_CLOSING_TITLE.pattern}|(reader )?(comments?|responses|reply|replies)( \(\d+\))?:?|advertisement",
    re.IGNORECASE,
)
# A row of links may start with a label, such as "Filed under:".
_LABEL = re.compile(r"(?:\w+(?: \w+){0,2} ?: )?")
_SENTENCE_END = re.compile(r"""[.:!?。！？]["'”’»)]?$""")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each ``(page_id, url, html)`` row.

    ``sigma`` is the smoothing width, in lines. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. Null, empty and boilerplate-only pages yield an empty string.
    Malformed or truncated HTML is parsed on a best-effort basis. Duplicate input rows produce duplicate output rows.
    """
    if sigma <= 0:
        raise ValueError("The smoothing width must be positive.")

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html or "", sigma) for html in batch["text"].to_pylist()
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS text"
    )
    return map_slices(html_df, extract_batch, "page_id long, url string, text string")


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    page = _Page(*parse_lines(html))
    eligible = page.eligible_lines()
    if not eligible.any():
        return ""
    ratios = np.array(
        [
            max(len(line.text) - line.n_linked, 1) / max(line.n_tags, 1)
            for line in page.lines
        ]
    )
    # The square root prevents one very long paragraph from forming its own cluster.
    sqrt_ratios = np.sqrt(ratios * eligible)
    smoothed = gaussian_smooth(sqrt_ratios, sigma) * eligible
    threshold = cluster_threshold(smoothed)
    # Smoothing inflates lines next to a long paragraph, so detect low-density lines from the unsmoothed ratios.
    region = page.region_around(smoothed >= threshold, sqrt_ratios < threshold)
    return "\n".join(
        page.lines[line_idx].text for line_idx in np.flatnonzero(region & eligible)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) cluster boundary, with one centroid fixed at zero."""
    threshold = values.mean() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


class _Page:
    """A parsed page's text lines and block tree. Boolean masks are indexed either by block or by line."""

    def __init__(self, lines: list[Line], blocks: list[Block]):
        self.lines, self._blocks = lines, blocks
        self._block_of = np.array([line.block for line in lines], int)
        self._sizes = np.array([len(line.text) for line in lines], int)
        self._linked = np.array([line.n_linked for line in lines], int)
        self._headlines = self._tagged("h1")[self._block_of]
        self._prose = self._tagged("p", *HEADING_TAGS)[self._block_of]

    def eligible_lines(self) -> np.ndarray:
        """Return a line mask that excludes boilerplate, navigation and lines outside the article, based on markup."""
        link_heavy = self._linked >= LINK_DENSITY_THRESHOLD * self._sizes
        eligible = (
            ~self._inside(self._furniture())[self._block_of]
            & (self._prose | ~link_heavy)
            & ~self._closing_lines()
        )
        for tag in ("main", "article"):
            in_tag = eligible & self._inside(self._tagged(tag))[self._block_of]
            # Pages also use <article> for teasers and comments, so ignore the tag if the headline is outside it.
            is_reliable = (in_tag & self._headlines).any() or not (
                eligible & self._headlines
            ).any()
            if is_reliable and (in_tag & ~link_heavy).any():
                eligible = in_tag
        return eligible

    def region_around(
        self, is_content: np.ndarray, is_low_density: np.ndarray
    ) -> np.ndarray:
        """Return a line mask for the element with the top content score, its matching siblings and its headline."""
        line_containers = self._containers()[self._block_of]
        scores = np.bincount(
            line_containers, self._sizes * is_content, len(self._blocks)
        )
        scores[line_containers[self._headlines]] *= HEADLINE_WEIGHT
        best_idx = article_idx = int(scores.argmax())
        while article_idx and self._blocks[article_idx].tag != "article":
            article_idx = self._blocks[article_idx].parent

        selected = (
            np.arange(len(scores)) == article_idx
            if article_idx
            else self._alike(best_idx, scores)
        )
        region = self._inside(selected)[self._block_of]
        if article_idx:
            region &= ~(is_low_density & self._link_rows())
        else:
            # Trim low-density blocks before the first and after the last line of the main text.
            is_page_level = self._blocks[best_idx].tag in ("html", "body")
            main_lines = np.flatnonzero(
                region
                & (
                    is_content
                    | selected[line_containers] & (self._prose | (not is_page_level))
                )
            )
            region[: main_lines[0]] = region[main_lines[-1] + 1 :] = False
        if not (region & self._headlines).any():
            preceding = np.arange(
                max(region.argmax() - HEADLINE_REACH, 0), region.argmax()
            )
            region[preceding[self._headlines[preceding]][-1:]] = True
        return region

    def _link_rows(self) -> np.ndarray:
        """Flag lines that are mostly links after any label, excluding sentences, headings, list items and cells."""
        label_lengths = np.array([_LABEL.match(line.text).end() for line in self.lines])
        link_heavy = (self._linked > 0) & (
            self._linked >= THIN_LINK_DENSITY_THRESHOLD * (self._sizes - label_lengths)
        )
        is_sentence = np.array(
            [bool(_SENTENCE_END.search(line.text[-2:])) for line in self.lines]
        )
        is_plain_block = self._tagged("p", *CONTAINER_TAGS - {"td"})
        return link_heavy & ~is_sentence & is_plain_block[self._block_of]

    def _furniture(self) -> np.ndarray:
        """Flag boilerplate blocks by markup or title, unless they wrap the article or contain its headline."""
        is_boilerplate = np.array([block.furniture for block in self._blocks])
        for line_idx, line in enumerate(self.lines):
            parent = self._blocks[line.block].parent
            # Blocks are indexed in pre-order, so a line is first in its parent if the previous one is in an earlier block.
            is_boilerplate[parent] |= (
                bool(_BOILERPLATE_TITLE.fullmatch(line.text))
                and self.lines[line_idx - 1].block < parent
            )

        body_lengths = (self._sizes - self._linked) * ~self._tagged(*HEADING_TAGS)[
            self._block_of
        ]
        char_counts = self._totals(
            np.bincount(self._block_of, body_lengths, len(is_boilerplate))
        )
        has_main, has_headline = (
            self._totals(self._tagged(tag)) > 0 for tag in ("main", "h1")
        )
        wraps_article = (
            self._tagged(*CONTAINER_TAGS)
            & has_headline
            & (char_counts > char_counts[0] / 2)
        )
        is_article = self._tagged("article")
        is_page_level = self._tagged("html", "body")
        has_article_class = np.array(
            [
                not ARTICLE_KEYWORDS.isdisjoint(tokenize_class_names(block.css_class))
                for block in self._blocks
            ]
        )
        in_article = self._inside(
            is_article | self._tagged("main") | has_article_class & ~is_page_level
        )
        is_article_header = in_article & (self._tagged("header") | has_headline)
        # Treat <article> elements nested inside the one with the headline as comments.
        is_boilerplate |= (
            is_article
            & self._inside(is_article & has_headline)[
                [block.parent for block in self._blocks]
            ]
        )
        return is_boilerplate & ~(
            is_page_level | has_main | wraps_article | is_article_header
        )

    def _closing_lines(self) -> np.ndarray:
        """Flag sections like "12 Comments", up to the next heading of equal or higher level or the end of the parent."""
        # Blocks are indexed in pre-order, so a block and its descendants have consecutive indices.
        subtree_sizes = self._totals(np.ones(len(self._blocks), int))
        is_closing = np.zeros(len(self.lines), bool)
        section_tag = ""
        section_blocks = range(0)
        for line_idx, line in enumerate(self.lines):
            tag = self._blocks[line.block].tag
            parent = self._blocks[line.block].parent
            if (
                line.block not in section_blocks
                or tag in HEADING_TAGS
                and tag <= section_tag
            ):
                is_closing_title = (
                    tag in HEADING_TAGS
                    and tag != "h1"
                    and _CLOSING_TITLE.fullmatch(line.text)
                )
                section_tag = tag
                section_blocks = (
                    range(parent, parent + subtree_sizes[parent])
                    if is_closing_title
                    else range(0)
                )
            is_closing[line_idx] = line.block in section_blocks
        return is_closing

    def _containers(self) -> np.ndarray:
        """Map each block to its nearest container: a block that groups paragraphs rather than being one."""
        is_group = (
            np.bincount(self._block_of, minlength=len(self._blocks)) > 1
        ) | self._tagged("article", "main")
        is_group[[block.parent for block in self._blocks]] = True
        containers = np.zeros(len(self._blocks), int)
        for idx, block in enumerate(self._blocks):
            containers[idx] = (
                idx
                if is_group[idx] and block.tag in CONTAINER_TAGS
                else containers[block.parent]
            )
        return containers

    def _alike(self, best_idx: int, scores: np.ndarray) -> np.ndarray:
        """Flag the top-scoring block and any siblings with the same tag and class that continue its text."""
        best_block = self._blocks[best_idx]
        is_match = np.array([block == best_block for block in self._blocks])
        has_headline_sibling = any(
            block.tag == "h1" and block.parent == best_block.parent
            for block in self._blocks
        )
        in_wrapper = self._blocks[best_block.parent].tag not in ("html", "body")
        if not (
            best_block.css_class
            or best_block.tag == "section"
            or has_headline_sibling
            and in_wrapper
        ):
            high_scoring = np.flatnonzero(
                is_match & (scores >= SIBLING_SHARE * scores[best_idx])
            )
            is_match[: high_scoring[0]] = is_match[high_scoring[-1] + 1 :] = False
        return is_match

    def _tagged(self, *tags: str) -> np.ndarray:
        return np.array([block.tag in tags for block in self._blocks])

    def _inside(self, mask: np.ndarray) -> np.ndarray:
        """Extend a block mask to include all descendants of the flagged blocks."""
        inside = mask.tolist()
        for idx, block in enumerate(self._blocks):
            inside[idx] = inside[idx] or inside[block.parent]
        return np.array(inside)

    def _totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each block and its descendants."""
        totals = values.tolist()
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._blocks[idx].parent] += totals[idx]
        return np.array(totals)
