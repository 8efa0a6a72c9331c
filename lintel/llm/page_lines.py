"""Parse a web page into lines of text, one per block, using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Container elements group paragraphs, block elements start a new line, and void elements have no end tag.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup
    hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles, and class or id keywords that mark boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe widget""".split()
)
# Class keywords that mark the article itself.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or topic, such as "has-sidebar" or "tag-social", not the element's purpose.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight are enough to exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Block:
    """A block element. ``parent`` is the index of the enclosing block; block 0 is the page root."""

    tag: str
    css_class: str
    parent: int
    furniture: bool


class Line(NamedTuple):
    """A line of text with the tag count since the previous line, its link character count, and its block index."""

    text: str
    n_tags: int
    n_linked: int
    block: int


class _OpenElement(NamedTuple):
    tag: str
    block: int
    silent: bool
    linked: bool


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return the lines and blocks of a page in document order. Malformed markup is tolerated."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


def tokenize_class_names(names: str) -> set[str]:
    """Split class names or ids into lowercase tokens, ignoring names that describe a state or topic."""
    return (
        {token.lower() for token in _NAME_PART.findall(_MODIFIER.sub("", names))}
        if names
        else set()
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", 0, False)]
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in BLOCK_TAGS or tag == "br") and not self._open[-1].silent:
            self._end_line()
        while tag in BLOCK_TAGS and self._ends_at(tag):
            self._close(self.blocks[self._open[-1].block].tag)
        self._n_tags += 1
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or bool(attributes)
            and _is_boilerplate(tag, attributes)
        )
        skip_text = (
            parent.silent
            or tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        block_index = parent.block
        if tag in BLOCK_TAGS:
            block_index = len(self.blocks)
            role = attributes.get("role")
            block_tag = (
                role
                if role in ("main", "article") and tag in ("div", "section")
                else tag
            )
            self.blocks.append(
                Block(
                    block_tag, attributes.get("class", ""), parent.block, is_boilerplate
                )
            )
        elif (
            is_boilerplate
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        ):
            skip_text = True
        self._open.append(
            _OpenElement(
                tag,
                block_index,
                skip_text,
                parent.linked or tag == "a" and "href" in attributes,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            self._n_linked += (
                len(" ".join(data.split())) if self._open[-1].linked else 0
            )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Browsers parse "<![...>" as a comment, whereas the base class rejects unknown keywords.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Skip the final flush if the page is truncated inside a tag or comment, or that markup is emitted as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_line()

    def _ends_at(self, tag: str) -> bool:
        """Return whether opening the block element ``tag`` implicitly closes the innermost open block."""
        innermost_tag = self.blocks[self._open[-1].block].tag
        if innermost_tag == "p":
            return (
                not any(self._open_tags[name] for name in NON_TEXT_TAGS)
                if self._open[-1].silent
                else True
            )
        return innermost_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if (
                self._open[-1].block != self._open[-2].block
                and not self._open[-2].silent
            ):
                self._end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._n_tags, self._n_linked, self._open[-1].block)
            )
            self._n_tags = 0
        self._pieces, self._n_linked = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in HEADING_TAGS:
        # Ignore the id, which is derived from the heading text, and "header", which pages use for any heading.
        return tag != "h1" and not BOILERPLATE_KEYWORDS.isdisjoint(
            tokenize_class_names(attributes.get("class", "")) - {"header"}
        )
    if (
        attributes.get("role") in BOILERPLATE_ROLES
        or attributes.get("aria-label", "").lower() in BOILERPLATE_KEYWORDS
    ):
        return True
    names = " ".join(
        attributes[name] for name in ("class", "id", "itemprop") if name in attributes
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(tokenize_class_names(names))
