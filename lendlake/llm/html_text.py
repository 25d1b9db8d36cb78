"""Extract the visible text, title and links from an HTML page.

Every pattern treats an unclosed construct as extending to the end of the page, so malformed markup is
parsed in linear time and never raises.
"""

from __future__ import annotations

import html
import re
from itertools import compress, repeat
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul".split()
)
# Maps each linking element to its URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_LINE_BREAKS = dict.fromkeys(_BLOCK_TAGS, "\n")
# All whitespace except the ASCII space. U+3000 is the highest whitespace code point.
_NON_SPACE_WHITESPACE = [
    char for char in map(chr, range(0x3001)) if char.isspace() and char != " "
]

_REST_OF_TAG = r"""[^>=]*(?:=(?:\s*"[^"]*"|\s*'[^']*'|)[^>=]*)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?i:(script|style|template)(?=[\s>]).*?(?:</\1\s*>|\Z))"
    rf"|/?((?i:[a-z])[^\s/>]*)(?:>|({_REST_OF_TAG})>?)"
    r"|[!?][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# In a URL, "&copy=1" is a query parameter, not a character reference.
_BARE_AMPERSAND = re.compile(r"&(?!#?\w+;)")
# Python raises ValueError when parsing an integer with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


class ParsedPage(NamedTuple):
    text: str
    title: str | None
    links: list[tuple[str, str]]


def parse_html(markup: str) -> ParsedPage:
    """Return the text (one line per block), the first title, and links as pairs such as ``("A@/href", "/about")``."""
    # Normalize whitespace to spaces so that newlines can mark block boundaries and most lines only need strip().
    for char in _NON_SPACE_WHITESPACE:
        markup = markup.replace(char, " ")
    parts = _MARKUP.split(markup)
    tags = [tag and tag.lower() for tag in parts[2::4]]
    breaks = list(map(_LINE_BREAKS.get, tags, repeat("")))
    texts_and_tags = parts[::2]
    texts_and_tags[1::2] = breaks
    lines = "".join(texts_and_tags).split("\n")
    title = (
        _collapse_whitespace(lines[breaks[: tags.index("title") + 1].count("\n")])
        if "title" in tags
        else None
    )
    lines = [
        _collapse_whitespace(line) if "&" in line or "  " in line else line.strip()
        for line in lines
        if line
    ]
    return ParsedPage(
        "\n".join(filter(None, lines)), title, _extract_links(tags, parts[3::4])
    )


def _extract_links(
    tags: list[str | None], attributes: list[str | None]
) -> list[tuple[str, str]]:
    links = []
    for tag, tag_attributes in zip(
        compress(tags, attributes), filter(None, attributes)
    ):
        if tag not in _BLOCK_TAGS and (url_attribute := _LINK_ATTRIBUTES.get(tag)):
            for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                tag_attributes
            ):
                if name.lower() == url_attribute:
                    url = double_quoted or single_quoted or unquoted
                    if "&" in url:
                        url = _BARE_AMPERSAND.sub("&amp;", url)
                    links.append(
                        (f"{tag.upper()}@/{url_attribute}", _collapse_whitespace(url))
                    )
    return links


def _collapse_whitespace(text: str) -> str:
    if "&" in text:
        text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
    return " ".join(text.split())
