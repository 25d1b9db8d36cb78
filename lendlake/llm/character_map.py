"""Normalization rules embedded in a SentencePiece model, such as NFKC or case folding.

``tokenizers`` can also load these rules, but it applies them per grapheme and drops combining marks after a
replaced letter: half-width "ｶﾞ" (ga) becomes "カ" (ka). This module uses longest-match, like ``sentencepiece``.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping


class CharacterMap:
    """Normalizes text from left to right, applying the longest matching rule at each position."""

    def __init__(self, rules: Mapping[str, str]) -> None:
        self._rules = rules
        self._longest = max(map(len, rules), default=1)
        single_char_class = _build_character_class(
            source for source in rules if len(source) == 1
        )
        continuation_class = _build_character_class(
            character for source in rules for character in source[1:]
        )
        # Matches the segments to rewrite. No rule crosses a segment boundary or applies between segments.
        self._stretch = re.compile(
            f".{continuation_class}+|{single_char_class}", re.DOTALL
        )

    def __call__(self, text: str) -> str:
        return self._stretch.sub(lambda match: "".join(self._rewrite(match[0])), text)

    def _rewrite(self, segment: str) -> Iterator[str]:
        pos = 0
        while pos < len(segment):
            source = segment[pos : pos + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            yield self._rules.get(source, source)
            pos += len(source)


def parse_charsmap_rules(charsmap: bytes) -> dict[str, str]:
    """Parse a ``precompiled_charsmap``: a double-array trie of source strings followed by NUL-terminated targets."""
    (trie_bytes,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{trie_bytes // 4}I", charsmap, 4)
    targets = charsmap[4 + trie_bytes :]
    # A unit with its top bit set holds a value. Other units hold a label byte, an end-of-rule flag and an offset.
    value_bit = 1 << 31
    has_leaf_bit = 1 << 8
    extended_offset_bit = 1 << 9

    def get_child_node(index: int) -> int:
        return index ^ (
            units[index] >> 10 << (8 if units[index] & extended_offset_bit else 0)
        )

    edges = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit & value_bit and (byte := unit & 0xFF):
            edges[index ^ byte].append(
                (bytes([byte]), get_child_node(index), unit & has_leaf_bit)
            )

    rules = {}
    stack = [(b"", get_child_node(0), False)]
    while stack:
        source, node, has_leaf = stack.pop()
        if has_leaf:
            start = units[node] & ~value_bit
            rules[source.decode()] = targets[start : targets.index(0, start)].decode()
        stack += [(source + byte, *child) for byte, *child in edges[node]]
    return rules


def _build_character_class(characters: Iterable[str]) -> str:
    """Build a regex class of ``characters`` plus everything above U+FFFF, which ``re`` would otherwise scan linearly."""
    bmp_chars = sorted(
        character for character in set(characters) if character <= "\uffff"
    )
    return f"[{re.escape(''.join(bmp_chars))}\U00010000-\U0010ffff]"
