"""Deobfuscate email addresses and numbers while tracking character offsets into the source text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from urllib.parse import unquote

# Homoglyphs (Cyrillic and Greek letters, dashes and dots), paired by position with their ASCII equivalents.
_LOOKALIKES = (
    ("авекмнорстухіјѕԁһӏ", "abekmhopctyxijsdhl"),
    ("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS"),
    ("αεικνορτυχ", "aeikvoptux"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("‐‑‒–—−。", "------."),
)
# HTML numeric character references and URL-encoded "@", "+" and ".".
_ESCAPED = r"&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});|%(?:40|2[BbEe])"
# The soft hyphen, zero-width characters and direction marks.
_INVISIBLE = r"[­​-‏⁠﻿]+"
_NON_LATIN_PATTERN = r"[ Ͱ-\U0001d7ff]+"
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)


def _build_homoglyph_map() -> dict[int, str]:
    """Map homoglyphs, digits from other scripts, and fullwidth, circled or styled characters to ASCII."""
    mapping = {0xA0: " "}
    for code_point in chain(
        range(0x370, 0x3001), range(0xFE50, 0xFF5F), range(0x1D400, 0x1D800)
    ):
        digit = unicodedata.decimal(chr(code_point), None)
        normalized = (
            unicodedata.normalize("NFKC", chr(code_point))
            if digit is None
            else str(digit)
        )
        if len(normalized) == 1 and normalized.isascii():
            mapping[code_point] = normalized
    return mapping | {
        ord(homoglyph): normalized
        for pair in _LOOKALIKES
        for homoglyph, normalized in zip(*pair, strict=True)
    }


@dataclass(frozen=True)
class Transducer:
    """A regex substitution that tracks offset changes."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """Return the rewritten text and (new start, new end, old start, old end) for each length-changing edit."""
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?i:{word}) ?[\])}}>] {{0,2}}"


def _delimited_pattern(word: str) -> str:
    return "|".join(f"{delimiter}(?i:{word}){delimiter}" for delimiter in " _-")


_HOMOGLYPHS = _build_homoglyph_map()
_DIGIT_WORD = f"(?i:{'|'.join(_DIGIT_WORDS)})"
_DOT = (
    rf"(?:{_bracketed_pattern(r'dot|\.')}|{_delimited_pattern('dot')})(?=[A-Za-z0-9])"
)
_MARKED_AT = rf"{_bracketed_pattern('at|@')}| @ | AT (?<=[a-z0-9] AT )(?=[a-z])"
# A bare "at" is an ordinary word, so match it only before a domain whose dot is also obfuscated.
_BARE_AT = rf"(?:{_delimited_pattern('at')})(?=[A-Za-z0-9.-]{{1,253}}{_DOT})"
# The text after "at" is not a domain if it starts an address itself, as in "me at ana dot lee at example dot com".
_ADDRESS_START = rf"(?:[A-Za-z0-9._%+-]|{_DOT}){{1,64}}+(?:@|{_MARKED_AT}|{_BARE_AT})"
_AT = rf"{_MARKED_AT}|{_BARE_AT}(?!{_ADDRESS_START})"

TRANSDUCERS = (
    Transducer(re.compile(_ESCAPED), lambda match: unquote(html.unescape(match[0]))),
    Transducer(re.compile(_INVISIBLE), lambda _: ""),
    Transducer(
        re.compile(_NON_LATIN_PATTERN), lambda match: match[0].translate(_HOMOGLYPHS)
    ),
    Transducer(re.compile(_AT), lambda _: "@"),
    Transducer(re.compile(_DOT), lambda _: "."),
    Transducer(
        re.compile(rf"\b((?a:{_DIGIT_WORD}))\b(?:(?:, |[ -])(?={_DIGIT_WORD}\b))?"),
        lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
    ),
    Transducer(re.compile(r"\b(?i:plus) (?=[0-9])"), lambda _: "+"),
)

# Uses RE2 syntax. A text with no match contains no digit or "@", either before or after deobfuscation.
PREFILTER_PATTERN = (
    r"[0-9@\x{a0}\x{ad}\x{370}-\x{1d7ff}]|&#"
    rf"|\b{_DIGIT_WORD}\b|{_delimited_pattern('dot')}| AT |[\[({{<] ?(?i:at|dot|\.)"
)


class DeobfuscatedText:
    """Holds the `text` produced by all `TRANSDUCERS` and maps its spans back to the source."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.run(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for edits in reversed(self._steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the span of the character at `position` before `edits` were applied."""
    num_prior_edits = bisect_right(edits, position, key=itemgetter(0))
    _, new_end, old_start, old_end = (
        edits[num_prior_edits - 1] if num_prior_edits else (0, 0, 0, 0)
    )
    if position < new_end:
        return old_start, old_end
    return position + old_end - new_end, position + old_end - new_end + 1
