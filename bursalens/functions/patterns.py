"""Java regex fragments for matching keyword sequences in linear time.

The naive pattern for "A, then B, then a dot, all on one line" is `A.*?B.*?\\.`. On a long line that
almost matches, it backtracks through every combination of A and B, so a single article can stall a
task for minutes. This is unnecessary: `.*?` matches anything on the line, so if the match fails from
the first A or B, it also fails from later ones. These fragments use atomic groups and possessive
quantifiers to commit to the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

SPACE = r"\p{IsWhite_Space}"
SPACES = rf"{SPACE}++"

# Matches the start of any line and enables case-insensitive matching. Only LF terminates a line.
LINE_START = "(?dim)^"

_LINE_END = rf"[{SPACE}&&[^\n]]*+\n"


def one_of(alternatives: Iterable[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


def up_to_including(pattern: str) -> str:
    """Match up to and including the first occurrence of `pattern` on the current line."""
    return f"(?>.*?{pattern})"


def up_to(pattern: str) -> str:
    """Match up to, but not including, the first occurrence of `pattern` on the current line."""
    return f"(?>.*?(?={pattern}))"


def up_to_multiline(pattern: str, prefix: str) -> str:
    """Like `up_to`, but `pattern` may contain a line break in the whitespace after `prefix`.

    Tries both the first occurrence and the occurrence whose prefix ends the line.
    """
    prefix_ends_line = rf"(?=(?>.*[^{SPACE}])(?<={prefix}))"
    return f"(?:{up_to(pattern)}|{prefix_ends_line}{up_to(prefix + _LINE_END)})"


def up_to_including_char(characters: str) -> str:
    """Match up to and including the first occurrence of any of `characters` on the current line."""
    return rf"[^{characters}\n]*+[{characters}]"
