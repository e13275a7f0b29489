"""Extraction rules, written as Java regular expressions that capture the result in group 1.

Each tuple lists the rules for one summary field in order of precedence. Cues also match inside
longer words. Every rule runs in time linear in the text length, so whole articles are searched.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from bursalens.functions.patterns import (
    LINE_START,
    SPACE,
    SPACES,
    one_of,
    up_to_including,
    up_to_including_char,
    up_to,
    up_to_multiline,
)
from bursalens.news import cues


class Rule(NamedTuple):
    """A regex pattern with optional keywords for cheaply prefiltering the text.

    Where given, every match must start with one of the `openings` and contain one of the `landmarks`.
    """

    pattern: str
    openings: Sequence[str] = ()
    landmarks: Sequence[str] = ()


_TO_DOT = up_to_including_char(".")
_TO_DOT_OR_COMMA = up_to_including_char(".,")
_YEAR = r"20\d\d"
_WORD = "[A-Z][a-z]++"
_PERSON = f"({_WORD}(?:{SPACE}{_WORD}){{1,3}})"
_PLACE = f"({_WORD}(?:{SPACE}{_WORD})*+)"

# An amount is a run of digits and separators. Trailing whitespace may span lines. If no later dot
# terminates the statement, the match backtracks to use the amount's final dot instead.
_FIGURE = "[0-9.,]"
_SKIP_TO_AMOUNT = up_to_multiline(_FIGURE, _FIGURE)
_AMOUNT = f"{_FIGURE}++{SPACE}*+"
_AMOUNT_TO_DOT = rf"(?:{_AMOUNT}{_TO_DOT}|{_FIGURE}+\.)"
# Skip the word after an amount as its unit, unless it holds the only match for the next cue.
_UNIT = "(?:[a-z]++)?"


def _through_any_of(words: Sequence[str]) -> str:
    return up_to_including(one_of(words))


def _clause_rule(start_words: Sequence[str], *suffix_patterns: str) -> Rule:
    """Build a case-insensitive rule that matches one of `start_words` followed by `suffix_patterns`."""
    cue = one_of(start_words)
    return Rule(
        f"{LINE_START}{up_to(cue)}({cue}{''.join(suffix_patterns)})", start_words
    )


def _spaced_clause_rule(
    start_words: Sequence[str], next_words: Sequence[str], suffix_pattern: str
) -> Rule:
    """Like `_clause_rule`, but the cue must be followed by whitespace and one of `next_words`, if any."""
    cue = one_of(start_words)
    phrase = f"{cue}{SPACES}{one_of(next_words)}"
    return Rule(
        f"{LINE_START}{up_to_multiline(phrase, cue)}({phrase}{suffix_pattern})",
        start_words,
        next_words,
    )


STOCK_CODE = r"\A([A-Za-z]{2,5}):"
CITED_CODE = r"\(([A-Z]{2,5})\)"

_NAME_END = one_of(
    [f"(?<!{SPACE}){SPACES}CATAT", f",{SPACE}", *cues.HEADLINE_TERMINATORS, "$"]
)
HEADLINE_COMPANY = rf"(?di)\A[A-Z]{{2,5}}:{SPACE}*+({up_to(_NAME_END)})"

# Only the first "PT" in a run of letters and whitespace is tried, since it covers anything a later
# one could match. If two spaces follow it, the second can match as the name.
_LETTER_OR_SPACE = f"[A-Za-z{SPACE}]"
BODY_COMPANY = Rule(
    f"(?<!{_LETTER_OR_SPACE})(?>{_LETTER_OR_SPACE}*?(?=PT{SPACE}))"
    rf"(PT(?:{SPACES}{_LETTER_OR_SPACE}+?|{SPACE}{SPACES})(?:Tbk\.?|[,(.]))",
    ["PT"],
)

SPEAKER = (
    Rule(f"{one_of(cues.SPEECH_VERBS)}{SPACES}{_PERSON}", cues.SPEECH_VERBS),
    Rule(
        f"{_PERSON}{one_of(cues.ROLE_CONNECTORS)}?{SPACES}{one_of(cues.ROLES)}",
        landmarks=cues.ROLES,
    ),
)
STATEMENT = (
    _clause_rule(
        cues.REPORTING_VERBS,
        _through_any_of(cues.PROFIT),
        _SKIP_TO_AMOUNT,
        _AMOUNT_TO_DOT,
    ),
    _clause_rule(
        cues.REVENUE,
        _SKIP_TO_AMOUNT,
        _AMOUNT,
        _UNIT,
        _through_any_of(cues.PERIODS),
        _TO_DOT,
    ),
    _clause_rule(cues.PERFORMANCE, _through_any_of(cues.SENTIMENT_WORDS), _TO_DOT),
)
PERIOD = (
    _spaced_clause_rule(
        cues.TIME_PREPOSITIONS, cues.PERIODS, _through_any_of([_YEAR, "Q[1-4]"])
    ),
    _clause_rule(cues.MONTHS, up_to_including(_YEAR)),
)
# Java lookbehind only steps by whole code points if the pattern itself contains a non-BMP character.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"
PLACE = (
    Rule(f"di(?<!{_WORD_CHARACTER}di){SPACES}{_PLACE}"),
    Rule(
        f"{one_of(cues.LOCATION_NOUNS)}{SPACES}pada{SPACES}{_PLACE}",
        cues.LOCATION_NOUNS,
    ),
)
CAUSE = (
    _spaced_clause_rule(cues.CAUSAL_CONNECTORS, (), _TO_DOT_OR_COMMA),
    _clause_rule(cues.REASONS, _through_any_of(cues.COPULAS), _TO_DOT_OR_COMMA),
    _clause_rule(cues.RESULTS, _through_any_of(cues.CAUSED_BY), _TO_DOT_OR_COMMA),
)
STRATEGY = (
    _spaced_clause_rule(cues.METHOD_PREPOSITIONS, cues.METHOD_NOUNS, _TO_DOT_OR_COMMA),
    _clause_rule(
        cues.ACTIONS, _through_any_of(cues.ACTION_QUALIFIERS), _TO_DOT_OR_COMMA
    ),
    _clause_rule(
        cues.IMPROVEMENTS, _through_any_of(cues.IMPROVEMENT_TARGETS), _TO_DOT_OR_COMMA
    ),
)
