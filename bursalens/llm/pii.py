"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned as is and again after `deobfuscation`. Matches found only by the second pass are
mapped back to offsets in the original text. All scans run in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bursalens.llm.batches import map_texts
from bursalens.llm.deobfuscation import PREFILTER_PATTERN, DeobfuscatedText

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each @, as a regex would retry at every letter of a long word."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            lower_bound = domain.end()
            yield start, domain.end()


def _find_emails_with_alpha_domain(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans whose domain contains a letter, to avoid false positives on prices like "10 @ 2.50"."""
    return (
        (start, end)
        for start, end in _find_emails(text)
        if any(map(str.isalpha, text[start:end].partition("@")[2]))
    )


def _find_valid_matches(
    pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


_DETECTORS = {
    "email": _find_emails,
    "ip": partial(_find_valid_matches, _IP, _is_ip),
    "card": partial(_find_valid_matches, _CARD, _is_card),
    "phone": partial(_find_valid_matches, _PHONE, _is_phone),
}
_OBFUSCATED_DETECTORS = _DETECTORS | {"email": _find_emails_with_alpha_domain}
KINDS = tuple(_DETECTORS)


def find_personal_data(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and its PII `spans`, sorted by start offset and then in `KINDS` order.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `disguised` flag for
    obfuscated matches. Plain spans of each kind are the leftmost non-overlapping matches; those that
    fail validation (octets up to 255, Luhn checksum, digit count) are dropped. Null text has no spans.
    Rows are scanned independently, regardless of their other columns, and without a shuffle.
    """
    return map_texts(
        documents,
        keep,
        lambda texts: [pa.array(_search(texts), pa.list_(_SPAN_ARROW_TYPE))],
        _SPANS_SCHEMA,
    )


def mask_personal_data(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and `masked` text, with each span replaced by a tag such as `<EMAIL>`.

    Overlapping spans are merged under the first span's tag. Null text becomes an empty string.
    """

    def mask_text(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def mask_batch(texts: pa.Array) -> Sequence:
        return [list(map(mask_text, texts.to_pylist(), _search(texts)))]

    return map_texts(documents, keep, mask_batch, "masked string")


def _search(texts: pa.Array) -> list[list[tuple]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        _detect_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _detect_spans(text: str) -> list[tuple[str, int, int, bool]]:
    plain_spans = {
        (kind, *span) for kind, detect in _DETECTORS.items() for span in detect(text)
    }
    deobfuscated = DeobfuscatedText(text)
    all_spans = set(plain_spans)
    if deobfuscated.text != text:
        for kind, detect in _OBFUSCATED_DETECTORS.items():
            all_spans.update(
                (kind, *deobfuscated.source_span(*span))
                for span in detect(deobfuscated.text)
            )
    sorted_spans = sorted(
        all_spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]
