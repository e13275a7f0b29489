"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re

from bursalens.llm.pii import KINDS, find_personal_data, mask_personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_doc_id, corpus
from tests.samples import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid_match(kind, match):
        digits = re.sub(r"\D", "", match)
        luhn_sum = sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind in KINDS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid_match(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_unobfuscated_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a@@...+ -(é😀01",
        "b.c",
        "1.2",
        "255",
        "256",
        "0007",
        "4111",
        "1111",
        " one ",
        " dot ",
        "[at]",
        "１",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(20_000)]
    spans_by_id = collect_by_doc_id(
        find_personal_data(corpus(spark, enumerate(texts))), "spans"
    )
    unobfuscated_spans = [
        [span[:3] for span in spans_by_id[doc_id] if not span.disguised]
        for doc_id in range(len(texts))
    ]
    assert unobfuscated_spans == [reference_pii_spans(text) for text in texts]
    assert {kind for spans in unobfuscated_spans for kind, *_ in spans} == set(KINDS)


def test_obfuscated_spans_map_to_original_offsets(spark):
    cases = [
        ("email", "ana [at] example [dot] com"),
        ("email", "ana dot lee AT mail.example DOT org"),
        ("email", "ana(at)example(.)net"),
        ("email", "ana_at_example_dot_com"),
        ("email", "ana-at-my-example-dot-com"),
        ("email", "ana AT example.com"),
        ("email", "&#97;na&#x40;example&#46;co&#109;"),
        ("email", "ana%40example%2Ecom"),
        ("email", "\N{CYRILLIC SMALL LETTER A}na＠exam\N{ZERO WIDTH SPACE}ple．com"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("card", "４１１１ 1111 one-one-one-one ١١١١"),
        ("phone", "plus one (two zero two) five five five, zero one four two"),
    ]
    texts = [
        f"😀 Se\N{SOFT HYPHEN}e nine [dot] x: {obfuscated_text}; done"
        for _, obfuscated_text in cases
    ]
    spans_by_id = collect_by_doc_id(
        find_personal_data(corpus(spark, enumerate(texts))), "spans"
    )
    assert [
        [
            (kind, text[start:end], is_obfuscated)
            for kind, start, end, is_obfuscated in spans_by_id[n]
        ]
        for n, text in enumerate(texts)
    ] == [[(*case, True)] for case in cases]
    no_context_df = find_personal_data(
        corpus(spark, enumerate(obfuscated_text for _, obfuscated_text in cases))
    )
    assert no_context_df.filter("size(spans) = 1").count() == len(cases)


def test_masks_pii_with_placeholders(spark):
    texts = [
        "Mail a@b.test or c [at] d.test now",
        "+1 192.168.100.200.",
        "Meet at example.com at one or two",
        None,
    ]
    masked = collect_by_doc_id(
        mask_personal_data(corpus(spark, enumerate(texts))), "masked"
    )
    assert masked == {
        0: "Mail <EMAIL> or <EMAIL> now",
        1: "<PHONE>.",
        2: texts[2],
        3: "",
    }


def test_preposition_at_is_not_masked(spark):
    cases = {
        "Reach me at ana dot lee at example dot com now": "Reach me at <EMAIL> now",
        "Reach me at ana dot lee [at] example [dot] com": "Reach me at <EMAIL>",
        "Reach me at ana dot lee@example.com": "Reach me at <EMAIL>",
        "ana at example dot com at noon": "<EMAIL> at noon",
        "A server at 192 dot 0 dot 2 dot 1": "A server at <IP>",
        "10 @ 2.50 each": "10 @ 2.50 each",
        "LOOK AT EXAMPLE.COM": "LOOK AT EXAMPLE.COM",
        "/meet-at-noon.html, polka-dot-dress": "/meet-at-noon.html, polka-dot-dress",
    }
    assert collect_by_doc_id(
        mask_personal_data(corpus(spark, enumerate(cases))), "masked"
    ) == dict(enumerate(cases.values()))


def test_handles_edge_cases_long_near_misses_and_empty_input(spark):
    near_misses = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "9" * 9_000 + ".1.1.1",
        "+1" + " " * 300_000,
        "1 at x" * 50_000,
    ]
    spans_df = find_personal_data(
        corpus(spark, [*EDGE_CASE_ROWS, *enumerate(near_misses, 10)])
    )
    assert collect_sorted_rows(spans_df, "spans") == [([],)] * (
        len(EDGE_CASE_ROWS) + len(near_misses)
    )
    assert find_personal_data(corpus(spark, [])).count() == 0
