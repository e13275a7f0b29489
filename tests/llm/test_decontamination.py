import math
from collections import Counter

import numpy as np
import pytest

from bursalens.llm import ragged
from bursalens.llm.decontamination import find_leaks, last_sentence_as_answer
from bursalens.llm.wand import Bm25Index
from bursalens.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.samples import collect_sorted_rows

BENCHMARK_ITEMS = [
    *[
        (item_id, generate_text(-item_id, 30), generate_text(-item_id - 0.5, 6))
        for item_id in range(101, 130)
    ],
    (200, generate_text(200, 400), "42"),
    (300, "ba de", None),
    (301, None, None),
    (None, generate_text(7), ""),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return literal_table(spark, rows, "item_id bigint, question string, answer string")


@pytest.mark.parametrize(
    "threshold, block_postings", [(0.2, 1), (0.5, 4), (0.8, 8), (0.35, 1000)]
)
def test_wand_search_matches_exhaustive_bm25_scoring(threshold, block_postings):
    rng = np.random.default_rng(0)
    offsets = ragged.lengths_to_offsets(rng.integers(1, 40, 300))
    terms = np.unique(rng.zipf(1.3, offsets[-1]) % 500, return_inverse=True)[1]
    entries = [Counter(entry.tolist()) for entry in np.split(terms, offsets[1:-1])]
    term_mask = rng.random((60, 80)) < np.linspace(0, 1, 60)[:, None]
    queries = np.where(term_mask, rng.choice(terms, term_mask.shape), -1)

    doc_freqs = Counter(term for entry in entries for term in entry)
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * entry.total() * len(entries) / len(terms))
        weights = {
            t: math.log(301 / (doc_freqs[t] + 0.5)) * tf / (tf + length_norm)
            for t, tf in entry.items()
        }
        for query_id, query_terms in enumerate(map(set, queries.tolist())):
            score = sum(weights[term] for term in weights.keys() & query_terms) / sum(
                weights.values()
            )
            if score >= threshold:
                expected[query_id, entry_id] = score

    hits = zip(*Bm25Index(terms, offsets, block_postings).search(queries, threshold))
    assert expected and {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [10**6, 3_000])
def test_detects_leaks_at_any_offset_and_ignores_vocabulary_overlap(spark, index_bytes):
    (_, question, answer), (_, second_question, _) = BENCHMARK_ITEMS[:2]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n)} {question} Answer: {answer} {generate_text(2000, 50)}",
        )
        for n in range(140)
    ]
    rows += [
        (
            500,
            f"{generate_text(500, 30_000)} “{question.upper().replace(' ', ',')}”\n{second_question}",
        ),
        (501, " ".join(generate_text(200, 400).split()[100:200])),
        (502, " ".join(reversed(f"{question} {answer}".split()))),
        (503, f"{question[:40]} {generate_text(503)} {answer} ba de"),
    ]
    leaks_df = find_leaks(
        corpus(spark, rows),
        items(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        index_bytes=index_bytes,
    )
    overlaps = {
        n: [(leak[0], *leak[2:]) for leak in leaks] for n, leaks in leaks_df.collect()
    }
    expected = {
        500: [(101, 1, 0), (102, 1, 0)],
        501: [(200, 0.25, 0)],
        502: [],
        503: [],
    }
    assert overlaps == {n: [(101, 1, 1)] for n in range(140)} | expected


def test_handles_edge_cases_and_empty_input(spark):
    for benchmark_df in (items(spark), items(spark, [])):
        assert collect_sorted_rows(
            find_leaks(corpus(spark, EDGE_CASE_ROWS), benchmark_df), "leaks"
        ) == [([],)] * len(EDGE_CASE_ROWS)
    assert find_leaks(corpus(spark, []), items(spark)).count() == 0


def test_large_benchmark_is_searched_one_index_at_a_time(spark):
    leaked_items = BENCHMARK_ITEMS[:12]
    contaminated_text = " ".join(
        f"{question} {answer}" for _, question, answer in leaked_items
    )
    docs_df = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, contaminated_text),
            (7, contaminated_text),
            *[(9, contaminated_text)] * 50,
        ],
    )
    leaks_df = find_leaks(
        docs_df, items(spark), keep=("doc_id", "text"), index_bytes=3_000
    )
    assert (
        leaks_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )

    rows = leaks_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        collect_sorted_rows(docs_df, "doc_id", "text")
    )
    for _, text, leaks in rows:
        assert [leak.item_id for leak in leaks] == [
            item_id for item_id, *_ in leaked_items if text == contaminated_text
        ]


def test_extracts_last_sentence_as_answer(spark):
    benchmark_df = literal_table(
        spark,
        enumerate(["A. B?\nC d.", "Just one.", None]),
        "item_id bigint, text string",
    )
    assert collect_sorted_rows(last_sentence_as_answer(benchmark_df)) == [
        (0, "A. B?\n", "C d."),
        (1, "", "Just one."),
        (2, "", ""),
    ]
