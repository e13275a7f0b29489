import random
from itertools import combinations

import pytest

from bursalens.llm.minhash import SimilarityConfig
from bursalens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.samples import collect_sorted_rows


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size, 0) + 1)
            }
            - {()}
        )
    groups = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[left_id] != groups[right_id]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize("size, block_nodes", [(2, 16), (5, 512)])
def test_groups_match_brute_force(spark, size, block_nodes):
    rng = random.Random(size)

    def replace_random_words(text, num_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), num_edits):
            words[pos] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    # Cover variants near the similarity threshold, a long transitive chain, and texts that share one passage.
    texts = [
        replace_random_words(generate_text(1, 40 * size), rng.randint(0, 7))
        for _ in range(300)
    ]
    texts += [
        " ".join(generate_text(2, 2_000).split()[start : start + 100])
        for start in range(0, 600, 10)
    ]
    texts += [
        f"{generate_text(3)} {generate_text(seed, rng.randint(3, 30))}"
        for seed in range(100, 250)
    ]
    texts += [generate_text(seed) for seed in range(300, 350)] + [
        "a",
        "A\t",
        "a b",
        "b a",
        "É",
        "é",
        "",
        "",
    ]
    rng.shuffle(texts)

    groups_df = near_duplicate_groups(
        corpus(spark, enumerate(texts)), SimilarityConfig(size), block_nodes
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, size)


def test_threshold_is_inclusive_and_edge_cases_are_singletons(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, generate_text(8)),
        (10, "a b c d e"),
        (11, "a b c d e f"),
        (12, "p q r s"),
        (12, "p q r s t"),
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(corpus(spark, rows), SimilarityConfig(2)),
        "doc_id",
        "component_id",
        "kept",
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row != (row[0], row[0], True)] == [(11, 10, False)]


def test_deduplication_preserves_columns_and_keeps_one_row_per_group(spark):
    docs_df = corpus(
        spark,
        [
            *[(doc_id, generate_text(0)) for doc_id in range(-5, 3_000)],
            (2**40, generate_text(1)),
            (None, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(None,), (-5,), (2**40,)]
    assert drop_near_duplicates(corpus(spark, [])).count() == 0
