from itertools import combinations

import numpy as np
import pytest

from bursalens.llm import quality, toxicity
from bursalens.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    make_labels_df,
    generate_text,
)
from tests.samples import collect_sorted_rows

# Nonsense words used as placeholders for insults.
INSULTS = ("Yöu grobnik snarfle!", "What a snarfle.", "Such GROBNIKS, all of them?")


def make_comment_text(doc_id):
    return f"{generate_text(doc_id)} {INSULTS[doc_id % 3] if doc_id % 5 == 0 else generate_text(doc_id + 0.5, 4)}\n{generate_text(-doc_id)}"


def make_page_text(doc_id):
    words = generate_text(doc_id, 30 + doc_id % 200).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:3] * 40),
    ]
    return low_quality_texts[doc_id % 3] if doc_id % 4 == 0 else " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    return toxicity.fit_toxicity(
        corpus(spark, [(doc_id, make_comment_text(doc_id)) for doc_id in range(400)]),
        labels_df,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    )
    docs_df = corpus(spark, [(doc_id, make_page_text(doc_id)) for doc_id in range(300)])
    return quality.fit_quality(docs_df, labels_df, ["floor(log2(n_chars))", "lang"])


def test_model_trained_on_document_labels_locates_toxic_sentences(
    spark, toxicity_model
):
    texts = {doc_id: make_comment_text(doc_id) for doc_id in range(1000, 1200)}
    for row in toxicity.score_toxicity(
        corpus(spark, texts.items()), toxicity_model
    ).collect():
        flagged_sentences = [
            texts[row.doc_id][span.start : span.end].strip() for span in row.offending
        ]
        assert flagged_sentences == (
            [INSULTS[row.doc_id % 3]] if row.doc_id % 5 == 0 else []
        )
        assert (row.score >= 0.3) == bool(flagged_sentences)


def test_sentence_scores_combine_by_noisy_or_without_truncation(spark, toxicity_model):
    long_text = generate_text(1, 30_000)
    texts = [
        INSULTS[1],
        "Ba de.",
        f"{INSULTS[1]} Ba de. {INSULTS[1]}",
        long_text,
        f"{long_text} {INSULTS[0]}",
    ]
    scores = collect_by_doc_id(
        toxicity.score_toxicity(corpus(spark, enumerate(texts)), toxicity_model),
        "score",
    )
    assert 1 - scores[2] == pytest.approx((1 - scores[0]) ** 2 * (1 - scores[1]))
    assert scores[3] < scores[4] > 0.9


def test_quality_model_classifies_held_out_documents(spark, quality_model):
    held_out_df = corpus(
        spark, [(doc_id, make_page_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    scores = collect_by_doc_id(
        quality.score_quality(held_out_df, quality_model), "score"
    )
    assert all((score >= 0.3) == (doc_id % 4 > 0) for doc_id, score in scores.items())


def test_factorised_logits_match_explicit_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(6, 4))
    features = quality.SparseFeatures(
        np.array([0, 0, 4]), np.array([0, 2, 3, 5]), np.array([1.0, -2.0, 0.5, 3.0])
    )
    scaled = parameters[features.columns] * features.values[:, None]
    expected = scaled[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(scaled, 2)
    )
    assert quality.factorised_logits(parameters, features)[0] == pytest.approx(
        [0, expected]
    )


def test_quality_model_learns_feature_interactions(spark):
    docs_df = corpus(
        spark,
        [
            (doc_id, f"{'kale' if doc_id % 2 else 'mino'} {doc_id}")
            for doc_id in range(600)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2 ^ doc_id // 2 % 2) for doc_id in range(400)]
    )
    model = quality.fit_quality(docs_df, labels_df, ["doc_id div 2 % 2"])
    scores = collect_by_doc_id(
        quality.score_quality(docs_df.filter("doc_id >= 400"), model), "score"
    )
    assert (
        np.mean(
            [
                round(score) == doc_id % 2 ^ doc_id // 2 % 2
                for doc_id, score in scores.items()
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "fit, score",
    [
        (toxicity.fit_toxicity, toxicity.score_toxicity),
        (quality.fit_quality, quality.score_quality),
    ],
)
def test_handles_edge_cases_and_empty_input(spark, fit, score):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    empty_df = corpus(spark, [])
    labels_df = make_labels_df(
        spark,
        [(1, 1), (2, 0), (4, None), (5, 0), (6, 1), (7, 1), (7, 0), (None, 1), (99, 1)],
    )
    for model in (fit(docs_df, labels_df), fit(empty_df, make_labels_df(spark, []))):
        scores = collect_sorted_rows(score(docs_df, model), "doc_id", "score")
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= value <= 1 for _, value in scores
        )
        assert dict(scores)[1] == dict(scores)[2] and scores[-1] == scores[-2]
    assert score(empty_df, model).count() == 0


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = corpus(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)])
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(100)])
    assert sample_labelled_documents(docs_df, labels_df, 30, 10_000).count() == 30
    assert sample_labelled_documents(docs_df, labels_df, 30, 75).count() == 7
