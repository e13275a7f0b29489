"""Integration tests for the corpus queries and pipeline, using the shared test tables."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import median
from tokenizers import Tokenizer

import corpus_pipeline
from bursalens.llm import queries, queries_sql
from bursalens.sources.workspace import materialize
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_doc_id, corpus
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_pii import KINDS, reference_pii_spans


@pytest.fixture(scope="module")
def duck(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(duck):
    return dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_contaminated_ids(duck, texts):
    benchmark_texts = [
        item.lower() for item, in duck.sql("SELECT text FROM benchmark").fetchall()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(text.lower().__contains__, benchmark_texts))
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["lines", "embeddings", "components"],
)
def test_query_matches_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)


def test_language_model_scores(spark, data_dir, duck, texts):
    held_out_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    duck.sql(
        f"CREATE VIEW folded_documents AS SELECT *, doc_id IN {tuple(held_out_ids)} AS held_out FROM documents"
    )
    scores_df = materialize(queries.language_model_scores(spark, data_dir))
    assert_matches_sql(
        scores_df.drop("score", "bits_per_byte"), duck, queries_sql.UNIGRAM_SCORES
    )
    median_bits_per_byte = dict(
        scores_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert median_bits_per_byte[False] < median_bits_per_byte[True] < 3


def test_token_digests(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected = set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.add(
            (
                doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(tokenizer.decode(ids, False)),
            )
        )
    assert set(map(tuple, queries.token_digests(spark, data_dir).collect())) == expected


def test_benchmark_leaks(spark, data_dir, duck, texts):
    actual = collect_by_doc_id(queries.benchmark_leaks(spark, data_dir), "contaminated")
    contaminated_ids = find_contaminated_ids(duck, texts)
    assert contaminated_ids and actual == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }


def test_personal_data(spark, data_dir, texts):
    expected = set()
    for doc_id, text in texts.items():
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.add(
            (
                doc_id,
                *[serialized_spans.count(kind) for kind in KINDS],
                sha256_hex(serialized_spans),
                serialized_spans,
            )
        )
    assert set(map(tuple, queries.personal_data(spark, data_dir).collect())) == expected


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.toxicity_scores, "toxic", 0.97),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_accuracy(spark, query, label, accuracy):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(queries.read_labels(spark, sf_dir, label), "doc_id")
    )
    assert (
        predictions_df.selectExpr("avg(int(predicted = label))").first()[0] >= accuracy
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir, duck, texts):
    docs_df = queries.read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(sorted(collect_by_doc_id(docs_df, "text").items())))
    quality_filtered, line_deduped, near_deduped, decontaminated = stage_outputs

    quality_labels = duck.sql("SELECT doc_id, quality FROM labels").fetchall()
    assert sum(
        (doc_id in quality_filtered) != label for doc_id, label in quality_labels
    ) <= 0.01 * len(quality_labels)
    assert (
        line_deduped.keys() == quality_filtered.keys()
        and line_deduped != quality_filtered
    )
    groups = brute_force_duplicate_groups(list(line_deduped.values()), 5)
    assert (
        list(near_deduped)
        == [doc_id for doc_id, (*_, is_kept) in zip(line_deduped, groups) if is_kept]
        != list(line_deduped)
    )
    assert (
        near_deduped.keys() - decontaminated.keys()
        == find_contaminated_ids(duck, near_deduped)
        != set()
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, data_dir), "n_tokens").keys()
        == decontaminated.keys()
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    unlabelled_rows = [(doc_id and -doc_id, text) for doc_id, text in EDGE_CASE_ROWS]
    assert stage(spark, corpus(spark, unlabelled_rows), data_dir).count() == len(
        EDGE_CASE_ROWS
    )
    assert stage(spark, corpus(spark, []), data_dir).count() == 0
