import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from bursalens.llm.stages import run_stages
from tests.samples import collect_sorted_rows


@pytest.fixture
def chain(spark, tmp_path):
    """Provide a function that runs two stages on six documents and returns the rows and executed stage names."""
    spark.range(6).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))

    def run_pipeline(failing=False):
        executed_stages = []

        def filter_even_ids(spark, docs_df, corpus_dir):
            executed_stages.append("even")
            return docs_df.filter("doc_id % 2 = 0")

        def filter_positive_ids(spark, docs_df, corpus_dir):
            executed_stages.append("positive")
            return docs_df.filter(
                when(lit(failing), raise_error("stopped")).otherwise(col("doc_id") > 0)
            )

        stages = [("even", filter_even_ids), ("positive", filter_positive_ids)]
        return (
            collect_sorted_rows(
                run_stages(
                    spark, stages, str(tmp_path), ["documents"], str(tmp_path / "out")
                )
            ),
            executed_stages,
        )

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(spark, chain, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        chain(failing=True)
    assert chain() == ([(2,), (4,)], ["positive"])
    assert chain() == ([(2,), (4,)], [])

    spark.range(1).toDF("doc_id").write.parquet(str(tmp_path / "out/even"), "overwrite")
    assert chain() == ([(2,), (4,)], ["even", "positive"])


def test_rejects_target_built_from_different_inputs(spark, chain, tmp_path):
    chain()
    spark.range(6, 9).toDF("doc_id").write.parquet(
        str(tmp_path / "documents.parquet"), "append"
    )
    with pytest.raises(ValueError, match="other inputs"):
        chain()
