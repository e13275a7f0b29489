from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from bursalens.news.jobs import run_summaries
from bursalens.prices.jobs import run_ingest
from bursalens.sources import locations, workspace
from bursalens.sources.filesystem import HadoopPath
from bursalens.sources.keyed_table import Batch, KeyedTable, TableLayout
from bursalens.sources.literals import literal_table
from bursalens.sources.locations import Location
from tests.samples import (
    article,
    articles,
    download_lines,
    make_refresh_requests_df,
    collect_sorted_rows,
)

SCHEMA = "name string, kind string, amount int"
LAYOUT = TableLayout(
    SCHEMA, key=("name", "kind"), partition_by=("kind",), bucket_by=("name",)
)
EXISTING_ROWS = [
    (None, "x", 5),
    ("a", "x", 1),
    ("a", "x", 2),
    ("a", "y", 3),
    ("b", "x", 4),
]


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), LAYOUT, buckets=1)
    table.replace(literal_table(spark, EXISTING_ROWS, SCHEMA))
    return table


def list_data_files(table_dir):
    return set(table_dir.glob("kind=*/**/*.parquet"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = KeyedTable(spark, str(tmp_path / "absent"), LAYOUT).read()
    assert (df.columns, df.count()) == (["name", "kind", "amount"], 0)


def test_replace_overwrites_by_key_and_skips_unaffected_partitions(
    spark, table, tmp_path
):
    unaffected_files = {
        path for path in list_data_files(tmp_path) if "kind=y" in str(path)
    }
    table.replace(
        literal_table(spark, [("a", "x", 9), (None, "x", 8), ("c", "x", 7)], SCHEMA)
    )

    expected = [
        (None, "x", 8),
        ("a", "x", 9),
        ("a", "y", 3),
        ("b", "x", 4),
        ("c", "x", 7),
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path)), "name", "kind", "amount")
        == expected
    )
    assert unaffected_files and unaffected_files < list_data_files(tmp_path)
    assert not list((tmp_path / "_staging").iterdir())


def test_replace_with_empty_input_is_noop(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.replace(literal_table(spark, [], SCHEMA))
    assert list_data_files(tmp_path) == files_before


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    failing_df = spark.range(1).selectExpr(
        "'a' AS name", "'x' AS kind", "int(raise_error('boom')) AS amount"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.replace(literal_table(spark, [], SCHEMA))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_next_write_recovers_from_interrupted_partition_overwrite(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        for path in (tmp_path / "kind=x").rglob("*.parquet"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_overwrite_partitions", delete_partition_and_fail)
        table.replace(literal_table(spark, [("a", "x", 9)], SCHEMA))

    with pytest.raises(RuntimeError, match="unfinished"):
        table.find(name=lit("b"))

    # The second write verifies that recovery is not replayed over newer rows.
    table.replace(literal_table(spark, [("b", "x", 6)], SCHEMA))
    table.replace(literal_table(spark, [("a", "y", 7)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, "x", 5),
        ("a", "x", 9),
        ("a", "y", 7),
        ("b", "x", 6),
    ]


@pytest.mark.parametrize("moves", range(3))
def test_interruption_between_moves_is_detected_and_recovered(
    spark, table, tmp_path, monkeypatch, moves
):
    original_move_into = HadoopPath.move_into
    allowed_moves = iter(range(moves))

    def fail_after_allowed_moves(source, target):
        if (
            "_staging" not in str(target)
            and not target.exists()
            and next(allowed_moves, None) is None
        ):
            raise InterruptedError
        original_move_into(source, target)

    def merge_batch():
        batch_df = literal_table(
            spark, [("b", "x", 6), ("c", "y", 7), ("d", "z", 8)], SCHEMA
        )
        table.merge(
            batch_df,
            lambda existing_df, new_df: existing_df.unionByName(new_df),
            Batch("once", "0"),
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_into", fail_after_allowed_moves)
        merge_batch()
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    merge_batch()
    assert collect_sorted_rows(table.read()) == [
        *EXISTING_ROWS,
        ("b", "x", 6),
        ("c", "y", 7),
        ("d", "z", 8),
    ]


def test_inserting_new_keys_does_not_rewrite_existing_files(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    table.replace(literal_table(spark, [("c", "x", 7), ("b", "y", 8)], SCHEMA))
    assert (
        files_before < list_data_files(tmp_path)
        and table.read().count() == len(EXISTING_ROWS) + 2
    )


@pytest.mark.parametrize("kind", [None, "a b/c=%20é"])
def test_replace_handles_escaped_partition_values(spark, table, kind):
    for rows in ([("a", kind, 1), ("b", kind, 2)], [("a", kind, 3)]):
        table.replace(literal_table(spark, rows, SCHEMA))
    assert set(collect_sorted_rows(table.read())) - set(EXISTING_ROWS) == {
        ("a", kind, 3),
        ("b", kind, 2),
    }


@pytest.mark.parametrize("result_keys", ["any", "same", "some"])
def test_merge_matches_null_and_duplicate_keys_with_escaped_partition_values(
    spark, table, result_keys
):
    escaped_rows = [
        ("a", None, 1),
        ("b", None, 2),
        ("a", "a b/c=%20+é", 3),
        ("b", "a b/c=%20+é", 4),
    ]
    new_rows = [
        (None, "x", 6),
        ("a", "x", 7),
        ("a", "x", 7),
        ("a", None, 8),
        ("a", escaped_rows[2][1], 9),
        ("c", "z", 0),
    ]
    for rows in (escaped_rows, new_rows, []):
        batch_df = literal_table(spark, rows, SCHEMA)
        table.merge(
            batch_df,
            lambda existing_df, new_df: existing_df.unionByName(new_df),
            result_keys=result_keys,
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        literal_table(spark, EXISTING_ROWS + escaped_rows + new_rows, SCHEMA)
    )


def test_opening_table_with_mismatched_layout_raises(spark, table, tmp_path):
    with pytest.raises(ValueError, match="another kind"):
        KeyedTable(
            spark,
            str(tmp_path),
            TableLayout("name string, kind string", ("name",), ("kind",)),
        )


def test_first_write_determines_bucket_count(spark, tmp_path):
    rows = [(f"name{i}", "x", i) for i in range(20)]
    KeyedTable(spark, str(tmp_path), LAYOUT, buckets=5).replace(
        literal_table(spark, rows, SCHEMA)
    )
    reopened = KeyedTable(spark, str(tmp_path), LAYOUT, buckets=3)
    reopened.replace(literal_table(spark, [("name7", "x", -1)], SCHEMA))

    assert reopened.read().count() == 20
    assert collect_sorted_rows(reopened.find(name=lit("name7"))) == [("name7", "x", -1)]


def test_append_new_skips_existing_keys(spark, tmp_path):
    target = str(tmp_path / "table")
    for ids in (range(0, 3), range(2, 5), range(0, 5), range(0)):
        locations.append_new(spark.range(ids.start, ids.stop), target, "id")
    assert collect_sorted_rows(spark.read.parquet(target)) == [(i,) for i in range(5)]


def test_overwrite_rejects_non_table_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            locations.overwrite(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "foreign", ["notes.txt", "part-time.txt", ".profile", "_checkpoint"]
)
def test_overwrite_detects_unrelated_file_among_many_part_files(
    spark, tmp_path, foreign
):
    for name in [*[f"part-{i:05}-x.parquet" for i in range(400)], foreign]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=foreign):
        locations.overwrite(spark.range(1), str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 401


@pytest.mark.parametrize("files", [1, 8])
def test_rejects_target_that_resolves_to_source_or_its_parent(spark, tmp_path, files):
    feed_path = str(tmp_path / "the feed")
    articles(spark, *map(article, range(20))).repartition(files).write.parquet(
        feed_path
    )
    (tmp_path / "link").symlink_to(feed_path)
    equivalent_paths = [
        feed_path,
        f"{feed_path}/",
        f"file:{feed_path}",
        Location(feed_path),
        f"{feed_path}/../the feed",
        f"{tmp_path}/link",
    ]
    for source in (feed_path, f"{feed_path}/*.parquet", spark.read.parquet(feed_path)):
        for target in [*equivalent_paths, str(tmp_path)]:
            with pytest.raises(ValueError, match="source"):
                run_summaries(spark, source, target)
    assert (
        run_summaries(spark, feed_path, f"{feed_path}-summaries")
        == run_summaries(spark, feed_path, f"{feed_path}-summaries")
        == 20
    )


def test_ingest_rejects_overlapping_source_target_and_rejects_paths(spark, tmp_path):
    source_path = str(tmp_path / "lines")
    output_path = str(tmp_path / "good")
    download_lines(spark, {1: ["bad"]}).write.parquet(source_path)
    for target, rejects in [
        (f"{source_path}/", output_path),
        (output_path, f"{source_path}/"),
        (output_path, f"{output_path}/"),
    ]:
        with pytest.raises(ValueError):
            run_ingest(
                spark, make_refresh_requests_df(spark), source_path, target, rejects
            )
    assert spark.read.parquet(source_path).count() == 1


def test_spread_repartitions_only_when_configured(spark, configure):
    df = spark.range(0, 100, 1, 1)
    assert locations.spread(df) is df
    configure({locations.PARSE_PARTITIONS: 7})
    assert locations.spread(df).rdd.getNumPartitions() == 7


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scope_cleans_up_only_its_own_results(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scope():
        inner_path = HadoopPath(spark, workspace.materialize(outer_df).inputFiles()[0])
        assert inner_path.exists()
    assert not inner_path.exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_temp_folder(
            SimpleNamespace(conf={}, sparkContext=context), "rows"
        )


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = workspace.materialize_with_cleanup(
        spark, lambda: workspace.materialize(spark.range(5)).filter("id > 2")
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert collect_sorted_rows(result_df) == [(3,), (4,)]
