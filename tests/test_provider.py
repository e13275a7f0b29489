from datetime import date, datetime

import pytest
from pyspark.sql.functions import unix_seconds

from bursalens.prices import jobs, serving
from bursalens.sources.literals import literal_table
from bursalens.sources.locations import Location
from tests.samples import at, collect_sorted_rows

AMOUNTS = "Open double, High double, Low double, Close double, Volume bigint"
AS_OF = date(2024, 12, 31)


@pytest.mark.parametrize(
    "kind, day",
    [
        ("date", date(2024, 2, 1)),
        ("timestamp", at("2024-02-01")),
        ("timestamp_ntz", datetime(2024, 2, 1, 23)),
        ("string", "2024-02-01 23:00:00"),
        ("string", "2024-01-31T17:00:00Z"),
    ],
)
def test_rollup_job_reads_provider_price_history(spark, tmp_path, kind, day):
    source = str(tmp_path / "history")
    target = str(tmp_path / "store")
    literal_table(
        spark, [(day, 1, 4, 0.5, 2, 9)], f"Date {kind}, {AMOUNTS}"
    ).write.parquet(source)
    assert collect_sorted_rows(
        jobs.run_rollups(spark, source, ["a"], AS_OF, target)
    ) == [("A", 1, "ok")]
    assert collect_sorted_rows(serving.lookup(spark, target, "A", "daily")) == [
        ("A", "daily", date(2024, 2, 1), 1, 2, 4, 0.5, 9)
    ]


@pytest.mark.parametrize(
    "time",
    ["2024-02-01 09:00:00", "2024-02-01 09:00:00+07:00", "2024-02-01 02:00:00+00:00"],
)
def test_landing_job_reads_ticker_partitioned_csv_and_preserves_duplicates(
    spark, tmp_path, time
):
    for ticker in ("a.jk", "B.JK"):
        partition_dir = tmp_path / "histories" / f"ticker={ticker}"
        partition_dir.mkdir(parents=True)
        lines = [
            "Date,Close,Open,High,Low,Volume,Stock Splits",
            *[f"{time},2,NaN,,0,-9,5"] * 2,
        ]
        (partition_dir / "history.csv").write_text("\n".join(lines))
    source = Location(str(tmp_path / "histories"), "csv", {"header": "true"})
    jobs.run_landing(spark, source, str(tmp_path / "bars"), fetched_at=at("2025-01-01"))

    landed_df = spark.read.parquet(str(tmp_path / "bars"))
    landed_df = landed_df.withColumns(
        {name: unix_seconds(name) for name in ("bar_time", "fetched_at")}
    )
    expected_values = (
        at("2024-02-01 09:00").timestamp(),
        None,
        None,
        0,
        2,
        -9,
        None,
        5,
        at("2025-01-01").timestamp(),
    )
    assert (
        collect_sorted_rows(landed_df)
        == [("A.JK", *expected_values)] * 2 + [("B.JK", *expected_values)] * 2
    )


def test_rejects_history_missing_required_column_or_ticker(spark, tmp_path):
    history_df = literal_table(spark, [(AS_OF, 1, 1, 1, 1, 1)], f"Date date, {AMOUNTS}")
    history_df.drop("Close").write.parquet(str(tmp_path / "history"))
    with pytest.raises(ValueError, match="lacks Close"):
        jobs.run_rollups(
            spark, str(tmp_path / "history"), "A", AS_OF, str(tmp_path / "store")
        )
    with pytest.raises(ValueError, match="one ticker"):
        jobs.run_landing(spark, history_df, str(tmp_path / "bars"))
