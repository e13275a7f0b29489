import json

import pytest

from bursalens import cli
from bursalens.plans import inputs
from tests.samples import make_bar, bars, collect_sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_lookup_reads_rollup_output(spark, tmp_path, capsys):
    landing_dir, store_dir, report_dir = (
        str(tmp_path / name) for name in ("bars", "store", "report")
    )
    bars(spark, make_bar("AAAA.JK", "2024-02-05", 123)).write.json(landing_dir)
    source = json.dumps({"path": landing_dir, "format": "json"})

    job_args = [
        "roll-up-prices",
        "--source",
        source,
        "--tickers",
        "aaaa.jk",
        "B.JK",
        "--as-of",
        "2024-12-31",
    ]
    cli.main([*job_args, "--target", store_dir, "--output", report_dir])
    assert collect_sorted_rows(spark.read.parquet(report_dir)) == [
        ("AAAA.JK", 1, "ok"),
        ("B.JK", 0, "empty"),
    ]

    cli.main(
        [
            "lookup",
            "--store-dir",
            store_dir,
            "--ticker",
            "aaaa.jk",
            "--interval",
            "monthly",
        ]
    )
    assert "2024-02-01" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["roll-up-prices", "store-price-documents"])
def test_read_commands_print_full_results_for_both_store_types(
    spark, tmp_path, capsys, job
):
    def run_command(*args):
        capsys.readouterr()
        cli.main([*args, "--store-dir", store_dir])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    landing_dir = str(tmp_path / "bars")
    store_dir = str(tmp_path / "store")
    bars(
        spark, *[make_bar("A", f"2024-01-{day:02}", day) for day in range(1, 31)]
    ).write.parquet(landing_dir)
    job_args = [
        job,
        "--source",
        landing_dir,
        "--tickers",
        "A",
        "--as-of",
        "2024-12-31",
        "--target",
        store_dir,
    ]
    with pytest.raises(ValueError, match="source"):
        cli.main([*job_args, "--output", f"{landing_dir}/"])
    with pytest.raises(FileNotFoundError):
        run_command("list-tickers")
    cli.main(job_args)

    series = run_command("lookup", "--ticker", "a", "--interval", "Daily")
    assert [(row["period"], row["Avg_Close"]) for row in series] == [
        (f"2024-01-{n:02}", n) for n in range(1, 31)
    ]
    assert run_command("list-tickers") == [{"ticker": "A"}]
    assert [len(row["data"]) for row in run_command("export-series")] == [30]
    assert [
        (row["point_no"], row["Avg_Open"])
        for row in run_command("chart-lines", "--interval", "yearly")
    ] == [(1, 15.5)]


def test_runs_named_query_and_streaming_job(spark, data_dir, tmp_path, capsys):
    cli.main(["query", "count_by_profitability", "--data-dir", data_dir])
    assert "Untung" in capsys.readouterr().out

    source = inputs.path(data_dir, "price_bars")
    ticker_list_path = inputs.path(data_dir, "ticker_list")
    cli.main(
        [
            "stream-rollups",
            "--source",
            source,
            "--ticker-list",
            ticker_list_path,
            "--target",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() > 0
