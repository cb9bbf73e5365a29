"""End-to-end CLI tests, from writing extracts to querying the views with SQL."""

import json

import pytest

from hazemill.cli import main
from hazemill.storage.warehouse import Warehouse
from tests.networks import HEADER, make_csv_line


def test_pipeline_stages_run_individually(spark, awkward_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert main(["init", *warehouse_args]) == 0
    assert main(["transform-raw", *warehouse_args]) == 1
    assert (
        main(
            ["write-extract", "--data", awkward_dir, "--date", "never", *warehouse_args]
        )
        == 1
    )
    assert (
        main(
            [
                "write-extract",
                "--data",
                awkward_dir,
                "--date",
                "2025-11-15",
                *warehouse_args,
            ]
        )
        == 0
    )
    landing_args = ["--landing", f"{tmp_path}/exports/csv/extract"]
    assert main(["load-raw", "--strict", *landing_args, *warehouse_args]) == 0
    assert main(["transform-raw", "--rules", "scheduled", *warehouse_args]) == 0
    assert main(["validate-layers", "--strict", *warehouse_args]) == 0
    statement = "select 'hours: ' || count(*) from hourly_patterns_scheduled"
    assert main(["sql", "--statement", statement, *warehouse_args]) == 0
    assert "hours: 24" in capsys.readouterr().out


def test_lists_and_exports_query(spark, awkward_dir, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert "kpi_cards: The six headline cards" in capsys.readouterr().out
    output_args = ["--output", str(tmp_path), "--output-format", "json"]
    assert (
        main(["query", "--name", "kpi_cards", "--data", awkward_dir, *output_args]) == 0
    )
    [file] = tmp_path.glob("kpi_cards/part-*")
    assert len(json.loads(file.read_text())) == 6


def test_stream_requires_its_input_tables(spark, awkward_dir, tmp_path):
    (tmp_path / "in").mkdir()
    path_args = ["--landing", f"{tmp_path}/in", "--warehouse", str(tmp_path)]
    command = ["stream", "--job", "rolling", *path_args]
    assert main(command) == 1
    assert main([*command, "--data", awkward_dir]) == 0


def test_forecast_uses_saved_models(spark, awkward_dir, tmp_path):
    path_args = ["--data", awkward_dir, "--warehouse", str(tmp_path)]
    assert main(["forecast", "--day", "2025-11-19", *path_args]) == 1
    assert main(["train", "--before", "2025-11-15", *path_args]) == 0
    assert main(["forecast", "--day", "2025-11-19", *path_args]) == 0
    station_count = spark.read.parquet(f"{tmp_path}/tables/day_warning").count()
    assert (
        spark.read.parquet(f"{tmp_path}/tables/hourly_forecast").count()
        == 24 * station_count
        > 0
    )
    for command, table in ("estimate-gaps", "gap_estimates"), (
        "classify-stations",
        "predicted_types",
    ):
        assert main([command, *path_args]) == 0
        df = spark.read.parquet(f"{tmp_path}/tables/{table}").drop("stored_in")
        assert df.count() == df.dropna(subset=df.columns[-1]).count() > 0


def test_streamed_merged_and_corrected_rows_reach_analytics_layer(
    spark, awkward_dir, tmp_path
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    data_args = ["--data", awkward_dir]
    for station in ("LOADED", "STREAMED"):
        (tmp_path / station).mkdir()
        (tmp_path / station / "one.csv").write_text(
            f"date,{HEADER}\nnever,{make_csv_line(station)}"
        )
    assert (
        main(
            ["load-raw", "--infer", "--landing", f"{tmp_path}/LOADED", *warehouse_args]
        )
        == 0
    )
    assert main(["apply-corrections", *data_args, *warehouse_args]) == 0
    assert main(["transform-raw", "--rules", "scheduled", *warehouse_args]) == 0
    assert (
        main(
            [
                "stream",
                "--job",
                "extracts",
                "--landing",
                f"{tmp_path}/STREAMED",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["validate-layers", "--strict", *warehouse_args]) == 1
    for command in (
        ["add-messages", *data_args],
        ["merge-deliveries", *data_args],
        ["transform-raw"],
    ):
        assert main([*command, *warehouse_args]) == 0
    assert main(["validate-layers", "--strict", *warehouse_args]) == 0
    enriched_df = Warehouse(spark, str(tmp_path)).table("enriched_readings").read()
    assert {"LOADED", "STREAMED"} < {
        row[0] for row in enriched_df.select("station_id").collect()
    }


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("quarantine", "quarantined_readings"),
        ("resample", "hourly_readings"),
        ("merge-deliveries", "landed_readings"),
        ("assure", "assured_record"),
        ("apply-corrections", "corrected_readings"),
        ("refresh-daily", "daily_pm25"),
    ],
)
def test_job_writes_plain_parquet_table(spark, awkward_dir, tmp_path, command, table):
    assert main([command, "--data", awkward_dir, "--warehouse", str(tmp_path)]) == 0
    assert not spark.read.parquet(f"{tmp_path}/tables/{table}").isEmpty()
