"""End-to-end CLI tests, from CSV input to the warehouse and BI outputs."""

import re
import shlex

import pytest

from tests.support import assert_rows, data_dir, create_feed_df, make_feed_record
from tillhouse.cli import COMMANDS, main
from tillhouse.lake.bronze import HEADER
from tillhouse.lake.queries import dim_product
from tillhouse.sources.csv_files import read_csv

EXPORT_CSV = f"""{HEADER}
100,A,MUG,2,15/03/2024 10:30,1.5,7,Norvale
101,B,,400,16/04/2024 11:00,3,8,Ostria
"""


@pytest.fixture
def run(spark, tmp_path):
    """Write a sample CSV export and return a CLI runner that expands ~ to `tmp_path`."""
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "march.csv").write_text(EXPORT_CSV)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_verify_headers_detects_reordered_columns(run, tmp_path, capsys):
    assert run("verify-headers --source ~/exports") == 0
    reordered_csv = EXPORT_CSV.replace(
        "StockCode,Description", '"Description",StockCode'
    )
    (tmp_path / "exports" / "april.csv").write_text(f"\n{reordered_csv}")
    assert run("verify-headers --source ~/exports") == 1
    assert "april.csv\treordered\t\tStockCode,Description\t0" in capsys.readouterr().out


def test_query_output_is_not_truncated(spark, run, capsys):
    assert run(f"query dim_product --data {data_dir('sf0.001')}") == 0
    row_count = dim_product(spark, data_dir("sf0.001")).count()
    assert len(capsys.readouterr().out.splitlines()) == 1 + row_count > 101


def test_feed_commands_populate_bronze_silver_and_gold(spark, run, tmp_path):
    create_feed_df(spark, [make_feed_record(1)]).write.parquet(str(tmp_path / "feed"))
    assert (
        run("land-feed --source ~/feed --checkpoint ~/landing --bronze ~/bronze") == 0
    )
    assert (
        run(
            "follow --source ~/feed --checkpoint ~/lake --silver ~/silver --gold ~/gold"
        )
        == 0
    )
    assert run("monitor --source ~/feed --checkpoint ~/monitors --gold ~/gold") == 0
    gold_tables = [
        "dim_date",
        "fact_sales",
        "customer_metrics",
        "hourly_sales",
        "feed_quality",
    ]
    for table in ["bronze", "silver", *(f"gold/{name}" for name in gold_tables)]:
        assert spark.read.parquet(str(tmp_path / table)).count() == 1


def test_explore_and_fill_accept_csv_input(spark, run, tmp_path, capsys):
    assert run("explore --source ~/exports --source-format csv --output ~/report") == 0
    assert "quantity_correlation" in capsys.readouterr().out
    assert run("fill --source ~/exports --source-format csv --output ~/filled") == 0
    assert_rows(
        read_csv(spark, str(tmp_path / "filled")).select("Description"), [("MUG",)] * 2
    )


def test_failed_stage_exits_nonzero_and_logs_cause(run, caplog):
    assert run("rebuild --bronze ~/absent --silver ~/silver --gold ~/gold") == 1
    assert "rebuild failed: [PATH_NOT_FOUND]" in caplog.text


@pytest.mark.parametrize("output", ["~", "~/exports/", "~/other/../exports"])
def test_command_refuses_to_overwrite_input(run, tmp_path, caplog, output):
    assert run(f"fill --source ~/exports --source-format csv --output {output}") == 1
    assert "--source must lie outside --output" in caplog.text
    assert (tmp_path / "exports" / "march.csv").read_text() == EXPORT_CSV


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
