"""Tests for the forecasting pipeline and the CLI."""

import pytest

from shelfcast import cli
from shelfcast.plans.report import SECTIONS, assemble_final_report
from tests.support import read_json, collect_sorted_tuples


def test_cli_runs_job(spark, small_data, tmp_path, capsys):
    cli.main(
        ["recent_orders", small_data, "--count", "2", "--save", f"{tmp_path}/result"]
    )
    assert "order_id" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2
