"""Tests for the command-line interface."""

import pytest

from coursemill import cli
from coursemill.plans.warehouse.catalog import Warehouse
from tests.support import DAY_1, assert_rows_equal


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_passes_options_to_job_and_writes_output(spark, odd_data, folder, tmp_path):
    output_path = str(tmp_path / "saved")
    options = ["--folder", folder, "--load-date", str(DAY_1), "--output", output_path]
    cli.main(["dds_units", odd_data, *options])
    table = Warehouse(spark, folder)["dds_units"]
    assert table.loads() == [str(DAY_1)]
    assert_rows_equal(spark.read.parquet(output_path), table.read())


def test_prints_result_when_output_path_is_omitted(odd_data, capsys):
    cli.main(["mart_unmarked_count", odd_data, "--intake", "1999"])
    assert capsys.readouterr().out.split()[1:5:3] == ["|unmarked_codes|", "0|"]


def test_help_lists_jobs_but_no_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "warehouse_refresh" in help_text and "stream_fetch_health" in help_text
    assert "crawl_histories" not in help_text
