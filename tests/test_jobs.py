"""Tests for the jobs from extract to decision, using the small synthetic loan dataset."""

import json
import shutil
from dataclasses import replace

import pytest

from lendloom import cli


def test_cli_reports_missing_model(spark, small_dir, tmp_path, capsys):
    assert cli.main(["monitor", "--data", small_dir, "--home", str(tmp_path)]) == 1
    assert "no model in" in capsys.readouterr().err


def test_cli_exports_query_to_csv(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "funnel")
    assert (
        cli.main(
            [
                "query",
                "population_funnel",
                "--data",
                small_dir,
                "--out",
                output_path,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert spark.read.csv(output_path, header=True).first().n_loans == "9000"
