"""Tests for CLI commands that operate on folders and feeds. Commands that need a warehouse are tested separately."""

from __future__ import annotations

import json
import os

import pytest

from carestrata.cli import main
from carestrata.streaming.upsert import CurrentRecords
from tests import builders as build


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    return build.write_landing_files(
        tmp_path_factory.mktemp("source"), build.valid_files("a", "b")
    )


def test_copy_reports_file_counts(source, tmp_path, capsys):
    command = ["copy", "--source", source, "--landing", str(tmp_path), "--batch", "1"]
    assert main([*command, "--plan-only"]) == 0
    assert "3 to copy, 0 already there" in capsys.readouterr().out and not os.listdir(
        tmp_path
    )
    assert main(command) == 0
    assert "3 copied" in capsys.readouterr().out and sorted(
        os.listdir(tmp_path)
    ) == sorted(os.listdir(source))


def test_profile_prints_report_path(source, tmp_path, capsys):
    assert main(["profile", "--source", source, "--output", str(tmp_path)]) == 0
    with open(capsys.readouterr().out.strip(), encoding="utf-8") as report_file:
        bundle_types = json.load(report_file)["bundle_types"]
    assert bundle_types == [
        {"bundle_type": "transaction", "files": 2},
        {"bundle_type": "batch", "files": 1},
    ]


def test_sample_respects_size_option(source, tmp_path):
    assert (
        main(["sample", "--source", source, "--output", str(tmp_path), "--size", "1"])
        == 0
    )
    assert os.listdir(tmp_path) == ["hospitalInformation1.json"]


def test_stream_processes_available_data_and_exits(
    spark, odd_feed, expected_of_odd, tmp_path
):
    assert (
        main(
            ["stream", "current_records", "--data", odd_feed, "--output", str(tmp_path)]
        )
        == 0
    )
    assert (
        CurrentRecords(spark, str(tmp_path)).read().count()
        == expected_of_odd["upsert_corrected_records"].num_rows
    )


def test_job_forwards_options(spark, odd_feed, capsys):
    assert (
        main(
            [
                "job",
                "report_vital_trend",
                "--data",
                odd_feed,
                "--measure",
                "Diastolic BP",
            ]
        )
        == 0
    )
    assert "80.0" in capsys.readouterr().out
