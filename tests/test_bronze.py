"""Tests for exactly-once ingestion of landing files into the bronze table."""

from __future__ import annotations

import os

import pytest

from carestrata import tasks
from carestrata.gold.statistics import compute_load_statistics
from carestrata.landing.drift import find_folder_drift
from carestrata.sources.folders import list_folder, read_folder
from carestrata.streaming.bronze import TABLE, BronzeTable
from tests.builders import bundle, write_landing_files
from tests.comparison import sort_rows, collect_sorted_rows
from tests.crashes import crash_at_commit


@pytest.fixture
def bronze(spark, tmp_path) -> BronzeTable:
    return BronzeTable(spark, str(tmp_path / "bronze"))


def test_loads_malformed_empty_late_and_unusually_named_files_exactly_once(
    bronze, tmp_path
):
    initial_files = {
        "good é𠮷+ (1),%41.json": bundle([]),
        "bad.json": "not json\r\n",
        "empty.json": "",
        "_hidden.json": "{}",
    }
    initial_files |= {f"odd{char}name.json": char for char in "[]{}*?\\:"}
    initial_files |= {
        ".c.JSON": bundle([]),
        ".d": bundle([]),
        "_SUCCESS": bundle([]),
        ".x.partial": bundle([]),
    }
    landing_dir = write_landing_files(tmp_path / "landing", initial_files)
    bronze.load(landing_dir)
    write_landing_files(tmp_path / "landing", {"late.json": "[]"})
    os.utime(f"{landing_dir}/late.json", (86_400, 86_400))
    snapshot = bronze.load(landing_dir)

    expected = [(name, 1, text) for name, text in initial_files.items()] + [
        ("late.json", 2, "[]")
    ]
    assert collect_sorted_rows(
        snapshot[TABLE].select("file_name", "delivery", "content")
    ) == sort_rows(expected)
    assert snapshot.tables[TABLE].counts == {"rows": 17, "is_bundle": 12}
    assert bronze.load(landing_dir).number == snapshot.number


def test_files_are_tracked_by_name_and_audit_detects_drift(spark, bronze, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a.json": "1", "b.json": "2", "filled.json": "", "emptied.json": "3"},
    )
    bronze_df = bronze.load(landing_dir)[TABLE]
    os.rename(f"{landing_dir}/a.json", f"{landing_dir}/a again.json")
    write_landing_files(
        tmp_path / "landing", {"b.json": "9", "filled.json": "4", "emptied.json": ""}
    )

    assert collect_sorted_rows(
        find_folder_drift(bronze_df, read_folder(spark, landing_dir)).select(
            "file_name", "drift", "same_as"
        )
    ) == [
        ("a again.json", "copy", "a.json"),
        ("a.json", "deleted", None),
        *(
            (name, "overwritten", None)
            for name in ("b.json", "emptied.json", "filled.json")
        ),
    ]
    content_by_name = dict(
        collect_sorted_rows(
            bronze.load(landing_dir)[TABLE].select("file_name", "content")
        )
    )
    assert content_by_name == {
        "a.json": "1",
        "a again.json": "1",
        "b.json": "2",
        "filled.json": "",
        "emptied.json": "3",
    }


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_restart_does_not_lose_or_duplicate_files(bronze, tmp_path, after):
    landing_dir = write_landing_files(
        tmp_path / "landing", {"a.json": "1", "empty.json": ""}
    )
    with crash_at_commit(after=after):
        bronze.load(landing_dir)
    assert collect_sorted_rows(
        bronze.load(landing_dir)[TABLE].select("file_name", "delivery")
    ) == [("a.json", 1), ("empty.json", 1)]


def test_loads_multiple_landing_folders_into_one_table(bronze, tmp_path):
    first_dir, second_dir = (
        write_landing_files(tmp_path / name, {f"{name}.json": "1"}) for name in "ab"
    )
    for folder in (first_dir, second_dir, f"file:{first_dir}/"):
        snapshot = bronze.load(folder)
    assert collect_sorted_rows(snapshot[TABLE].select("file_name", "delivery")) == [
        ("a.json", 1),
        ("b.json", 2),
    ]


def test_large_delivery_is_split_across_commits(bronze, tmp_path, monkeypatch):
    monkeypatch.setattr("carestrata.sources.feed.BATCH_BYTES_PER_CORE", 25)
    content = "x" * 10 * bronze.spark.sparkContext.defaultParallelism
    snapshot = bronze.load(
        write_landing_files(
            tmp_path / "landing", {f"{i}.json": content for i in range(5)}
        )
    )
    assert sorted(snapshot.tables[TABLE].parts.values()) == [1, 2, 2]
    assert collect_sorted_rows(snapshot[TABLE].select("file_name", "delivery")) == [
        (f"{i}.json", 1) for i in range(5)
    ]


def test_empty_folder_produces_empty_table(bronze, tmp_path):
    assert (
        bronze.load(write_landing_files(tmp_path / "landing", {}))[TABLE].count() == 0
    )


def test_listing_skips_and_counts_metadata_and_temp_files(spark, tmp_path):
    (tmp_path / "subfolder").mkdir()
    files = {
        "a.json": "12",
        ".a.json.crc": "x",
        f".{'0' * 32}.partial": "x",
        "_SUCCESS": "",
    }
    listing = list_folder(spark, write_landing_files(tmp_path, files))
    assert (listing.count, listing.total_bytes, listing.skipped) == (1, 2, 3)


def test_listing_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "_LISTING_BATCH_ROWS", 2)
    pages = tasks.list_names(
        write_landing_files(tmp_path, dict.fromkeys("abcde", "")), iter([])
    )
    assert [len(page) for page in pages] == [2, 2, 1]


def test_resumed_load_is_counted_once_in_statistics(bronze, tmp_path, monkeypatch):
    monkeypatch.setattr("carestrata.sources.feed.BATCH_BYTES_PER_CORE", 1)
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a.json": bundle([{}]).ljust(25_000), "b.json": " " * 25_000},
    )
    with crash_at_commit(after=True):
        bronze.load(landing_dir)
    for _ in range(2):
        first_load_stats = collect_sorted_rows(
            compute_load_statistics(bronze.load(landing_dir)[TABLE])
        )
    stats_df = compute_load_statistics(
        bronze.load(
            write_landing_files(tmp_path / "landing", {"c.json": ""}), delivery=9
        )[TABLE]
    )
    assert collect_sorted_rows(stats_df.drop("loaded_at")) == [
        (1, 2, 1, 0.1),
        (2, 1, None, 0.0),
    ]
    assert collect_sorted_rows(stats_df)[:1] == first_load_stats
