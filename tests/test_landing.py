"""Tests for batch planning and copying, using real files."""

from __future__ import annotations

from pathlib import Path

import pytest

from carestrata.landing import copy
from carestrata.landing.copy import (
    IncompleteBatchError,
    copy_batch,
    plan_folder_batches,
)
from carestrata.landing.plan import plan_batches
from carestrata.operators.relational import create_local_df
from carestrata.sources.folders import read_folder, write_files
from carestrata.tasks import ArrowFolder
from tests import builders as build
from tests.comparison import assert_tables_equal, collect_sorted_rows

# Synthetic file contents; one is deliberately invalid UTF-8.
SOURCE_FILES = {
    "é +'[x]%20.json": b"\xff\x00\r\n",
    "empty.json": b"",
    "_hidden.json": b"{}",
    "b.json": b"x" * 3_000_000,
}


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("source")
    for name, content in (SOURCE_FILES | {"notes.txt": b"no bundle"}).items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def plan(spark, source):
    return plan_folder_batches(spark, source)


def test_every_file_is_in_exactly_one_batch(spark):
    names = ["hospitalInformation1", *"jihgfedcba", "practitionerInformation1"]
    listing = [
        {"path": f"/{name}.json", "file_name": name, "length": size}
        for size, name in enumerate(names)
    ]
    plan_df = plan_batches(
        create_local_df(spark, listing, "path string, file_name string, length bigint"),
        sample_size=3,
    )
    batches = {1: [names[0], "g", "c", names[-1]], 2: "ab", 3: "de", 4: "fh", 5: "ij"}
    expected = sorted(
        (batch, name) for batch, batch_files in batches.items() for name in batch_files
    )
    assert collect_sorted_rows(plan_df.select("batch", "file_name")) == expected


def test_plan_only_copies_nothing(plan, source, tmp_path):
    assert (
        copy_batch(plan, 1, source, str(tmp_path / "landing"), plan_only=True).copied
        == 4
    )
    assert read_folder_contents(tmp_path) == {}


def test_copy_preserves_bytes_and_rerun_copies_only_missing_or_truncated_files(
    plan, source, tmp_path
):
    first_run = copy_batch(plan, 1, source, str(tmp_path))
    assert (first_run.copied, first_run.skipped, first_run.batch_bytes) == (
        4,
        0,
        3_000_006,
    )
    assert read_folder_contents(tmp_path) == SOURCE_FILES

    (tmp_path / "b.json").write_bytes(b"x")
    (tmp_path / "empty.json").unlink()
    second_run = copy_batch(plan, 1, source, str(tmp_path))
    assert collect_sorted_rows(
        second_run.files.filter("action = 'copied'").select("file_name")
    ) == [("b.json",), ("empty.json",)]
    assert second_run.skipped == 2 and read_folder_contents(tmp_path) == SOURCE_FILES


def test_incomplete_batch_raises(plan, source, tmp_path, monkeypatch):
    monkeypatch.setattr(copy, "copy_files", lambda *_: None)
    with pytest.raises(IncompleteBatchError, match="4 files of batch 1"):
        copy_batch(plan, 1, source, str(tmp_path))


def test_write_files_and_read_folder_round_trip(spark, tmp_path):
    content_by_name = {
        "a b+é𠮷 {1}*.json": "line\r\nline é\n",
        "empty.json": "",
        ".dot.json": "{}",
        "packed.gz": "plain",
    }
    content_by_name |= {"_a=b.json": "1", "_metadata": "2", "x" * 255: "3"}
    files_df = build.create_dataframe(
        spark, "bundle_files", build.file_rows(content_by_name)
    ).drop("delivery")
    write_files(files_df, f"file:{tmp_path}/new folder")
    (tmp_path / "new folder" / "_SUCCESS").touch()
    assert_tables_equal(read_folder(spark, f"{tmp_path}/new folder"), files_df)


@pytest.mark.parametrize("name", ["../up.json", "/etc/x", "..", ""])
def test_rejects_path_traversal_in_file_names(tmp_path, name):
    with pytest.raises(ValueError):
        ArrowFolder(str(tmp_path)).path_of(name)
