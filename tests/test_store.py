"""Tests for versioned tables and scratch space."""

from __future__ import annotations

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from carestrata.session import scratch_folder, settings, shared_folder
from carestrata.sources.store import PendingVersion, TableWriteSpec, TableStore


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "a store é"))


def test_readers_see_only_committed_and_published_data(spark, store):
    draft = store.draft()
    draft.replace("numbers", spark.range(3))
    assert "numbers" not in store.latest()
    first_version = draft.commit()

    draft = store.draft()
    draft.replace("numbers", spark.range(5))
    draft.commit(publish=False)
    store.draft().replace("numbers", spark.range(7))

    assert [
        version["numbers"].count()
        for version in (first_version, store.published(), store.latest())
    ] == [3, 3, 5]


def test_only_superseded_and_orphaned_parts_are_unused(spark, store):
    def write_draft() -> tuple[PendingVersion, str]:
        draft = store.draft()
        draft.replace("numbers", spark.range(1))
        return draft, f"{store.root}/numbers/{min(draft.tables['numbers'].parts)}"

    _, orphaned_path = write_draft()
    first_draft, superseded_path = write_draft()
    first_draft.commit()
    write_draft()[0].commit()
    write_draft()[0].commit(publish=False)
    write_draft()
    assert store.unused_folders() == sorted([orphaned_path, superseded_path])
    assert store.unused_folders(first_draft) == [orphaned_path]


def test_appends_accumulate_counts_and_support_incremental_reads(spark, store):
    write_spec = TableWriteSpec(counters={"large": "id > 2"}, partition_by=["parity"])
    versions = []
    for start, end in ((0, 4), (4, 4), (4, 6)):
        draft = store.draft()
        draft.append(
            "numbers",
            spark.range(start, end).selectExpr("id", "string(id % 2) AS parity"),
            write_spec,
        )
        versions.append(draft.commit())
    assert store.latest().tables["numbers"].counts == {"rows": 6, "large": 3}
    assert versions[2]["numbers"].columns == ["id", "parity"]
    assert [
        version.added_since(versions[0])["numbers"].count() for version in versions
    ] == [0, 0, 2]


def test_compacting_small_parts_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr("carestrata.sources.store.MAX_PARTS", 3)
    draft = store.draft()
    for start, end in ((0, 9), (9, 10), (10, 15), (15, 17)):
        draft.append("numbers", spark.range(start, end))
    draft.merge_small_parts()
    assert sorted(draft.tables["numbers"].parts.values()) == [3, 5, 9]
    assert sorted(row.id for row in draft.commit()["numbers"].collect()) == list(
        range(17)
    )


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, store):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")

    draft = store.draft()
    draft.replace(
        "numbers", spark.range(0, 50_000, 1, 2).mapInArrow(fail_once, "id bigint")
    )
    assert draft.row_count("numbers") == draft["numbers"].count() == 50_000


def test_latest_returns_most_recent_version(store):
    for number in range(1, 19):
        store.draft().commit(number=number)
        assert store.latest().facts == {"number": number}


def test_concurrent_writer_cannot_overwrite_commit(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_draft.commit(writer="second")
    assert store.latest().facts == {"writer": "first"}


def test_conf_override_persists_until_last_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as second_job:
        with settings(spark, {key: "3"}):
            second_job.enter_context(settings(spark, {key: "3"}))
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None


def _mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_folder_uses_cluster_checkpoint_dir():
    session = _mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster.example/shared/"}
    )
    assert scratch_folder(session, "x").startswith(
        "hdfs://cluster.example/shared/carestrata/x-"
    )


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_mock_cluster_session({}))
