"""Copy one planned batch of files to the landing directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carestrata.landing.drift import compute_fingerprints
from carestrata.landing.plan import BATCHES, LANDED, LANDING_STATE, plan_batches
from carestrata.operators.relational import (
    aggregate,
    lookup_unskewed,
    project,
    union_all,
)
from carestrata.session import checkpoint
from carestrata.sources.folders import (
    copy_files,
    describe_files,
    list_folder,
    read_folder,
)

log = logging.getLogger(__name__)


class IncompleteBatchError(RuntimeError):
    """Raised when planned files are missing from the landing directory or have the wrong size."""


@dataclass(frozen=True)
class CopyReport:
    """Summary of a batch copy, or of a dry run in plan-only mode. `files` has batch, file_name and action."""

    copied: int
    skipped: int
    batch_bytes: int
    files: DataFrame


def plan_folder_batches(spark: SparkSession, source: str) -> DataFrame:
    """Build the batch plan for a source directory from its listing, without reading file contents."""
    return plan_batches(
        project(
            list_folder(spark, source).files,
            "file_name",
            path="file_name",
            length="file_size",
        )
    )


def copy_batch(
    plan: DataFrame, batch: int, source: str, landing: str, plan_only: bool = False
) -> CopyReport:
    """Copy one batch of `plan`, skipping files that have already landed with the expected size.

    A rerun therefore resumes an interrupted copy and repairs truncated files. Raises `IncompleteBatchError` if
    the batch is still incomplete after copying. Only this batch's files are looked up in the landing directory.
    """
    if batch not in BATCHES:
        raise ValueError(
            f"There is no batch {batch}; batches run from {BATCHES[0]} to {BATCHES[-1]}"
        )
    batch_files = plan.filter(f"batch = {batch}")

    def get_landing_states() -> DataFrame:
        return project(
            describe_files(batch_files, landing),
            *batch_files.columns,
            state=LANDING_STATE,
        )

    states = checkpoint(get_landing_states())
    is_pending = f"state <> '{LANDED}'"
    totals = aggregate(
        states,
        files="count(*)",
        bytes="coalesce(sum(length), 0)",
        pending=f"count_if({is_pending})",
        pending_bytes=f"sum(if({is_pending}, length, 0))",
    ).first()
    if totals.pending and not plan_only:
        copy_files(
            states.filter(is_pending),
            source,
            landing,
            totals.pending,
            totals.pending_bytes,
        )
        incomplete = aggregate(
            get_landing_states().filter(is_pending),
            files="count(*)",
            example="min(file_name)",
        ).first()
        if incomplete.files:
            raise IncompleteBatchError(
                f"{incomplete.files} files of batch {batch} did not land whole, e.g. {incomplete.example}"
            )

    skipped = totals.files - totals.pending
    log.info(
        "Batch %d: %d %s, %d skipped",
        batch,
        totals.pending,
        "to copy" if plan_only else "copied",
        skipped,
    )
    actions = project(
        states, "batch", "file_name", action=f"if({is_pending}, 'copied', 'skipped')"
    )
    return CopyReport(totals.pending, skipped, totals.bytes, actions)


def build_copy_audit(reports: Sequence[CopyReport], landing: str) -> DataFrame:
    """Build an audit table with one row per run and file: the action taken and the landed file's size and checksum."""
    actions = union_all(
        project(report.files, f"{run} AS run", "*")
        for run, report in enumerate(reports, start=1)
    )
    fingerprints = compute_fingerprints(
        read_folder(actions.sparkSession, landing)
    ).withColumnRenamed("text_sha256", "sha256")
    return lookup_unskewed(actions, fingerprints, file_name="file_name")
