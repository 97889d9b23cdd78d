"""Scheduled backfill job: copy, load and validate each batch until the source is fully ingested."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from carestrata.gold.vocabulary import DEFAULT_AS_OF
from carestrata.landing.copy import copy_batch, plan_folder_batches
from carestrata.landing.plan import BATCHES
from carestrata.operators.relational import create_local_df
from carestrata.plans.medallion import Warehouse
from carestrata.sources.paths import SharedPath
from carestrata.sources.store import TableStore

_JOURNAL_SCHEMA = (
    "batch int, batch_files bigint, batch_bytes bigint, landed_files bigint, loaded_files bigint,"
    " loaded_records bigint, gate_passed boolean"
)


class LoadMismatchError(RuntimeError):
    """Raised when the file counts of the raw table and the landing folder differ."""


def backfill(
    warehouse: Warehouse,
    source_dir: str,
    landing_dir: str,
    as_of: date = DEFAULT_AS_OF,
    last_batch: int = BATCHES[-1],
) -> DataFrame:
    """Process batches up to and including `last_batch`, and return one row per batch completed so far.

    The batch plan is computed once and persisted, and completed batches are recorded in a journal, so a restart
    resumes at the first incomplete batch. A failed quality gate blocks publication, but not later batches.
    """
    spark = warehouse.spark
    journal = TableStore(spark, f"{warehouse.root}/backfill")
    state = journal.latest()
    if "plan" not in state:
        draft = journal.draft()
        draft.replace("plan", plan_folder_batches(spark, source_dir))
        state = draft.commit(finished=[])
    SharedPath(spark, landing_dir).make_folder()

    for batch in BATCHES[len(state.facts["finished"]) : last_batch]:
        copy_result = copy_batch(state["plan"], batch, source_dir, landing_dir)
        bronze = warehouse.bronze.load(landing_dir, delivery=batch)
        loaded_count = sum(map(bronze.row_count, bronze))
        landed_count = sum(bronze.facts["landed"].values())
        if loaded_count != landed_count:
            raise LoadMismatchError(
                f"After batch {batch}, {landed_count} files have landed but {loaded_count} are loaded"
            )
        build_result = warehouse.build(as_of)
        journal_entry = {
            "batch": batch,
            "batch_files": copy_result.copied + copy_result.skipped,
            "batch_bytes": copy_result.batch_bytes,
            "landed_files": landed_count,
            "loaded_files": loaded_count,
            "loaded_records": build_result.built.row_count("silver_entries"),
            "gate_passed": build_result.gate_passed,
        }
        state = journal.draft().commit(
            finished=[*state.facts["finished"], journal_entry]
        )
    return create_local_df(spark, state.facts["finished"], _JOURNAL_SCHEMA)
