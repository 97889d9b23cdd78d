"""Exactly-once ingestion of files from a landing folder into the bronze table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import DEFAULT_LABEL, get_storage_layout
from carestrata.operators.relational import extend, union_all
from carestrata.session import scratch_folder
from carestrata.silver.entries import bronze_rows
from carestrata.sources.folders import list_folder
from carestrata.sources.paths import SharedPath
from carestrata.sources.store import PendingVersion, TableStore, Version

log = logging.getLogger(__name__)

TABLE = "bronze_bundles"
SET_ASIDE = "set_aside_files"


class BronzeTable:
    """The append-only table of raw files. Invalid files are retained and counted for auditing.

    Files are identified by name: overwriting one has no effect, and renaming one ingests it again. The table
    itself tracks ingested names, so a load interrupted at any point resumes with the remaining files.
    Multiple landing folders are supported as long as file names are unique across them.

    The "generation" fact changes whenever files are removed from the table, which invalidates all derived data.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, label: str = DEFAULT_LABEL
    ):
        self.spark = spark
        self.store = TableStore(spark, root, owner="bronze")
        self._label = label

    def load(self, landing_path: str, delivery: int | None = None) -> Version:
        """List the landing folder once, ingest any new files, and stop.

        Files are tagged with `delivery` (by default the next one) and a load_number that advances only when a
        load finds new files. The "landed" fact records each folder's file count as of its last listing.
        """
        previous = self.store.latest()
        if delivery is None:
            delivery = previous.facts.get("finished_delivery", 0) + 1
        marks = {
            "delivery": delivery,
            "load_number": previous.facts.get("finished_load", 0) + 1,
        }
        listing = list_folder(self.spark, landing_path)
        ingested_dfs = [
            previous[name].select("file_name")
            for name in (TABLE, SET_ASIDE)
            if previous.row_count(name)
        ]
        new_files = (
            listing.without(union_all(ingested_dfs)) if ingested_dfs else listing
        )
        log.info(
            "%s: %d files, %d new; %d of bookkeeping skipped",
            landing_path,
            listing.count,
            new_files.count,
            listing.skipped,
        )

        def commit_batch(files: DataFrame, _: int) -> None:
            batch_draft = self.store.draft()
            self._append(files, batch_draft, **marks)
            batch_draft.commit(**marks, loads_folders=True)

        if new_files.count:
            writer = (
                new_files.stream()
                .writeStream.foreachBatch(commit_batch)
                .trigger(availableNow=True)
            )
            writer.start(
                checkpointLocation=scratch_folder(self.spark, "load")
            ).awaitTermination()

        draft = self.store.draft()
        if TABLE not in draft:
            self._append(new_files.read(), draft, **marks)
        progress = {
            "finished_delivery": draft.facts.get("delivery", 0),
            "finished_load": draft.facts.get("load_number", 0),
            "landed": draft.facts.get("landed", {})
            | {SharedPath(self.spark, landing_path).qualified(): listing.count},
        }
        return (
            self.store.latest()
            if progress.items() <= draft.facts.items()
            else draft.commit(**progress)
        )

    def replace_with(self, files: DataFrame) -> Version:
        """Run a full refresh from `files` (file_name, delivery, modified_at, content).

        Raises PermissionError if files were loaded from a folder, because this table may be their only copy.
        """
        if self.store.published().facts.get("loads_folders"):
            raise PermissionError(
                f"{self.store.root} holds files loaded from a folder; choose another place"
            )
        draft = self.store.draft(empty=True)
        self._append(files, draft, load_number=1)
        return draft.commit(generation=draft.number, load_number=1, finished_load=1)

    def start_over(self) -> None:
        """Reset ingestion state, including quarantined files. Nothing is deleted; earlier versions stay readable."""
        draft = self.store.draft(empty=True)
        draft.commit(publish=False, generation=draft.number)

    def set_aside(self, reasons: DataFrame) -> Version:
        """Quarantine the files in `reasons`: move them to `SET_ASIDE` with their raw text and `reasons` columns."""
        draft = self.store.draft()
        bronze_df = draft[TABLE]
        draft.append(
            SET_ASIDE,
            bronze_df.join(reasons, "file_name"),
            get_storage_layout(SET_ASIDE, self._label),
        )
        draft.replace(
            TABLE,
            bronze_df.join(reasons, "file_name", "left_anti"),
            get_storage_layout(TABLE, self._label),
        )
        return draft.commit(generation=draft.number)

    def _append(self, files: DataFrame, draft: PendingVersion, **marks: int) -> None:
        tagged_df = extend(files, **{name: str(value) for name, value in marks.items()})
        bronze_df = bronze_rows(
            tagged_df.select(
                "file_name", "delivery", "load_number", "modified_at", "content"
            )
        )
        draft.append(TABLE, bronze_df, get_storage_layout(TABLE, self._label))
