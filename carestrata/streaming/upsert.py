"""A merge-on-read table of current records, where a correction sent in a new file supersedes the older version.

Record IDs are random, so every load touches every part of the table, and even looking up a load's IDs would
require a full scan. A merge therefore only appends rows, and readers filter out superseded versions. Each
time the table doubles in size, it is compacted if the fraction of superseded rows exceeds a threshold.
This keeps the amortized cost per merged row constant, regardless of history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.functions.sql import named_struct
from carestrata.functions.text import sha256
from carestrata.operators.relational import LOAD_ORDER, aggregate, extend, lookup
from carestrata.session import scratch_table
from carestrata.sources.store import PendingVersion, TableStore, Version

RECORDS, QUARANTINE = "records", "quarantine"
KEY = ["resource_type", "resource_id"]

_HAS_KEY = "resource_type IS NOT NULL AND resource_id IS NOT NULL"
_ENTRY_KEY = ["file_name", "entry_index"]
_DERIVED_COLUMNS = {
    "first_loaded_at": "loaded_at",
    "resource_sha256": sha256("resource"),
}
_COMPACTION_THRESHOLD = 0.25


class CurrentRecords:
    """A table holding the latest version of every merged record. Each load is committed atomically."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.store = TableStore(spark, root)

    def merge(self, entries: DataFrame) -> None:
        """Upsert one load. The operation is idempotent and independent of merge order."""
        draft = self.store.draft()
        merge_load(entries, draft)
        draft.commit()

    def read(self) -> DataFrame:
        """Return one row per record, with its payload, payload hash and first load time."""
        tables = self.store.published()
        return _get_current_records(tables, _get_multi_version_records(tables)).drop(
            "row_id"
        )

    def quarantined(self) -> DataFrame:
        """Return the entries quarantined for a missing resource type or ID."""
        return self.store.published()[QUARANTINE].dropDuplicates(_ENTRY_KEY)


def merge_load(entries: DataFrame, draft: PendingVersion) -> None:
    """Merge one load, scanning `entries` only once. Also used as a micro-batch handler."""
    base_version = draft.store.latest()
    row_id = named_struct(
        merge=str(draft.number), number="monotonically_increasing_id()"
    )
    draft.append(RECORDS, extend(entries, **_DERIVED_COLUMNS, row_id=row_id))
    draft.append(
        QUARANTINE,
        draft.added_since(base_version)[RECORDS]
        .filter(f"NOT ({_HAS_KEY})")
        .select(*entries.columns),
    )

    row_count = draft.row_count(RECORDS)
    if row_count > 2 * draft.facts.setdefault("rows_when_tidied", row_count):
        corrections = _get_multi_version_records(draft)
        if (
            aggregate(corrections, replaced="sum(versions - 1)").first().replaced or 0
        ) > _COMPACTION_THRESHOLD * row_count:
            draft.replace(RECORDS, _get_current_records(draft, corrections))
        draft.facts["rows_when_tidied"] = draft.row_count(RECORDS)


def split_by_load_time(entries: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a backlog of entries into at most `max_batches` equal-width loaded_at ranges, oldest first."""
    bounds = aggregate(
        entries, first="unix_micros(min(loaded_at))", last="unix_micros(max(loaded_at))"
    ).first()
    if bounds.first is None:
        return [entries]
    width_micros = (bounds.last - bounds.first) // max_batches + 1
    return [
        entries.filter(
            f"loaded_at >= timestamp_micros({start}) AND loaded_at < timestamp_micros({start + width_micros})"
        )
        for start in range(bounds.first, bounds.last + 1, width_micros)
    ]


def _get_multi_version_records(tables: Version) -> DataFrame:
    """Materialize the few keys with multiple versions, so Spark knows their size and can avoid shuffling payloads."""
    version_stats = aggregate(
        tables[RECORDS].filter(_HAS_KEY),
        *KEY,
        current_row=f"max_by(row_id, struct({', '.join(LOAD_ORDER)}, row_id))",
        earliest="min(first_loaded_at)",
        versions="count(*)",
    )
    return scratch_table(version_stats.filter("versions > 1"), "corrections")


def _get_current_records(tables: Version, corrections: DataFrame) -> DataFrame:
    history = tables[RECORDS].filter(_HAS_KEY)
    current = lookup(history, corrections, **{name: name for name in KEY}).filter(
        "coalesce(row_id = current_row, true)"
    )
    return extend(
        current, first_loaded_at="coalesce(earliest, first_loaded_at)"
    ).select(*history.columns)
