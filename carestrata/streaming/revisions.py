"""Merge-on-read tables for slowly changing rows. Updates are appended, so only the changed rows are written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.operators.relational import aggregate, extend
from carestrata.sources.store import PendingVersion


def upsert_rows(draft: PendingVersion, table_name: str, updates: DataFrame) -> None:
    """Append `updates` as a new revision. On read, each row supersedes earlier rows with the same key."""
    draft.append(table_name, extend(updates, revision=str(draft.number)))


def get_latest_revisions(revisions: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest revision for each key."""
    columns = [name for name in revisions.columns if name != "revision"]
    return aggregate(
        revisions, *key_columns, last=f"max_by(struct({', '.join(columns)}), revision)"
    ).select("last.*")
