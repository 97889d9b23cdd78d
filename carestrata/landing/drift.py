"""Detect violations of the landing directory's write-once policy.

The loader tracks files by name rather than content, so it misses overwritten files and reloads renamed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.text import sha256
from carestrata.operators.relational import aggregate, lookup, project


def compute_fingerprints(files: DataFrame) -> DataFrame:
    """Return file_name, file_size and text_sha256, so files can be compared without shuffling their contents."""
    return project(
        files,
        "file_name",
        file_size="bigint(octet_length(content))",
        text_sha256=sha256("content"),
    )


def find_drift(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Return the files in `current` whose checksum differs from `loaded`; both come from `compute_fingerprints`.

    A null checksum in `current` marks a deleted file. `drift` is 'deleted', 'overwritten', 'copy' (a new
    name for content already loaded as `same_as`) or 'new'.
    """
    baseline = project(
        loaded, "file_name", loaded_size="file_size", loaded_sha256="text_sha256"
    )
    changed = current.join(baseline, "file_name", "left").filter(
        "NOT text_sha256 <=> loaded_sha256"
    )
    originals = aggregate(loaded, "text_sha256", original="min(file_name)")
    return project(
        lookup(changed, originals, text_sha256="text_sha256"),
        "file_name",
        drift=(
            "CASE WHEN text_sha256 IS NULL THEN 'deleted' WHEN loaded_sha256 IS NOT NULL THEN 'overwritten'"
            " WHEN original IS NOT NULL THEN 'copy' ELSE 'new' END"
        ),
        same_as="if(loaded_sha256 IS NULL, original, NULL)",
        loaded_size="loaded_size",
        folder_size="file_size",
    )


def find_folder_drift(loaded: DataFrame, folder_files: DataFrame) -> DataFrame:
    """Run `find_drift` against a full snapshot of the landing directory, treating absent files as deleted."""
    return find_drift(
        loaded,
        compute_fingerprints(folder_files).join(
            loaded.select("file_name"), "file_name", "full_outer"
        ),
    )
