"""Assign source files to batches and track the copy progress of each batch."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from carestrata.functions.text import percent_decode
from carestrata.operators.ranking import GlobalOrdering, systematic_sample_positions
from carestrata.operators.relational import (
    aggregate,
    extend,
    lookup_unskewed,
    project,
    union_all,
)

BATCHES = range(1, 6)
SAMPLE_SIZE = 50

# File name prefixes that identify reference data.
REFERENCE_PREFIXES = ("hospitalInformation", "practitionerInformation")

LANDED = "landed"
WRONG_SIZE = "wrong_size"
MISSING = "missing"
# Derives a planned file's state by comparing its expected length with the landed file_size.
LANDING_STATE = f"CASE file_size = length WHEN true THEN '{LANDED}' WHEN false THEN '{WRONG_SIZE}' ELSE '{MISSING}' END"


def parse_file_listing(listing: DataFrame) -> DataFrame:
    """Deduplicate a listing of percent-encoded paths and return path, decoded file_name and length."""
    files = listing.select("path", "length").distinct()
    return project(
        files,
        "path",
        file_name=percent_decode("substring_index(path, '/', -1)"),
        length="length",
    )


def plan_batches(files: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Deterministically assign each JSON file (path, file_name, length) to a batch.

    The first batch is a pilot: the reference data files, which all other files depend on, and a systematic
    sample ordered by file size. The remaining files are sorted by name and split evenly across the other batches.
    """
    is_reference = " OR ".join(
        f"startswith(file_name, '{prefix}')" for prefix in REFERENCE_PREFIXES
    )
    columns = ("path", "file_name", "length", "is_reference")
    bundles = extend(
        files.filter("endswith(path, '.json')"), is_reference=is_reference
    ).select(*columns)

    by_size = GlobalOrdering(bundles, "length", "file_name", "path")
    is_pilot = f"is_reference OR {by_size.is_at(systematic_sample_positions(by_size.count, sample_size))}"
    by_name = GlobalOrdering(
        by_size.rows.filter(f"NOT ({is_pilot})").select(*columns), "file_name", "path"
    )

    pilot_batch, *main_batches = BATCHES
    batch_size = ceil(by_name.count / len(main_batches))
    batch_offset = " + ".join(
        f"int({by_name.is_at_or_after(i * batch_size)})"
        for i in range(1, len(main_batches))
    )
    pilot_files = project(
        by_size.rows.filter(is_pilot), *columns, batch=str(pilot_batch)
    )
    return pilot_files.union(
        project(by_name.rows, *columns, batch=f"{main_batches[0]} + {batch_offset}")
    )


def with_landing_state(plan: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Add a `state` column by comparing each planned file with `landed_files` (file_name, file_size)."""
    joined = lookup_unskewed(
        plan, landed_files.select("file_name", "file_size"), file_name="file_name"
    )
    return project(joined, *plan.columns, state=LANDING_STATE)


def batch_progress(states: DataFrame) -> DataFrame:
    """Summarize landed and pending files with one row per batch, including empty batches."""
    all_batches = project(
        states.sparkSession.range(BATCHES.start, BATCHES.stop, 1, 1), batch="int(id)"
    )
    progress = aggregate(
        union_all([states, all_batches]),
        "batch",
        files="count(state)",
        megabytes="coalesce(sum(length), 0) / 1e6",
        already_there=f"count_if(state = '{LANDED}')",
        wrong_size=f"count_if(state = '{WRONG_SIZE}')",
        missing=f"count_if(state = '{MISSING}')",
        bytes_to_copy=f"sum(if(state <> '{LANDED}', length, 0))",
    )
    return extend(progress, complete="files = already_there")
