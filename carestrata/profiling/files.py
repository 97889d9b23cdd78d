"""File-level profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.sql import literal
from carestrata.landing.plan import SAMPLE_SIZE
from carestrata.operators.ranking import GlobalOrdering, systematic_sample_positions
from carestrata.operators.relational import (
    aggregate,
    extend,
    lookup_unskewed,
    project,
    cross_join_all,
)
from carestrata.session import checkpoint, scratch_table
from carestrata.silver.entries import parse_bundles, record_headers
from carestrata.sources.folders import list_folder, write_files

# Encoding error markers: an undecodable character, and mojibake from decoding a two-byte UTF-8 letter as Latin-1.
_REPLACEMENT_CHARACTER = "\ufffd"
_MISREAD_FIRST_BYTE = "\u00c3"
_MISREAD_SECOND_BYTE = r"[\x80-\xBF]"

# Patient files are named given_family_id.json.
NON_PATIENT_NAME = "regexp_count(file_name, '_') < 2"

_SUMMARY_COLUMNS = (
    "files total_bytes min_kb median_kb max_kb transaction_files batch_files other_files non_patient_names"
    " total_entries min_entries median_entries upper_median_entries max_entries"
).split()


def upper_median(column: str) -> str:
    """Return a SQL expression for the median of a count column, taking the larger of two middle values."""
    return f"bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY {column} DESC))"


def file_summary(bundles: DataFrame) -> DataFrame:
    """Summarize file sizes, bundle types and entries per file in one row, with exact medians.

    Spark's median keeps one counter per distinct value. That suits low-cardinality entry counts, but nearly
    every file size is distinct, so the median size is computed with a distributed sort.
    """
    entry_count = "bigint(coalesce(record_count, 0))"
    files = checkpoint(
        project(bundles, "file_name", "file_size", "bundle_type", entries=entry_count)
    )
    totals = aggregate(
        files,
        files="count(*)",
        total_bytes="sum(file_size)",
        min_kb="min(file_size) / 1000",
        max_kb="max(file_size) / 1000",
        transaction_files="count_if(bundle_type = 'transaction')",
        batch_files="count_if(bundle_type = 'batch')",
        other_files="count_if((bundle_type IN ('transaction', 'batch')) IS NOT TRUE)",
        non_patient_names=f"count_if({NON_PATIENT_NAME})",
        total_entries="sum(entries)",
        min_entries="min(entries)",
        median_entries="median(entries)",
        upper_median_entries=upper_median("entries"),
        max_entries="max(entries)",
    )
    median_rows = GlobalOrdering(
        files.select("file_size", "file_name"), "file_size", "file_name"
    ).middle()
    return cross_join_all(
        [totals, aggregate(median_rows, median_kb="avg(file_size) / 1000")]
    ).select(*_SUMMARY_COLUMNS)


def text_damage(files: DataFrame) -> DataFrame:
    """Count undecodable and double-encoded characters in each file's raw text."""

    def count_occurrences(character: str, followed_by: str = "") -> str:
        count_expr = f"regexp_count(content, {literal(character + followed_by)})"
        return f"bigint(if(contains(content, {literal(character)}), {count_expr}, 0))"

    error_counts = project(
        files,
        "file_name",
        replacement_chars=count_occurrences(_REPLACEMENT_CHARACTER),
        double_encoded=count_occurrences(_MISREAD_FIRST_BYTE, _MISREAD_SECOND_BYTE),
    )
    return extend(error_counts, damaged="replacement_chars + double_encoded > 0")


def encoding_error_totals(error_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `text_damage` across all files."""
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("replacement_chars", "double_encoded")
    }
    return aggregate(
        error_counts, files="count(*)", damaged_files="count_if(damaged)", **sums
    )


class SystematicSizeSample:
    """A deterministic sample of `files`, taken at even intervals in file size order."""

    def __init__(self, files: DataFrame, size: int = SAMPLE_SIZE):
        sizes = checkpoint(
            project(files, "file_name", file_size="bigint(octet_length(content))")
        )
        by_size = GlobalOrdering(sizes, "file_size", "file_name")
        positions = systematic_sample_positions(by_size.count, size)
        self._files = files
        self._scale = f"{by_size.count} / {max(len(positions), 1)}"
        # Materialize the sample so Spark knows it is small enough to broadcast, avoiding a shuffle of file contents.
        self.names = scratch_table(
            by_size.rows.filter(by_size.is_at(positions)).drop("slot"), "sample"
        )

    def write_to(self, folder: str) -> None:
        """Write the sampled files to `folder`, skipping those that already exist with the same size."""
        existing_files = list_folder(
            self.names.sparkSession, folder, missing_ok=True
        ).files
        files_to_write = self.names.join(
            existing_files, ["file_name", "file_size"], "left_anti"
        )
        write_files(self._files.join(files_to_write, "file_name", "left_semi"), folder)

    def compare_with_source(self) -> DataFrame:
        """Return the sample counts, extrapolated total and actual total for each record type."""
        headers = record_headers(parse_bundles(self._files))
        counts_per_file = aggregate(
            headers, "file_name", "resource_type", records="count(*)"
        )
        sample_count_expr = "sum(if(sampled, records, 0))"
        return aggregate(
            lookup_unskewed(
                counts_per_file,
                project(self.names, "file_name", sampled="true"),
                file_name="file_name",
            ),
            "resource_type",
            sample_records=sample_count_expr,
            sample_files="count(sampled)",
            estimated_records=f"double({sample_count_expr}) * {self._scale}",
            total_records="sum(records)",
        )
