"""Profiling jobs over a feed folder. Jobs that accept `output` also write results to that path."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import datasets_from_entries
from carestrata.landing.plan import SAMPLE_SIZE
from carestrata.profiling import document, files, links, records, schema, sketches
from carestrata.session import checkpoint, scratch_folder, scratch_table
from carestrata.silver.entries import parse_bundles
from carestrata.sources.feed import Feed
from carestrata.sources.store import save

log = logging.getLogger(__name__)


def profile_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file sizes, bundle types and records per file, with exact medians."""
    return files.file_summary(parse_bundles(Feed(spark, data_dir).files()))


def profile_size_spread_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Write a systematic sample of files by size to the `output` folder, and compare it with the full source."""
    sample = files.SystematicSizeSample(
        Feed(spark, data_dir).table("bundle_files"), sample_size
    )
    sample.write_to(output or scratch_folder(spark, "sample-files"))
    return sample.compare_with_source()


def profile_text_damage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count undecodable and double-encoded characters per file, and save and log the totals."""
    error_counts = checkpoint(files.text_damage(Feed(spark, data_dir).files()))
    totals = save(
        files.encoding_error_totals(error_counts), "text_damage_totals", output
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Text damage over all files: %s", totals.first().asDict())
    return error_counts


def profile_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record type's total count, file count, and min, median and max count per file."""
    return records.record_types(Feed(spark, data_dir).all_entries())


def profile_field_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each top-level field, per record type."""
    feed = Feed(spark, data_dir)
    return records.field_fill(feed.entries().union(feed.reference_entries()))


def profile_field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting types: an array in one record and an object or string in another."""
    feed = Feed(spark, data_dir)
    return records.field_shapes(feed.entries().union(feed.reference_entries()))


def profile_code_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct codes per record type and code system."""
    return records.code_systems(
        records.count_code_usage(Feed(spark, data_dir).entries())
    )


def profile_top_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most frequent codes per record type, and save the counts for all code systems."""
    code_usage = checkpoint(records.count_code_usage(Feed(spark, data_dir).entries()))
    return records.top_codes(
        code_usage, save(records.code_systems(code_usage), "code_systems", output)
    )


def profile_observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observation value types and the fifteen most frequent units."""
    return records.observation_values(Feed(spark, data_dir).entries())


def profile_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest primary date for each record type."""
    return records.date_ranges(Feed(spark, data_dir).entries())


def profile_patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patient genders, states, top cities, deaths and the range of birth dates."""
    return records.patient_demographics(Feed(spark, data_dir).entries())


def profile_link_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links by kind, along with in-file links whose target is missing from the file."""
    return links.link_kinds(Feed(spark, data_dir).entries())


def profile_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the practitioner, organization and location links that resolve by identifier system and value."""
    feed = Feed(spark, data_dir)
    return links.search_links(
        feed.entries().union(feed.reference_entries()), feed.reference_entries()
    )


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each medical code."""
    return sketches.patients_per_code(datasets_from_entries(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and percentile range of numeric measurements, per code and unit."""
    return sketches.value_percentiles(
        datasets_from_entries(spark, data_dir)["readings"]
    )


def infer_merged_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer a single nested schema across all bundle files, and report the field shapes of each record type.

    The records are saved with that schema, along with any rescued data that did not conform to it.
    """
    rows = scratch_table(
        schema.records_and_rescued(parse_bundles(Feed(spark, data_dir).files())),
        "records",
    )
    merged_schema = schema.merge_shapes(rows)
    save(merged_schema.apply(rows), "merged_records", output)
    return merged_schema.report


def bundle_profile_document(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the bundle files into one JSON document, stored at `output` and returned as one row."""
    path = document.profile_bundles(Feed(spark, data_dir).files(), output)
    return spark.read.text(path, wholetext=True).toDF("document")
