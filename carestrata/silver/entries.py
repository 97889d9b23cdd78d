"""Parse bundle files and explode them into one row per record. Neither step requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.documents import array_length, text, value
from carestrata.functions.text import sha256
from carestrata.operators.records import with_parsed_json
from carestrata.operators.relational import explode_with_index, project

# Extract only the type and id of each record in a bundle, which is much cheaper than extracting full records.
RECORD_HEADERS = (
    value(
        "entry",
        "array<struct<resource:struct<resourceType:string,id:string>>>",
        "bundle",
    )
    + ".resource"
)
PATIENT_HEADERS = f"filter({RECORD_HEADERS}, head -> head.resourceType = 'Patient')"
FILE_PATIENT = f"array_max({PATIENT_HEADERS}.id)"


def parse_bundles(files_df: DataFrame) -> DataFrame:
    """Parse each file into a `bundle` column and add the file size and bundle metadata.

    Files with invalid JSON are kept with a null bundle.
    """
    return project(
        with_parsed_json(files_df, "content", "bundle"),
        "*",
        file_size="bigint(octet_length(content))",
        is_json="bundle IS NOT NULL",
        bundle_resource_type=text("resourceType", "bundle"),
        bundle_type=text("type", "bundle"),
        record_count=array_length("entry", "bundle"),
    )


def bronze_rows(files_df: DataFrame) -> DataFrame:
    """Parse files and add audit columns: a SHA-256 content hash and the ingestion timestamp."""
    return project(
        parse_bundles(files_df),
        "*",
        text_sha256=sha256("content"),
        ingest_ts="current_timestamp()",
    )


def explode_entries(
    bundles_df: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode bundles into one row per entry, with the full resource and the file's patient id.

    The patient id is extracted before the explode to avoid regrouping all records by file.
    With `keep_empty`, a file without entries produces one row with a null entry_index.
    """
    entry_arrays_df = project(
        bundles_df,
        "file_name",
        "bundle_type",
        *passthrough_cols,
        patient_id=FILE_PATIENT,
        entries=value(
            "entry", "array<struct<fullUrl:string,resource:variant>>", "bundle"
        ),
    )
    return project(
        explode_with_index(
            entry_arrays_df, "entries", "entry_index", "entry", keep_empty
        ),
        "file_name",
        "entry_index",
        "bundle_type",
        full_url="entry.fullUrl",
        resource_type=text("resourceType", "entry.resource"),
        resource_id=text("id", "entry.resource"),
        patient_id="patient_id",
        resource="if(is_variant_null(entry.resource), NULL, entry.resource)",
        **{name: name for name in passthrough_cols},
    )


def record_headers(bundles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return file_name, resource_type and resource_id for every entry, for jobs that only count records."""
    header_arrays_df = project(
        bundles_df, "file_name", *passthrough_cols, heads=RECORD_HEADERS
    )
    return project(
        explode_with_index(header_arrays_df, "heads", "entry_index", "entry"),
        "file_name",
        *passthrough_cols,
        resource_type="entry.resourceType",
        resource_id="entry.id",
    )
