"""Profile an entire source before ingestion, committing each section so that an interrupted run can resume."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carestrata.functions.documents import value
from carestrata.functions.sql import NULL_TEXT, literal
from carestrata.operators.nested_links import links_in
from carestrata.operators.records import REFERENCE_TYPES, of_type
from carestrata.operators.relational import aggregate, extend, project, union_all
from carestrata.profiling.document import write_document
from carestrata.profiling.files import NON_PATIENT_NAME, upper_median
from carestrata.profiling.links import IDENTIFIERS, is_search_link, match_search_links
from carestrata.silver.entries import parse_bundles
from carestrata.sources.folders import read_folder
from carestrata.sources.paths import SharedPath
from carestrata.sources.store import TableStore, Version

EXTRACT, SUMMARY = "extract", "summary"

_PROFILED_FIELDS = (
    "struct<resourceType:string, gender:string, birthDate:string, deceasedDateTime:string,"
    f" address:array<struct<state:string>>, period:struct<start:string>, identifier:{IDENTIFIERS}>"
)
# JSON text of all records in a file. get_json_object is much faster, but very long values need the fallback.
_RECORDS_TEXT = (
    "coalesce(get_json_object(content, '$.entry[*].resource'),"
    f" to_json({value('entry', 'array<struct<resource:variant>>', 'bundle')}))"
)


def _extract(files: DataFrame) -> DataFrame:
    """Extract just the fields that the profile sections need, so that the source is read only once."""
    links = links_in(f"if(record_count > 0, {_RECORDS_TEXT}, NULL)")
    return project(
        parse_bundles(files),
        "file_name",
        "file_size",
        "bundle_type",
        "record_count",
        records=value("entry", f"array<struct<resource:{_PROFILED_FIELDS}>>", "bundle")
        + ".resource",
        links=f"filter({links}, link -> {is_search_link('link')})",
    )


def _explode_records(extract: DataFrame) -> DataFrame:
    return extract.selectExpr("file_name", "inline(records)").withColumnRenamed(
        "resourceType", "resource_type"
    )


def _files(extract: DataFrame) -> DataFrame:
    count_exprs = {"total": "count(*)", "other": "coalesce(sum(record_count), 0)"}
    return aggregate(extend(extract, item="bundle_type"), "item", **count_exprs)


def _profile_resources(extract: DataFrame) -> DataFrame:
    resource_types = project(extract, "file_name", item="explode(records.resourceType)")
    return aggregate(
        resource_types, "item", total="count(*)", other="count(DISTINCT file_name)"
    )


def _profile_patients(extract: DataFrame) -> DataFrame:
    group_key = "array_join(array(gender, get(address, 0).state, string(deceasedDateTime IS NOT NULL)), '|', '')"
    return _aggregate_count_and_range(
        extend(of_type(_explode_records(extract), "Patient"), item=group_key),
        "birthDate",
        "item",
    )


def _profile_encounter_dates(extract: DataFrame) -> DataFrame:
    return extend(
        _aggregate_count_and_range(
            of_type(_explode_records(extract), "Encounter"), "period.start"
        ),
        item=NULL_TEXT,
    )


def _aggregate_count_and_range(
    records: DataFrame, column: str, *keys: str
) -> DataFrame:
    return aggregate(
        records,
        *keys,
        total="count(*)",
        first_value=f"min({column})",
        last_value=f"max({column})",
    )


def _profile_conditional_links(extract: DataFrame) -> DataFrame:
    matched = match_search_links(
        project(extract, link="explode(links)"),
        of_type(_explode_records(extract), *REFERENCE_TYPES),
    )
    return project(matched, item="target_type", total="links", other="found")


SECTIONS = {
    "files": _files,
    "resources": _profile_resources,
    "patients": _profile_patients,
    "encounter_dates": _profile_encounter_dates,
    "conditional_links": _profile_conditional_links,
}


def _summary(extract: DataFrame) -> DataFrame:
    """Return a totals row with a null `file_name`, plus one row for each file with a non-patient file name."""
    files = extend(extract, records="bigint(coalesce(record_count, 0))")
    totals = aggregate(
        files,
        files="count(*)",
        total_bytes="sum(file_size)",
        records="coalesce(sum(records), 0)",
        min_records="min(records)",
        median_records=upper_median("records"),
        max_records="max(records)",
    )
    per_file_exprs = {
        "files": "1L",
        "total_bytes": "file_size",
        **dict.fromkeys(totals.columns[2:], "records"),
    }
    return union_all(
        [
            project(
                files.filter(NON_PATIENT_NAME),
                "file_name",
                "bundle_type",
                **per_file_exprs,
            ),
            totals,
        ]
    )


def profile_source(
    spark: SparkSession, source: str, output: str | None = None
) -> Version:
    """Profile the files in the `source` folder, writing the `SECTIONS` and `SUMMARY` tables and one JSON file.

    Each section is committed to `output` with its run time as soon as it completes. A later call skips completed
    sections only if it finds an unfinished profile of the same source; otherwise it rereads the source. Readers
    see only finished profiles.
    """
    store = TableStore(spark, output)
    source_uri = SharedPath(spark, source).qualified()
    if store.latest().facts.get("unfinished") != source_uri:
        store.draft(empty=True).commit(publish=False, unfinished=source_uri, seconds={})
    version = _save_once(store, EXTRACT, lambda: _extract(read_folder(spark, source)))
    extract = version[EXTRACT]
    for name, build_section in (SECTIONS | {SUMMARY: _summary}).items():
        version = _save_once(store, name, partial(build_section, extract))
    count_columns = {SUMMARY: "files"} | dict.fromkeys(SECTIONS, "total")
    document = write_document(
        version, count_columns, source=source, seconds=version.facts["seconds"]
    )
    final_draft = store.draft()
    final_draft.drop(EXTRACT)
    return final_draft.commit(unfinished=None, document=document)


def section_rows(profile: Version) -> DataFrame:
    """Union the `SECTIONS` tables of a profile, with one row per section and item."""
    combined = union_all(
        extend(profile[name], section=literal(name)) for name in SECTIONS
    )
    return combined.select(
        "section", "item", "total", "other", "first_value", "last_value"
    )


def _save_once(
    store: TableStore, name: str, compute: Callable[[], DataFrame]
) -> Version:
    draft = store.draft()
    if name in draft:
        return store.latest()
    start_time = time.perf_counter()
    draft.replace(name, compute())
    return draft.commit(
        publish=False,
        seconds=draft.facts["seconds"]
        | {name: round(time.perf_counter() - start_time, 2)},
    )
