"""Export the full profile of a set of bundle files as a single JSON document."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from carestrata import tasks
from carestrata.operators.relational import aggregate, project, union_all
from carestrata.profiling import files as file_profiles
from carestrata.profiling import links, records
from carestrata.session import (
    checkpoint,
    run_in_parallel,
    scratch_folder,
    scratch_table,
)
from carestrata.silver.entries import parse_bundles, explode_entries
from carestrata.sources.paths import SharedPath
from carestrata.sources.store import TableStore, Version


def write_document(
    tables: Version, sections: Mapping[str, str], **extra: object
) -> str:
    """Write the stored sections to one JSON file next to their tables, unless it exists, and return its path.

    `sections` maps each name to the count to sort its rows by, descending. Dirty data can make a section
    arbitrarily large, so executors sort and serialize the rows, and one task concatenates the part files as bytes.
    """
    spark = tables.store.spark
    folder = tables.store.root
    name = f"profile-{tables.number}.json"
    if not SharedPath(spark, f"{folder}/{name}").exists():
        extra_json = {key: json.dumps(value) for key, value in extra.items()}
        target = SharedPath(spark, folder).physical()
        section_folders = _write_json_sections(tables, sections)
        concat_parts = partial(
            tasks.join_document, target, name, extra_json, section_folders
        )
        spark.range(1, numPartitions=1).mapInArrow(
            concat_parts, "files bigint"
        ).collect()
    return f"{folder}/{name}"


def _write_json_sections(
    tables: Version, sections: Mapping[str, str]
) -> dict[str, str | None]:
    """Write the sections as sorted JSON part files and return each section's folder, or None if it has no rows."""
    spark = tables.store.spark
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    rows = union_all(
        project(
            tables[name], section=str(index), _rank=f"-({sort_key})", _json=json_expr
        )
        for index, (name, sort_key) in enumerate(sections.items())
    )
    path = scratch_folder(spark, "profile-parts")
    sorted_rows = rows.orderBy(*rows.columns).drop("_rank")
    sorted_rows.write.partitionBy("section").text(
        path, compression="none", lineSep=tasks.ITEM_SEPARATOR
    )
    folders = {
        name: SharedPath(spark, f"{path}/section={index}")
        for index, name in enumerate(sections)
    }
    return {
        name: folder.physical() if tables.row_count(name) else None
        for name, folder in folders.items()
    }


def profile_bundles(files: DataFrame, output: str | None = None) -> str:
    """Profile `files` (file_name, content), store each section as a table, and return the document's path."""
    spark = files.sparkSession
    file_columns = ("file_size", "record_count")
    rows = scratch_table(
        explode_entries(parse_bundles(files), *file_columns, keep_empty=True),
        "profiled-entries",
    )
    bundles = rows.filter("coalesce(entry_index, 0) = 0")
    entries = rows.filter("entry_index IS NOT NULL")
    code_usage = checkpoint(records.count_code_usage(entries))
    sections: dict[str, tuple[str, Callable[[], DataFrame]]] = {
        "files": ("files", lambda: file_profiles.file_summary(bundles)),
        "bundle_types": (
            "files",
            lambda: aggregate(bundles, "bundle_type", files="count(*)"),
        ),
        "record_types": ("total", lambda: records.record_types(entries)),
        "field_fill": ("filled", lambda: records.field_fill(entries)),
        "code_systems": ("uses", lambda: records.code_systems(code_usage)),
        "top_codes": (
            "uses",
            lambda: records.top_codes(code_usage, records.code_systems(code_usage)),
        ),
        "observation_values": (
            "observations",
            lambda: records.observation_values(entries),
        ),
        "date_ranges": ("with_date", lambda: records.date_ranges(entries)),
        "patients": ("n", lambda: records.patient_demographics(entries)),
        "links": ("links", lambda: links.link_kinds(entries)),
        "text_damage": (
            "double_encoded",
            lambda: file_profiles.encoding_error_totals(
                file_profiles.text_damage(files)
            ),
        ),
    }
    draft = TableStore(spark, output).draft(empty=True)
    run_in_parallel(
        spark, lambda name: draft.replace(name, sections[name][1]()), sections
    )
    return write_document(
        draft.commit(), {name: sort_key for name, (sort_key, _) in sections.items()}
    )
