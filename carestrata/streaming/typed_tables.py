"""Incrementally load new files into the typed tables that require no lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.catalog import get_storage_layout
from carestrata.functions.sql import literal
from carestrata.operators.records import VISIT_RECORD_TYPES, of_type
from carestrata.operators.relational import aggregate, extend, project, union_all
from carestrata.session import run_in_parallel, scratch_table
from carestrata.silver.entries import parse_bundles, explode_entries
from carestrata.silver.typed import TYPED_TABLES, TypedTable
from carestrata.sources.store import PendingVersion, Version

TABLES = tuple(TYPED_TABLES[name] for name in ("Patient", *VISIT_RECORD_TYPES))


def append_records(files: DataFrame, draft: PendingVersion) -> None:
    """Append records from new files to the typed tables, tagging each row with its file's delivery.

    The files are parsed once into a scratch table, from which each typed table reads only its resource type.
    """
    spark = draft.store.spark
    entries = of_type(
        explode_entries(parse_bundles(files), "delivery"),
        *(table.resource_type for table in TABLES),
    )
    staged_entries = scratch_table(entries, "entries", ["resource_type"])

    def append_to_table(table: TypedTable) -> None:
        draft.append(
            table.name,
            table.flatten(staged_entries, "delivery"),
            get_storage_layout(table.name),
        )

    run_in_parallel(spark, append_to_table, TABLES)
    draft.append("deliveries", aggregate(files, "delivery", files="count(*)"))


def get_row_counts_by_delivery(tables: Version) -> DataFrame:
    """Return the added and cumulative row counts for each delivery and typed table."""
    table_names_sql = ", ".join(literal(table.name) for table in TABLES)
    zero_counts = project(
        tables["deliveries"],
        "delivery",
        dataset=f"explode(array({table_names_sql}))",
        added="0",
    )
    increments = [
        project(tables[table.name], "delivery", dataset=literal(table.name), added="1")
        for table in TABLES
    ]
    row_counts = aggregate(
        union_all([zero_counts, *increments]),
        "delivery",
        "dataset",
        added_rows="sum(added)",
    )
    return extend(
        row_counts,
        total_rows="sum(added_rows) OVER (PARTITION BY dataset ORDER BY delivery)",
    )
