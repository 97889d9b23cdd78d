"""DuckDB SQL reference implementations that the tests use to verify each job's output.

Each ``sql/<name>.sql`` file in a package contains one SELECT over the feed tables. It may reference other
SQL files by name and use `SQL_MACROS`. A file whose first line is `OVER_FILES` reads all its records
from the bundle files instead of the two entry tables.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from pathlib import Path

OVER_FILES = "-- Over the entries of bundle_files."

_DAY = r"\d{4}-\d\d-\d\d"
_CLOCK = r"T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
SQL_MACROS = {
    "iso_time": (
        rf"CASE WHEN regexp_full_match(@, '{_DAY}{_CLOCK}(Z|[+-]\d\d:\d\d)')"
        " THEN make_timestamp(epoch_us(TRY_CAST(@ AS TIMESTAMPTZ)))"
        rf" WHEN regexp_full_match(@, '\d{{4}}(-\d\d)?|{_DAY}({_CLOCK})?')"
        " THEN TRY_CAST(@ || substr('0000-01-01', length(@) + 1) AS TIMESTAMP) END"
    ),
    "as_number": r"CASE WHEN regexp_full_match(@, '[+-]?[\d.]+([eE][+-]?\d+)?') THEN TRY_CAST(@ AS DOUBLE) END",
    "exact_sum": "sum(@::DECIMAL(18, 4))::DOUBLE",
    "exact_mean": "sum(@::DECIMAL(18, 4))::DOUBLE / count(@)",
    "link_target": "replace(@, 'urn:uuid:', '')",
    "link_key": "split_part(@, '|', 2)",
    "in_utc": "make_timestamp(epoch_us(@))",
    # A round trip through VARIANT drops duplicate keys, so an unchanged key count means there were no duplicates.
    "strict_json": (
        """CASE WHEN len(string_split(json(TRY_CAST(@ AS JSON)), '":'))"""
        """ = len(string_split(coalesce(TRY_CAST(@ AS JSON)::VARIANT::JSON, 'null'), '":'))"""
        " THEN TRY_CAST(@ AS JSON) END"
    ),
}

_RECORD_SOURCES = ("any_record", "patient_record", "reference_record")
_MACRO_CALL = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(((?:[^()]|\([^()]*\))*)\)")
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class ReferenceSql:
    """Registry of reference queries loaded from this package and any additional folders."""

    def __init__(self, *folders: Path):
        roots = (Path(__file__).parent, *folders)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for root in roots
            for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(
        self, name: str, existing: Collection[str] = (), over_files: bool = False
    ) -> str:
        """Build a single query for `name` with its dependencies as CTEs, except for the `existing` tables."""
        queries = dict(self._texts)
        if over_files or queries[name].startswith(OVER_FILES):
            queries |= dict.fromkeys(_RECORD_SOURCES, "SELECT * FROM file_record\n")
            existing = set(existing) - set(_RECORD_SOURCES)
        ctes: dict[str, str] = {}

        def add_cte(table: str) -> None:
            for dependency in _TABLE_NAME.findall(queries[table]):
                if (
                    dependency in queries
                    and dependency not in ctes
                    and dependency not in existing
                ):
                    add_cte(dependency)
            ctes[table] = f"{table} AS (\n{queries[table]})"

        add_cte(name)
        return _expand_macros(
            "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
        )


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL.sub(
        lambda match: SQL_MACROS[match[1]].replace(
            "@", f"({_expand_macros(match[2])})"
        ),
        sql,
    )
