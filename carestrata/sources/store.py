"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each table part to a new folder. A commit then creates a single numbered JSON manifest listing the
parts of every table. Nothing is overwritten or deleted, so readers are isolated from writes, and files left by
an interrupted run are never referenced by a manifest. A store supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from carestrata.operators.relational import aggregate, project
from carestrata.session import scratch_folder, write_parquet
from carestrata.sources.paths import SharedPath

log = logging.getLogger(__name__)

MAX_PARTS = 32

_PART_NAME_PATTERN = re.compile(r"part=v(\d+)-\w+")


@dataclass(frozen=True)
class TableWriteSpec:
    """Write settings for a table. `counters` are predicates whose matching rows are counted during the write.

    `blockers` maps each counter that must be 0 for publishing to the name of its rule.
    """

    comment: str = ""
    counters: Mapping[str, str] = field(default_factory=dict)
    blockers: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableMetadata:
    """A table's manifest entry. `parts` holds row counts per part; `counts` holds totals for "rows" and counters."""

    schema: dict[str, Any]
    parts: dict[str, int]
    counts: dict[str, int]
    comment: str
    partitioned: bool
    blockers: dict[str, str] = field(default_factory=dict)


class Version(Mapping[str, DataFrame]):
    """A snapshot of a store's tables at one commit, keyed by name. `facts` holds small writer-defined state."""

    def __init__(
        self,
        store: TableStore,
        number: int = 0,
        published_number: int = 0,
        tables: Mapping[str, TableMetadata] | None = None,
        facts: Mapping[str, Any] | None = None,
    ):
        self.store = store
        self.number = number
        self.published_number = published_number
        self.tables = dict(tables or {})
        self.facts = dict(facts or {})

    @property
    def is_published(self) -> bool:
        return self.number > 0 and self.number == self.published_number

    @property
    def failed_rules(self) -> list[str]:
        """The blocking rules violated by any table in this version, regardless of which job wrote it."""
        tables = self.tables.values()
        return [
            rule
            for table in tables
            for counter, rule in table.blockers.items()
            if table.counts[counter]
        ]

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return self.tables[name].counts["rows"] if name in self.tables else 0

    def recount(self, table_names: Iterable[str]) -> DataFrame:
        """Count the actual `rows` in the files of each non-empty, unpartitioned `table` in a single scan."""
        paths = [
            f"{self.store.root}/{name}/{part}"
            for name in table_names
            for part in self.tables[name].parts
        ]
        scan_df = self.store.spark.read.schema("no_column boolean").parquet(*paths)
        rows_per_file = aggregate(
            project(scan_df, file="_metadata.file_path"), "file", rows="count(*)"
        )
        return aggregate(
            project(rows_per_file, "rows", table="split_part(file, '/', -3)"),
            "table",
            rows="sum(rows)",
        )

    def added_since(self, earlier: Version) -> Mapping[str, DataFrame]:
        """Return the tables restricted to rows written after the `earlier` version."""
        old_parts = {part for table in earlier.tables.values() for part in table.parts}
        incremental_tables = {
            name: dataclasses.replace(
                table,
                parts={
                    part: n for part, n in table.parts.items() if part not in old_parts
                },
            )
            for name, table in self.tables.items()
        }
        return Version(self.store, tables=incremental_tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.tables[name].parts)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def _read(self, name: str, parts: Mapping[str, int]) -> DataFrame:
        spark, table = self.store.spark, self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not parts:
            null_columns = {
                column.name: f"CAST(NULL AS {column.dataType.simpleString()})"
                for column in schema
            }
            return project(spark.range(0), **null_columns)
        folder = f"{self.store.root}/{name}"
        reader = spark.read.schema(schema)
        paths = [f"{folder}/{part}" for part in parts]
        if table.partitioned:
            return reader.option("basePath", folder).parquet(*paths).drop("part")
        return reader.parquet(*paths)


class PendingVersion(Version):
    """An uncommitted version, visible only to its writer."""

    _appending = threading.Lock()

    def replace(
        self, name: str, df: DataFrame, spec: TableWriteSpec = TableWriteSpec()
    ) -> None:
        """Replace the contents of a table with `df`."""
        self.tables[name] = self._write(name, df, spec)

    def append(
        self, name: str, df: DataFrame, spec: TableWriteSpec = TableWriteSpec()
    ) -> None:
        """Append `df` to a table, creating it if needed. Concurrent appends to the same table are safe."""
        metadata = self._write(name, df, spec)
        with self._appending:
            if existing := self.tables.get(name):
                counts = {
                    key: value + existing.counts.get(key, 0)
                    for key, value in metadata.counts.items()
                }
                metadata = dataclasses.replace(
                    metadata, parts=existing.parts | metadata.parts, counts=counts
                )
            self.tables[name] = metadata

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self.tables.pop(name, None)

    def merge_small_parts(self) -> None:
        """For each unpartitioned table exceeding `MAX_PARTS`, compact the smaller half of its parts into one."""
        for name, table in self.tables.items():
            if len(table.parts) > MAX_PARTS and not table.partitioned:
                by_size = sorted(table.parts.items(), key=lambda part: part[1])
                small_parts = dict(by_size[: len(by_size) // 2])
                large_parts = dict(by_size[len(by_size) // 2 :])
                compacted = self._write(
                    name, self._read(name, small_parts), TableWriteSpec()
                )
                self.tables[name] = dataclasses.replace(
                    table, parts=large_parts | compacted.parts
                )

    def commit(self, publish: bool = True, **facts: Any) -> Version:
        """Commit this version. Unless it is published, readers continue to see the last published version.

        This is the only way to publish, and it never publishes a version that has `failed_rules`.
        """
        if failures := self.failed_rules:
            log.warning(
                "Version %d of %s is not published: %s",
                self.number,
                self.store.root,
                ", ".join(failures),
            )
        published_number = (
            self.number if publish and not failures else self.published_number
        )
        version = Version(
            self.store, self.number, published_number, self.tables, self.facts | facts
        )
        manifest = {
            "published_number": published_number,
            "facts": version.facts,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        self.store.manifest(self.number).create_text([json.dumps(manifest)])
        return version

    def _write(self, name: str, df: DataFrame, spec: TableWriteSpec) -> TableMetadata:
        part = f"part=v{self.number}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        counters = {"rows": "true", **spec.counters}
        observed_df = df.observe(
            observation, *(expr(f"count_if({v}) AS `{k}`") for k, v in counters.items())
        )
        write_parquet(
            observed_df,
            f"{self.store.root}/{name}/{part}",
            spec.partition_by,
            **spec.options,
        )
        counts = observation.get
        parts = {part: counts["rows"]} if counts["rows"] else {}
        table_properties = spec.comment, bool(spec.partition_by), dict(spec.blockers)
        return TableMetadata(df.schema.jsonValue(), parts, counts, *table_properties)


class TableStore:
    """A set of versioned tables under `root`, which defaults to a new scratch folder on shared storage.

    A store written by an `owner` rejects all other writers, so they cannot bypass the owner's checks.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, owner: str | None = None
    ):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "tables")).rstrip("/")
        self._owner = owner

    def manifest(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{number:010d}.json")

    def version(self, number: int) -> Version:
        """Load a committed version by number. Version 0 is the empty store."""
        if number == 0:
            return Version(self)
        manifest = json.loads(self.manifest(number).read_text())
        tables = {
            name: TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        return Version(
            self, number, manifest["published_number"], tables, manifest["facts"]
        )

    def latest(self) -> Version:
        """Return the latest version, published or not. Version numbers are contiguous, allowing a binary search."""

        def is_uncommitted(number: int) -> bool:
            return not self.manifest(number).exists()

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def published(self) -> Version:
        """Return the latest published version, which readers should use. It is empty until the first publish."""
        latest = self.latest()
        return latest if latest.is_published else self.version(latest.published_number)

    def draft(self, empty: bool = False) -> PendingVersion:
        """Start the next version from the latest one, or from scratch if `empty` is set."""
        latest = self.latest()
        if latest.facts.get("owner", self._owner) != self._owner:
            raise PermissionError(
                f"Only the {latest.facts['owner']} may write to {self.root}"
            )
        tables, facts = ({}, {}) if empty else (latest.tables, latest.facts)
        owner_facts = {"owner": self._owner} if self._owner else {}
        return PendingVersion(
            self,
            latest.number + 1,
            latest.published_number,
            tables,
            facts | owner_facts,
        )

    def unused_folders(self, *pinned_versions: Version) -> list[str]:
        """List the part folders not referenced by the latest version, the published version or `pinned_versions`.

        An operator may delete them once no query is reading an older version. Parts of an in-progress draft are
        excluded, and all manifests must be retained.
        """
        latest = self.latest()
        retained_versions = (latest, self.published(), *pinned_versions)
        live_parts = {
            part
            for version in retained_versions
            for table in version.tables.values()
            for part in table.parts
        }
        return [
            f"{self.root}/{name}/{part}"
            for name in (
                sorted(SharedPath(self.spark, self.root).children())
                if latest.number
                else ()
            )
            for part in sorted(SharedPath(self.spark, f"{self.root}/{name}").children())
            if part not in live_parts
            and (match := _PART_NAME_PATTERN.fullmatch(part))
            and int(match[1]) <= latest.number
        ]


def save(df: DataFrame, name: str, output_path: str | None = None) -> DataFrame:
    """Commit `df` as table `name` in the store at `output_path`, and return the stored table."""
    draft = TableStore(df.sparkSession, output_path).draft()
    draft.replace(name, df)
    return draft.commit()[name]
