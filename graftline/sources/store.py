"""A versioned Parquet store with atomic multi-table commits.

Spark cannot overwrite a table it is reading or commit two tables atomically. Each write therefore goes to a new
folder, and a small JSON manifest per version lists the folders that make up each table::

    <folder>/versions/3.json
    <folder>/labs/<part>/*.parquet

A job's writes are invisible to readers until its manifest is published. Appends do not modify existing files, and
nothing is ever deleted, so earlier versions remain readable.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from graftline.errors import ConcurrentWriteError
from graftline.operators.frames import run_concurrently, create_local_dataframe
from graftline.sources.filesystem import Folder
from graftline.sources.scratch import write_parquet


@dataclass(frozen=True)
class Table:
    """A table's schema and Parquet folders. Store-managed paths are relative so that the store can be moved."""

    schema: StructType
    parts: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """An immutable view of a store that maps table names to DataFrames.

    Write methods write their data eagerly and return a new snapshot, which is uncommitted until :meth:`publish`.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    """Metadata committed atomically with the tables, such as the stages or batches they contain."""

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.paths(name))

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders, e.g. for other engines to read."""
        return [
            part if ":/" in part else f"{self.folder}/{part}"
            for part in self.tables[name].parts
        ]

    def create(self, schemas: Mapping[str, StructType]) -> Snapshot:
        """Reset the snapshot to empty tables with the given schemas, dropping all other tables and metadata."""
        return replace(
            self,
            tables={name: Table(schema) for name, schema in schemas.items()},
            notes={},
        )

    def attach(self, name: str, paths: Sequence[str], schema: StructType) -> Snapshot:
        """Register existing Parquet data as an external table. The data is never copied or modified."""
        return self._with(
            {
                name: Table(
                    schema, tuple(str(Folder(self.spark, path)) for path in paths)
                )
            }
        )

    def replace(self, **tables: DataFrame) -> Snapshot:
        """Overwrite the contents of the given tables."""
        return self.write(replaced=tables, appended={})

    def append(self, **tables: DataFrame) -> Snapshot:
        """Append rows to the given tables, creating any that do not exist."""
        return self.write(replaced={}, appended=tables)

    def write(
        self, replaced: Mapping[str, DataFrame], appended: Mapping[str, DataFrame]
    ) -> Snapshot:
        """Overwrite the ``replaced`` tables and append to the ``appended`` tables, writing all of them concurrently."""
        existing_tables = {name: self.tables[name] for name in appended if name in self}
        for name, table in existing_tables.items():
            expected_schema = table.schema.simpleString()
            actual_schema = appended[name].schema.simpleString()
            if actual_schema != expected_schema:
                raise ValueError(
                    f"Cannot append {actual_schema} to {name}, which is {expected_schema}"
                )
        dataframes = {**replaced, **appended}

        def write_part(name: str) -> tuple[str, Table]:
            table = existing_tables.get(name) or Table(dataframes[name].schema)
            part = f"{name}/{uuid4().hex}"
            write_parquet(dataframes[name], f"{self.folder}/{part}")
            return name, Table(table.schema, (*table.parts, part))

        return self._with(dict(run_concurrently(self.spark, write_part, dataframes)))

    def newest_parts(self, name: str, count: int) -> DataFrame:
        """Return the rows in a table's latest ``count`` parts."""
        return self._read(name, self.paths(name)[-count:])

    def without_newest_parts(self, name: str, count: int) -> Snapshot:
        """Drop a table's latest ``count`` parts from the snapshot so that their rows can be rewritten."""
        return self._with(
            {name: replace(self.tables[name], parts=self.tables[name].parts[:-count])}
        )

    def written_since(self, earlier: Snapshot, name: str) -> DataFrame:
        """Return the rows appended to a table since an earlier snapshot, or all rows if it was overwritten."""
        return self._read(name, self.paths_since(earlier, name))

    def kept_since(self, earlier: Snapshot, name: str) -> DataFrame:
        """Return the rows in the files that a table shares with an earlier snapshot."""
        return self._read(
            name, sorted(set(self.paths(name)) - set(self.paths_since(earlier, name)))
        )

    def paths_since(self, earlier: Snapshot, name: str) -> list[str]:
        """Return the paths of a table that are not in the ``earlier`` snapshot."""
        earlier_paths = set(earlier.paths(name) if name in earlier else ())
        return [path for path in self.paths(name) if path not in earlier_paths]

    def publish(self, **notes: Any) -> Snapshot:
        """Atomically commit all tables in this snapshot as the store's next version."""
        published = replace(
            self, version=self.version + 1, notes={**self.notes, **notes}
        )
        tables = {
            name: {"schema": t.schema.jsonValue(), "parts": t.parts}
            for name, t in self.tables.items()
        }
        manifest_json = json.dumps(
            {"tables": tables, "notes": published.notes}, indent=1
        )
        if not _get_versions_folder(self.spark, self.folder).add_text(
            f"{published.version}.json", manifest_json
        ):
            raise ConcurrentWriteError(
                f"Version {published.version} of {self.folder} was published by another job"
            )
        return published

    def _with(self, tables: Mapping[str, Table]) -> Snapshot:
        return replace(self, tables={**self.tables, **tables})

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self.tables[name].schema
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )


def open_store(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open a store at ``version`` (default: latest). Return an empty snapshot if no version has been published."""
    versions_folder = _get_versions_folder(spark, folder)
    version = _get_latest_version(versions_folder) if version is None else version
    if version == 0:
        return Snapshot(spark, folder)
    manifest = json.loads(versions_folder.read_text(f"{version}.json"))
    tables = {
        name: Table(StructType.fromJson(t["schema"]), tuple(t["parts"]))
        for name, t in manifest["tables"].items()
    }
    return Snapshot(spark, folder, version, tables, manifest["notes"])


def _get_versions_folder(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, f"{folder}/versions")


def _get_latest_version(versions_folder: Folder) -> int:
    # Versions are contiguous, so an exponential search avoids listing the many manifests that a stream writes.
    latest, step = 0, 1
    while step:
        if versions_folder.has(f"{latest + step}.json"):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
