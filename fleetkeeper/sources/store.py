"""Copy-on-write storage with atomic commits for plain Parquet tables.

Parquet can't be updated in place, and overwriting a folder loses data if the job fails. Each
change is therefore written to a new folder, and a small JSON manifest then lists the current
folders. A draft's changes become visible atomically, together with the progress markers
(``marks``) recorded by jobs. Nothing is ever overwritten or deleted.

A table consists of exactly the rows in its current folders, and changes replace whole partitions.
For a scoped change such as ``region="EU"``, the table is first partitioned by the scope's columns.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from operator import and_
from typing import Any
from urllib.parse import quote, quote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetkeeper.errors import ConcurrentModificationError, InvalidRequestError
from fleetkeeper.operators.frames import conform, union_with_defaults
from fleetkeeper.operators.ranges import assign_partitions, range_scope_columns
from fleetkeeper.session import run_in_parallel
from fleetkeeper.sources.files import Folder
from fleetkeeper.sources.layout import (
    TABLES_DIR,
    TableLayout,
    Scope,
    levels_of,
    parse_partition_values,
    build_scope_filter,
)

TransformFn = Callable[[DataFrame], DataFrame]
# Selects partitions by the values in a DataFrame or by an explicit list of folders.
PartitionSelector = DataFrame | Sequence[str] | None
PartitionSpec = Mapping[str, str] | None


class Version:
    """A point-in-time view of a store's tables and progress markers."""

    def __init__(self, store: TableStore, tables: dict[str, TableLayout], marks: dict):
        self.spark = store.spark
        self.tables = tables
        self.marks: dict[str, Any] = marks
        self._folder = store.folder

    def has(self, table: str) -> bool:
        return table in self.tables

    def layout(self, table: str) -> TableLayout:
        if not self.has(table):
            raise InvalidRequestError(
                f"there is no table {table} in {self._folder.uri}"
            )
        return self.tables[table]

    def read(
        self, table: str, touching: PartitionSelector = None, **scope: str
    ) -> DataFrame:
        """Read a table's rows within ``scope``, merging schemas that differ across partitions."""
        return union_with_defaults(self.parts(table, touching, **scope))

    def parts(
        self, table: str, touching: PartitionSelector = None, **scope: str
    ) -> list[DataFrame]:
        """Like `read`, but return one DataFrame per schema. Unselected partitions are pruned."""
        layout, partitions_df = self.layout(table), None
        if isinstance(touching, DataFrame):
            partitions_df = self._touched(layout, touching)
        elif touching is not None:
            layout = replace(layout, folders=touching)
        return self._scans(layout, scope, partitions_df)

    def scan(self, layout: TableLayout, scope: Scope | None = None) -> DataFrame:
        return union_with_defaults(self._scans(layout, scope or {}))

    def folders(self, table: str, touching: PartitionSelector = None) -> list[str]:
        """Return the folders to replace when rewriting the partitions selected by ``touching``."""
        layout = self.layout(table)
        if not isinstance(touching, DataFrame):
            return list(layout.folders if touching is None else touching)
        if (
            not layout.folders
            or (partitions_df := self._touched(layout, touching)) is None
        ):
            return list(layout.folders)
        partition_cols = partitions_df.columns
        partition_values = set(map(tuple, partitions_df.distinct().collect()))
        return [
            f
            for f in layout.folders
            if tuple(map(levels_of(f).get, partition_cols)) in partition_values
        ]

    def partitions(self, table: str, column: str) -> set[str | None]:
        return {
            parse_partition_values(folder).get(column)
            for folder in self.layout(table).folders
        }

    def _scans(
        self, layout: TableLayout, scope: Scope, partitions_df: DataFrame | None = None
    ) -> list:
        return [
            part.read(self.spark, self._folder, scope, partitions_df)
            for _, part in layout.parts(scope)
        ]

    def _touched(self, layout: TableLayout, df: DataFrame) -> DataFrame | None:
        """Select the partition columns derivable from ``df``, or return None if there are none."""
        available_cols = set(df.columns)
        if layout.bounds:
            tenant_column = list(layout.partition_by)[-1]
            if {
                tenant_column,
                *range_scope_columns(self.read(layout.bounds)),
            } <= available_cols:
                df = self._located(layout, df)
            else:
                available_cols.discard(tenant_column)
        partition_cols = [
            value.alias(name) for name, value in layout.levels(available_cols).items()
        ]
        return df.select(partition_cols) if partition_cols else None

    def _located(self, layout: TableLayout, df: DataFrame) -> DataFrame:
        return assign_partitions(
            df, list(layout.partition_by)[-1], self.read(layout.bounds)
        )


class Draft(Version):
    """An uncommitted version that reads its own writes. Threads synchronize on per-table locks."""

    def __init__(self, store: TableStore, base: Version):
        super().__init__(store, dict(base.tables), dict(base.marks))
        self._turns: dict[str, threading.RLock] = {}

    def attach(self, table: str, uri: str, schema: StructType) -> None:
        """Register existing Parquet data as a table without copying it."""
        self.tables[table] = TableLayout(schema, folders=[uri])

    def create_if_absent(
        self, table: str, schema: StructType, partition_by: PartitionSpec = None
    ) -> None:
        self.tables.setdefault(table, TableLayout(schema, partition_by or {}))

    def put(
        self, table: str, df: DataFrame, partition_by: PartitionSpec = None
    ) -> DataFrame:
        """Replace a table's data and schema with those of ``df``, and read the result back."""
        layout = TableLayout(df.schema, partition_by or {})
        self.tables[table] = replace(layout, folders=self._write(table, layout, df))
        return self.read(table)

    def put_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables in parallel."""
        run_in_parallel(
            self.spark, [partial(self.put, *entry) for entry in tables.items()]
        )

    def put_scopes(
        self, table: str, replacements: Sequence[tuple[Sequence[Scope], DataFrame]]
    ) -> DataFrame:
        """Replace the data and schema of each group of scopes, and read the new rows back."""
        with self._turn(table):
            new_variants = [
                (scope, df.schema) for scopes, df in replacements for scope in scopes
            ]
            self.truncate(table, *(scope for scope, _ in new_variants))
            old_layout = self.layout(table)
            write_tasks = [
                partial(self._write, table, replace(old_layout, schema=df.schema), df)
                for _, df in replacements
            ]
            new_folders = sum(run_in_parallel(self.spark, write_tasks), [])
            retained_variants = [
                v
                for v in old_layout.variants
                if not any(s.items() <= v[0].items() for s, _ in new_variants)
            ]
            self.tables[table] = replace(
                old_layout,
                folders=old_layout.folders + new_folders,
                variants=retained_variants + new_variants,
            )
            return self.read(table, new_folders)

    def stage(self, table: str, region: str, df: DataFrame) -> TableLayout:
        """Stage one region's rows unchanged, so `adopt` can add them to a table without a copy."""
        folder = f"{_new_write_folder(table)}/by_region={quote(quote_plus(region), safe='+')}"
        df.write.parquet(self._folder.resolve(folder))
        return TableLayout(df.schema, {"region": "region"}, [folder])

    def adopt(self, table: str, staged: TableLayout) -> DataFrame:
        """Like `append`, for staged rows that already conform to their region's schema."""
        with self._turn(table):
            layout = self.layout(table)
            if layout.partition_by != staged.partition_by:
                return self.append(table, self.scan(staged))
            self.tables[table] = replace(
                layout, folders=[*layout.folders, *staged.folders]
            )
            return self.scan(staged)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if absent, and read the appended rows back."""
        with self._turn(table):
            self.create_if_absent(table, df.schema)
            old_layout = self.layout(table)
            appended_df = self.rewrite(table, lambda _: df, touching=[])
            if not old_layout.partition_by and appended_df.isEmpty():
                self.tables[table] = old_layout
            return appended_df

    def rewrite(
        self,
        table: str,
        change: TransformFn,
        touching: PartitionSelector = None,
        into: TableLayout | None = None,
    ) -> DataFrame:
        """Rewrite the selected partitions by applying ``change``, and read the new rows back.

        ``into`` sets a new table layout. If its partitioning differs, the whole table is rewritten.
        """
        with self._turn(table):
            old_layout = self.layout(table)
            new_layout = into or old_layout
            affected_folders = self.folders(
                table,
                (
                    touching
                    if new_layout.partition_by == old_layout.partition_by
                    else None
                ),
            )

            def write_part(row_filter: Column, part: TableLayout) -> list[str]:
                df = change(self.scan(part)).filter(row_filter)
                return self._write(table, replace(new_layout, schema=part.schema), df)

            parts = replace(old_layout, folders=affected_folders).parts()
            new_folders = sum(
                run_in_parallel(
                    self.spark, [partial(write_part, *part) for part in parts]
                ),
                [],
            )
            self.tables[table] = replace(
                new_layout,
                folders=sorted({*old_layout.folders} - {*affected_folders})
                + new_folders,
            )
            return self.scan(replace(new_layout, folders=new_folders))

    def rewrite_scope(
        self,
        table: str,
        change: TransformFn,
        touching: PartitionSelector = None,
        **scope: str,
    ):
        """Like `rewrite`, but apply ``change`` only to the rows within ``scope``."""
        with self._turn(table):
            self._split_by(table, scope, lambda df: df)
            scoped_folders = [
                f for f in self.folders(table, touching) if _matches_scope(f, scope)
            ]
            return self.rewrite(table, change, scoped_folders)

    def rebuild(
        self, table: str, change: TransformFn, partition_by: PartitionSpec = None
    ) -> DataFrame:
        """Rewrite all partitions with ``change``, using its output schema as the new schema."""
        old_layout = self.layout(table)
        new_layout = replace(
            old_layout, partition_by=partition_by or old_layout.partition_by
        )

        def get_output_schema(schema: StructType) -> StructType:
            return change(self.scan(TableLayout(schema))).schema

        def write_part(row_filter: Column, part: TableLayout) -> list[str]:
            df = change(self.scan(part)).filter(row_filter)
            return self._write(table, replace(new_layout, schema=df.schema), df)

        folders = sum(
            run_in_parallel(
                self.spark, [partial(write_part, *part) for part in old_layout.parts()]
            ),
            [],
        )
        variants = [
            (scope, get_output_schema(schema)) for scope, schema in old_layout.variants
        ]
        self.tables[table] = replace(
            new_layout,
            schema=get_output_schema(old_layout.schema),
            folders=folders,
            variants=variants,
        )
        return self.read(table)

    def truncate(self, table: str, *scopes: Scope) -> None:
        """Drop the partitions that match any of the scopes, preserving the table's schema."""
        with self._turn(table):
            out_of_scope = reduce(
                and_, (~build_scope_filter(scope) for scope in scopes)
            )
            self._split_by(
                table,
                [name for s in scopes for name in s],
                lambda df: df.filter(out_of_scope),
            )
            retained_folders = [
                f
                for f in self.folders(table)
                if not any(_matches_scope(f, s) for s in scopes)
            ]
            self.tables[table] = replace(self.layout(table), folders=retained_folders)

    def _turn(self, table: str) -> threading.RLock:
        return self._turns.setdefault(table, threading.RLock())

    def _split_by(
        self, table: str, columns: Sequence[str], change: TransformFn
    ) -> None:
        layout = self.layout(table)
        if not layout.partition_by.keys() >= set(columns):
            partition_spec = {name: name for name in ("region", *columns)} | dict(
                layout.partition_by
            )
            self.rewrite(
                table, change, into=replace(layout, partition_by=partition_spec)
            )

    def _write(self, table: str, layout: TableLayout, df: DataFrame) -> list[str]:
        df = conform(df, layout.schema)
        df = self._located(layout, df) if layout.bounds else df
        return layout.write(df, self._folder, _new_write_folder(table))


class TableStore:
    """A folder of versioned tables. Share one instance across all threads of a process."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._lock = threading.RLock()
        self._current = Version(self, {}, {})
        self._loaded = 0
        manifest_files = self.folder.list("versions")
        self._latest = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    def current(self) -> Version:
        with self._lock:
            while self.folder.exists(_get_version_path(self._latest + 1)):
                self._latest += 1
            if self._loaded != self._latest:
                manifest = json.loads(
                    self.folder.read_text(_get_version_path(self._latest))
                )
                tables = {
                    name: TableLayout.from_json(entry)
                    for name, entry in manifest["tables"].items()
                }
                self._current, self._loaded = (
                    Version(self, tables, manifest["marks"]),
                    self._latest,
                )
            return self._current

    def read(
        self, table: str, touching: PartitionSelector = None, **scope: str
    ) -> DataFrame:
        return self.current().read(table, touching, **scope)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes atomically, unless the block raises."""
        base = self.current()
        draft = Draft(self, base)
        yield draft
        if (draft.tables, draft.marks) == (base.tables, base.marks):
            return
        with self._lock:
            latest = self.current()
            tables = _compare_and_swap(base.tables, draft.tables, latest.tables)
            marks = _compare_and_swap(base.marks, draft.marks, latest.marks)
            manifest_json = json.dumps(
                {
                    "tables": {
                        name: layout.to_json() for name, layout in tables.items()
                    },
                    "marks": marks,
                }
            )
            if not self.folder.publish_text(
                _get_version_path(self._latest + 1), manifest_json
            ):
                raise ConcurrentModificationError(
                    f"another process is publishing to {self.folder.uri}"
                )
            self._latest += 1
            self._current, self._loaded = Version(self, tables, marks), self._latest


def _new_write_folder(table: str) -> str:
    return f"{TABLES_DIR}/of_table={quote(table, safe='')}/of_write=w{uuid.uuid4().hex}"


def _matches_scope(folder: str, scope: Scope) -> bool:
    return scope.items() <= parse_partition_values(folder).items()


def _compare_and_swap(base: dict, updated: dict, latest: dict) -> dict:
    """Merge a draft's changed entries into ``latest``, raising if any was modified concurrently."""
    changed = {name for name in base | updated if base.get(name) != updated.get(name)}
    if conflicts := sorted(
        name for name in changed if base.get(name) != latest.get(name)
    ):
        raise ConcurrentModificationError(
            f"{conflicts[0]} was changed by another job meanwhile"
        )
    unchanged = {name: entry for name, entry in latest.items() if name not in changed}
    return unchanged | {name: updated[name] for name in changed & updated.keys()}


def _get_version_path(version: int) -> str:
    return f"versions/{version:010d}.json"
