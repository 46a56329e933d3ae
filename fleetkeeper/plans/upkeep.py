"""Maintenance for append-only tables: deduplication, compaction and orphaned folder detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from fleetkeeper.sources.layout import TABLES_DIR
from fleetkeeper.sources.store import Draft, PartitionSpec, TableStore


def append_unseen(
    draft: Draft,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    partition_by: PartitionSpec = None,
) -> DataFrame:
    """Append distinct rows whose key isn't in the table, checking only their target partitions."""
    draft.create_if_absent(table, rows.schema, partition_by)
    new_df = rows.distinct()
    if folders := draft.folders(table, rows):
        # Semi-join first so a small batch can be broadcast, avoiding a shuffle of the stored keys.
        existing_df = draft.read(table, folders).join(new_df, list(key), "left_semi")
        new_df = new_df.join(existing_df.select(*key), list(key), "left_anti")
    return draft.append(table, new_df)


def compact(store: TableStore, table: str) -> None:
    """Compact the many small folders created by appends and streaming writes."""
    with store.draft() as draft:
        draft.rewrite(table, lambda rows: rows.hint("rebalance"))


def unused_folders(store: TableStore) -> list[str]:
    """List folders the current version doesn't reference. Deletion is left to the operator."""
    referenced = {
        name for layout in store.current().tables.values() for name in layout.folders
    }
    parents = {
        name[:end]
        for name in referenced
        for end, char in enumerate(name)
        if char == "/"
    }

    def find_unused(path: str) -> Iterator[str]:
        if path in parents or path == TABLES_DIR:
            for entry in store.folder.list(path):
                yield from find_unused(f"{path}/{entry}")
        elif path not in referenced:
            yield store.folder.resolve(path)

    return list(find_unused(TABLES_DIR))
