"""Range-partition tenant tables by tenant, so a job rewrites only the partitions it affects.

A table's partition names and bounds are stored in ``<table>.bounds``, which is committed
atomically with the data. Every stored row includes its partition name. Adjacent partitions share
a folder, so that many small tenants don't produce many small files. The number of folders scales
with the table's row count, regardless of the range of tenant ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetkeeper.model import REGISTRY, TenantTable
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.keyed import replace_into
from fleetkeeper.operators.ranges import (
    RANGE_COLUMNS,
    split_bounds_by_scope,
    range_scope_columns,
    tenant_bounds,
)
from fleetkeeper.operators.tenants import tenant_scan, without_tenants
from fleetkeeper.plans.verify import verify_row_count
from fleetkeeper.session import materialize
from fleetkeeper.sources.layout import TableLayout
from fleetkeeper.sources.store import Draft, Version

IDS_PER_FOLDER = 256
ROWS_PER_FOLDER = 1_000_000
# Folder limits per region and table: the allowance for a small table, and the overall maximum.
SMALL_FOLDER_COUNT = 16
MAX_FOLDERS = 256
# Stacked tables need fewer folders, since a tenant has only a few rows in each.
SMALL_STACKED_FOLDER_COUNT = 4


def by_region(tables: Version, table: TenantTable) -> TableLayout:
    """Return the table's layout partitioned by region, and also by table name if it is stacked."""
    layout = tables.layout(table.name)
    columns = ["region"] if table.schema_name else ["region", "table_name"]
    return replace(
        layout, partition_by={name: name for name in columns} | layout.partition_by
    )


def by_tenant(
    draft: Draft, table: TenantTable, ids_per_folder: int | None = None
) -> TableLayout:
    """Write a partition bound for every registered tenant and return the matching layout.

    Falls back to `by_region` if the tenant column is a string, which has no ranges, or if any of
    the table's column names collide with the range columns.
    """
    fields = [
        field for schema in draft.layout(table.name).schemas({}) for field in schema
    ]
    has_string_key = any(
        f.name == table.tenant_column and f.dataType == StringType() for f in fields
    )
    if has_string_key or {f.name.lower() for f in fields} & {
        f.name for f in RANGE_COLUMNS
    }:
        return by_region(draft, table)
    bounds = tenant_bounds(draft.read(REGISTRY), "partition_id")
    if not table.schema_name:
        bounds = bounds.selectExpr(
            "*", "string(NULL) AS schema_name", "string(NULL) AS table_name"
        )
    draft.put(f"{table.name}.bounds", bounds)
    index_sql = f"(upper_bound - 1) DIV {ids_per_folder or IDS_PER_FOLDER}"
    if not ids_per_folder and (boundaries := _compute_folder_boundaries(draft, table)):
        index_sql = _folder_index_sql(boundaries)
    folder_spec = {table.tenant_column: f"nvl(CAST({index_sql} AS string), 'pmax')"}
    layout = by_region(draft, table)
    return replace(
        layout,
        partition_by=layout.partition_by | folder_spec,
        bounds=f"{table.name}.bounds",
    )


def partition_by_tenant(
    draft: Draft, table: TenantTable, ids_per_folder: int | None = None
) -> None:
    """Repartition a table by tenant, choosing the number of folders from its size.

    ``ids_per_folder`` sets a fixed id range per folder instead. With 1, each partition has its own
    folder.
    """
    original_df = draft.read(table.name)
    written_df = draft.rewrite(
        table.name, lambda df: df, into=by_tenant(draft, table, ids_per_folder)
    )
    verify_row_count(table.name, original_df, written_df)


def split_ranges(draft: Draft, table: TenantTable, bounds: DataFrame) -> list[str]:
    """Add any missing ``bounds`` to a table and return the folders that must be rewritten."""
    bounds_table = draft.layout(table.name).bounds
    stored_bounds = draft.read(bounds_table)
    new_bounds = bounds.select(stored_bounds.columns)
    for scope_bounds in split_bounds_by_scope(stored_bounds):
        new_bounds = lookup(
            new_bounds,
            scope_bounds,
            [*range_scope_columns(scope_bounds), "last_id"],
            "left_anti",
        )
    new_bounds = materialize(new_bounds, "bounds")
    folders = draft.folders(
        table.name,
        new_bounds.drop("partition_name").withColumnRenamed(
            "last_id", table.tenant_column
        ),
    )
    draft.append(bounds_table, new_bounds)
    return folders


def read_with_partitions(tables: Version, table: TenantTable) -> DataFrame:
    """Read a table's keys with the ``partition_name`` and ``upper_bound`` stored in its files."""
    layout = tables.layout(table.name)
    schema = StructType(
        [*tables.read(table.name).select(table.key).schema, *RANGE_COLUMNS]
    )
    return tables.scan(replace(layout, schema=schema, variants=[]))


def read_tenants(
    tables: Version, table: TenantTable, tenants: DataFrame, **scope: str
) -> DataFrame:
    """Read the given tenants' rows. Spark prunes all other partitions at runtime."""
    return tenant_scan(
        tables.read(table.name, table.keys_of(tenants), **scope), table, tenants
    )


def load_tenants(draft: Draft, table: TenantTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming rows and return them. Unaffected partitions are neither read nor written."""
    incoming_df = materialize(incoming_df, "arrivals")
    draft.rewrite(
        table.name, lambda df: replace_into(df, incoming_df, table.key), incoming_df
    )
    return incoming_df


def drop_tenants(
    draft: Draft, table: TenantTable, tenants: DataFrame, **scope: str
) -> None:
    """Delete the given tenants' rows, rewriting only the affected partitions."""
    tenant_rows = read_tenants(draft, table, tenants, **scope)
    draft.rewrite_scope(
        table.name, lambda df: without_tenants(df, table, tenants), tenant_rows, **scope
    )


def _compute_folder_boundaries(tables: Version, table: TenantTable) -> list[int]:
    """Return boundary ids that distribute tenants evenly across folders.

    Returns an empty list if `IDS_PER_FOLDER` already yields few enough folders.
    """
    min_folders = (
        SMALL_FOLDER_COUNT if table.schema_name else SMALL_STACKED_FOLDER_COUNT
    )
    registry = tables.read(REGISTRY)
    fixed_width_folders = registry.selectExpr(
        f"count(DISTINCT partition_id DIV {IDS_PER_FOLDER})"
    ).first()[0]
    if fixed_width_folders <= min_folders:
        return []
    row_counts = (
        tables.read(table.name)
        .groupBy(["region"] if table.schema_name else TABLE_ID)
        .count()
    )
    max_row_count = row_counts.agg(F.max("count")).first()[0] or 0
    target_folders = min(
        max(max_row_count // ROWS_PER_FOLDER, min_folders), MAX_FOLDERS
    )
    if fixed_width_folders <= target_folders:
        return []
    quantiles = [i / target_folders for i in range(1, target_folders)]
    return sorted(
        set(registry.agg(F.percentile_approx("partition_id", quantiles)).first()[0])
    )


def _folder_index_sql(boundaries: Sequence[int], offset: int = 0) -> str:
    """Build a binary search in SQL that counts the sorted boundaries below a range's last id."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower_sql = _folder_index_sql(boundaries[:mid], offset)
    upper_sql = _folder_index_sql(boundaries[mid + 1 :], offset + mid + 1)
    condition = f"upper_bound - 1 <= {boundaries[mid]}L"
    return f"CASE WHEN {condition} THEN {lower_sql} WHEN upper_bound IS NOT NULL THEN {upper_sql} END"
