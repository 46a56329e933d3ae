"""Escape table columns whose names collide with the metadata columns added during a move.

Moved rows get metadata columns for their request, route and position in a dump, but a table may
have its own ``request_id`` or ``reason`` column. Such columns are prefixed with ``_own_`` while *in
transit*: from the source scan to the destination write, including in Parquet bundles.
Stored tables and SQL dumps always use the original names.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetkeeper.functions.columns import metadata_with_alias, quoted
from fleetkeeper.model import TenantTable
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.sources.layout import TableLayout

_ESCAPE_PREFIX = "_own_"
# Metadata columns added in transit. Underscore-prefixed names are also reserved, for internal use.
_RESERVED_COLUMNS = """account_name bundled_id dst_id dst_region file_name keep_id line_no mask origin
    raw_text reason request_id rows_after rows_before rows_moved rows_read rows_replaced schema_name
    source_columns source_id table_name tenant_guid tenant_id tuple_hash tuple_no""".split()


def to_transit_columns(df: DataFrame, table: TenantTable) -> DataFrame:
    """Rename a stored table's columns to their transit names."""
    schema = to_transit_schema(df.schema, table)
    if schema.names == df.columns:
        return df
    source_cols = (F.col(quoted(name)) for name in df.columns)
    return df.select(
        [
            column.alias(f.name, metadata=f.metadata)
            for column, f in zip(source_cols, schema)
        ]
    )


def to_stored_columns(df: DataFrame) -> DataFrame:
    """Reverse `to_transit_columns`. Transit metadata columns must already have been dropped."""
    names = list(map(true_name, df.columns))
    return df if names == df.columns else df.toDF(*names)


def true_name(name: str) -> str:
    return name.removeprefix(_ESCAPE_PREFIX)


def get_table_fields(schema: StructType, table: TenantTable) -> StructType:
    """Return the table's fields from a transit schema, excluding transit metadata columns."""
    return StructType(
        [f for f in schema if _to_transit_name(true_name(f.name), table) == f.name]
    )


def to_transit_schema(schema: StructType, table: TenantTable) -> StructType:
    """Escape reserved field names, keeping each original name as an alias for masking rules."""

    def rename_field(field: StructField) -> StructField:
        if (name := _to_transit_name(field.name, table)) == field.name:
            return field
        return StructField(
            name, field.dataType, field.nullable, metadata_with_alias(field, field.name)
        )

    return StructType(list(map(rename_field, schema)))


def to_transit_layout(layout: TableLayout, table: TenantTable) -> TableLayout:
    variants = [
        (scope, to_transit_schema(schema, table)) for scope, schema in layout.variants
    ]
    return replace(
        layout, schema=to_transit_schema(layout.schema, table), variants=variants
    )


def to_transit_table(table: TenantTable) -> TenantTable:
    """Return a copy of the table definition whose row key uses transit column names."""
    row_key = table.row_key and tuple(
        _to_transit_name(name, table) for name in table.row_key
    )
    return replace(table, row_key=row_key)


def _to_transit_name(name: str, table: TenantTable) -> str:
    is_routing_column = (
        name == table.tenant_column or not table.schema_name and name in TABLE_ID
    )
    is_reserved = name.lower() in _RESERVED_COLUMNS or name.startswith("_")
    return _ESCAPE_PREFIX + name if is_reserved and not is_routing_column else name
