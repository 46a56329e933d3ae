"""Catalog lookups: where each table is stored and which tables a tenant transfer includes.

The catalog grows with the application's schema, not its data, so it is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.functions.columns import IN_KEY, known_as, one_of, quoted
from fleetkeeper.functions.conversions import is_lossless_cast
from fleetkeeper.model import (
    ACCOUNTS,
    BY_GUID,
    BY_ID,
    BY_ID_TEXT,
    CATALOG,
    REGIONS,
    SIDE_ROWS,
    TENANT_GUID,
    TENANT_KEY,
    TENANT_SCHEMA,
    TENANT_TABLES,
    TenantTable,
)
from fleetkeeper.operators.catalog import (
    TABLE_ID,
    derive_tenant_columns,
    prefixed_column_name,
)
from fleetkeeper.operators.frames import create_literal_df, lookup, union_all
from fleetkeeper.sources.layout import MISSING_TABLE_SCHEMA, Scope
from fleetkeeper.sources.store import Draft, PartitionSelector, Version

_BUILT_IN_TABLES = {table.name: table for table in TENANT_TABLES}


def get_stored_name(schema_name: str, table_name: str) -> str:
    return table_name if schema_name == TENANT_SCHEMA else f"{schema_name}.{table_name}"


def find_standalone_tables(tables: Version, table_name: str) -> list[TenantTable]:
    """Find tables with the given name, in any schema, that are standalone in some region."""
    matches = []
    for name in sorted(tables.tables):
        if name == table_name or name.endswith(f".{table_name}"):
            schema_name = name.removesuffix(table_name)[:-1] or TENANT_SCHEMA
            matches.append(
                TenantTable(
                    name, prefixed_column_name(table_name, "cfac_id"), None, schema_name
                )
            )
    return matches


def read_schema_variants(
    tables: Version,
    name: str,
    regions: Iterable[str],
    partition_selector: PartitionSelector = None,
) -> list[DataFrame]:
    """Read a stored table as one DataFrame per schema, skipping schemas unused in ``regions``."""
    layout = tables.layout(name)
    variants = tables.parts(name, partition_selector)
    if len(variants) == 1:
        return variants
    region_schemas = [
        part.schema
        for region in regions
        for _, part in layout.parts({"region": region})
    ]
    region_variants = [
        df
        for df, (_, part) in zip(variants, layout.parts())
        if part.schema in region_schemas
    ]
    return region_variants or variants[:1]


def mark_keyed_by_guid(draft: Draft, table_name: str) -> None:
    """Record in the catalog that a table's tenant column holds the account's guid, not its id.

    This applies only to standalone tables. The shared `SIDE_ROWS` table always uses tenant ids.
    """
    catalog = draft.read(CATALOG)
    current_key_type = F.col(TENANT_KEY) if TENANT_KEY in catalog.columns else None
    updated_key_type = F.when(F.col("table_name") == table_name, BY_GUID).otherwise(
        current_key_type
    )
    draft.put(CATALOG, catalog.withColumn(TENANT_KEY, updated_key_type))


def resolve_table_location(
    tables: Version, region: str | None, schema_name: str, table_name: str
) -> tuple[str, Scope]:
    """Return a region's table as a stored name and scope, using `SIDE_ROWS` if not standalone."""
    name = get_stored_name(schema_name, table_name)
    scope = {"region": region} if region else {}
    if (
        tables.has(name)
        and tables.layout(name).schema_of(scope).names != MISSING_TABLE_SCHEMA.names
    ):
        return name, scope
    return SIDE_ROWS.name, scope | {
        "table_name": table_name,
        "schema_name": schema_name,
    }


def get_key_columns(name: str, schema: StructType) -> list[str]:
    """Return a stored table's primary key columns, or an empty list if no key is declared."""
    declared_key = [field.name for field in schema if field.metadata.get(IN_KEY)]
    return (
        _BUILT_IN_TABLES[name].key
        if name in _BUILT_IN_TABLES
        else declared_key and ["region", *declared_key]
    )


class ActiveTables:
    """The active tables of every region, according to the catalog of one store version.

    ``stored`` lists the backing tables. A missing tenant column raises `InvalidRequestError`.
    """

    def __init__(self, tables: Version):
        self._tables = tables
        active_df = (
            derive_tenant_columns(tables.read(CATALOG)).filter("active").drop("active")
        )
        self._entries: dict[str, list[Row]] = {name: [] for name in _BUILT_IN_TABLES}
        for entry in sorted(active_df.collect()):
            self._entries.setdefault(
                resolve_table_location(tables, *entry[:3])[0], []
            ).append(entry)
        self.stored = [
            _BUILT_IN_TABLES.get(name) or self._described(name)
            for name in self._entries
        ]

    def entries(self, table: TenantTable) -> DataFrame:
        """Return ``region``, ``schema_name`` and ``table_name`` per active table in ``table``."""
        schema = "region string, schema_name string, table_name string"
        return create_literal_df(self._tables.spark, self.names(table), schema)

    def names(self, table: TenantTable) -> list[tuple[str, str, str]]:
        """Return the `entries` as a list of tuples."""
        return [entry[:3] for entry in self._entries.get(table.name, [])]

    def is_active(self, table: TenantTable) -> Column:
        """Build a filter for stored rows that belong to an active table. Supports pushdown."""
        names_by_schema: dict[tuple[str, str], list[str]] = {}
        for entry in self._entries[table.name]:
            names_by_schema.setdefault(entry[:2], []).append(entry.table_name)
        if table.schema_name:
            return F.expr(one_of("region", (region for region, _ in names_by_schema)))
        schema_predicates = (
            " AND ".join(map(one_of, TABLE_ID, ([region], [schema], table_names)))
            for (region, schema), table_names in names_by_schema.items()
        )
        return F.expr(" OR ".join(schema_predicates) or "false")

    def with_guids(self, tenants: DataFrame, id_column: str = "tenant_id") -> DataFrame:
        """Add ``tenant_guid`` from each tenant's first account row if any table is guid-keyed."""
        if TENANT_GUID in tenants.columns:
            return tenants
        if all(table.tenant_key != BY_GUID for table in self.stored):
            return tenants.selectExpr("*", f"CAST(NULL AS string) AS {TENANT_GUID}")
        account_dfs = self._tables.parts(SIDE_ROWS.name, table_name=ACCOUNTS)
        for table in find_standalone_tables(self._tables, ACCOUNTS):
            account_dfs += self._tables.parts(table.name)
        accounts_by_tenant = union_all(
            map(_normalize_account_columns, account_dfs)
        ).groupBy("region", "cfac_id")
        guids = accounts_by_tenant.agg(
            F.expr(f"min_by(guid, struct(row_id, guid)) AS {TENANT_GUID}")
        )
        return lookup(tenants, guids, {"region": "region", id_column: "cfac_id"})

    def missing_columns(self) -> list[tuple[str, str, str]]:
        """Find routes where an active table has columns missing or incompatible at the destination.

        Returns (source, destination, columns) tuples with sorted, comma-separated ``table.column``
        names. A column is incompatible if it can't be cast losslessly to the destination type. Key
        columns are incompatible if either region's key differs from the one most regions use.
        """
        routes = []
        for source, destination in permutations(REGIONS, 2):
            incompatible_columns = {
                f"{entry.table_name}.{name}"
                for table in self.stored
                for entry in self._entries[table.name]
                if entry.region == source
                for name in self._homeless(table, entry, destination)
            }
            if incompatible_columns:
                routes.append(
                    (source, destination, ",".join(sorted(incompatible_columns)))
                )
        return routes

    def _homeless(self, table: TenantTable, entry: Row, destination: str) -> list[str]:
        src_schema, dst_schema = (
            self._schema(region, entry) for region in (entry.region, destination)
        )
        incompatible_columns = [
            field.name
            for field in (() if src_schema is dst_schema else src_schema)
            if field.name not in dst_schema.names
            or not is_lossless_cast(field.dataType, dst_schema[field.name].dataType)
        ]
        if incompatible_columns or table.name in _BUILT_IN_TABLES:
            return incompatible_columns
        route = entry.region, destination
        route_entries = (e for e in self._entries[table.name] if e.region in route)
        expected_key = table.row_key, table.tenant_key == BY_GUID
        return (
            []
            if all(self._keying(table.name, e) == expected_key for e in route_entries)
            else table.key[1:]
        )

    def _schema(self, region: str, entry: Row) -> StructType:
        name, scope = resolve_table_location(
            self._tables, region, entry.schema_name, entry.table_name
        )
        return self._tables.layout(name).schema_of(scope)

    def _keying(self, name: str, entry: Row) -> tuple[tuple[str, ...] | None, bool]:
        """Return a table's row key in a region (never inferred) and whether it is guid-keyed."""
        key_columns = get_key_columns(name, self._schema(entry.region, entry))
        row_key = (
            tuple(sorted({*key_columns} - {"region", entry.tenant_column}))
            if key_columns
            else None
        )
        return row_key, entry.asDict().get(TENANT_KEY) == BY_GUID

    def _described(self, name: str) -> TenantTable:
        entries = self._entries[name]
        tenant_column = entries[0].tenant_column
        schemas = [self._schema(e.region, e) for e in entries]
        if not all(
            {"region", tenant_column} <= set(schema.names) for schema in schemas
        ):
            raise InvalidRequestError(
                f"the active table {name} needs region and {tenant_column}"
            )
        (((row_key, is_guid_key), _),) = Counter(
            self._keying(name, e) for e in entries
        ).most_common(1)
        is_string_key = any(
            isinstance(schema[tenant_column].dataType, StringType) for schema in schemas
        )
        tenant_key = BY_GUID if is_guid_key else BY_ID_TEXT if is_string_key else BY_ID
        return TenantTable(
            name, tenant_column, row_key, entries[0].schema_name, tenant_key
        )


def _normalize_account_columns(rows: DataFrame) -> DataFrame:
    """Alias account columns to their `SIDE_ROWS` names. Standalone tables may omit ``row_id``."""
    select_exprs = []
    for name in ("cfac_id", "guid", "row_id"):
        matches = known_as(rows.schema, name, prefixed_column_name(ACCOUNTS, name))
        if not matches and name != "row_id":
            raise InvalidRequestError(
                f"a table is keyed by guid, but {ACCOUNTS} has no {name}"
            )
        select_exprs.append(f"{quoted(matches[0]) if matches else 0} AS {name}")
    return rows.selectExpr("region", *select_exprs)
