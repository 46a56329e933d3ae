"""Extract side tables from the stacked table into standalone tables with their own schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.functions.columns import IN_KEY, metadata_with_alias, quoted
from fleetkeeper.model import (
    AUDIT_LOG,
    CATALOG,
    IMPORT_SETTINGS,
    SCHEMA_CHANGES,
    SIDE_ROWS,
)
from fleetkeeper.operators.catalog import (
    TABLE_ID,
    derive_tenant_columns,
    prefixed_column_name,
)
from fleetkeeper.operators.frames import union_all
from fleetkeeper.plans.verify import verify_row_count
from fleetkeeper.session import run_in_parallel
from fleetkeeper.sources.catalog import get_stored_name
from fleetkeeper.sources.layout import build_scope_filter
from fleetkeeper.sources.store import TransformFn, TableStore


def unstack_side_tables(
    store: TableStore,
    table_names: Sequence[str],
    transform: TransformFn = lambda df: df,
) -> dict[str, str]:
    """Move side tables out of the stacked table, in all regions at once.

    Rows and catalog entries are preserved. The tenant column gets its conventional name and every
    other column gets the table's prefix; rules that reference the old names still apply.
    ``transform`` runs first and may drop or convert the stacked columns. Returns a mapping from
    stored name to table name.
    """
    if reserved_names := {*table_names} & {AUDIT_LOG, IMPORT_SETTINGS, SCHEMA_CHANGES}:
        raise InvalidRequestError(
            f"other jobs write these in the stack: {sorted(reserved_names)}"
        )
    is_selected = F.col("table_name").isin(list(table_names))
    with store.draft() as draft:
        stacked_df = draft.read(SIDE_ROWS.name).filter(is_selected)
        table_ids = union_all(
            [stacked_df.select(TABLE_ID), draft.read(CATALOG).filter(is_selected)]
        )
        # Safe to collect: one row per table, regardless of data volume.
        tables = (
            derive_tenant_columns(table_ids)
            .drop("region", "active")
            .distinct()
            .collect()
        )
        target_tables = {get_stored_name(*table[:2]): table for table in sorted(tables)}
        if existing_names := [name for name in target_tables if draft.has(name)]:
            raise InvalidRequestError(f"already stored on their own: {existing_names}")
        transformed_df = transform(stacked_df)
        write_tasks = [
            partial(
                draft.put,
                name,
                _extract_table_rows(transformed_df, table),
                {"region": "region"},
            )
            for name, table in target_tables.items()
        ]
        if written_dfs := run_in_parallel(store.spark, write_tasks):
            moved_df = union_all(df.select("region") for df in written_dfs)
            verify_row_count(SIDE_ROWS.name, stacked_df, moved_df)
            draft.rewrite(
                SIDE_ROWS.name, lambda df: df.filter(~is_selected), stacked_df
            )
    return {name: table.table_name for name, table in target_tables.items()}


def _extract_table_rows(stacked_df: DataFrame, table: Row) -> DataFrame:
    columns = []
    for field in (field for field in stacked_df.schema if field.name not in TABLE_ID):
        is_tenant_column = field.name == SIDE_ROWS.tenant_column
        name = (
            table.tenant_column
            if is_tenant_column
            else prefixed_column_name(table.table_name, field.name)
        )
        metadata = metadata_with_alias(field, field.name) | {
            IN_KEY: field.name in SIDE_ROWS.key
        }
        columns.append(F.col(quoted(field.name)).alias(name, metadata=metadata))
    scope = {"schema_name": table.schema_name, "table_name": table.table_name}
    return stacked_df.filter(build_scope_filter(scope)).select("region", *columns)
