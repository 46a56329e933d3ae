"""Copy-and-swap schema migrations: readers see the old table until the new one is verified."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.functions.columns import DEFAULT, get_default_value, quoted
from fleetkeeper.model import TenantTable
from fleetkeeper.operators.alterations import (
    AddColumn,
    Alteration,
    CreateIndex,
    DeleteRows,
    RequireColumn,
    altered,
    violations,
)
from fleetkeeper.operators.changes import apply_changes, net_changes
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.ordered import with_position
from fleetkeeper.plans.verify import verify_row_count
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.store import TableStore


def alter_tables(
    store: TableStore, steps: Sequence[Alteration], dry_run: bool = False
) -> dict[str, DataFrame]:
    """Apply ordered steps to multiple tables, writing each once and committing them together.

    Every step is validated before anything is written. Returns the altered tables, or lazy
    DataFrames that are not written in a dry run.
    """
    steps_by_table: dict[str, list[Alteration]] = {}
    for step in steps:
        steps_by_table.setdefault(step.table, []).append(step)
    with store.draft() as draft:
        planned = {
            table: checked(draft.read(table), table_steps)
            for table, table_steps in steps_by_table.items()
        }
        if dry_run:
            return planned

        def rebuild(table: str) -> None:
            written = draft.rebuild(
                table, partial(altered, steps=steps_by_table[table])
            )
            verify_row_count(table, planned[table], written)

        run_in_parallel(
            store.spark, [partial(rebuild, table) for table in steps_by_table]
        )
    return {table: store.read(table) for table in steps_by_table}


def alter_online(
    store: TableStore,
    table: TenantTable,
    steps: Sequence[Alteration],
    changes: DataFrame,
    dry_run: bool = False,
) -> DataFrame:
    """Alter a table online, merging the concurrent writes in ``changes`` into the new copy."""
    require_stable_keys(table, steps)
    alter = partial(altered, steps=steps)
    with store.draft() as draft:
        altered_rows = checked(draft.read(table.name), steps)
        checked(changes.filter("change_op <> 'delete'"), steps)
        delta = net_changes(changes, table.key, alter)
        if dry_run:
            return apply_changes(altered_rows, delta, table.key)
        delta = materialize(delta, "changes")
        written = draft.rebuild(
            table.name, lambda rows: apply_changes(alter(rows), delta, table.key)
        )
        verify_row_count(
            table.name, apply_changes(altered_rows, delta, table.key), written
        )
    return store.read(table.name)


def checked(rows: DataFrame, steps: Sequence[Alteration]) -> DataFrame:
    """Validate the steps and return the altered rows.

    Raises `InvalidRequestError` if a step is incompatible with the schema or any row's values.
    """
    invalid_rows = violations(
        rows, {f"_offends_{n}": step for n, step in enumerate(steps, 1)}
    )
    if flags := invalid_rows.drop(*rows.columns).first():
        raise InvalidRequestError(f"some rows can't take the change: {flags.asDict()}")
    return altered(rows, steps)


def require_stable_keys(table: TenantTable, steps: Sequence[Alteration]) -> None:
    """Check that an online migration preserves all keys, as the change feed matches rows by key."""
    if table.keyless:
        raise InvalidRequestError(
            f"{table.name} has no key by which to follow its changes"
        )
    for step in steps:
        preserves_values = isinstance(step, AddColumn | CreateIndex | RequireColumn)
        changes_key = bool(set(step.needs()) & set(table.key)) and not preserves_values
        if changes_key or isinstance(step, DeleteRows) or step.table != table.name:
            raise InvalidRequestError(
                f"this step can't be applied online to {table.name}: {step}"
            )


def column_profile(table: str, rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, null count and default value count, if any."""

    def profile_field(position: int, field: StructField) -> Column:
        value = F.col(quoted(field.name))
        has_default = F.lit(DEFAULT in field.metadata)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.expr(f"{position} AS column_no"),
            F.expr("count(*) AS row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.when(has_default, F.count_if(value == get_default_value(field))).alias(
                "default_count"
            ),
        )

    profiles = F.array(
        [
            profile_field(position, field)
            for position, field in enumerate(rows.schema, 1)
        ]
    )
    return rows.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def with_file_number(rows: DataFrame) -> DataFrame:
    """Add ``file_no``, which numbers the files of a single Spark write from 1 in write order."""
    rows_with_path = rows.selectExpr("*", "_metadata.file_path AS file_name")
    files = rows_with_path.selectExpr(
        "file_name", "length(file_name) AS name_length"
    ).distinct()
    ranked_files = with_position(files, [], ["name_length", "file_name"], "file_no")
    file_numbers = ranked_files.selectExpr("file_name", "CAST(file_no AS int)")
    return lookup(rows_with_path, file_numbers, ["file_name"]).drop("file_name")
