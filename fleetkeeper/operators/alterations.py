"""Schema and data changes to one table, as objects that can be validated, previewed and applied."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, StructType

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.functions.columns import (
    DEFAULT,
    IN_KEY,
    NOT_NULL,
    metadata_with_alias,
    is_true,
    quoted,
)
from fleetkeeper.functions.conversions import is_lossless_cast, try_cast_lossless
from fleetkeeper.operators.clustering import get_indexes, with_indexes
from fleetkeeper.operators.keyed import update_where


@dataclass(frozen=True)
class Alteration(ABC):
    """A change applied to each row independently, so any number of them run in a single pass."""

    table: str

    def needs(self) -> Sequence[str]:
        """Return the columns that must already exist."""
        return ()

    def creates(self) -> Sequence[str]:
        """Return the columns this step adds, which must not already exist."""
        return ()

    def removes(self) -> Sequence[str]:
        """Return the columns this step removes."""
        return ()

    def writes(self) -> Sequence[str]:
        """Return the existing columns whose values may change."""
        return ()

    def sql(self) -> Sequence[str]:
        """Return the user-supplied SQL expressions in this step."""
        return ()

    def with_sql(self, rewrite: Callable[[str], str]) -> Alteration:
        return self

    def refusal(self, schema: StructType) -> str | None:
        """Validate this step against ``schema`` and return an error code, or None if valid."""
        if any(name not in schema.names for name in self.needs()):
            return "missing_column"
        existing = {name.lower() for name in schema.names}
        return (
            "column_exists"
            if any(name.lower() in existing for name in self.creates())
            else None
        )

    def matches(self) -> Column:
        """Return a predicate for the rows this step applies to."""
        return F.lit(True)

    def offends(self, rows: DataFrame) -> Column | None:
        """Return a predicate for rows that violate this step's constraints, or None if none can."""
        return None

    @abstractmethod
    def apply(self, rows: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class AddColumn(Alteration):
    """Add a column ``after`` another one, or last, and backfill existing rows with its default."""

    column: str
    type: str
    default: str | float | bool | None = None
    not_null: bool = False
    after: str | None = None

    def needs(self) -> Sequence[str]:
        return [self.after] if self.after else []

    def creates(self) -> Sequence[str]:
        return [self.column]

    def offends(self, rows: DataFrame) -> Column | None:
        return F.lit(True) if self.not_null and self.default is None else None

    def apply(self, rows: DataFrame) -> DataFrame:
        metadata = {DEFAULT: self.default, NOT_NULL: self.not_null}
        new_col = (
            F.lit(self.default).cast(self.type).alias(self.column, metadata=metadata)
        )
        names = rows.columns
        position = names.index(self.after) + 1 if self.after else len(names)
        return rows.select(
            *map(quoted, names[:position]), new_col, *map(quoted, names[position:])
        )


@dataclass(frozen=True)
class ColumnAlteration(Alteration):
    """A change to one existing column."""

    column: str

    def needs(self) -> Sequence[str]:
        return [self.column]

    @property
    def value(self) -> Column:
        return F.col(quoted(self.column))


@dataclass(frozen=True)
class DropColumn(ColumnAlteration):
    def removes(self) -> Sequence[str]:
        return [self.column]

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.drop(self.column)


@dataclass(frozen=True)
class RenameColumn(ColumnAlteration):
    """Rename a column and tag it with its old name so that masking rules still match it."""

    new_name: str

    def creates(self) -> Sequence[str]:
        return [self.new_name]

    def removes(self) -> Sequence[str]:
        return [self.column]

    def apply(self, rows: DataFrame) -> DataFrame:
        tagged = TagColumn(self.table, self.column, self.column).apply(rows)
        return tagged.withColumnRenamed(self.column, self.new_name)


@dataclass(frozen=True)
class TagColumn(ColumnAlteration):
    """Mark a column as sensitive: the masking rules for the column ``like`` also apply to it."""

    like: str

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.withMetadata(
            self.column, metadata_with_alias(rows.schema[self.column], self.like)
        )


@dataclass(frozen=True)
class RetypeColumn(ColumnAlteration):
    """Cast a column to a new type.

    A value that would be lost, rounded or truncated is a violation and becomes null.
    """

    type: str

    def writes(self) -> Sequence[str]:
        return [self.column]

    def offends(self, rows: DataFrame) -> Column | None:
        if is_lossless_cast(
            rows.schema[self.column].dataType, DataType.fromDDL(self.type)
        ):
            return None
        return self.value.isNotNull() & self._converted(rows).isNull()

    def apply(self, rows: DataFrame) -> DataFrame:
        converted = rows.withColumn(self.column, self._converted(rows))
        return converted.withMetadata(self.column, rows.schema[self.column].metadata)

    def _converted(self, rows: DataFrame) -> Column:
        return try_cast_lossless(
            self.value, rows.schema[self.column].dataType, DataType.fromDDL(self.type)
        )


@dataclass(frozen=True)
class ModifyColumn(RetypeColumn):
    """Redefine a column's type, default and nullability."""

    default: str | float | bool | None = None
    not_null: bool = False

    def offends(self, rows: DataFrame) -> Column:
        return has_lossy_cast(
            rows, [(self.apply(rows).schema[self.column], self.value)]
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        metadata = rows.schema[self.column].metadata
        required = self.not_null or metadata.get(IN_KEY, False)
        metadata = metadata | {DEFAULT: self.default, NOT_NULL: required}
        return super().apply(rows).withMetadata(self.column, metadata)


@dataclass(frozen=True)
class RequireColumn(ColumnAlteration):
    """Add a NOT NULL constraint, which is stored with the table and enforced on later writes."""

    def offends(self, rows: DataFrame) -> Column:
        return self.value.isNull()

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.withMetadata(
            self.column, rows.schema[self.column].metadata | {NOT_NULL: True}
        )


@dataclass(frozen=True)
class CreateIndex(Alteration):
    """Cluster the table by ``columns`` so that lookups can skip most files.

    Existing indexes are preserved and share the sort order with the new one.
    """

    columns: Sequence[str]

    def needs(self) -> Sequence[str]:
        return self.columns

    def apply(self, rows: DataFrame) -> DataFrame:
        indexes = get_indexes(rows.schema)
        return (
            rows
            if list(self.columns) in indexes
            else with_indexes(rows, [*indexes, self.columns])
        )


@dataclass(frozen=True)
class DropIndex(CreateIndex):
    """Drop the index on exactly these ``columns``, which improves data skipping for the others."""

    def refusal(self, schema: StructType) -> str | None:
        return None if list(self.columns) in get_indexes(schema) else "missing_index"

    def apply(self, rows: DataFrame) -> DataFrame:
        remaining = [
            index for index in get_indexes(rows.schema) if index != list(self.columns)
        ]
        return with_indexes(rows, remaining)


@dataclass(frozen=True)
class UpdateRows(Alteration):
    """Assign SQL expressions to columns in the rows that match ``where``.

    A value that needs a lossy cast, or a null in a NOT NULL column, is a violation.
    """

    values: Mapping[str, str]
    where: str = "true"

    def needs(self) -> Sequence[str]:
        return list(self.values)

    def writes(self) -> Sequence[str]:
        return list(self.values)

    def sql(self) -> Sequence[str]:
        return [*self.values.values(), self.where]

    def with_sql(self, rewrite: Callable[[str], str]) -> Alteration:
        assignments = {name: rewrite(value) for name, value in self.values.items()}
        return replace(self, values=assignments, where=rewrite(self.where))

    def matches(self) -> Column:
        return F.expr(self.where)

    def offends(self, rows: DataFrame) -> Column:
        assignments = [
            (rows.schema[name], F.expr(value)) for name, value in self.values.items()
        ]
        return is_true(self.matches()) & has_lossy_cast(rows, assignments)

    def apply(self, rows: DataFrame) -> DataFrame:
        assignments = {name: F.expr(value) for name, value in self.values.items()}
        return update_where(rows, self.matches(), assignments)


@dataclass(frozen=True)
class FilteredRowsStep(Alteration):
    """A step that applies to the rows that match ``where``."""

    where: str

    def sql(self) -> Sequence[str]:
        return [self.where]

    def with_sql(self, rewrite: Callable[[str], str]) -> Alteration:
        return replace(self, where=rewrite(self.where))

    def matches(self) -> Column:
        return F.expr(self.where)


@dataclass(frozen=True)
class DeleteRows(FilteredRowsStep):
    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~is_true(self.matches()))


@dataclass(frozen=True)
class CountRows(FilteredRowsStep):
    """A no-op step used to show the matching row count in a script's report."""

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows


@dataclass(frozen=True)
class CompositeAlteration(Alteration):
    """Changes to different columns that are applied atomically."""

    parts: Sequence[Alteration]

    def needs(self) -> Sequence[str]:
        created, required = set(), []
        for part in self.parts:
            required += [name for name in part.needs() if name not in created]
            created.update(part.creates())
        return required

    def removes(self) -> Sequence[str]:
        return [name for part in self.parts for name in part.removes()]

    def writes(self) -> Sequence[str]:
        return [name for part in self.parts for name in part.writes()]

    def refusal(self, schema: StructType) -> str | None:
        for part in self.parts:
            if error_code := part.refusal(schema):
                return error_code
            fields = [field for field in schema if field.name not in part.removes()]
            schema = StructType(
                fields + [StructField(name, NullType()) for name in part.creates()]
            )
        return None

    def offends(self, rows: DataFrame) -> Column | None:
        conditions = [
            cond for part in self.parts if (cond := part.offends(rows)) is not None
        ]
        return reduce(or_, conditions) if conditions else None

    def apply(self, rows: DataFrame) -> DataFrame:
        return altered(rows, self.parts)


def has_lossy_cast(
    rows: DataFrame, assignments: Sequence[tuple[StructField, Column]]
) -> Column:
    """Return a predicate for rows where any value needs a lossy cast or violates NOT NULL."""
    source_schema = rows.select([value for _, value in assignments]).schema

    def is_invalid(target: StructField, value: Column, source: StructField) -> Column:
        cast_is_null = try_cast_lossless(
            value, source.dataType, target.dataType
        ).isNull()
        return (
            cast_is_null
            if target.metadata.get(NOT_NULL)
            else cast_is_null != value.isNull()
        )

    return reduce(
        or_,
        (is_invalid(*pair, source) for pair, source in zip(assignments, source_schema)),
    )


def altered(rows: DataFrame, steps: Iterable[Alteration]) -> DataFrame:
    """Apply steps in order. Raises `InvalidRequestError` if one fails schema validation."""
    for step in steps:
        rows = _validate_step(step, rows).apply(rows)
    return rows


def apply_with_violation_flags(
    rows: DataFrame, steps: Mapping[str, Alteration]
) -> DataFrame:
    """Apply named steps in order, flagging invalid rows instead of dropping them.

    Each step that can have violations adds a boolean column named after the step. The input row
    is preserved in the ``original`` struct.
    """
    rows = rows.selectExpr("*", "struct(*) AS original")
    for name, step in steps.items():
        is_violation = _validate_step(step, rows).offends(rows)
        rows = step.apply(
            rows if is_violation is None else rows.withColumn(name, is_violation)
        )
    return rows


def violations(rows: DataFrame, steps: Mapping[str, Alteration]) -> DataFrame:
    """Return the rows that violate any step's constraints, with their original values and flags."""
    flagged = apply_with_violation_flags(rows, steps)
    flags = [quoted(name) for name in steps if name in flagged.columns]
    return flagged.filter(" OR ".join(flags) or "false").select("original.*", *flags)


def _validate_step(step: Alteration, rows: DataFrame) -> Alteration:
    if error_code := step.refusal(rows.schema):
        raise InvalidRequestError(f"{error_code}: {step}")
    return step
