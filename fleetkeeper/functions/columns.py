"""Small general-purpose column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

# Parquet has no defaults, NOT NULL constraints, keys or indexes, so field metadata stores them.
DEFAULT = "default"
NOT_NULL = "not_null"
IN_KEY = "in_key"
INDEXES = "indexes"
# Metadata key for the column aliases that masking rules match on: former names and tags.
KNOWN_AS = "known_as"

# JSON options that preserve fractional seconds and don't depend on the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL string."""
    return "`" + name.replace("`", "``") + "`"


def one_of(name: str, texts: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for a column. Values are hex-encoded to avoid escaping."""
    literals = ", ".join(f"CAST(X'{text.encode().hex()}' AS string)" for text in texts)
    return f"{quoted(name)} IN ({literals})" if literals else "false"


def first_match(
    rules: Mapping[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition (a Column or SQL string) is true."""
    case_expr = None
    for label, condition in rules.items():
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            F.when(predicate, label)
            if case_expr is None
            else case_expr.when(predicate, label)
        )
    return case_expr.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_flag_set(name: str) -> Column:
    """Parse a manually entered flag column: only ``Y`` and ``y`` are true."""
    return F.expr(f"({quoted(name)} IN ('Y', 'y')) IS TRUE")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def extract_number(text: Column | str, pattern: str) -> Column:
    """Extract the pattern's first capture group as a bigint, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0).cast("bigint")


def codegen_barrier(text: str) -> Column:
    """Wrap a literal in a lambda, which disables whole-stage codegen for its projection.

    Codegen would inline every column's expression into one method, too large for the JVM to compile.
    """
    return F.transform(F.array(F.lit(text)), lambda x: x)[0]


def get_default_value(field: StructField) -> Column:
    """Return the field's declared default, falling back to false for booleans and null otherwise."""
    implicit_default = False if isinstance(field.dataType, BooleanType) else None
    return F.lit(field.metadata.get(DEFAULT, implicit_default)).cast(field.dataType)


def known_as(schema: StructType, *names: str) -> list[str]:
    """Return the columns whose name or alias (a former name or tag) is in ``names``."""
    return [
        f.name for f in schema if {f.name, *f.metadata.get(KNOWN_AS, ())} & set(names)
    ]


def metadata_with_alias(field: StructField, name: str) -> dict:
    """Return the field's metadata with ``name`` added as an alias."""
    return field.metadata | {
        KNOWN_AS: sorted({*field.metadata.get(KNOWN_AS, ()), name})
    }
