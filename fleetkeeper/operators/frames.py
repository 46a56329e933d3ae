"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from fleetkeeper.functions.columns import DEFAULT, get_default_value, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_defaults(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union versions of a table, filling missing columns with their declared default or null.

    Columns with conflicting types are cast to string, unless all of the types are numeric.
    """
    if len(dfs) == 1:
        return dfs[0]
    fields_by_name: dict[str, list[StructField]] = {}
    for field in (field for df in dfs for field in df.schema):
        fields_by_name.setdefault(field.name, []).append(field)

    def align_column(df: DataFrame, name: str) -> Column:
        dtypes = [field.dataType for field in fields_by_name[name]]
        has_mixed_types = len({dtype.simpleString() for dtype in dtypes}) > 1
        value = F.col(quoted(name))
        if name not in df.columns:
            field = fields_by_name[name][-1]
            value = F.lit(field.metadata.get(DEFAULT)).cast(field.dataType)
            value = value.alias(name, metadata=field.metadata)
        needs_cast = has_mixed_types and not all(
            isinstance(dtype, NumericType) for dtype in dtypes
        )
        return value.cast("string").alias(name) if needs_cast else value

    return union_all(
        df.select([align_column(df, name) for name in fields_by_name]) for df in dfs
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table keyed by ``on``.

    ``on`` lists shared column names, or maps the columns of ``rows`` to those of ``table``. The
    join is null-safe, and the lookup table's key columns are dropped from the result.

    There is no broadcast hint: Spark broadcasts the table if it is below the session's threshold
    and shuffles otherwise. AQE splits a skewed partition only if both join inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Null-safe keys ensure
    both, since they are partitioned differently from any groupBy or window on the same columns.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {right: f"_lookup_{right}" for right in join_keys.values()}
    # Keys are listed from coarse to fine; the join sorts fastest with the most selective key first.
    condition = " AND ".join(
        f"{quoted(left)} <=> {quoted(aliases[right])}"
        for left, right in reversed(join_keys.items())
    )
    joined = rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def with_pushdown_barrier(rows: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on an expensive column so that it is evaluated only once.

    Spark pushes a filter below a projection by inlining the column's expression. It can't push
    one below a generator, so passing the value through a generator prevents re-evaluation.
    """
    return rows.withColumn(col_name, F.explode(F.array(col_name)))


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing ones with defaults."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    source_types = {field.name: field.dataType for field in rows.schema}

    def align_column(field: StructField) -> Column | str:
        if field.name not in source_types:
            return get_default_value(field).alias(field.name)
        if source_types[field.name].simpleString() == field.dataType.simpleString():
            return quoted(field.name)
        return F.col(quoted(field.name)).cast(field.dataType).alias(field.name)

    columns = [align_column(field) for field in schema]
    only_names = all(isinstance(column, str) for column in columns)
    return rows.selectExpr(*columns) if only_names else rows.select(columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame by scanning zero files, which avoids Python workers."""
    return spark.read.schema(schema).parquet()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job parameters inside the JVM, which avoids Python workers."""
    names = StructType.fromDDL(schema).fieldNames()
    rows_json = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    records = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))
