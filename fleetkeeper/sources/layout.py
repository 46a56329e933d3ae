"""Physical layout of a stored table: how its rows are partitioned into Parquet folders and files."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetkeeper.functions.columns import NOT_NULL, one_of, quoted
from fleetkeeper.operators.clustering import (
    ZONE,
    range_sort,
    get_indexes,
    sort_by_z_order,
)
from fleetkeeper.operators.frames import create_empty_df
from fleetkeeper.sources.files import Folder

TABLES_DIR = "tables"
# Placeholder schema for regions where a table does not exist.
MISSING_TABLE_SCHEMA = StructType().add("region", "string")

Scope = Mapping[str, str]

# Spark writes empty strings to the null partition, so folder names use a sentinel for each.
_PARTITION_SENTINELS = {"(null)": None, "(empty)": ""}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and current data folders.

    ``partition_by`` maps a source column to the SQL expression for its partition value.
    ``variants`` holds schema overrides for partitions migrated ahead of the others; the last match
    takes precedence. If the last partition column is a tenant id, ``bounds`` names the table that
    stores its range boundaries.
    """

    schema: StructType
    partition_by: Mapping[str, str] = field(default_factory=dict)
    folders: Sequence[str] = field(default_factory=list)
    variants: Sequence[tuple[Scope, StructType]] = field(default_factory=list)
    bounds: str | None = None

    @classmethod
    def from_json(cls, data: dict) -> TableLayout:
        variants = [
            (scope, StructType.fromJson(schema)) for scope, schema in data["variants"]
        ]
        return cls(
            **data
            | {"schema": StructType.fromJson(data["schema"]), "variants": variants}
        )

    def to_json(self) -> dict:
        variants = [(scope, schema.jsonValue()) for scope, schema in self.variants]
        return vars(self) | {"schema": self.schema.jsonValue(), "variants": variants}

    def schema_of(self, scope: Scope) -> StructType:
        matching = (
            schema
            for variant_scope, schema in self.variants[::-1]
            if variant_scope.items() <= scope.items()
        )
        return next(matching, self.schema)

    def schemas(self, scope: Scope) -> list[StructType]:
        """Return the distinct schemas within ``scope``."""
        candidates = [
            self.schema_of(scope),
            *(schema for _, schema in self._variants_inside(scope)),
        ]
        return [
            schema
            for i, schema in enumerate(candidates)
            if schema not in candidates[:i]
        ]

    def parts(self, scope: Scope | None = None) -> list[tuple[Column, TableLayout]]:
        """Return a row filter and a layout of matching folders for each schema within ``scope``."""
        schemas = self.schemas(scope or {})
        variants = self._variants_inside(scope or {})
        scoped_layout, schema_index = replace(
            self, schema=schemas[0], variants=variants
        ), F.lit(0)
        for variant_scope, schema in variants:
            schema_index = F.when(
                build_scope_filter(variant_scope), schemas.index(schema)
            ).otherwise(schema_index)
        folders_by_schema = [[] for _ in schemas]
        for folder in self.folders:
            folders_by_schema[
                schemas.index(scoped_layout.schema_of(parse_partition_values(folder)))
            ].append(folder)
        present_indices = [
            i
            for i, schema in enumerate(schemas)
            if schema.names != MISSING_TABLE_SCHEMA.names
        ] or [0]
        return [
            (
                schema_index == i,
                replace(
                    self, schema=schemas[i], folders=folders_by_schema[i], variants=[]
                ),
            )
            for i in present_indices
        ]

    def levels(self, columns: Collection[str]) -> dict[str, Column]:
        """Return the partition columns that can be derived from ``columns``, keyed by name."""
        partition_exprs = {
            name: sql for name, sql in self.partition_by.items() if name in columns
        }
        return {
            f"by_{name}": _encode_partition_value(F.expr(sql))
            for name, sql in partition_exprs.items()
        }

    def read(
        self,
        spark: SparkSession,
        root: Folder,
        scope: Scope,
        partitions_df: DataFrame | None = None,
    ) -> DataFrame:
        """Scan the folders within ``scope``, with dynamic partition pruning on ``partitions_df``."""
        partition_filters = {
            name: scope[name] for name in self.partition_by.keys() & scope
        }
        folders = [
            f
            for f in self.folders
            if partition_filters.items() <= parse_partition_values(f).items()
        ]
        if not folders:
            return create_empty_df(spark, self.schema)
        partition_fields = [
            StructField(f"by_{name}", StringType()) for name in self.partition_by
        ]
        reader = spark.read.schema(StructType([*self.schema, *partition_fields]))
        if is_partitioned := partition_fields or len(get_indexes(self.schema)) > 1:
            reader = reader.option("basePath", root.resolve(TABLES_DIR))
        df = reader.parquet(*map(root.resolve, folders))
        for name, value in partition_filters.items():
            df = df.filter(F.col(f"by_{name}") == _encode_partition_value(F.lit(value)))
        if partitions_df is not None:
            # Filtering to existing partition values bounds the broadcast size. Spark also needs a
            # filter on this side of the join to trigger dynamic partition pruning.
            for partition_col in partitions_df.columns:
                partitions_df = partitions_df.filter(
                    one_of(
                        partition_col, {levels_of(f)[partition_col] for f in folders}
                    )
                )
            df = df.join(
                F.broadcast(partitions_df.distinct()),
                partitions_df.columns,
                "left_semi",
            )
        df = df.filter(build_scope_filter(scope)) if scope else df
        return df.selectExpr(*map(quoted, self.schema.names)) if is_partitioned else df

    def write(self, df: DataFrame, root: Folder, output_dir: str) -> list[str]:
        """Write ``df`` under the new folder ``output_dir`` and return the data folders created."""
        partition_cols = self.levels(self.partition_by)
        indexes = get_indexes(self.schema)
        df = self._guarded(df).withColumns(partition_cols)
        zone_cols = [ZONE] * (len(indexes) > 1)
        if zone_cols:
            df = sort_by_z_order(df, indexes, list(partition_cols))
        elif indexes:
            df = range_sort(df, [*partition_cols, *indexes[0]])
        elif self.partition_by.keys() - {"region"}:
            # Rebalancing coalesces a small partition into one file and splits a large one. There
            # are too few regions to justify a shuffle when partitioning by region alone.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols, *zone_cols).parquet(
            root.resolve(output_dir)
        )
        return (
            root.partitions(output_dir, len(partition_cols))
            if partition_cols
            else [output_dir]
        )

    def _variants_inside(self, scope: Scope) -> list[tuple[Scope, StructType]]:
        return [
            v for v in self.variants if {**v[0], **scope} == {**scope, **v[0]} != scope
        ]

    def _guarded(self, df: DataFrame) -> DataFrame:
        """Add assertions that fail the write if a NOT NULL constraint is violated."""
        for name in (
            column.name for column in self.schema if column.metadata.get(NOT_NULL)
        ):
            check = F.assert_true(
                F.col(quoted(name)).isNotNull(), f"{name} must not be null"
            )
            df = df.filter(check.isNull())
        return df


def levels_of(folder: str) -> dict[str, str]:
    """Parse partition columns and their encoded values from a `TableLayout.write` output path."""
    pairs = (
        segment.split("=", 1)
        for segment in folder.split("/")[3:]
        if folder.startswith(TABLES_DIR)
    )
    return {name: unquote(value) for name, value in pairs}


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Return a folder's decoded partition values, keyed by source column."""
    encoded = {
        name.removeprefix("by_"): value for name, value in levels_of(folder).items()
    }
    return {
        name: _PARTITION_SENTINELS.get(value, unquote_plus(value))
        for name, value in encoded.items()
    }


def build_scope_filter(scope: Scope) -> Column:
    return reduce(
        and_,
        (F.col(name).eqNullSafe(value) for name, value in scope.items()),
        F.lit(True),
    )


def _encode_partition_value(value: Column) -> Column:
    text = value.cast("string")
    return (
        F.when(text.isNull(), "(null)")
        .when(text == "", "(empty)")
        .otherwise(F.url_encode(text))
    )
