"""Bundles: tenant data exported from every active table as compressed Parquet with a manifest.

A bundle directory is a self-contained table store, so it can be copied elsewhere unchanged. An
export becomes visible only through its version file, which is written last. That file serves as
the commit marker and excludes any output from incomplete exports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError, VerificationError
from fleetkeeper.functions.digests import aggregate_hashes, row_hash
from fleetkeeper.model import CATALOG, TenantTable
from fleetkeeper.operators.catalog import TABLE_ID, active_tables
from fleetkeeper.operators.frames import lookup, union_all, union_with_defaults
from fleetkeeper.operators.tenants import (
    IdRanges,
    join_tenants,
    rekey_assignments,
    with_tenant_ids,
)
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.catalog import ActiveTables, read_schema_variants
from fleetkeeper.sources.store import TableStore, Version
from fleetkeeper.sources.transit import to_transit_columns, to_transit_table

MANIFEST = "manifest"
TENANTS = "tenants"
# When source schemas differ, this column lists the columns present in each row's source.
SOURCE_COLUMNS = "source_columns"

# Identifies a row's tenant: source region, source id, and the id used in the bundle.
_TENANT_KEY_COLUMNS = ["region", "tenant_id", "bundled_id"]
_MANIFEST_KEY_COLUMNS = [*TABLE_ID, "tenant_id"]

PrepareFn = Callable[[TenantTable, DataFrame], DataFrame]


class Bundle:
    """A committed bundle. Rows are in `to_transit_columns` format with the source ``tenant_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._content = TableStore(spark, folder).current()
        if not self._content.has(MANIFEST):
            raise InvalidRequestError(f"there is no complete bundle in {folder}")
        self.tables = [
            TenantTable(
                name, tenant_column, None if row_key is None else tuple(row_key), *rest
            )
            for name, tenant_column, row_key, *rest in self._content.marks["tables"]
        ]

    def manifest(self) -> DataFrame:
        """Return the ``row_count`` per tenant and active table, including zero counts."""
        account_names = self.tenants().select("region", "tenant_id", "account_name")
        return lookup(
            self._content.read(MANIFEST),
            account_names,
            ["region", "tenant_id"],
            "inner",
        ).select(
            "region",
            "account_name",
            "schema_name",
            "table_name",
            "tenant_id",
            "row_count",
        )

    def tenants(self) -> DataFrame:
        """Return the exported tenants' registry rows."""
        return self._content.read(TENANTS)

    def rows(self, table: TenantTable) -> DataFrame:
        return self._content.read(table.name).drop("bundled_id")

    def tenant_rows(self, table: TenantTable, region: str, tenant_id: int) -> DataFrame:
        """Return one tenant's rows. Parquet statistics and dictionaries prune most other data."""
        tenant_filter = (F.col("region") == region) & (F.col("tenant_id") == tenant_id)
        return self.rows(table).filter(tenant_filter).drop("tenant_id")

    def faults(self) -> DataFrame:
        """Return the entries whose row count or digest does not match the manifest."""
        row_hashes = (
            _hash_rows(table, self._content.read(table.name)) for table in self.tables
        )
        return (
            union_all([self._content.read(MANIFEST), *row_hashes])
            .groupBy(_MANIFEST_KEY_COLUMNS)
            .agg(
                F.expr("max(row_count * times_bundled) AS expected"),
                F.expr("count(hash) AS found"),
                F.expr(f"max(digest) <=> {aggregate_hashes('hash')} AS same_values"),
            )
            .filter("NOT (expected <=> found AND same_values)")
        )

    def validate(self) -> None:
        if mismatch := self.faults().first():
            raise VerificationError(
                f"the bundle doesn't match its manifest: {mismatch}"
            )


class TenantSubset:
    """All active tables filtered to a set of tenants, with scans pruned by partition and id."""

    def __init__(self, source: Version, tenants: DataFrame):
        def deduplicate_tenants() -> DataFrame:
            is_unique_per_move = "request_id" in tenants.columns
            return (
                tenants
                if is_unique_per_move
                else materialize(tenants.distinct(), "tenants")
            )

        actions = [
            deduplicate_tenants,
            partial(ActiveTables, source),
            partial(IdRanges.around, tenants),
        ]
        tenants, self.catalog, id_ranges = run_in_parallel(source.spark, actions)
        self.tenants = self.catalog.with_guids(tenants)

        def read_variants(table: TenantTable) -> list[DataFrame]:
            predicate = id_ranges.admit(table) & self.catalog.is_active(table)
            variants = read_schema_variants(
                source, table.name, id_ranges.by_region, table.keys_of(self.tenants)
            )
            return [to_transit_columns(df.filter(predicate), table) for df in variants]

        variants = run_in_parallel(
            source.spark,
            [partial(read_variants, table) for table in self.catalog.stored],
        )
        self._parts = dict(zip(self.catalog.stored, variants, strict=True))

    def by_schema(self, table: TenantTable, prepare: PrepareFn) -> list[DataFrame]:
        """Return one transit-format DataFrame per schema, joined to tenants and then prepared."""
        joined_dfs = (
            join_tenants(variant, table, self.tenants, "inner")
            for variant in self._parts[table]
        )
        return [prepare(table, df) for df in joined_dfs]

    def rows(self, table: TenantTable, prepare: PrepareFn) -> DataFrame:
        """Union the `by_schema` results, adding `SOURCE_COLUMNS` if there are multiple schemas."""
        dfs, variants = self.by_schema(table, prepare), self._parts[table]
        if len(variants) > 1:
            dfs = [
                df.withColumn(SOURCE_COLUMNS, F.lit(variant.columns))
                for df, variant in zip(dfs, variants)
            ]
        return union_with_defaults(dfs)

    def owners(self) -> DataFrame:
        """Read each row's table and ``tenant_id`` from the source. May include other tenants."""
        key_dfs = (
            with_tenant_ids(df.select(to_transit_table(table).key), table, self.tenants)
            for table, variants in self._parts.items()
            for df in variants
        )
        return union_all(df.selectExpr(*_MANIFEST_KEY_COLUMNS) for df in key_dfs)


def export_bundle(
    source: Version,
    tenants: DataFrame,
    folder: str,
    *,
    rekey_to: str = "tenant_id",
    carry: Sequence[str] = (),
    by_tenant: bool = True,
    prepare: PrepareFn = lambda table, df: df,
) -> Bundle:
    """Export data for ``tenants`` (registry rows with a ``tenant_id``) from every active table.

    Rows are written once even if several names share a tenant id. The manifest records the source
    row count per tenant and table, along with a digest of the written values.

    Args:
        rekey_to: column of ``tenants`` holding the id to write to each row's tenant column.
        carry: additional columns of ``tenants`` to write with every row.
        by_tenant: cluster rows by tenant. This costs a shuffle but makes single-tenant reads
            cheap.
        prepare: transformation applied before export. Its input includes the ``carry`` columns.
    """
    spark = source.spark
    with TableStore(spark, folder).draft() as bundle:
        tenants = bundle.put(TENANTS, tenants.withColumn("bundled_id", F.col(rekey_to)))
        tenant_keys = tenants.selectExpr(
            *_TENANT_KEY_COLUMNS, *carry, "tenant_id AS source_id"
        )
        subset = TenantSubset(source, tenant_keys)

        def export_table(table: TenantTable) -> DataFrame:
            df = subset.rows(table, prepare).withColumns(
                rekey_assignments(table, "bundled_id")
            )
            df = df.withColumnRenamed("source_id", "tenant_id")
            if by_tenant:
                # Unlike repartitioning, rebalancing splits a skewed tenant across multiple tasks.
                df = df.hint("rebalance", *_TENANT_KEY_COLUMNS).sortWithinPartitions(
                    *_TENANT_KEY_COLUMNS
                )
            return _hash_rows(table, bundle.put(table.name, df))

        row_hashes = run_in_parallel(
            spark, [partial(export_table, table) for table in subset.catalog.stored]
        )
        tenant_tables = lookup(
            subset.tenants, active_tables(source.read(CATALOG)), ["region"], "inner"
        )
        source_rows = subset.owners().selectExpr("*", "true AS held")
        entries = union_all(
            [
                tenant_tables.selectExpr(*_MANIFEST_KEY_COLUMNS, "bundled_id"),
                source_rows,
                *row_hashes,
            ]
        )
        count_exprs = "count(bundled_id) AS times_bundled", "count(held) AS row_count"
        digest = F.expr(f"{aggregate_hashes('hash')} AS digest")
        manifest = entries.groupBy(_MANIFEST_KEY_COLUMNS).agg(
            *map(F.expr, count_exprs), digest
        )
        bundle.put(MANIFEST, manifest.filter("times_bundled > 0"))
        bundle.marks["tables"] = [astuple(table) for table in subset.catalog.stored]
    return Bundle(spark, folder)


def _hash_rows(table: TenantTable, df: DataFrame) -> DataFrame:
    return table.labelled(df, "tenant_id").selectExpr(
        *_MANIFEST_KEY_COLUMNS, f"{row_hash(df.schema)} AS hash"
    )
