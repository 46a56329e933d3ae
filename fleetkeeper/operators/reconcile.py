"""Reconcile tenant copies across regions and count the rows a transfer includes or excludes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match, quoted
from fleetkeeper.model import SETTINGS, TenantTable
from fleetkeeper.operators.catalog import TABLE_ID, active_tables
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.operators.tenants import DISABLE_FACTOR, join_tenants
from fleetkeeper.session import materialize

PAIR_KEY = ["account_name", "region_a", "region_b"]


def get_copy_pair_sides(registry: DataFrame) -> DataFrame:
    """Return one row per side for each pair of regions an account name is registered in.

    A name has at most one registry row per region, so the region count bounds the self-join.
    """
    side_a = registry.selectExpr(
        "account_name", "region AS region_a", "partition_id AS id_a"
    )
    side_b = registry.selectExpr(
        "account_name", "region AS region_b", "partition_id AS id_b"
    )
    unpivot = "stack(2, true, region_a, id_a, false, region_b, id_b) AS (is_a, region, tenant_id)"
    pairs = side_a.join(side_b, "account_name").filter("region_a < region_b")
    return materialize(pairs.selectExpr(*PAIR_KEY, unpivot), "copies")


def find_differing_rows(
    df: DataFrame, table: TenantTable, registry: DataFrame
) -> DataFrame:
    """Return the rows that differ between two copies of a tenant, listing the changed columns."""
    sides = get_copy_pair_sides(registry)
    value_cols = [name for name in df.columns if name not in table.key]
    join_keys = [*PAIR_KEY, *table.row_key]

    def select_side(condition: str, alias: str) -> DataFrame:
        side_df = join_tenants(df, table, sides.filter(condition), "inner")
        return side_df.select(
            *join_keys, F.struct(*map(quoted, value_cols)).alias(alias)
        )

    changed = [
        F.when(F.expr(f"NOT a.{quoted(name)} <=> b.{quoted(name)}"), name)
        for name in value_cols
    ]
    diff_type = first_match(
        {"only_a": "b IS NULL", "only_b": "a IS NULL"}, otherwise="changed"
    )
    return (
        select_side("is_a", "a")
        .join(select_side("NOT is_a", "b"), join_keys, "full")
        .filter("NOT a <=> b")
        .withColumn("difference", diff_type)
        .withColumn(
            "changed_columns",
            F.when(F.expr("difference = 'changed'"), F.concat_ws(",", *changed)),
        )
        .drop("a", "b")
    )


def compare_copies(
    tables: Mapping[TenantTable, DataFrame], registry: DataFrame
) -> DataFrame:
    """Count the total and unmatched rows on each side, per pair of copies and table.

    Only a SHA-256 hash of each row's JSON is shuffled. JSON distinguishes null from any string.
    """
    sides = get_copy_pair_sides(registry)

    def count_by_digest(table: TenantTable, df: DataFrame) -> DataFrame:
        id_columns = ("region", "table_name", table.tenant_column)
        values = F.struct(
            [quoted(name) for name in df.columns if name not in id_columns]
        )
        json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        digest = F.unhex(F.sha2(F.to_json(values, json_options), 256)).alias("digest")
        digests = table.labelled(df).select(*id_columns, digest)
        return (
            join_tenants(digests, table, sides, "inner")
            .groupBy(*PAIR_KEY, "table_name", "digest")
            .agg(F.expr("count_if(is_a) AS in_a"), F.expr("count_if(NOT is_a) AS in_b"))
            .select(*PAIR_KEY, "table_name", "in_a", "in_b")
        )

    return (
        union_all(count_by_digest(table, df) for table, df in tables.items())
        .groupBy(*PAIR_KEY, "table_name")
        .agg(
            F.expr("sum(in_a) AS rows_a"),
            F.expr("sum(in_b) AS rows_b"),
            F.expr("sum(greatest(in_a - in_b, 0)) AS only_a"),
            F.expr("sum(greatest(in_b - in_a, 0)) AS only_b"),
            F.expr("every(in_a = in_b) AS identical"),
        )
    )


def row_counts(tables: Mapping[TenantTable, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per table and tenant, excluding rows with a null tenant id."""
    key_dfs = (
        table.labelled(df).select(*TABLE_ID, "tenant_id")
        for table, df in tables.items()
    )
    return (
        union_all(key_dfs)
        .filter("tenant_id IS NOT NULL")
        .groupBy(*TABLE_ID, "tenant_id")
        .agg(F.expr("count(*) AS row_count"))
    )


def summarize_tenant_footprints(
    tables: Mapping[TenantTable, DataFrame], registry: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the rows a transfer would move or skip per account, and rank by size per region."""
    active = active_tables(catalog).selectExpr("*", "true AS moves")
    totals = (
        lookup(row_counts(tables), active, TABLE_ID)
        .groupBy("region", "tenant_id")
        .agg(
            F.expr("count(moves) AS tables_moving"),
            F.expr("sum(if(moves, row_count, 0)) AS rows_moving"),
            F.expr("sum(if(moves, 0, row_count)) AS rows_left"),
        )
    )
    accounts = registry.select("region", "account_name", "partition_id")
    sizes = lookup(
        accounts, totals, {"region": "region", "partition_id": "tenant_id"}
    ).fillna(0)
    # n rows yield at most sqrt(2n) distinct sizes, so a region's histogram fits in one partition.
    preceding_window = (
        Window.partitionBy("region")
        .orderBy(F.desc("rows_moving"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = sizes.groupBy("region", "rows_moving").count().withColumn("size_rank", rank)
    return lookup(sizes, ranks.drop("count"), ["region", "rows_moving"])


def count_orphan_rows(
    tables: Mapping[TenantTable, DataFrame], registry: DataFrame
) -> DataFrame:
    """Count rows per unregistered tenant id. ``disabled_from`` marks soft-disabled settings."""
    ids = registry.selectExpr("region", "partition_id AS tenant_id")
    disabled_ids = ids.filter("tenant_id > 0").selectExpr(
        "region",
        f"'{SETTINGS.name}' AS table_name",
        f"try_multiply(tenant_id, {DISABLE_FACTOR}) AS tenant_id",
        "tenant_id AS disabled_from",
    )
    key_columns = ["region", "table_name", "tenant_id"]
    return (
        lookup(
            row_counts(tables),
            ids.selectExpr("*", "true AS known").distinct(),
            ids.columns,
        )
        .filter("known IS NULL")
        .groupBy(key_columns)
        .agg(F.sum("row_count").alias("row_count"))
        .join(disabled_ids.distinct(), key_columns, "left")
    )
