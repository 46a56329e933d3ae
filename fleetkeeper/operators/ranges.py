"""Range partitioning by tenant id.

A *bounds* DataFrame has ``region``, ``partition_name`` and ``last_id``, the partition's highest
tenant id. Ids above a region's last bound fall into ``pmax``. Any additional columns identify the
tables within a stacked table, each of which has its own ranges. A bound where those columns are
all null applies to every table in its region, so it is stored and searched only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetkeeper.model import TenantTable
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.operators.ordered import Series, quantiles, with_neighbours
from fleetkeeper.session import materialize

LAST_PARTITION = "pmax"
RANGE_COLUMNS = StructType().add("partition_name", "string").add("upper_bound", "long")
_MAX_ID = 2**63 - 1


def tenant_bounds(tenants: DataFrame, tenant_column: str) -> DataFrame:
    """Build one partition bound per tenant id, named after its alphabetically first account."""
    return (
        tenants.groupBy("region", F.col(tenant_column).alias("last_id"))
        .agg(F.min("account_name").alias("name"))
        .selectExpr("region", "concat(name, '_', last_id) AS partition_name", "last_id")
    )


def range_scope_columns(bounds: DataFrame) -> list[str]:
    """Return the grouping columns that identify an independent set of ranges."""
    return [
        name for name in bounds.columns if name not in ("partition_name", "last_id")
    ]


def split_bounds_by_scope(bounds: DataFrame) -> list[DataFrame]:
    """Return the region-wide bounds and, for a stacked table, the table-specific bounds."""
    table_columns = [name for name in range_scope_columns(bounds) if name != "region"]
    if not table_columns:
        return [bounds]
    is_region_wide = F.coalesce(*table_columns).isNull()
    return [
        bounds.filter(is_region_wide).drop(*table_columns),
        bounds.filter(~is_region_wide),
    ]


def assign_partitions(
    df: DataFrame, tenant_column: str, bounds: DataFrame
) -> DataFrame:
    """Add the ``partition_name`` and exclusive ``upper_bound`` of the range containing each row.

    Null ids fall into the lowest range. The range lookup runs on the union of the distinct tenant
    ids and the bounds, so the full input only needs an equi-join.
    """
    region_bounds, *table_bounds = split_bounds_by_scope(bounds)
    joined, bound_cols = df, []
    for scoped in (
        region_bounds,
        *(scoped for scoped in table_bounds if not scoped.isEmpty()),
    ):
        bound_cols.append(f"_bound_{len(bound_cols)}")
        bounds_by_id = _find_covering_bounds(
            df, tenant_column, scoped
        ).withColumnRenamed("_bound", bound_cols[-1])
        joined = lookup(
            joined, bounds_by_id, [*range_scope_columns(scoped), tenant_column]
        )
    nearest_bound = (
        F.least(*bound_cols) if len(bound_cols) > 1 else F.col(bound_cols[0])
    )
    return joined.withColumns(
        {
            "partition_name": F.coalesce(
                nearest_bound["partition_name"], F.lit(LAST_PARTITION)
            ),
            "upper_bound": F.try_add(nearest_bound["tenant_id"], F.lit(1)),
        }
    ).drop(*bound_cols)


def _find_covering_bounds(
    df: DataFrame, tenant_column: str, bounds: DataFrame
) -> DataFrame:
    """Map each distinct tenant id to the lowest ``_bound`` greater than or equal to it."""
    scope_columns = range_scope_columns(bounds)
    tenant_ids = df.selectExpr(*scope_columns, f"{tenant_column} AS tenant_id")
    ids_and_bounds = (
        union_all([tenant_ids, bounds.withColumnRenamed("last_id", "tenant_id")])
        .groupBy(*scope_columns, "tenant_id", "partition_name")
        .agg(F.expr("partition_name IS NOT NULL AS is_bound"))
    )
    with_next_bound = with_neighbours(
        ids_and_bounds,
        Series.by_number(scope_columns, "tenant_id", "is_bound"),
        after={
            "_bound": F.expr("if(is_bound, struct(tenant_id, partition_name), NULL)")
        },
    )
    bounds_by_id = with_next_bound.filter("NOT is_bound").selectExpr(
        *scope_columns, f"tenant_id AS {tenant_column}", "_bound"
    )
    return materialize(bounds_by_id, "partitions")


def split_partitions(
    bounds: DataFrame, new_bounds: DataFrame, df: DataFrame, table: TenantTable
) -> DataFrame:
    """Split the ranges at ``new_bounds`` and count the rows of ``df`` in each resulting range.

    Bounds that already exist are ignored. Each partition has an inclusive ``lower_bound`` and an
    exclusive ``upper_bound``. For new partitions, ``split_from`` names the original partition.
    """
    tenant_counts = df.groupBy(
        "region", F.col(table.tenant_column).alias("last_id")
    ).count()
    bounds_and_counts = union_all(
        [
            bounds.withColumnRenamed("partition_name", "old_name"),
            new_bounds.withColumnRenamed("partition_name", "new_name"),
            tenant_counts,
        ]
    )
    # Each row also emits a sentinel for its region's last partition, which sorts after all ids.
    sentinel_expr = f"""inline(array(
        struct(last_id, false AS is_last, old_name, new_name, count),
        struct({_MAX_ID} AS last_id, true AS is_last, '{LAST_PARTITION}' AS old_name,
               NULL AS new_name, NULL AS count)))"""
    id_summary = (
        bounds_and_counts.selectExpr("region", sentinel_expr)
        .groupBy("region", "last_id", "is_last")
        .agg(
            F.expr("min(old_name) AS old_name"),
            F.expr("coalesce(min(old_name), min(new_name)) AS name"),
            F.expr("sum(count) AS count"),
        )
    )
    with_bounds = with_neighbours(
        materialize(id_summary, "bounds"),
        Series.by_number(["region"], "last_id", "is_last"),
        before={"previous_id": F.expr("if(name IS NULL, NULL, last_id)")},
        after={"next_name": F.col("name"), "next_old_name": F.col("old_name")},
    )
    return with_bounds.groupBy(
        "region", F.expr("coalesce(name, next_name) AS partition_name")
    ).agg(
        F.expr("try_add(max(previous_id), 1) AS lower_bound"),
        F.expr("if(bool_or(is_last), NULL, try_add(max(last_id), 1)) AS upper_bound"),
        F.expr(
            "max(if(name IS NOT NULL AND old_name IS NULL, next_old_name, NULL)) AS split_from"
        ),
        F.expr("coalesce(sum(count), 0) AS row_count"),
    )


def balanced_ranges(df: DataFrame, table: TenantTable, num_ranges: int) -> DataFrame:
    """Compute bounds that balance row counts within each region without splitting a tenant."""
    bounds = quantiles(
        df, ["region"], table.tenant_column, range(1, num_ranges), num_ranges
    )
    return bounds.selectExpr(
        "region",
        "step AS bound_no",
        "total_rows AS region_rows",
        f"{table.tenant_column} AS last_tenant_id",
        "rows_through",
    )
