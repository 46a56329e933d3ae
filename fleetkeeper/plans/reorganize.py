"""Create a range partition in every table for each incoming tenant that keeps its id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.model import TenantTable
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.operators.masking import PEOPLE_POLICY
from fleetkeeper.operators.ranges import (
    LAST_PARTITION,
    split_bounds_by_scope,
    range_scope_columns,
)
from fleetkeeper.plans import arrivals, partitions
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.bundles import TenantSubset
from fleetkeeper.sources.catalog import ActiveTables
from fleetkeeper.sources.store import TableStore


def partition_active_tables(
    store: TableStore, ids_per_folder: int | None = None
) -> None:
    """Partition all active tables by tenant, skipping those that already are."""
    with store.draft() as draft:
        pending_tables = [
            t for t in ActiveTables(draft).stored if not draft.layout(t.name).bounds
        ]
        partition_table = partial(
            partitions.partition_by_tenant, draft, ids_per_folder=ids_per_folder
        )
        run_in_parallel(
            store.spark, [partial(partition_table, table) for table in pending_tables]
        )


def split_and_load(store: TableStore, moves: DataFrame) -> DataFrame:
    """Split range partitions for the moving tenants, reassign existing rows and load incoming ones.

    Bounds and rows of all tables are committed atomically, and the sources are left unchanged.
    Returns one row per non-empty partition of each active table, with its row count, tenant count,
    incoming row count and an ``is_new`` flag.
    """
    base_version = store.current()
    subset = TenantSubset(base_version, arrivals.outgoing_tenants(moves))
    with store.draft() as draft:
        arrivals.require_source_policy(base_version, PEOPLE_POLICY, moves)
        loader = arrivals.DestinationLoader(draft, moves)

        def load_table(table: TenantTable) -> arrivals.LoadResult:
            incoming_df = materialize(subset.rows(table, arrivals.arriving), "arrivals")
            return loader.load(
                table,
                incoming_df,
                partial(arrivals.new_bounds, base_version, moves, table),
            )

        load_results = run_in_parallel(
            store.spark, [partial(load_table, table) for table in subset.catalog.stored]
        )
        load_counts = materialize(arrivals.tenant_counts(load_results), "counts")
        arrivals.verify_counts(load_counts)

    def build_report(table: TenantTable) -> DataFrame:
        stored_df = partitions.read_with_partitions(draft, table).filter(
            subset.catalog.is_active(table)
        )
        partition_key = [*TABLE_ID, "partition_name", "upper_bound"]
        row_counts = (
            table.labelled(stored_df).groupBy(*partition_key, "tenant_id").count()
        )
        stats_df = (
            lookup(row_counts, load_counts, [*TABLE_ID, "tenant_id"])
            .groupBy(partition_key)
            .agg(
                F.expr("sum(count) AS row_count"),
                F.expr("count(tenant_id) AS tenant_count"),
                F.expr("nvl(sum(rows_moved), 0) AS rows_arrived"),
            )
        )
        stats_df = stats_df.withColumn(
            "is_new", F.col("partition_name") != LAST_PARTITION
        )
        for old_bounds in split_bounds_by_scope(
            base_version.read(base_version.layout(table.name).bounds)
        ):
            joined_df = lookup(
                stats_df,
                old_bounds,
                [*range_scope_columns(old_bounds), "partition_name"],
            )
            stats_df = joined_df.withColumn(
                "is_new", F.expr("is_new AND last_id IS NULL")
            ).drop("last_id")
        return stats_df

    return union_all(
        build_report(t)
        for t in subset.catalog.stored
        if base_version.layout(t.name).bounds
    )
