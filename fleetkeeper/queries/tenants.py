"""Queries for tenant lookup, sizing, reconciliation and provisioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetkeeper.model import (
    ACCOUNTS,
    AUDIT_LOG,
    CATALOG,
    LINE_ITEMS,
    REGISTRY,
    REQUESTS,
)
from fleetkeeper.operators import (
    catalog,
    lineage,
    ranges,
    reconcile,
    tenants,
    transfers,
)
from fleetkeeper.plans import partitions, provision
from fleetkeeper.sources.snapshot import Snapshot

NUM_BALANCED_PARTITIONS = 16


def tenant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of every tenant referenced by a transfer request."""
    snapshot = Snapshot(spark, data_dir)
    requested_tenants = transfers.requested_tenants(
        snapshot.read(REQUESTS), snapshot.read(REGISTRY)
    )
    return tenants.pruned_scan(
        snapshot.read(LINE_ITEMS.name), LINE_ITEMS, requested_tenants
    )


def tenant_scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `tenant_scan`, using partition pruning on tenant ranges."""
    store = Snapshot(spark, data_dir).open_store()
    with store.draft() as draft:
        partitions.partition_by_tenant(draft, LINE_ITEMS)
    requested_tenants = transfers.requested_tenants(
        store.read(REQUESTS), store.read(REGISTRY)
    )
    return partitions.read_tenants(store.current(), LINE_ITEMS, requested_tenants)


def resolve_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registered name to its account id and guid."""
    snapshot = Snapshot(spark, data_dir)
    return tenants.resolve_tenants(
        snapshot.read(REGISTRY), snapshot.side_tables(ACCOUNTS)
    )


def remap_tenant_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line item with its tenant's id in the paired staging region."""
    snapshot = Snapshot(spark, data_dir)
    staging_id_map = tenants.build_staging_id_map(snapshot.read(REGISTRY))
    df = tenants.remap_tenant_id(
        snapshot.read(LINE_ITEMS.name), LINE_ITEMS, staging_id_map, "new_cfac_id"
    )
    leading_columns = ["uvli_id", "region", "uvli_cfac_id", "new_cfac_id", "remapped"]
    return df.select(
        *leading_columns, *[name for name in df.columns if name not in leading_columns]
    )


def derive_tenant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each catalog table's tenant column and whether transfers include the table."""
    return catalog.derive_tenant_columns(Snapshot(spark, data_dir).read(CATALOG))


def catalog_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether table counts allow a transfer for each source and destination region pair."""
    return catalog.catalog_parity(Snapshot(spark, data_dir).read(CATALOG))


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that are transferable in only one region of each pair."""
    differences = catalog.catalog_diff(Snapshot(spark, data_dir).read(CATALOG))
    return differences.filter("src_region < dst_region").withColumnsRenamed(
        {"src_region": "region_a", "dst_region": "region_b"}
    )


def locate_range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line item to a range partition, using one range per registered tenant."""
    snapshot = Snapshot(spark, data_dir)
    bounds = ranges.tenant_bounds(snapshot.read(REGISTRY), "partition_id")
    keys = snapshot.read(LINE_ITEMS.name).select(LINE_ITEMS.key)
    return ranges.assign_partitions(keys, LINE_ITEMS.tenant_column, bounds)


def split_range_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split out a range per incoming keep-id tenant and count line items per region and range."""
    snapshot = Snapshot(spark, data_dir)
    registry = snapshot.read(REGISTRY)
    validated_requests = transfers.validate_distinct_requests(
        snapshot.read(REQUESTS), registry, snapshot.read(CATALOG)
    )
    moves = transfers.accepted_moves(validated_requests).filter("keep_id")
    incoming_tenants = moves.selectExpr(
        "dst_region AS region", "account_name", "dst_id"
    )
    split_ranges = ranges.split_partitions(
        ranges.tenant_bounds(registry, "partition_id"),
        ranges.tenant_bounds(incoming_tenants, "dst_id"),
        snapshot.read(LINE_ITEMS.name),
        LINE_ITEMS,
    )
    return split_ranges.withColumnRenamed("row_count", "line_items")


def balanced_tenant_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range bounds that distribute each region's line items evenly over 16 partitions."""
    line_items = Snapshot(spark, data_dir).read(LINE_ITEMS.name)
    return ranges.balanced_ranges(line_items, LINE_ITEMS, NUM_BALANCED_PARTITIONS)


def tenant_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items that differ between two regions' copies of a tenant."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.find_differing_rows(
        snapshot.read(LINE_ITEMS.name), LINE_ITEMS, snapshot.read(REGISTRY)
    )


def verify_tenant_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per table, whether two regions' copies of a tenant are identical."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.compare_copies(snapshot.tenant_tables(), snapshot.read(REGISTRY))


def tenant_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a transfer would include and exclude per tenant, and rank tenants by size."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.summarize_tenant_footprints(
        snapshot.tenant_tables(), snapshot.read(REGISTRY), snapshot.read(CATALOG)
    )


def orphan_tenant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, which transfers skip because their tenant id is not registered."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.count_orphan_rows(
        snapshot.tenant_tables(), snapshot.read(REGISTRY)
    )


def tenant_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each registered tenant to its original region and id using the audit log."""
    snapshot = Snapshot(spark, data_dir)
    moves = lineage.parse_audited_moves(snapshot.side_tables(AUDIT_LOG))
    return lineage.trace_tenant_origins(snapshot.read(REGISTRY), moves)


def provision_import_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process upload folder requests and return the status and result of each."""
    store = Snapshot(spark, data_dir).open_store()
    return provision.provision_import_folders(store, store.read(REQUESTS))


def sync_support_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process requests to add and deactivate support users, and return the logins."""
    store = Snapshot(spark, data_dir).open_store()
    return provision.sync_support_users(store, store.read(REQUESTS))
