"""Cross-region tenant transfers: end-to-end jobs and their individual steps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.model import (
    ACCOUNTS,
    CATALOG,
    KEEP_ID_JOB,
    LINE_ITEM_CHANGES,
    LINE_ITEMS,
    REGISTRY,
    REKEY_JOB,
    REQUESTS,
    SETTINGS,
    SIDE_ROWS,
    TRANSFER_JOBS,
    USERS,
)
from fleetkeeper.operators import tenants, transfers
from fleetkeeper.operators.frames import union_all
from fleetkeeper.plans import arrivals, partitions, reorganize, transfer
from fleetkeeper.plans.transfer import Transfer
from fleetkeeper.queries import RUN_TIME
from fleetkeeper.queries.migrations import ADD_PRICE_FLAG
from fleetkeeper.session import materialize, scratch_folder
from fleetkeeper.sources.bundles import export_bundle
from fleetkeeper.sources.jdbc import Database
from fleetkeeper.sources.snapshot import Snapshot
from fleetkeeper.sources.store import TableStore
from fleetkeeper.streaming.online_change import OnlineSchemaChange

# Covers request validation, export, and two of the four load steps.
STEPS_BEFORE_STOP = 4


def check_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transfer requests and return their statuses without modifying fleet tables."""
    store = Snapshot(spark, data_dir).open_store()
    return transfer.dry_run(store, store.read(REQUESTS))


def allocate_tenant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate ids for accepted re-keying transfers, reusing a name's existing destination id."""
    snapshot = Snapshot(spark, data_dir)
    registry = snapshot.read(REGISTRY)
    validated_requests = transfers.validate_distinct_requests(
        snapshot.read(REQUESTS), registry, snapshot.read(CATALOG)
    )
    moves = transfers.accepted_moves(validated_requests).filter("NOT keep_id")
    return transfers.allocate_ids(materialize(moves, "moves"), registry).drop(
        "keep_id", "retire", "mask"
    )


def transfer_tenants_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all re-keying transfers and return loaded row counts per request and table."""
    job = _build_transfer(Snapshot(spark, data_dir).open_store())
    job.run()
    return job.table_report()


def transfer_tenants_keep_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all transfers that keep the tenant id and return a summary per request."""
    job = _build_transfer(Snapshot(spark, data_dir).open_store(), keep_id=True)
    job.run()
    return job.tenant_report()


def mirror_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all re-keying transfers as exact copies and count loaded and deleted rows per table."""
    job = replace(_build_transfer(Snapshot(spark, data_dir).open_store()), mirror=True)
    job.run()
    return job.table_report()


def transfer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a re-keying transfer mid-load, resume it from saved state, and return the line items."""
    store = Snapshot(spark, data_dir).open_store()
    _build_transfer(store).run(max_steps=STEPS_BEFORE_STOP)
    reopened_store = TableStore(spark, store.folder.uri)
    _build_transfer(reopened_store).run()
    return reopened_store.read(LINE_ITEMS.name)


def switch_after_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a line item column online during CDC and transfer writes, and return the table.

    The commit order is: first half of the CDC feed, transfer, rest of the feed, cutover.
    """
    store = Snapshot(spark, data_dir).open_store()
    change_feed = store.read(LINE_ITEM_CHANGES)
    seq_bounds = change_feed.selectExpr(
        "nvl(min(change_seq), 0)", "nvl(max(change_seq), 0)"
    ).first()
    in_first_batch = F.col("change_seq") <= sum(seq_bounds) // 2

    schema_change = OnlineSchemaChange(
        store, LINE_ITEMS, [ADD_PRICE_FLAG], write_through=True
    )
    schema_change.begin()
    schema_change.process(change_feed.filter(in_first_batch), batch_no=0)
    _build_transfer(store).run()
    schema_change.process(change_feed.filter(~in_first_batch), batch_no=1)
    schema_change.switch()
    return store.read(LINE_ITEMS.name)


def reorganize_stored_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition active tables by tenant, split them for keep-id transfers, and size each range."""
    store = Snapshot(spark, data_dir).open_store()
    reorganize.partition_active_tables(store)
    return reorganize.split_and_load(store, _plan_moves(store, KEEP_ID_JOB))


def export_tenant_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every tenant referenced by a transfer request and return the bundle's manifest."""
    store = Snapshot(spark, data_dir).open_store()
    requested_tenants = transfers.requested_tenants(
        store.read(REQUESTS), store.read(REGISTRY)
    )
    return export_bundle(
        store.current(), requested_tenants, scratch_folder(spark, "bundle")
    ).manifest()


def transfer_masked_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy personal data for transfers that request masking and return the loaded rows."""
    store = Snapshot(spark, data_dir).open_store()
    loaded_by_table = transfer.copy_masked_people(
        store, _plan_moves(store, *TRANSFER_JOBS)
    )
    users = loaded_by_table[USERS].withColumnsRenamed(
        {"cfus_id": "row_id", "cfus_email": "email", "cfus_password": "password"}
    )
    masked_df = union_all(
        [USERS.labelled(users), SIDE_ROWS.labelled(loaded_by_table[SIDE_ROWS])]
    )
    return masked_df.withColumnsRenamed(
        {"region": "dst_region", "tenant_id": "dst_id"}
    ).select(
        "request_id",
        "table_name",
        "row_id",
        "dst_region",
        "dst_id",
        "email",
        "password",
    )


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each accepted transfer in its source and destination regions and return the new rows."""
    store = Snapshot(spark, data_dir).open_store()
    audit_rows = transfers.build_audit_rows(
        _plan_moves(store, *TRANSFER_JOBS), RUN_TIME
    )
    with store.draft() as draft:
        transfer.append_audit(draft, audit_rows)
    return audit_rows


def update_destination_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-keyed tenants' settings, updated for the new region and disconnected if masked."""
    store = Snapshot(spark, data_dir).open_store()
    outgoing_tenants = arrivals.outgoing_tenants(_plan_moves(store, REKEY_JOB))
    source_settings = tenants.join_tenants(
        store.read(SETTINGS.name), SETTINGS, outgoing_tenants, "inner"
    )
    with store.draft() as draft:
        loaded_settings = partitions.load_tenants(
            draft, SETTINGS, arrivals.arriving(SETTINGS, source_settings)
        )
    return loaded_settings.select("request_id", *store.read(SETTINGS.name).columns)


def soft_disable_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-disable retiring re-keyed tenants' source settings and return each row's outcome."""
    store = Snapshot(spark, data_dir).open_store()
    retiring_tenants = transfers.source_tenants(
        _plan_moves(store, REKEY_JOB, allocate=False).filter("retire")
    )
    outcomes = tenants.soft_disable(store.read(SETTINGS.name), retiring_tenants)
    with store.draft() as draft:
        transfer.disable_settings(draft, retiring_tenants)
    return outcomes.select("region", "old_cfac_id", "cfas_cfac_id", "outcome")


def write_tenant_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition users by tenant range, load incoming tenants, and count users per tenant."""
    store = Snapshot(spark, data_dir).open_store()
    with store.draft() as draft:
        partitions.partition_by_tenant(draft, USERS)
    moves = _plan_moves(store, KEEP_ID_JOB)
    with store.draft() as draft:
        source_users = draft.read(
            USERS.name, USERS.keys_of(transfers.source_tenants(moves))
        )
        partitions.load_tenants(
            draft, USERS, tenants.relocate(source_users, USERS, moves)
        )
    users = store.read(USERS.name)
    counts = users.groupBy("region", "cfus_cfac_id").agg(
        F.expr("count(*) AS user_rows"), F.expr("count_if(cfus_active) AS active_rows")
    )
    return tenants.flag_tenants(
        counts, USERS, transfers.destination_tenants(moves), "arrived"
    )


def drop_tenant_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition accounts by tenant range, drop retiring tenants, and return the remaining rows."""
    store = Snapshot(spark, data_dir).open_store()
    with store.draft() as draft:
        partitions.partition_by_tenant(draft, SIDE_ROWS)
    retiring_tenants = transfers.source_tenants(
        _plan_moves(store, KEEP_ID_JOB).filter("retire")
    )
    with store.draft() as draft:
        transfer.drop_accounts(draft, retiring_tenants)
    accounts = store.read(SIDE_ROWS.name, table_name=ACCOUNTS)
    return accounts.select("region", "row_id", "cfac_id", "guid", "display_name")


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested tenants' users from an embedded database over JDBC (local mode only)."""
    snapshot = Snapshot(spark, data_dir)
    database = Database.embedded(spark)
    database.create(USERS.name, snapshot.read(USERS.name), USERS.key)
    requested_tenants = transfers.requested_tenants(
        snapshot.read(REQUESTS), snapshot.read(REGISTRY)
    )
    return database.read_tenants(USERS, requested_tenants)


def jdbc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-keyed tenants' users into an embedded database over JDBC (local mode only)."""
    store = Snapshot(spark, data_dir).open_store()
    users = store.read(USERS.name)
    database = Database.embedded(spark)
    database.create(USERS.name, users, USERS.key)
    rekeyed_users = tenants.relocate(users, USERS, _plan_moves(store, REKEY_JOB))
    database.replace_into(USERS.name, rekeyed_users, USERS.key)
    return database.read(USERS.name, "cfus_id")


def _build_transfer(store: TableStore, keep_id: bool = False) -> Transfer:
    bundle_path = store.folder.resolve("bundle")
    return Transfer(
        store, "all_requests", store.read(REQUESTS), bundle_path, RUN_TIME, keep_id
    )


def _plan_moves(store: TableStore, *jobs: str, allocate: bool = True) -> DataFrame:
    return transfer.plan_moves(store.read(REQUESTS), store.current(), jobs, allocate)
