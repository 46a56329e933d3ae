"""Tests for tables range-partitioned by tenant ID."""

import pytest

from fleetkeeper.model import ACCOUNTS, REGIONS, REQUESTS, SIDE_ROWS, USERS
from fleetkeeper.plans import reorganize
from fleetkeeper.plans.partitions import (
    drop_tenants,
    load_tenants,
    partition_by_tenant,
    read_tenants,
    read_with_partitions,
)
from fleetkeeper.plans.transfer import plan_moves
from tests.support import (
    to_multiset,
    listed,
    request,
    sum_scan_metric,
    session_settings,
    side_row,
    make_registry_row,
    user,
)


@pytest.fixture
def store(fleet):
    tenant_ids = [*range(1, 200), 10**15]
    store = fleet(
        cfus_users=[
            user("US", tenant_id, n) for tenant_id in tenant_ids for n in (1, 2)
        ],
        accounts_partitions=[
            make_registry_row(f"t{tenant_id}", "US", tenant_id)
            for tenant_id in range(1, 200)
        ],
    ).open_store()
    with store.draft() as draft:
        partition_by_tenant(draft, USERS, ids_per_folder=50)
    return store


def files(store):
    return set(store.read(USERS.name).inputFiles())


def test_single_tenant_read_prunes_to_one_partition(spark, store, capsys):
    tenant_df = read_tenants(
        store.current(), USERS, spark.sql("SELECT 'US' region, 60L tenant_id")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            sum_scan_metric(tenant_df, "numFiles", "cfus_login") == 1
            and 4 <= len(files(store)) <= 9
        )
    assert to_multiset(tenant_df, "cfus_cfac_id") == to_multiset([[60], [60]])
    tenant_df.explain("formatted")
    assert "dynamicpruningexpression(by_cfus_cfac_id" in capsys.readouterr().out


def test_load_tenants_rewrites_only_target_partition_and_is_idempotent(spark, store):
    incoming_df = spark.createDataFrame(
        [("US", 60, 2, "new"), ("US", 60, 3, "new")], [*USERS.key, "cfus_login"]
    )
    files_before = files(store)
    for _ in range(2):
        with store.draft() as draft:
            load_tenants(draft, USERS, incoming_df)
    assert len(files_before - files(store)) == 1
    tenant_df = store.read(USERS.name).filter("cfus_cfac_id = 60")
    assert to_multiset(tenant_df, "cfus_id", "cfus_login") == to_multiset(
        [(1, None), (2, "new"), (3, "new")]
    )
    assert store.read(USERS.name).count() == 401


def test_drop_tenants_removes_rows_from_data_files(spark, store):
    files_before = files(store)
    with store.draft() as draft:
        drop_tenants(draft, USERS, spark.sql("SELECT 'US' AS region, 60L AS tenant_id"))
    assert len(files_before - files(store)) == 1
    raw_df = spark.read.parquet(*files(store))
    assert raw_df.count() == 398 and raw_df.filter("cfus_cfac_id = 60").isEmpty()


def test_new_tenant_between_existing_tenants_splits_only_enclosing_range(fleet):
    store = fleet(
        cfus_users=[
            user("US", 7, 1),
            *(user("EU", tenant_id, 1) for tenant_id in (2, 5, 6, 8, 9, 99)),
        ],
        accounts_partitions=[
            make_registry_row("new", "US", 7),
            *(make_registry_row(f"t{n}", "EU", n) for n in (2, 5, 9)),
        ],
        partitions_by_instance=listed(REGIONS, USERS.name),
        job_requests=[
            request(1, "transfer_v1", "US", dst_region="EU", account_name="new")
        ],
    ).open_store()
    reorganize.partition_active_tables(store, ids_per_folder=1)
    files_before = files(store)
    moves = plan_moves(store.read(REQUESTS), store.current(), ["transfer_v1"])
    for _ in range(2):
        reorganize.split_and_load(store, moves)
        stored_df = read_with_partitions(store.current(), USERS).filter("region = 'EU'")
        assert to_multiset(stored_df, "cfus_cfac_id", "partition_name") == to_multiset(
            zip(
                (2, 5, 6, 7, 8, 9, 99),
                "t2_2 t5_5 new_7 new_7 t9_9 t9_9 pmax".split(),
                strict=True,
            )
        )
        assert (len(files_before - files(store)), len(files(store) - files_before)) == (
            1,
            2,
        )
        assert store.read(f"{USERS.name}.bounds").count() == 5


def test_sparse_tenant_ids_share_directories_and_drop_rewrites_only_one(spark, fleet):
    tenant_ids = [*range(5000, 300_000, 5000), 10**15]
    store = fleet(
        side_table_rows=[
            *(
                side_row("US", ACCOUNTS, tenant_id, cfac_id=tenant_id)
                for tenant_id in tenant_ids
            ),
            side_row("US", "cfco_contacts", 1, cfac_id=5000),
        ],
        accounts_partitions=[
            make_registry_row(f"t{tenant_id}", "US", tenant_id)
            for tenant_id in tenant_ids
        ],
        partitions_by_instance=listed(["US"], ACCOUNTS, "cfco_contacts"),
    ).open_store()
    with store.draft() as draft:
        partition_by_tenant(draft, SIDE_ROWS)
    files_before = set(store.read(SIDE_ROWS.name, table_name=ACCOUNTS).inputFiles())
    assert len(files_before) == 4

    with store.draft() as draft:
        tenants_to_drop_df = spark.sql("SELECT 'US' AS region, 5000L AS tenant_id")
        drop_tenants(draft, SIDE_ROWS, tenants_to_drop_df, table_name=ACCOUNTS)
    accounts_df = store.read(SIDE_ROWS.name, table_name=ACCOUNTS)
    assert len(files_before - set(accounts_df.inputFiles())) == 1
    assert to_multiset(accounts_df, "cfac_id") == to_multiset(
        [tenant_id] for tenant_id in tenant_ids[1:]
    )
    assert store.read(SIDE_ROWS.name, table_name="cfco_contacts").count() == 1


def test_side_tables_share_partition_bounds_until_new_tenant_splits_one(fleet):
    skipped_entries = [
        entry | {"skip_table": True} for entry in listed(REGIONS, "cfco_contacts")
    ]
    store = fleet(
        side_table_rows=[
            side_row(region, table, tenant_id or 0, cfac_id=tenant_id)
            for table in (ACCOUNTS, "cfco_contacts")
            for region, tenant_id in [
                ("US", 7),
                *(("EU", tenant_id) for tenant_id in (None, 6, 8, 99)),
            ]
        ],
        accounts_partitions=[
            make_registry_row("new", "US", 7),
            make_registry_row("t2", "EU", 2),
            make_registry_row("t9", "EU", 9),
        ],
        partitions_by_instance=[*listed(REGIONS, ACCOUNTS), *skipped_entries],
        job_requests=[
            request(1, "transfer_v1", "US", dst_region="EU", account_name="new")
        ],
    ).open_store()
    reorganize.partition_active_tables(store)
    moves = plan_moves(store.read(REQUESTS), store.current(), ["transfer_v1"])
    for is_new in (True, False):
        report_df = reorganize.split_and_load(store, moves).filter("region = 'EU'")
        assert to_multiset(
            report_df, "partition_name", "row_count", "is_new"
        ) == to_multiset(
            [
                ("t2_2", 1, False),
                ("new_7", 2, is_new),
                ("t9_9", 1, False),
                ("pmax", 1, False),
            ]
        )
        assert store.read(f"{SIDE_ROWS.name}.bounds").count() == 4
    tenant_df = read_with_partitions(store.current(), SIDE_ROWS).filter("cfac_id = 6")
    assert to_multiset(tenant_df, "table_name", "partition_name") == to_multiset(
        [(ACCOUNTS, "new_7"), ("cfco_contacts", "t9_9")]
    )


def test_load_tenants_with_sparse_ids_rewrites_one_directory(spark, fleet):
    tenant_ids = range(-32_000, 32_000, 1000)
    store = fleet(
        cfus_users=[user("US", tenant_id, 1) for tenant_id in (*tenant_ids, 10**15)],
        accounts_partitions=[
            make_registry_row(f"t{tenant_id}", "US", tenant_id)
            for tenant_id in tenant_ids
        ],
    ).open_store()
    with store.draft() as draft:
        partition_by_tenant(draft, USERS)
    files_before = files(store)
    assert (
        len(files_before) == 17 and sum("=pmax/" in path for path in files_before) == 1
    )

    with store.draft() as draft:
        load_tenants(
            draft, USERS, spark.sql("SELECT 'US' region, 500L cfus_cfac_id, 1L cfus_id")
        )
    assert (
        len(files_before - files(store)) == 1 and store.read(USERS.name).count() == 66
    )
