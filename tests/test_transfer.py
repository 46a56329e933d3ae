"""Tests for table store state after a transfer. All emails, passwords and secrets are fake."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError, VerificationError
from fleetkeeper.model import (
    LINE_ITEMS,
    REGIONS,
    REGISTRY,
    REQUESTS,
    SETTINGS,
    SIDE_ROWS,
    TENANT_TABLES,
    USERS,
)
from fleetkeeper.operators.alterations import AddColumn
from fleetkeeper.operators.keyed import replace_into
from fleetkeeper.operators.tenants import lookup_tenants_by_name
from fleetkeeper.plans import arrivals, transfer
from fleetkeeper.plans.partitions import partition_by_tenant, read_with_partitions
from fleetkeeper.plans.reorganize import partition_active_tables
from fleetkeeper.plans.transfer import Transfer
from fleetkeeper.sources.bundles import Bundle, export_bundle
from fleetkeeper.sources.store import TableStore
from fleetkeeper.streaming.online_change import OnlineSchemaChange
from tests.support import (
    T0,
    to_multiset,
    line_item,
    listed,
    request,
    make_settings_row,
    side_row,
    read_stored_values,
    make_registry_row,
    user,
)

STAGING_REGION = "STAGE-US"


def tables(job):
    """Return seed rows by table name for the given transfer job.

    Acme is transferred to the EU and disabled on the source. Bolt overwrites its staging
    copy with masking enabled. Cog is not transferred.
    """
    return {
        "job_requests": [
            request(
                1,
                job,
                "US",
                dst_region="EU",
                account_name="acme",
                disable_on_source="Y",
            ),
            request(
                2,
                job,
                "US",
                dst_region=STAGING_REGION,
                account_name="bolt",
                rewrite_in_destination="y",
                impersonate_emails="Y",
            ),
            request(3, job, "US", dst_region="EU", account_name="nobody"),
        ],
        "accounts_partitions": [
            make_registry_row("acme", "US", 7),
            make_registry_row("bolt", "US", 8),
            make_registry_row("bolt", STAGING_REGION, 8),
            make_registry_row("cog", STAGING_REGION, 9),
            make_registry_row("cog", "EU", 106),
        ],
        "partitions_by_instance": listed(
            REGIONS,
            SETTINGS.name,
            USERS.name,
            LINE_ITEMS.name,
            "cfac_accounts",
            "cfco_contacts",
        ),
        "cfas_account_settings": [
            make_settings_row("US", 7, instance_url="old", integration_type="CRM"),
            make_settings_row("US", 8, instance_url="old", integration_type="CRM"),
        ],
        "cfus_users": [
            user(
                region,
                tenant_id,
                user_id,
                email=f"{user_id}@example.org",
                password="made-up",
            )
            for user_id, (region, tenant_id) in enumerate(
                [("US", 7), ("US", 8), (STAGING_REGION, 8), (STAGING_REGION, 9)]
            )
        ],
        "uvli_line_items": [
            line_item("US", 7, 17, note="lot 7, x"),
            line_item("US", 8, 1, note="fresh"),
            line_item(STAGING_REGION, 8, 1, note="stale"),
            line_item(STAGING_REGION, 8, 2, note="only here"),
        ],
        "side_table_rows": [
            side_row("US", "cfac_accounts", 1, cfac_id=7),
            side_row("US", "cfac_accounts", 2, cfac_id=8),
            side_row("US", "cfco_contacts", 1, cfac_id=8, email="c@example.org"),
            side_row("US", "unlisted", 1, cfac_id=7),
            side_row("US", "log_messages", 1, "db_manager", log_msg="earlier"),
            *[
                side_row(region, "webhooks", 1, "openapi", cfac_id=9)
                for region in ("US", STAGING_REGION)
            ],
            *[
                side_row(
                    region,
                    "cfss_server_settings",
                    1,
                    setting_key="webhook.auth.key",
                    setting_value="made-up",
                )
                for region in ("US", STAGING_REGION)
            ],
        ],
    }


def build_transfer(store, keep_id=False):
    return Transfer(
        store, "test", store.read(REQUESTS), store.folder.resolve("bundle"), T0, keep_id
    )


def side(store, table_name, *columns):
    return to_multiset(store.read(SIDE_ROWS.name, table_name=table_name), *columns)


def read_all_tables(store):
    return [
        to_multiset(store.read(name))
        for name in (REGISTRY, *(table.name for table in TENANT_TABLES))
    ]


def test_rekeying_transfer_applies_only_expected_changes(fleet):
    store = fleet(**tables("transfer_v2")).open_store()
    job = build_transfer(store)
    assert job.run()

    assert to_multiset(job.refused(), "request_id", "status") == to_multiset(
        [(3, "missing_on_source")]
    )
    assert ("acme", "EU", 107, False) in to_multiset(store.read(REGISTRY))
    destination_df = store.read(LINE_ITEMS.name).filter("region <> 'US'")
    assert to_multiset(destination_df, *LINE_ITEMS.key, "uvli_note") == to_multiset(
        [
            ("EU", 107, 17, "lot 7, x"),
            (STAGING_REGION, 8, 1, "fresh"),
            (STAGING_REGION, 8, 2, "only here"),
        ]
    )
    settings_df = store.read(SETTINGS.name)
    assert to_multiset(
        settings_df, *SETTINGS.key, "cfas_instance_url", "cfas_integration_type"
    ) == to_multiset(
        [
            ("US", 7_000_000, "old", "CRM"),
            ("US", 8, "old", "CRM"),
            ("EU", 107, "eu.example.com", "CRM"),
            (STAGING_REGION, 8, "old", "NONE"),
        ]
    )
    assert side(store, "unlisted", "region") == to_multiset([["US"]])
    acme_log = "Account acme, old_cfac_id=7 transfered from US to EU as new_cfac_id=107"
    bolt_log = (
        "Account bolt, old_cfac_id=8 transfered from US to STAGE-US as new_cfac_id=8"
    )
    assert side(store, "log_messages", "region", "log_msg") == to_multiset(
        [
            ("US", "earlier"),
            ("US", acme_log),
            ("EU", acme_log),
            ("US", bolt_log),
            (STAGING_REGION, bolt_log),
        ]
    )
    assert set(side(store, "log_messages", "region", "row_id").values()) == {1}


@pytest.mark.parametrize("way", ["transfer_v1", "transfer_v2", "people only"])
def test_masking_applies_only_to_tenant_destination_rows(fleet, way):
    store = fleet(
        **tables("transfer_v1" if way == "transfer_v1" else "transfer_v2")
    ).open_store()
    if way == "people only":
        moves_df = transfer.plan_moves(
            store.read(REQUESTS), store.current(), ["transfer_v2"]
        )
        transfer.copy_masked_people(store, moves_df)
    else:
        build_transfer(store, keep_id=way == "transfer_v1").run()

    masked_df = store.read(USERS.name).filter(
        "cfus_email = 'masked@example.com' AND cfus_password = 'LOCKED'"
    )
    assert to_multiset(masked_df, *USERS.key) == to_multiset(
        [(STAGING_REGION, 8, 1), (STAGING_REGION, 8, 2)]
    )
    assert side(store, "cfco_contacts", "region", "email") == to_multiset(
        [("US", "c@example.org"), (STAGING_REGION, "c@example.org_stage")]
    )
    assert side(
        store, "cfss_server_settings", "region", "setting_value"
    ) == to_multiset([("US", "made-up"), (STAGING_REGION, "")])
    assert side(store, "webhooks", "region") == to_multiset([["US"]])
    assert (
        read_stored_values(store, SIDE_ROWS.name, "setting_value").count("made-up") == 1
    )
    assert (
        read_stored_values(store, SIDE_ROWS.name, "table_name").count("webhooks") == 1
    )


def test_keep_id_transfer_flags_registry_and_deletes_source_account(spark, fleet):
    store = fleet(**tables("transfer_v1")).open_store()
    job = build_transfer(store, keep_id=True)
    job.run()

    assert to_multiset(store.read(REGISTRY).filter("transferred")) == to_multiset(
        [("acme", "EU", 7, True), ("bolt", STAGING_REGION, 8, True)]
    )
    assert side(store, "cfac_accounts", "region", "cfac_id") == to_multiset(
        [("US", 8), ("EU", 7), (STAGING_REGION, 8)]
    )
    assert to_multiset(
        store.read(SETTINGS.name, region="US"), "cfas_cfac_id"
    ) == to_multiset([[7], [8]])
    partitioned_df = read_with_partitions(store.current(), LINE_ITEMS).filter(
        "region = 'EU'"
    )
    assert to_multiset(
        partitioned_df, "uvli_id", "partition_name", "upper_bound"
    ) == to_multiset([(17, "acme_7", 8)])
    bundled_users_df = Bundle(spark, job.bundle_folder).tenant_rows(USERS, "US", 8)
    assert to_multiset(bundled_users_df, "cfus_password") == to_multiset([["LOCKED"]])


def test_resuming_after_each_step_matches_single_run(spark, fleet):
    dataset = fleet(**tables("transfer_v2"))
    single_run_store = dataset.open_store()
    store_uri = dataset.open_store().folder.uri
    build_transfer(single_run_store).run()

    run_count = 1
    while not build_transfer(TableStore(spark, store_uri)).run(max_steps=1):
        run_count += 1
        assert ("US", 7) in to_multiset(
            TableStore(spark, store_uri).read(SETTINGS.name), *SETTINGS.key
        )
    resumed_store = TableStore(spark, store_uri)
    assert run_count == 7
    assert read_all_tables(resumed_store) == read_all_tables(single_run_store)

    final_snapshot = resumed_store.current()
    assert build_transfer(resumed_store).run()
    assert resumed_store.current() is final_snapshot


def test_partitioned_transfer_matches_unpartitioned_and_preserves_source_files(fleet):
    seed_data = tables("transfer_v2")
    seed_data["partitions_by_instance"] += listed(REGIONS, "quiet")
    seed_data["side_table_rows"].append(side_row(STAGING_REGION, "quiet", 1, cfac_id=8))
    dataset = fleet(**seed_data)
    unpartitioned = dataset.open_store()
    partitioned = dataset.open_store()
    partition_active_tables(partitioned, ids_per_folder=4)
    source_files = {
        path for path in partitioned.read(USERS.name).inputFiles() if "=US/" in path
    }
    build_transfer(unpartitioned).run()
    build_transfer(partitioned).run()
    assert read_all_tables(partitioned) == read_all_tables(unpartitioned)
    assert to_multiset(build_transfer(partitioned).table_report()) == to_multiset(
        build_transfer(unpartitioned).table_report()
    )
    assert source_files and source_files <= set(
        partitioned.read(USERS.name).inputFiles()
    )


def test_load_with_missing_rows_fails_and_leaves_tables_unchanged(fleet, monkeypatch):
    store = fleet(**tables("transfer_v2")).open_store()
    build_transfer(store).run(max_steps=2)
    tables_before = read_all_tables(store)
    monkeypatch.setattr(arrivals, "replace_into", lambda df, *args, **kwargs: df)
    with pytest.raises(VerificationError, match="lost or doubled"):
        build_transfer(store).run()
    assert read_all_tables(store) == tables_before


def test_bundle_modified_after_export_is_not_loaded(spark, fleet):
    store = fleet(**tables("transfer_v2")).open_store()
    job = build_transfer(store)
    job.run(max_steps=2)
    users_df = Bundle(spark, job.bundle_folder).rows(USERS)
    data_dir = Path(urlparse(users_df.inputFiles()[0]).path).parent
    pq.write_table(users_df.limit(1).toArrow(), data_dir / "stray.parquet")
    with pytest.raises(VerificationError, match="manifest"):
        job.run()
    assert store.read(USERS.name).count() == 4


def test_corrupted_bundle_value_keeps_source_tenant_active(spark, fleet):
    store = fleet(**tables("transfer_v2")).open_store()
    job = build_transfer(store)
    job.run(max_steps=2)
    with TableStore(spark, job.bundle_folder).draft() as bundle_draft:
        bundle_draft.rewrite(LINE_ITEMS.name, lambda df: df.replace("fresh", "damaged"))
    with pytest.raises(VerificationError, match="manifest.*expected=1, found=1"):
        job.run()
    assert ("US", 7) in to_multiset(store.read(SETTINGS.name), *SETTINGS.key)


def test_value_corrupted_during_load_keeps_source_tenant_active(fleet, monkeypatch):
    def upsert_with_corruption(*args):
        return replace_into(*args).replace("fresh", "damaged")

    store = fleet(**tables("transfer_v2")).open_store()
    monkeypatch.setattr(arrivals, "replace_into", upsert_with_corruption)
    with pytest.raises(VerificationError, match="changed values"):
        build_transfer(store).run()
    assert ("US", 7) in to_multiset(store.read(SETTINGS.name), *SETTINGS.key)


def test_new_tenant_is_appended_without_rewriting_existing_files(fleet):
    seed_data = tables("transfer_v2")
    seed_data["job_requests"] = [
        request(1, "transfer_v2", "US", dst_region=STAGING_REGION, account_name="acme")
    ]
    store = fleet(**seed_data).open_store()
    files_before = {
        table: set(store.read(table.name).inputFiles()) for table in TENANT_TABLES
    }
    build_transfer(store).run()
    assert all(
        files < set(store.read(table.name).inputFiles())
        for table, files in files_before.items()
    )


def test_transfer_preserves_binary_decimal_and_nested_values(fleet):
    store = fleet(**tables("transfer_v2")).open_store()
    extra_columns = {
        "bytes": F.expr("x'00ff'"),
        "exact": F.expr("CAST(1e-18 AS decimal(38,18))"),
        "nested": F.expr(
            "named_struct('tags', array('a', NULL), 'by_day', map(DATE '2025-01-01', 1.5D))"
        ),
    }
    with store.draft() as draft:
        draft.rebuild(LINE_ITEMS.name, lambda df: df.withColumns(extra_columns))
    build_transfer(store).run()
    source_row, destination_row = (
        store.read(LINE_ITEMS.name)
        .filter("uvli_id = 17")
        .select(*extra_columns)
        .collect()
    )
    assert source_row == destination_row and None not in destination_row


def test_partial_run_reserves_ids_and_rejects_mode_change(fleet):
    store = fleet(**tables("transfer_v2")).open_store()
    first_job = build_transfer(store)
    first_job.run(max_steps=1)
    bolt_request_df = (
        store.read(REQUESTS).filter("request_id = 1").replace("acme", "bolt")
    )
    second_job = replace(first_job, name="second", requests=bolt_request_df)
    second_job.run(max_steps=1)
    assert to_multiset(second_job.moves(), "dst_region", "dst_id") == to_multiset(
        [("EU", 108)]
    )
    with pytest.raises(InvalidRequestError, match="other kind"):
        build_transfer(store, keep_id=True).run()


def test_dry_run_reports_tables_causing_catalog_mismatch(fleet):
    seed_data = tables("transfer_v2")
    seed_data["partitions_by_instance"] += listed(["US", STAGING_REGION], "extra")
    store = fleet(**seed_data).open_store()
    tables_before = read_all_tables(store)
    statuses_df = transfer.dry_run(store, store.read(REQUESTS))
    assert to_multiset(statuses_df, "request_id", "status") == to_multiset(
        [(1, "catalog_mismatch"), (2, "ok"), (3, "missing_on_source")]
    )
    assert to_multiset(store.read(transfer.CATALOG_MISMATCHES)) == to_multiset(
        [("US", "EU", "configuration", "extra", "US")]
    )
    assert read_all_tables(store) == tables_before


def test_export_does_not_duplicate_rows_for_shared_tenant_ids(spark, fleet, tmp_path):
    seed_data = tables("transfer_v2")
    seed_data["accounts_partitions"].append(make_registry_row("acme renamed", "US", 7))
    store = fleet(**seed_data).open_store()
    all_tenants_df = lookup_tenants_by_name(store.read(REGISTRY), store.read(REGISTRY))
    bundle = export_bundle(store.current(), all_tenants_df, str(tmp_path))
    bundle.validate()
    for table in (SETTINGS, USERS, LINE_ITEMS):
        assert to_multiset(bundle.rows(table).drop("tenant_id")) == to_multiset(
            store.read(table.name)
        )
    manifest_df = bundle.manifest().filter(
        "tenant_id = 7 AND table_name = 'cfus_users'"
    )
    assert to_multiset(manifest_df, "account_name", "row_count") == to_multiset(
        [("acme", 1), ("acme renamed", 1)]
    )


def test_export_supports_rekeying_and_ignores_incomplete_export(spark, fleet, tmp_path):
    store = fleet(**tables("transfer_v2")).open_store()
    tenants_df = lookup_tenants_by_name(store.read(REQUESTS), store.read(REGISTRY))

    def fail_on_users(table, df):
        if table == USERS:
            raise ConnectionError
        return df

    with pytest.raises(ConnectionError):
        export_bundle(store.current(), tenants_df, str(tmp_path), prepare=fail_on_users)
    with pytest.raises(InvalidRequestError, match="no complete bundle"):
        Bundle(spark, str(tmp_path))

    acme_df = tenants_df.filter("account_name = 'acme'").withColumn(
        "new_id", F.expr("55L")
    )
    bundle = export_bundle(store.current(), acme_df, str(tmp_path), rekey_to="new_id")
    bundle.validate()
    assert to_multiset(
        bundle.rows(LINE_ITEMS), *LINE_ITEMS.key, "uvli_note"
    ) == to_multiset([("US", 55, 17, "lot 7, x")])
    assert to_multiset(bundle.tenants(), "account_name", "tenant_id") == to_multiset(
        [("acme", 7)]
    )


def test_transfer_includes_table_discovered_from_catalog(spark, fleet):
    seed_data = tables("transfer_v2")
    seed_data["partitions_by_instance"] += listed(REGIONS, "uvqt_quotes")
    store = fleet(**seed_data).open_store()
    with store.draft() as draft:
        draft.put(
            "uvqt_quotes", spark.sql("SELECT 5L uvqt_id, 'US' region, 7L uvqt_cfac_id")
        )
    build_transfer(store).run()
    assert to_multiset(store.read("uvqt_quotes")) == to_multiset(
        [(5, "US", 7), (5, "EU", 107)]
    )


def test_export_with_missing_rows_fails_validation(fleet, tmp_path):
    store = fleet(**tables("transfer_v2")).open_store()
    tenants_df = lookup_tenants_by_name(store.read(REQUESTS), store.read(REGISTRY))
    truncated_bundle = export_bundle(
        store.current(), tenants_df, str(tmp_path), prepare=lambda _, df: df.limit(1)
    )
    with pytest.raises(VerificationError, match="manifest"):
        truncated_bundle.validate()


def test_tenant_without_incoming_rows_is_masked_in_partitioned_table(fleet):
    seed_data = tables("transfer_v2")
    seed_data["cfus_users"] = [
        row for row in seed_data["cfus_users"] if row["region"] == STAGING_REGION
    ]
    store = fleet(**seed_data).open_store()
    with store.draft() as draft:
        partition_by_tenant(draft, USERS, ids_per_folder=1)
    moves_df = transfer.plan_moves(
        store.read(REQUESTS), store.current(), ["transfer_v2"]
    )
    transfer.copy_masked_people(store, moves_df)
    assert sorted(read_stored_values(store, USERS.name, "cfus_password")) == [
        "LOCKED",
        "made-up",
    ]


def test_online_schema_change_cutover_requires_catch_up_after_transfer(fleet):
    store = fleet(**tables("transfer_v2")).open_store()
    change = OnlineSchemaChange(
        store, LINE_ITEMS, [AddColumn(LINE_ITEMS.name, "tier", "int", default=3)]
    )
    change.begin()
    with pytest.raises(InvalidRequestError, match="another change"):
        replace(change, steps=[]).begin()
    build_transfer(store).run()
    with pytest.raises(InvalidRequestError, match="another job"):
        change.switch(catch_up=False)
    change.switch()
    assert to_multiset(
        store.read(LINE_ITEMS.name, region="EU"), "uvli_id", "tier"
    ) == to_multiset([(17, 3)])
