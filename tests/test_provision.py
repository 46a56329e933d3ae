"""Tests for provisioning import folders and support users."""

from fleetkeeper.model import REQUESTS, SETTINGS, SIDE_ROWS, USERS
from fleetkeeper.plans import provision
from tests.support import (
    to_multiset,
    request,
    make_settings_row,
    side_row,
    make_registry_row,
    user,
)


def test_provision_import_folders_updates_both_tables_and_is_idempotent(fleet):
    store = fleet(
        accounts_partitions=[
            make_registry_row(name, "US", tenant_id)
            for tenant_id, name in enumerate("zabc")
        ],
        job_requests=[
            request(
                request_id,
                "import_folder",
                "US",
                account_name=name,
                folder=f"/{name}{request_id}",
            )
            for request_id, name in enumerate("zaab")
        ],
        cfas_account_settings=[
            make_settings_row("US", n, import_folder="/old") for n in (1, 3)
        ],
        side_table_rows=[
            side_row(
                "US",
                "cfim_import_settings",
                row_id,
                cfac_id=tenant_id,
                import_dir="/old",
            )
            for row_id, tenant_id in enumerate([1, 1, 3, None])
        ],
    ).open_store()
    provision.provision_import_folders(store, store.read(REQUESTS))

    assert to_multiset(
        store.read(SETTINGS.name), "cfas_cfac_id", "cfas_import_folder"
    ) == to_multiset([(1, "/a2"), (3, "/old")])
    import_settings_df = store.read(SIDE_ROWS.name)
    assert to_multiset(import_settings_df, "cfac_id", "import_dir") == to_multiset(
        [(1, "/a2"), (2, "/b3"), (3, "/old"), (None, "/old")]
    )
    assert len(to_multiset(import_settings_df, "row_id")) == 4
    statuses = sorted(
        to_multiset(store.read(provision.FOLDER_VERDICTS), "request_id", "status")
    )
    assert statuses == list(
        enumerate(["unknown_account", "superseded", "applied", "applied"])
    )

    provision.provision_import_folders(store, store.read(REQUESTS))
    assert to_multiset(store.read(SIDE_ROWS.name)) == to_multiset(import_settings_df)


def test_sync_support_users_assigns_unique_keys_and_is_idempotent(fleet):
    store = fleet(
        job_requests=[
            request(
                1,
                "support_users",
                "US",
                new_users=" ann, bob,,cy",
                inactivate_users="cy,dee",
            ),
            request(2, "support_users", "STAGE-US", new_users="eve"),
        ],
        cfus_users=[
            user("US", 0, 1, login="cy", support=True, active=True),
            user("US", 0, 2, login="cy", support=False, active=True),
            user("US", 5, 3, login="ann", support=None, active=False),
        ],
    ).open_store()
    provision.sync_support_users(store, store.read(REQUESTS))

    users_df = store.read(USERS.name)
    assert to_multiset(
        users_df, "cfus_login", "cfus_support", "cfus_active"
    ) == to_multiset(
        [
            ("cy", True, False),
            ("cy", False, True),
            ("ann", None, False),
            ("ann", True, True),
            ("bob", True, True),
        ]
    )
    assert len(to_multiset(users_df, *USERS.key)) == 5
    assert to_multiset(
        store.read(provision.REFUSED_SUPPORT_REQUESTS), "request_id"
    ) == to_multiset([[2]])

    provision.sync_support_users(store, store.read(REQUESTS))
    assert to_multiset(store.read(USERS.name)) == to_multiset(users_df)
