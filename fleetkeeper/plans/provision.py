"""Provisioning jobs for tenant import folders and support users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fleetkeeper.model import IMPORT_SETTINGS, REGISTRY, SETTINGS, SIDE_ROWS, USERS
from fleetkeeper.operators import provisioning
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.keyed import replace_into
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.store import TableStore

FOLDER_VERDICTS = "import_folder_verdicts"
REFUSED_SUPPORT_REQUESTS = "refused_support_requests"


def provision_import_folders(store: TableStore, requests: DataFrame) -> DataFrame:
    """Assign import folders to tenants and report the resulting settings for each request.

    Every request, including rejected ones, is stored with its status in ``import_folder_verdicts``.
    """
    with store.draft() as draft:
        validated_df = provisioning.validate_folder_requests(
            requests, draft.read(REGISTRY)
        )
        validated_df = draft.put(FOLDER_VERDICTS, validated_df)
        folders = validated_df.filter("status = 'applied'")
        existing_df = draft.read(SIDE_ROWS.name, table_name=IMPORT_SETTINGS)
        incoming_df = provisioning.import_settings_rows(folders, existing_df)

        def update_settings() -> None:
            transform = partial(provisioning.set_import_folders, folders=folders)
            draft.rewrite(SETTINGS.name, transform, SETTINGS.keys_of(folders))

        def upsert_import_settings() -> None:
            transform = partial(
                replace_into, incoming=incoming_df, key=["region", "cfac_id"]
            )
            draft.rewrite_scope(
                SIDE_ROWS.name,
                transform,
                SIDE_ROWS.keys_of(folders),
                table_name=IMPORT_SETTINGS,
            )

        run_in_parallel(store.spark, [update_settings, upsert_import_settings])

    report = validated_df.selectExpr(
        "request_id",
        "status",
        "region",
        "if(status = 'applied', tenant_id, NULL) AS tenant_id",
    )
    settings = store.read(SETTINGS.name).select(
        "region", "cfas_cfac_id", "cfas_import_folder"
    )
    import_settings = store.read(SIDE_ROWS.name, table_name=IMPORT_SETTINGS).filter(
        "cfac_id IS NOT NULL"
    )
    import_settings = import_settings.select(
        "region", "cfac_id", "import_dir", *provisioning.IMPORT_DEFAULTS
    )
    report = lookup(report, settings, {"region": "region", "tenant_id": "cfas_cfac_id"})
    return lookup(
        report, import_settings, {"region": "region", "tenant_id": "cfac_id"}
    ).drop("region")


def sync_support_users(store: TableStore, requests: DataFrame) -> DataFrame:
    """Add, reactivate and deactivate support logins as requested, and return the updated roster."""
    with store.draft() as draft:
        decisions = provisioning.resolve_support_requests(
            requests, draft.read(USERS.name)
        )
        decisions = materialize(decisions, "decisions")
        transform = partial(provisioning.apply_support_decisions, decisions=decisions)
        rejected_df = provisioning.refused_support_requests(requests)
        run_in_parallel(
            store.spark,
            [
                partial(draft.rewrite, USERS.name, transform),
                partial(draft.put, REFUSED_SUPPORT_REQUESTS, rejected_df),
            ],
        )
    return provisioning.support_roster(store.read(USERS.name), decisions)
