"""Convert operators' provisioning requests into updates to settings and users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match, is_true
from fleetkeeper.model import (
    IMPORT_SETTINGS,
    PROVISIONED_REGIONS,
    SETTINGS,
    TENANT_SCHEMA,
)
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.operators.keyed import update_where, with_unused_ids
from fleetkeeper.operators.tenants import join_tenants

# Default import settings for a newly provisioned tenant, apart from its folder.
IMPORT_DEFAULTS = {
    "default_product_assignment": "INSERT_NEVER",
    "default_pricing_rule": "INSERT_SOLID",
    "in_process": False,
}
# Placeholder tenant id for new support users, who don't belong to any customer.
STAFF_TENANT_ID = 0

_LOGIN_KEY = ["region", "cfus_login"]


def validate_folder_requests(
    requests: DataFrame,
    registry: DataFrame,
    regions: Sequence[str] = PROVISIONED_REGIONS,
) -> DataFrame:
    """Set each ``import_folder`` request's ``status``; a tenant's latest valid one is applied."""
    folders = requests.filter("job_name = 'import_folder'")
    folders = folders.select(
        "request_id", "region", "account_name", "folder"
    ).distinct()
    tenants = registry.filter("partition_id > 0")
    tenants = tenants.selectExpr("region", "account_name", "partition_id AS tenant_id")
    error = first_match(
        {
            "no_folder": "folder IS NULL OR folder = ''",
            "bad_region": ~_is_served_region(regions),
            "unknown_account": "tenant_id IS NULL",
        }
    )
    validated = lookup(folders, tenants, ["region", "account_name"]).withColumn(
        "refusal", error
    )
    grouped = validated.filter("refusal IS NULL").groupBy("region", "tenant_id")
    latest = grouped.agg(
        F.max("request_id").alias("request_id"), F.lit("applied").alias("verdict")
    )
    return validated.join(
        latest.select("request_id", "verdict"), "request_id", "left"
    ).selectExpr(
        "* EXCEPT (refusal, verdict)",
        "coalesce(refusal, verdict, 'superseded') AS status",
    )


def set_import_folders(settings: DataFrame, folders: DataFrame) -> DataFrame:
    """Update each tenant's settings row with its ``folder``. Missing rows are not inserted."""
    joined = join_tenants(
        settings, SETTINGS, folders.select("region", "tenant_id", "folder"), "left"
    )
    folder = F.col("folder")
    return update_where(
        joined, folder.isNotNull(), {"cfas_import_folder": folder}
    ).drop("folder")


def import_settings_rows(folders: DataFrame, import_settings: DataFrame) -> DataFrame:
    """Build one import settings row per provisioned tenant, reusing any existing row id."""
    old_ids = import_settings.groupBy("region", "cfac_id").agg(
        F.min("row_id").alias("old_id")
    )
    new_rows = folders.selectExpr(
        "region", "tenant_id AS cfac_id", "folder AS import_dir"
    )
    new_rows = with_unused_ids(new_rows, import_settings, "row_id", ["cfac_id"])
    constants = {
        "schema_name": TENANT_SCHEMA,
        "table_name": IMPORT_SETTINGS,
        **IMPORT_DEFAULTS,
    }
    return (
        lookup(new_rows, old_ids, ["region", "cfac_id"])
        .withColumn("row_id", F.coalesce("old_id", "row_id"))
        .withColumns({name: F.lit(value) for name, value in constants.items()})
        .drop("old_id")
    )


def refused_support_requests(
    requests: DataFrame, regions: Sequence[str] = PROVISIONED_REGIONS
) -> DataFrame:
    refused = requests.filter("job_name = 'support_users'").filter(
        ~_is_served_region(regions)
    )
    return refused.selectExpr(
        "request_id",
        "region",
        "new_users",
        "inactivate_users",
        "'bad_region' AS status",
    ).distinct()


def resolve_support_requests(
    requests: DataFrame, users: DataFrame, regions: Sequence[str] = PROVISIONED_REGIONS
) -> DataFrame:
    """Determine per region and login whether the user should be ``active`` and must be ``added``.

    The latest request for a login takes precedence. Within a request, deactivation overrides
    activation.
    """
    unpivot_expr = (
        "stack(2, false, new_users, true, inactivate_users) AS (inactive, logins)"
    )
    decisions = (
        requests.filter("job_name = 'support_users'")
        .filter(_is_served_region(regions))
        .selectExpr("request_id", "region", unpivot_expr)
        .selectExpr("*", "explode(split(logins, ',')) AS entry")
        .groupBy("region", F.trim("entry").alias("cfus_login"))
        .agg(
            F.expr(
                "NOT max(request_id) <=> max(if(inactive, request_id, NULL)) AS active"
            )
        )
        .filter("cfus_login <> ''")
    )
    existing_logins = (
        users.filter("cfus_support").selectExpr(*_LOGIN_KEY, "true AS known").distinct()
    )
    return decisions.join(existing_logins, _LOGIN_KEY, "left").selectExpr(
        *_LOGIN_KEY, "active", "active AND known IS NULL AS added"
    )


def apply_support_decisions(users: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert support users: activate or deactivate existing users and insert missing ones."""
    joined = lookup(users, decisions.select(*_LOGIN_KEY, "active"), _LOGIN_KEY)
    should_update = F.expr("cfus_support AND active IS NOT NULL")
    updated = update_where(
        joined, should_update, {"cfus_active": F.col("active")}
    ).drop("active")
    new_users = decisions.filter("added").selectExpr(
        *_LOGIN_KEY,
        f"{STAFF_TENANT_ID}L AS cfus_cfac_id",
        "true AS cfus_support",
        "true AS cfus_active",
    )
    return union_all(
        [updated, with_unused_ids(new_users, users, "cfus_id", ["cfus_login"])]
    )


def support_roster(users: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count total and active user rows per support login, and flag newly added logins."""
    return (
        users.filter("cfus_support AND cfus_login IS NOT NULL")
        .groupBy(_LOGIN_KEY)
        .agg(
            F.expr("count(*) AS user_rows"),
            F.expr("count_if(cfus_active) AS active_rows"),
        )
        .join(decisions.select(*_LOGIN_KEY, "added"), _LOGIN_KEY, "left")
        .fillna({"added": False})
    )


def _is_served_region(regions: Sequence[str]) -> Column:
    return is_true(F.col("region").isin(*regions))
