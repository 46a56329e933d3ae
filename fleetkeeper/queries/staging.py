"""Queries that mask PII and secrets in staging copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import is_flag_set
from fleetkeeper.model import (
    CONTACT_TABLES,
    PRODUCTION_REGIONS,
    REGISTRY,
    REQUESTS,
    SERVER_SETTINGS,
    SETTINGS,
    SIDE_ROWS,
    STAGING_REGIONS,
    USERS,
    WEBHOOK_TABLES,
)
from fleetkeeper.operators import masking, tenants, transfers
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.operators.keyed import count_rows_by_side, symmetric_diff
from fleetkeeper.plans import partitions, sanitize
from fleetkeeper.sources.snapshot import Snapshot


def sanitize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full staging policy to both staging regions, and count each rule's changes."""
    return sanitize.sanitize(Snapshot(spark, data_dir).open_store(), STAGING_REGIONS)


def mask_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users, masking email and password for tenants whose transfer requests it."""
    snapshot = Snapshot(spark, data_dir)
    requests_df = transfers.transfer_requests(snapshot.read(REQUESTS)).filter(
        is_flag_set("impersonate_emails")
    )
    tenants_df = tenants.lookup_tenants_by_name(
        requests_df, snapshot.read(REGISTRY), region="dst_region"
    )
    return masking.mask_tenants(
        snapshot.read(USERS.name), USERS, masking.PEOPLE_POLICY, tenants_df
    )


def mask_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contacts and guests, with a suffix appended to make their emails undeliverable."""
    df = Snapshot(spark, data_dir).side_tables(*CONTACT_TABLES)
    flagged_df = df.withColumn(
        "changed", masking.would_change(df, masking.CONTACT_EMAILS)
    )
    return masking.mask(flagged_df, masking.CONTACT_EMAILS, F.lit(True)).select(
        "region", "table_name", "row_id", "cfac_id", "display_name", "email", "changed"
    )


def blank_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all server settings, with the webhook secret blanked in the staging regions."""
    settings_df = Snapshot(spark, data_dir).side_tables(SERVER_SETTINGS)
    masked_df = masking.WEBHOOK_SECRET.apply(
        settings_df, F.col("region").isin(*STAGING_REGIONS)
    )
    return masked_df.select("region", "row_id", "setting_key", "setting_value")


def truncate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the staging webhook tables, and count each side table's rows before and after."""
    store = Snapshot(spark, data_dir).open_store()
    before_df = store.read(SIDE_ROWS.name).select(TABLE_ID)
    with store.draft() as draft:
        draft.rewrite(
            SIDE_ROWS.name, lambda df: df, into=partitions.by_region(draft, SIDE_ROWS)
        )
    with store.draft() as draft:
        sanitize.truncate_side_tables(draft, WEBHOOK_TABLES, STAGING_REGIONS)
    counts_df = count_rows_by_side(
        before_df, store.read(SIDE_ROWS.name).select(TABLE_ID)
    )
    return counts_df.withColumnsRenamed(
        {"in_left": "rows_before", "in_right": "rows_after"}
    )


def staging_settings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the server settings of each production region against its staging counterpart.

    A setting whose values differ appears on both sides. Values are compared but omitted from the
    output, since some are secrets.
    """
    settings_df = Snapshot(spark, data_dir).side_tables(SERVER_SETTINGS)
    base_region = F.replace("region", F.lit(tenants.STAGING_PREFIX)).alias("region")
    production_df, staging_df = (
        settings_df.filter(F.col("region").isin(*regions)).select(
            base_region, "setting_key", "setting_value"
        )
        for regions in (PRODUCTION_REGIONS, STAGING_REGIONS)
    )
    diff_df = symmetric_diff(production_df, staging_df, sides=("production", "staging"))
    return diff_df.groupBy("region", "setting_key", "side").agg(
        F.sum("copies").alias("copies")
    )


def staging_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging tenants that still have unmasked emails, passwords, integrations or webhooks."""
    tables = Snapshot(spark, data_dir).tenant_tables([SETTINGS, USERS, SIDE_ROWS])
    return masking.audit_unmasked_values(tables, STAGING_REGIONS)
