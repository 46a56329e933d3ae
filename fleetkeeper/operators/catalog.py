"""Select the tables to transfer and compare table catalogs across regions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.model import REGIONAL_SCHEMA, TENANT_KEY

TABLE_ID = ["region", "schema_name", "table_name"]

# Tables whose tenant column doesn't follow the prefix convention.
TENANT_COLUMN_OVERRIDES = {
    "cfac_accounts": "cfac_id",
    "dhht_html_template_backup": "dhht_cfht_cfac_id",
}
# Tables that use their guid column as the tenant key.
GUID_KEYED_TABLES = (
    "iams_in_app_messages",
    "ifdq_deleted_quotes",
    "pbch_playbook_changes",
    "pbms_multi_system_attributes",
    "qcns_quote_changes_notifications",
    "uvrn_release_notes",
    "uvsq_shared_quotes",
)
PREFIX_LENGTH = 5

_MOVABLE = f"schema_name <> '{REGIONAL_SCHEMA}'"
_ACTIVE = f"skip_table IS FALSE AND {_MOVABLE}"


def prefixed_column_name(table_name: str, column: str) -> str:
    """Return the column name with its table prefix, as is conventional for standalone tables."""
    return table_name[:PREFIX_LENGTH] + column


def active_tables(catalog: DataFrame) -> DataFrame:
    """Return the tables transferred with a tenant. A null ``skip_table`` counts as skipped."""
    return catalog.filter(_ACTIVE).select(*TABLE_ID)


def derive_tenant_columns(
    catalog: DataFrame, overrides: Mapping[str, str] = TENANT_COLUMN_OVERRIDES
) -> DataFrame:
    """Derive the ``active`` flag and ``tenant_column`` name for each table in the catalog.

    The ``tenant_key`` column is passed through if present.
    """
    table = F.col("table_name")
    suffix = F.when(table.isin(*GUID_KEYED_TABLES), "guid").otherwise("cfac_id")
    column = F.concat(F.substring(table, 1, PREFIX_LENGTH), suffix)
    for name, override in overrides.items():
        column = F.when(table == name, override).otherwise(column)
    derived_cols = F.expr(f"{_ACTIVE} AS active"), column.alias("tenant_column")
    return catalog.select(*TABLE_ID, *derived_cols, *{TENANT_KEY} & {*catalog.columns})


def catalog_parity(
    catalog: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Compare the non-skipped tables for each pair of source and destination regions.

    ``blocked`` means the source has more tables. ``source_only`` counts transferable tables that
    are missing from the destination, which equal counts can hide. ``regions`` defaults to all
    regions in the catalog.
    """
    return (
        _tables_by_direction(catalog, regions)
        .groupBy("src_region", "dst_region")
        .agg(
            F.expr("count_if(in_src) AS src_tables"),
            F.expr("count_if(in_dst) AS dst_tables"),
            F.expr("count_if(in_src) > count_if(in_dst) AS blocked"),
            F.expr(f"count_if(in_src AND NOT in_dst AND {_MOVABLE}) AS source_only"),
        )
    )


def catalog_diff(catalog: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Return the non-skipped tables that are ``only_in`` one side of each ordered region pair."""
    return (
        _tables_by_direction(catalog, regions)
        .filter("in_src <> in_dst")
        .selectExpr(
            "* EXCEPT (in_src, in_dst)", "if(in_src, src_region, dst_region) AS only_in"
        )
    )


def _tables_by_direction(
    catalog: DataFrame, regions: Sequence[str] | None
) -> DataFrame:
    """Return one row per table and pair of source and destination regions.

    The collected arrays only hold region names, so they stay small.
    """
    region_names = (
        F.lit(list(regions))
        if regions
        else catalog.agg(F.collect_set("region")).scalar()
    )
    return (
        catalog.groupBy("schema_name", "table_name")
        .agg(F.expr("collect_set(if(skip_table IS FALSE, region, NULL)) AS present"))
        .withColumn("regions", region_names)
        .selectExpr("*", "explode(regions) AS src_region")
        .selectExpr("*", "explode(array_remove(regions, src_region)) AS dst_region")
        .selectExpr(
            "src_region",
            "dst_region",
            "schema_name",
            "table_name",
            "array_contains(present, src_region) AS in_src",
            "array_contains(present, dst_region) AS in_dst",
        )
    )
