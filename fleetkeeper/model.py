"""The fleet's regions and tables, and the conventions that map rows to tenants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCTION_REGIONS = ("US", "EU")
PROVISIONED_REGIONS = (*PRODUCTION_REGIONS, "TS")
STAGING_REGIONS = ("STAGE-US", "STAGE-EU")
REGIONS = (*PROVISIONED_REGIONS, *STAGING_REGIONS)
ALL_PRODUCTION = "ALL"

KEEP_ID_JOB = "transfer_v1"
REKEY_JOB = "transfer_v2"
TRANSFER_JOBS = (KEEP_ID_JOB, REKEY_JOB)

DATABASE_ROLES = ("primary", "replica")

TENANT_SCHEMA = "configuration"
MANAGER_SCHEMA = "db_manager"
# Tables in this schema are region-scoped and are never transferred with a tenant.
REGIONAL_SCHEMA = "openapi"

REGISTRY = "accounts_partitions"
CATALOG = "partitions_by_instance"
REQUESTS = "job_requests"
LINE_ITEM_CHANGES = "uvli_changes"
DUMP_LINES = "dump_lines"
HOSTS = "db_hosts"
PROBES = "host_probes"
LOG_LINES = "log_lines"
MIGRATION_STEPS = "migration_steps"

# Narrow tables stored together in ``side_table_rows``, with ``table_name`` as the discriminator.
ACCOUNTS = "cfac_accounts"
IMPORT_SETTINGS = "cfim_import_settings"
SERVER_SETTINGS = "cfss_server_settings"
AUDIT_LOG = "log_messages"
SCHEMA_CHANGES = "schema_changes"
CONTACT_TABLES = ("cfco_contacts", "dhus_users", "guus_guest_users")
WEBHOOK_TABLES = ("webhooks", "webhook_events")

# Tenant key types: the tenant id, that id as a decimal string, or the account GUID.
BY_ID = "id"
BY_ID_TEXT = "id_text"
BY_GUID = "guid"
# The optional catalog column that marks a table as `BY_GUID`, and the tenant's GUID column.
TENANT_KEY = "tenant_key"
TENANT_GUID = "tenant_guid"


@dataclass(frozen=True)
class TenantTable:
    """A table whose rows each belong to one tenant in one region.

    ``row_key`` uniquely identifies a row within a tenant. It is empty if a tenant has at most one
    row, and None if the table has no key and may contain duplicates. A table without
    ``schema_name`` is a union of narrow tables, with ``schema_name`` and ``table_name`` columns.
    """

    name: str
    tenant_column: str
    row_key: tuple[str, ...] | None = ()
    schema_name: str | None = TENANT_SCHEMA
    tenant_key: str = BY_ID

    @property
    def table_name(self) -> str:
        """The unqualified name. ``name`` is schema-qualified outside the default schema."""
        return self.name.removeprefix(f"{self.schema_name}.")

    @property
    def keyless(self) -> bool:
        return self.row_key is None

    @property
    def key(self) -> list[str]:
        """The key columns, which uniquely identify a row unless the table is `keyless`."""
        return ["region", self.tenant_column, *(self.row_key or ())]

    @property
    def tenant_identity(self) -> list[str]:
        """The columns required to look up a tenant's rows."""
        return ["region", "tenant_id", *[TENANT_GUID] * (self.tenant_key == BY_GUID)]

    def value_for(self, tenant_id_col: str, guid: str = TENANT_GUID) -> Column:
        """Build this table's tenant key expression from the given id and GUID columns."""
        if self.tenant_key == BY_GUID:
            return F.col(guid)
        return (
            F.col(tenant_id_col)
            if self.tenant_key == BY_ID
            else F.col(tenant_id_col).cast("string")
        )

    def labelled(self, rows: DataFrame, tenant_id_col: str | None = None) -> DataFrame:
        """Add the standard ``schema_name``, ``table_name`` and ``tenant_id`` columns."""
        labels = {"tenant_id": F.col(tenant_id_col or self.tenant_column)}
        if self.schema_name:
            labels |= {
                "schema_name": F.lit(self.schema_name),
                "table_name": F.lit(self.table_name),
            }
        return rows.withColumns(labels)

    def keys_of(self, tenants: DataFrame) -> DataFrame:
        """Convert tenants to this table's join keys: the region and the tenant column."""
        return tenants.select(
            "region", self.value_for("tenant_id").alias(self.tenant_column)
        )


SETTINGS = TenantTable("cfas_account_settings", "cfas_cfac_id")
USERS = TenantTable("cfus_users", "cfus_cfac_id", ("cfus_id",))
LINE_ITEMS = TenantTable("uvli_line_items", "uvli_cfac_id", ("uvli_id",))
SIDE_ROWS = TenantTable(
    "side_table_rows", "cfac_id", ("schema_name", "table_name", "row_id"), None
)
TENANT_TABLES = (SETTINGS, USERS, LINE_ITEMS, SIDE_ROWS)

_LINE_ITEM_COLUMNS = """
    uvli_id bigint, region string, uvli_cfac_id bigint, uvli_quote_id bigint, uvli_sku string,
    uvli_quantity int, uvli_price decimal(14,2), uvli_term string,
    uvli_mdpi_disable_rounding boolean, uvli_note string, uvli_updated_at timestamp_ntz"""

SCHEMAS = {
    REGISTRY: "account_name string, region string, partition_id bigint, transferred boolean",
    CATALOG: "table_name string, schema_name string, region string, skip_table boolean",
    SETTINGS.name: """
        cfas_cfac_id bigint, region string, cfas_instance_url string, cfas_integration_type string,
        cfas_enable_open_api boolean, cfas_enable_uvpd_cache boolean, cfas_import_folder string""",
    USERS.name: """
        cfus_id bigint, region string, cfus_cfac_id bigint, cfus_login string, cfus_name string,
        cfus_email string, cfus_password string, cfus_support boolean, cfus_active boolean""",
    LINE_ITEMS.name: _LINE_ITEM_COLUMNS,
    SIDE_ROWS.name: """
        row_id bigint, region string, schema_name string, table_name string, cfac_id bigint,
        guid string, display_name string, email string, body string, import_dir string,
        default_product_assignment string, default_pricing_rule string, in_process boolean,
        setting_key string, setting_value string, script_name string, last_applied timestamp_ntz,
        logger string, msg_date timestamp_ntz, log_msg string""",
    LINE_ITEM_CHANGES: f"""
        change_seq bigint, changed_at timestamp_ntz, change_op string, {_LINE_ITEM_COLUMNS}""",
    REQUESTS: """
        request_id bigint, requested_at timestamp_ntz, job_name string, region string,
        dst_region string, account_name string, disable_on_source string,
        rewrite_in_destination string, impersonate_emails string, dry_run string, folder string,
        new_users string, inactivate_users string,
        ddl_steps array<struct<script_name string, verb string, schema_name string,
                               table_name string>>""",
    DUMP_LINES: """
        account_name string, region string, file_name string, line_no bigint, line_text string""",
    HOSTS: """
        host string, cluster_name string, region string, declared_role string, list_pos int,
        address string""",
    PROBES: """
        probe_id bigint, sweep_id bigint, probed_at timestamp_ntz, received_at timestamp_ntz,
        host string, port_open boolean, admin_port_open boolean, replica_hosts array<string>,
        status_text string""",
    LOG_LINES: "host string, log_name string, line_no bigint, line_text string",
    MIGRATION_STEPS: """
        step_no bigint, script_name string, regions array<string>, verb string, schema_name string,
        table_name string,
        column_list array<struct<column_name string, column_type string, not_null boolean,
                                 in_key boolean, value_sql string, after_column string,
                                 new_name string>>,
        where_sql string, query_sql string, procedure_name string""",
}
