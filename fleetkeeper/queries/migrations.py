"""Schema change and migration queries. They also serve as examples for writing migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.model import (
    CATALOG,
    SCHEMA_CHANGES,
    LINE_ITEM_CHANGES,
    LINE_ITEMS,
    MIGRATION_STEPS,
    PRODUCTION_REGIONS,
    REGIONS,
    REQUESTS,
    SETTINGS,
    USERS,
)
from fleetkeeper.operators import alterations, changes, keyed, ledger
from fleetkeeper.operators.alterations import (
    AddColumn,
    CreateIndex,
    DropColumn,
    RenameColumn,
    RequireColumn,
    RetypeColumn,
    UpdateRows,
)
from fleetkeeper.operators.frames import union_all
from fleetkeeper.plans import alter, migrate
from fleetkeeper.plans.preview import preview
from fleetkeeper.plans.scripts import CreateTable, DropTable, InsertRows, Script
from fleetkeeper.plans.step_table import run_step_table
from fleetkeeper.queries import RUN_TIME
from fleetkeeper.session import materialize
from fleetkeeper.sources.snapshot import Snapshot
from fleetkeeper.sources.store import TableStore

ITEMS = LINE_ITEMS.name

ADD_PRICE_FLAG = AddColumn(
    ITEMS,
    "uvli_include_positive_price",
    "boolean",
    default=False,
    not_null=True,
    after="uvli_mdpi_disable_rounding",
)
ADD_FEATURE_SWITCHES = [
    AddColumn(
        SETTINGS.name,
        column,
        "boolean",
        default=False,
        not_null=True,
        after=after_column,
    )
    for column, after_column in [
        ("cfas_enable_approver_duplication", "cfas_enable_open_api"),
        ("cfas_enable_product_rules_lazy_loading", "cfas_enable_uvpd_cache"),
    ]
]
INDEX_QUOTES = CreateIndex(ITEMS, ["uvli_cfac_id", "uvli_quote_id"])


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two non-null feature flags to the account settings, each after a specified column."""
    return alterations.altered(
        Snapshot(spark, data_dir).read(SETTINGS.name), ADD_FEATURE_SWITCHES
    )


def alter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, rename, cast and set NOT NULL on line item columns; flag and store violating rows."""
    steps = {
        "note_dropped": DropColumn(ITEMS, "uvli_note"),
        "sku_renamed": RenameColumn(ITEMS, "uvli_sku", "uvli_product_code"),
        "term_lost": RetypeColumn(ITEMS, "uvli_term", "int"),
        "quantity_missing": RequireColumn(ITEMS, "uvli_quantity"),
    }
    store = Snapshot(spark, data_dir).open_store()
    with store.draft() as draft:
        draft.put(
            "line_item_violations", alterations.violations(draft.read(ITEMS), steps)
        )
    return alterations.apply_with_violation_flags(store.read(ITEMS), steps).drop(
        "original"
    )


def alter_table_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a line item column by copy-and-swap, replaying the changes made during the copy."""
    store = Snapshot(spark, data_dir).open_store()
    return alter.alter_online(
        store, LINE_ITEMS, [ADD_PRICE_FLAG], store.read(LINE_ITEM_CHANGES)
    )


def alter_tables_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alter three tables in one batch and profile the columns of the rewritten tables."""
    steps = [
        *ADD_FEATURE_SWITCHES,
        ADD_PRICE_FLAG,
        AddColumn(USERS.name, "cfus_separator", "string", default=";"),
        RenameColumn(USERS.name, "cfus_name", "cfus_full_name"),
    ]
    tables = alter.alter_tables(Snapshot(spark, data_dir).open_store(), steps)
    return union_all(alter.column_profile(name, df) for name, df in tables.items())


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the line items by tenant and quote, and return each row with its file number."""
    tables = alter.alter_tables(Snapshot(spark, data_dir).open_store(), [INDEX_QUOTES])
    return alter.with_file_number(tables[ITEMS])


def add_second_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the line items by tenant, add a product index, and return rows with file numbers."""
    store = Snapshot(spark, data_dir).open_store()
    for column in (LINE_ITEMS.tenant_column, "uvli_sku"):
        alter.alter_tables(store, [CreateIndex(ITEMS, [column])])
    return alter.with_file_number(store.read(ITEMS))


def replace_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed's rows, simulating an older source schema with two fewer columns."""
    store = Snapshot(spark, data_dir).open_store()
    upserts_df = store.read(LINE_ITEM_CHANGES).filter("change_op <> 'delete'")
    source_df = upserts_df.drop("uvli_term", "uvli_mdpi_disable_rounding")
    key = LINE_ITEMS.key
    matched_keys_df = keyed.shared_keys(store.read(ITEMS, source_df), source_df, key)

    def upsert(target_df: DataFrame) -> DataFrame:
        return keyed.replace_into(
            target_df, source_df, key, ["change_seq"], matched_keys_df
        )

    with store.draft() as draft:
        draft.rewrite(ITEMS, upsert, source_df)
    return keyed.with_upsert_origin(store.read(ITEMS), source_df, matched_keys_df, key)


def apply_table_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate, update and read back a table of quote totals, and drop a scratch table."""
    totals_table = "uvqt_quote_totals"
    schema_ddl = """
        region string, uvli_cfac_id bigint, uvli_quote_id bigint, line_count bigint,
        total_price decimal(24,2), needs_review boolean"""
    totals_query = """
        SELECT region, uvli_cfac_id, uvli_quote_id,
               count(*) AS line_count, sum(uvli_price) AS total_price
        FROM uvli_line_items WHERE uvli_quote_id IS NOT NULL GROUP BY ALL"""
    steps = [
        CreateTable(totals_table, schema_ddl, defaults={"needs_review": False}),
        InsertRows(totals_table, totals_query),
        UpdateRows(totals_table, {"needs_review": "true"}, where="total_price <= 0"),
        DropTable("cftm_scratch_rows", if_exists=True),
    ]
    store = Snapshot(spark, data_dir).open_store()
    migrate.apply_steps(store, steps)
    return store.read(totals_table)


def migrate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two scripts on every region, and report each step and whether its script was recorded."""
    require_login = [
        UpdateRows(
            USERS.name, {"cfus_login": "cfus_email"}, where="cfus_login IS NULL"
        ),
        RequireColumn(USERS.name, "cfus_login"),
        DropColumn(USERS.name, "cfus_name"),
    ]
    add_price_flag = [
        ADD_PRICE_FLAG,
        UpdateRows(
            ITEMS, {"uvli_include_positive_price": "true"}, where="uvli_price > 0"
        ),
        INDEX_QUOTES,
    ]
    scripts = [
        Script("require_login.sql", require_login),
        Script("add_price_flag.sql", add_price_flag),
    ]
    runs = migrate.run_scripts(
        Snapshot(spark, data_dir).open_store(), scripts, REGIONS, RUN_TIME
    )
    return migrate.step_report(spark, runs).withColumn(
        "step_no", F.col("step_no").cast("int")
    )


def migrate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a price migration on the production regions, resume it for all, and read the result."""
    raise_prices = [
        RetypeColumn(ITEMS, "uvli_price", "decimal(15,2)"),
        UpdateRows(ITEMS, {"uvli_price": "uvli_price + 1.00"}),
    ]
    fill_quantity = [
        UpdateRows(ITEMS, {"uvli_quantity": "1"}, where="uvli_quantity IS NULL")
    ]
    scripts = [
        Script("raise_prices.sql", raise_prices),
        Script("fill_quantity.sql", fill_quantity),
    ]
    store = Snapshot(spark, data_dir).open_store()
    migrate.run_scripts(store, scripts, PRODUCTION_REGIONS, RUN_TIME, once=True)
    reopened_store = TableStore(spark, store.folder.uri)
    migrate.run_scripts(reopened_store, scripts, REGIONS, RUN_TIME, once=True)
    return reopened_store.read(ITEMS).selectExpr(
        *LINE_ITEMS.key,
        "uvli_quantity",
        "CAST(uvli_price AS decimal(15,2)) AS uvli_price",
    )


def run_free_form_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined scripts in ``migration_steps`` on their regions and report each step."""
    store = Snapshot(spark, data_dir).open_store()
    return run_step_table(store, store.read(MIGRATION_STEPS), REGIONS, RUN_TIME).drop(
        "reason"
    )


def preview_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run six steps, reporting their impact in each region and which of them would fail."""
    steps = [
        UpdateRows(ITEMS, {"uvli_price": "0"}, where="uvli_price < 0"),
        RequireColumn(ITEMS, "uvli_sku"),
        RetypeColumn(ITEMS, "uvli_term", "int"),
        DropColumn(ITEMS, "uvli_margin"),
        CreateTable(
            "cxya_trial_plans", "region string, cxya_cfac_id bigint, cxya_plan string"
        ),
        DropTable("uvrn_release_notes"),
    ]
    return preview(Snapshot(spark, data_dir).open_store().current(), steps)


def check_ddl_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested migration statement against the catalog of its target regions."""
    snapshot = Snapshot(spark, data_dir)
    statements_df = ledger.validate_statements(
        snapshot.read(REQUESTS), snapshot.read(CATALOG)
    )
    return ledger.with_reached(statements_df).select(
        "request_id", "region", "step_no", "script_name", "verb", "status", "reached"
    )


def record_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the scripts of all successful migration requests and return the updated ledger."""
    snapshot = Snapshot(spark, data_dir)
    statements_df = ledger.validate_statements(
        snapshot.read(REQUESTS), snapshot.read(CATALOG)
    )
    applied_df = materialize(ledger.applied_scripts(statements_df), "applied")
    with snapshot.open_store().draft() as draft:
        migrate.record_applied(draft, applied_df)
    ledger_df = ledger.record_scripts(snapshot.side_tables(SCHEMA_CHANGES), applied_df)
    return ledger_df.select("region", "script_name", "last_applied", "runs", "is_new")


def migration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts that have been applied in some regions but not in others."""
    return ledger.find_migration_drift(
        Snapshot(spark, data_dir).side_tables(SCHEMA_CHANGES)
    )


def changed_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line items and tenants changed per day, to find a low-traffic migration window."""
    return changes.daily_churn(
        Snapshot(spark, data_dir).read(LINE_ITEM_CHANGES), LINE_ITEMS
    )
