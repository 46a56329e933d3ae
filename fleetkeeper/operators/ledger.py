"""Validate migration requests against the catalog and maintain the ledger of applied scripts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match
from fleetkeeper.model import (
    ALL_PRODUCTION,
    SCHEMA_CHANGES,
    MANAGER_SCHEMA,
    PRODUCTION_REGIONS,
    REGIONS,
)
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.operators.keyed import with_unused_ids

SCRIPT_SUFFIX = ".sql"
KINDS_REQUIRING_TABLE = ("drop_table", "alter_table", "create_index")

_RUN_KEY = ["request_id", "region"]


def validate_statements(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a validation ``status`` per statement and target region of ``migrate`` requests."""
    region = F.col("region")
    target_regions = F.when(
        region == ALL_PRODUCTION, F.lit(list(PRODUCTION_REGIONS))
    ).when(region.isin(*REGIONS), F.array(region))
    statements = (
        requests.filter("job_name = 'migrate'")
        .select("request_id", "requested_at", "dry_run", "region", "ddl_steps")
        .distinct()
        .withColumn("region", F.explode(target_regions))
        .selectExpr("*", "posexplode(ddl_steps) AS (position, step)")
        .selectExpr(
            *_RUN_KEY, "requested_at", "dry_run", "position + 1 AS step_no", "step.*"
        )
    )
    status = first_match(
        {
            "not_sql": f"script_name IS NULL OR NOT endswith(script_name, '{SCRIPT_SUFFIX}')",
            "table_exists": "verb = 'create_table' AND listed",
            "missing_table": F.col("verb").isin(*KINDS_REQUIRING_TABLE)
            & F.col("listed").isNull(),
        },
        otherwise="ok",
    )
    tables = catalog.selectExpr(*TABLE_ID, "true AS listed")
    return (
        lookup(statements, tables, TABLE_ID).withColumn("status", status).drop("listed")
    )


def with_reached(statements: DataFrame) -> DataFrame:
    """Add a ``reached`` flag, which is false for statements after their run's first failure."""
    stops = statements.groupBy(_RUN_KEY).agg(
        F.expr("min(if(status = 'ok', NULL, step_no)) AS stop_no")
    )
    reached = F.expr("stop_no IS NULL OR step_no <= stop_no")
    return (
        lookup(statements, stops, _RUN_KEY)
        .withColumn("reached", reached)
        .drop("stop_no")
    )


def applied_scripts(statements: DataFrame) -> DataFrame:
    """Return the applied time per request, region and script, excluding dry and failed runs."""
    non_dry_run = statements.filter("dry_run = 'No'")
    failed_runs = non_dry_run.filter("status <> 'ok'").select(_RUN_KEY).distinct()
    return (
        lookup(non_dry_run, failed_runs, _RUN_KEY, "left_anti")
        .selectExpr(*_RUN_KEY, "script_name", "requested_at AS last_applied")
        .distinct()
    )


def record_scripts(ledger: DataFrame, applied: DataFrame) -> DataFrame:
    """Upsert applied scripts into the ledger by region and script, adding ``runs`` and ``is_new``.

    ``last_applied`` never decreases, so late or duplicate updates are safe.
    """
    entries = union_all(
        [
            ledger.filter("script_name IS NOT NULL").select(
                "region", "script_name", "last_applied", "row_id"
            ),
            applied.select("region", "script_name", "last_applied"),
        ]
    )
    merged = entries.groupBy("region", "script_name").agg(
        F.expr("max(last_applied) AS last_applied"),
        F.expr("count_if(row_id IS NULL) AS runs"),
        F.expr("min(row_id) AS old_id"),
    )
    return with_unused_ids(merged, ledger, "row_id", ["script_name"]).selectExpr(
        "* EXCEPT (old_id, row_id)",
        "old_id IS NULL AS is_new",
        "coalesce(old_id, row_id) AS row_id",
        f"'{MANAGER_SCHEMA}' AS schema_name",
        f"'{SCHEMA_CHANGES}' AS table_name",
    )


def find_migration_drift(
    ledger: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Find scripts applied in only some regions, with one row per ``missing_in`` region."""
    missing_regions = F.array_except(F.lit(list(regions)), "regions")
    return (
        ledger.filter(F.col("script_name").isNotNull() & F.col("region").isin(*regions))
        .groupBy("script_name")
        .agg(
            F.expr("collect_set(region) AS regions"),
            F.expr("min(last_applied) AS first_applied"),
            F.expr("max(last_applied) AS last_applied"),
        )
        .select(
            "script_name",
            F.explode(missing_regions).alias("missing_in"),
            F.expr("CAST(size(regions) AS bigint) AS applied_regions"),
            "first_applied",
            "last_applied",
        )
    )
