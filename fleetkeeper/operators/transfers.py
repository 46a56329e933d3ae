"""Validate transfer requests and convert the accepted ones into moves.

A *move* is an accepted request: ``request_id``, ``account_name``, source ``region`` and
``src_id``, ``dst_region`` and ``dst_id``, whether the tenant ``is_new`` there, and the flags
``keep_id``, ``retire`` and ``mask``. A later lookup at the source adds ``tenant_guid``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match, is_flag_set
from fleetkeeper.functions.times import time_literal
from fleetkeeper.model import KEEP_ID_JOB, REGIONS, TENANT_GUID, TRANSFER_JOBS
from fleetkeeper.operators.catalog import catalog_diff, catalog_parity
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.ordered import with_position
from fleetkeeper.operators.tenants import lookup_tenants_by_name

MOVE_COLUMNS = [
    "request_id",
    "account_name",
    "region",
    "dst_region",
    "src_id",
    "dst_id",
    "is_new",
    "keep_id",
    "retire",
    "mask",
]

# Audit logger names and message templates. Existing logs use this spelling, so readers rely on it.
REKEY_LOGGER = "ACCOUNT TRANSFER"
REKEY_AUDIT = "Account %s, old_cfac_id=%s transfered from %s to %s as new_cfac_id=%s"
KEEP_ID_LOGGER = "TRANSFER ACCOUNT"
KEEP_ID_SOURCE_AUDIT = "Account %s, cfac_id=%s transfered to %s"
KEEP_ID_DESTINATION_AUDIT = "Account %s, cfac_id=%s transfered from %s"

_ROUTE = {"region": "src_region", "dst_region": "dst_region"}


def transfer_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("job_name").isin(*TRANSFER_JOBS))


def requested_tenants(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the source tenants named in any transfer request, valid or not."""
    return lookup_tenants_by_name(transfer_requests(requests), registry)


def validate_distinct_requests(
    requests: DataFrame,
    registry: DataFrame,
    catalog: DataFrame,
    regions: Sequence[str] = REGIONS,
) -> DataFrame:
    """Deduplicate requests, keeping the lowest ``request_id``, and assign each a ``status``.

    Requests that differ only in their id are duplicates. The number of distinct requests per
    account name or tenant id is bounded (routes times flag combinations), so the window partitions
    used to detect conflicting requests stay small no matter how often a request is repeated.
    """
    normalized = _normalize_requests(requests, regions)
    request_key = [name for name in normalized.columns if name != "request_id"]
    distinct_requests = normalized.groupBy(request_key).agg(
        F.min("request_id").alias("request_id")
    )
    # The catalog grows with the schema, not with the data, so coalesce it to avoid two shuffles.
    parity = catalog_parity(catalog.coalesce(1), regions)
    enriched = lookup(_with_registry(distinct_requests, registry), parity, _ROUTE)
    rejection_reason = first_match(
        {
            "bad_flag": "bad_flag",
            "bad_region": "region IS NULL OR dst_region IS NULL OR region = dst_region",
            "missing_on_source": "src_id IS NULL",
            "exists_on_destination": "held_id IS NOT NULL AND NOT rewrite",
            "nothing_to_rewrite": "held_id IS NULL AND rewrite",
            "catalog_mismatch": "blocked OR source_only > 0",
            "id_conflict": "src_names > 1 OR dst_names > if(is_new, 0, 1) OR held_id <> dst_id",
            "dry_run": "dry_run",
        }
    )
    min_valid_id = F.expr("min(if(refusal IS NULL, request_id, NULL))")
    # A request that doesn't reserve a specific id conflicts only with those for the same account.
    conflict_key = F.expr("if(keep_id AND refusal IS NULL, NULL, array(account_name))")
    first_request_id = F.least(
        min_valid_id.over(Window.partitionBy("account_name")),
        min_valid_id.over(Window.partitionBy("dst_region", "src_id", conflict_key)),
    )
    dedup_status = F.when(
        F.col("request_id") > first_request_id, "duplicate"
    ).otherwise("ok")
    return (
        enriched.withColumn("refusal", rejection_reason)
        .withColumn("status", F.coalesce("refusal", dedup_status))
        .select(*request_key, "request_id", "src_id", "dst_id", "is_new", "status")
    )


def reject_schema_mismatches(
    validated: DataFrame, missing: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Reject previously accepted requests on routes with ``missing`` columns, and list those."""
    columns = F.lit(None).cast("string")
    for source, destination, names in missing:
        on_route = (F.col("region") == source) & (F.col("dst_region") == destination)
        columns = F.when(on_route & (F.col("status") == "ok"), names).otherwise(columns)
    status = F.expr("if(missing_columns IS NULL, status, 'schema_mismatch')")
    return validated.withColumn("missing_columns", columns).withColumn("status", status)


def resolve_request_statuses(
    requests: DataFrame, validated: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Return one ``status`` per transfer request, given `validate_distinct_requests` output."""
    normalized = _normalize_requests(requests, regions).distinct()
    request_key = [name for name in normalized.columns if name != "request_id"]
    detail_columns = [name for name in validated.columns if name == "missing_columns"]
    statuses = validated.selectExpr(
        *request_key, "request_id AS first_id", "status", *detail_columns
    )
    is_duplicate = "status IN ('ok', 'schema_mismatch') AND request_id > first_id"
    return lookup(normalized, statuses, request_key, "inner").selectExpr(
        "request_id",
        "job_name",
        "account_name",
        f"if({is_duplicate}, 'duplicate', status) AS status",
        *(f"if({is_duplicate}, NULL, {name}) AS {name}" for name in detail_columns),
    )


def mismatched_tables(
    validated: DataFrame, catalog: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Return the differing tables on each route with a request rejected for a catalog mismatch."""
    routes = (
        validated.filter("status = 'catalog_mismatch'")
        .select("region", "dst_region")
        .distinct()
    )
    return lookup(routes, catalog_diff(catalog, regions), _ROUTE, "inner")


def accepted_moves(validated: DataFrame) -> DataFrame:
    """Return accepted requests as moves. ``dst_id`` is null where `allocate_ids` must assign it."""
    return validated.filter("status = 'ok'").select(*MOVE_COLUMNS)


def allocate_ids(moves: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill each null ``dst_id`` with the destination's maximum id plus the account name's rank.

    The maximum includes ids reserved by ``keep_id`` moves.
    """
    flagged = moves.withColumn("_waiting", F.col("dst_id").isNull())
    ranked = with_position(
        flagged, ["dst_region", "_waiting"], ["account_name"], "_rank"
    )
    reserved_ids = moves.filter("keep_id").select("dst_region", "dst_id")
    used_ids = registry.select("region", "partition_id").union(reserved_ids)
    max_ids = used_ids.groupBy("region").agg(F.max("partition_id").alias("_highest"))
    return (
        lookup(ranked, max_ids, {"dst_region": "region"})
        .withColumn(
            "dst_id", F.expr("if(_waiting, coalesce(_highest, 0) + _rank, dst_id)")
        )
        .select(*moves.columns)
    )


def source_tenants(moves: DataFrame, *extra_columns: str) -> DataFrame:
    guid = {TENANT_GUID} & {*moves.columns}
    return moves.selectExpr(
        "request_id", "region", "src_id AS tenant_id", *guid, *extra_columns
    )


def destination_tenants(moves: DataFrame) -> DataFrame:
    guid = {TENANT_GUID} & {*moves.columns}
    return moves.selectExpr(
        "request_id", "dst_region AS region", "dst_id AS tenant_id", *guid
    )


def with_destination_state(moves: DataFrame, registry: DataFrame) -> DataFrame:
    """Flag whether a move's name and id are ``paired`` at its destination, or both ``free``."""
    ids = registry.selectExpr("region", "account_name", "partition_id AS _held_id")
    used_ids = registry.selectExpr(
        "region", "partition_id", "true AS _taken"
    ).distinct()
    moves = lookup(moves, ids, {"dst_region": "region", "account_name": "account_name"})
    return lookup(
        moves, used_ids, {"dst_region": "region", "dst_id": "partition_id"}
    ).selectExpr(
        "* EXCEPT (_held_id, _taken)",
        "(_held_id = dst_id) IS TRUE AS paired",
        "_held_id IS NULL AND _taken IS NULL AS free",
    )


def build_registry_entries(moves: DataFrame) -> DataFrame:
    """Build destination registry rows for new tenants and those to be marked ``transferred``."""
    return moves.filter("is_new OR keep_id").selectExpr(
        "account_name",
        "dst_region AS region",
        "dst_id AS partition_id",
        "keep_id AS transferred",
    )


def build_audit_rows(moves: DataFrame, run_time: datetime) -> DataFrame:
    """Build two audit log rows per move: one for the source and one for the destination."""
    keep_id = F.col("keep_id")
    rekey_message = F.format_string(
        REKEY_AUDIT, "account_name", "src_id", "region", "dst_region", "dst_id"
    )

    def build_entry(
        side: str, region_column: str, template: str, other_region_column: str
    ):
        keep_id_message = F.format_string(
            template, "account_name", "src_id", other_region_column
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.col(region_column).alias("region"),
            F.when(keep_id, KEEP_ID_LOGGER).otherwise(REKEY_LOGGER).alias("logger"),
            time_literal(run_time).alias("msg_date"),
            F.when(keep_id, keep_id_message).otherwise(rekey_message).alias("log_msg"),
        )

    entries = F.array(
        build_entry("source", "region", KEEP_ID_SOURCE_AUDIT, "dst_region"),
        build_entry("destination", "dst_region", KEEP_ID_DESTINATION_AUDIT, "region"),
    )
    return moves.select("request_id", F.inline(entries))


def _normalize_requests(requests: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Parse the manually entered flags of transfer requests and set unknown regions to null."""
    known_regions = (
        F.when(F.col(name).isin(*regions), F.col(name)).alias(name) for name in _ROUTE
    )
    return transfer_requests(requests).select(
        "request_id",
        "job_name",
        "account_name",
        *known_regions,
        F.expr(f"job_name = '{KEEP_ID_JOB}' AS keep_id"),
        F.expr("(disable_on_source IN ('', 'Y', 'y', 'N', 'n')) IS FALSE AS bad_flag"),
        is_flag_set("disable_on_source").alias("retire"),
        is_flag_set("rewrite_in_destination").alias("rewrite"),
        is_flag_set("impersonate_emails").alias("mask"),
        is_flag_set("dry_run").alias("dry_run"),
    )


def _with_registry(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the account's id in both regions, and the number of accounts per id used by the move."""

    def with_tenant_id(rows: DataFrame, region_column: str, alias: str) -> DataFrame:
        ids = registry.selectExpr("region", "account_name", f"partition_id AS {alias}")
        return lookup(
            rows, ids, {region_column: "region", "account_name": "account_name"}
        )

    def with_name_count(
        rows: DataFrame, region_column: str, id_column: str, alias: str
    ) -> DataFrame:
        counts = registry.groupBy("region", "partition_id").agg(
            F.expr(f"count(*) AS {alias}")
        )
        return lookup(
            rows, counts, {region_column: "region", id_column: "partition_id"}
        )

    rows = with_tenant_id(
        with_tenant_id(requests, "region", "src_id"), "dst_region", "held_id"
    )
    rows = rows.selectExpr(
        "*", "if(keep_id, src_id, held_id) AS dst_id", "held_id IS NULL AS is_new"
    )
    rows = with_name_count(rows, "region", "src_id", "src_names")
    return with_name_count(rows, "dst_region", "dst_id", "dst_names")
