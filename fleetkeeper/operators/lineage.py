"""Trace tenant lineage through the audit log of re-keying transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.operators.chains import traverse_chains
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.keyed import latest_per_key
from fleetkeeper.operators.ordered import Series, with_neighbours
from fleetkeeper.operators.transfers import REKEY_AUDIT

_ID, _REGION = r"(\d{1,18})", "([^ ]+)"
MOVE_PATTERN = r"(?s)\A" + REKEY_AUDIT % (".*", _ID, _REGION, _REGION, _ID) + r"\z"


def parse_audited_moves(audit_log: DataFrame) -> DataFrame:
    """Parse re-keying transfers from the audit log, including duplicates."""
    src_id, src_region, dst_region, dst_id = (
        F.regexp_extract("log_msg", MOVE_PATTERN, group) for group in (1, 2, 3, 4)
    )
    is_valid_move = F.col("msg_date").isNotNull() & F.col("log_msg").rlike(MOVE_PATTERN)
    return audit_log.filter(is_valid_move).select(
        F.col("msg_date").alias("moved_at"),
        src_region.alias("src_region"),
        src_id.try_cast("bigint").alias("src_id"),
        dst_region.alias("dst_region"),
        dst_id.try_cast("bigint").alias("dst_id"),
    )


def trace_tenant_origins(registry: DataFrame, moves: DataFrame) -> DataFrame:
    """Find each registered tenant's original region and id by traversing its moves backwards."""
    paths = traverse_chains(_link_previous_moves(moves)).selectExpr(
        "node.dst_region AS region",
        "node.dst_id AS partition_id",
        "node.moved_at",
        "reached AS first_move",
        "hops",
    )
    latest_paths = latest_per_key(paths, ["region", "partition_id"], ["moved_at"])
    return lookup(registry, latest_paths, ["region", "partition_id"]).selectExpr(
        "region",
        "account_name",
        "partition_id",
        "coalesce(first_move.src_region, region) AS origin_region",
        "coalesce(first_move.src_id, partition_id) AS origin_id",
        "CAST(coalesce(hops + 1, 0) AS int) AS hops",
        "first_move.moved_at AS first_moved_at",
    )


def _link_previous_moves(moves: DataFrame) -> DataFrame:
    """Link each move to the latest strictly earlier move whose destination is its source."""
    inbound_moves = moves.groupBy("dst_region", "dst_id", "moved_at").agg(
        F.expr("min(struct(src_region, src_id, moved_at, dst_region, dst_id)) AS node")
    )
    events = inbound_moves.selectExpr(
        "node",
        "moved_at",
        """stack(2, false, node.src_region, node.src_id, true, dst_region, dst_id)
           AS (arrives, region, tenant_id)""",
    )
    # Outbound events sort first on timestamp ties, so they match only strictly earlier inbound ones.
    linked = with_neighbours(
        events,
        Series.by_time(["region", "tenant_id"], "moved_at", "arrives"),
        before={"next": F.expr("if(arrives, node, NULL)")},
    )
    return linked.filter("NOT arrives").selectExpr("node", "next", "1L AS weight")
