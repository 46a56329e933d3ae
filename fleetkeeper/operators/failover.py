"""Parse proxy topology events and plan failovers for failed primaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match, null_if_empty
from fleetkeeper.functions.status import node_host, extract_node_hosts
from fleetkeeper.functions.times import TIME_PATTERN, DATE_PATTERN, extract_timestamp
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.operators.health import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    database_hosts,
    lag_readings,
)
from fleetkeeper.operators.logs import LINE_ORDER, filter_log_lines
from fleetkeeper.operators.ordered import Series, with_neighbours

# The arguments that a proxy passes to the hook, and the event that reports a failed primary.
HOOK_ARGUMENTS = ("initiator", "event", "live_nodes", "slave_list")
PRIMARY_DOWN_EVENT = "master_down"

EVIDENCE_MINUTES = 10

_VALID_CALL = rf"\A({DATE_PATTERN} {TIME_PATTERN}) (?: *+(?:{'|'.join(HOOK_ARGUMENTS)})=[^ ]*+)*+ *+\z"


def topology_events(log_lines: DataFrame) -> DataFrame:
    """Deduplicate the proxy hook log lines and parse each one into an event."""
    return parse_hook_calls(filter_log_lines(log_lines, "hook").distinct())


def parse_hook_calls(lines: DataFrame) -> DataFrame:
    """Parse each call's arguments. Invalid calls keep ``line_text`` but have no parsed values."""

    def extract_argument(name: str) -> Column:
        last_value = F.regexp_extract("line_text", rf"(?s)\A.* {name}=([^ ]*)", 1)
        return F.when(F.col("valid"), last_value)

    return (
        lines.withColumn("ts", extract_timestamp("line_text", _VALID_CALL))
        .selectExpr("source", "line_no", "line_text", "ts IS NOT NULL AS valid", "ts")
        .withColumns(
            {
                "event_name": null_if_empty(extract_argument("event")),
                "initiator": null_if_empty(node_host(extract_argument("initiator"))),
                "live_nodes": extract_node_hosts(extract_argument("live_nodes")),
                "replica_nodes": extract_node_hosts(extract_argument("slave_list")),
            }
        )
    )


def with_candidates(hosts: DataFrame) -> DataFrame:
    """Join each host to its cluster's ``first`` and ``second`` database hosts, in list order."""
    # Spark applies the rank limit in each task before the shuffle, so large clusters are safe.
    rank = F.row_number().over(
        Window.partitionBy("cluster_name").orderBy("list_pos", "host")
    )
    candidates = (
        database_hosts(hosts)
        .withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("cluster_name")
        .agg(
            F.expr("max(if(place = 1, host, NULL)) AS first"),
            F.expr("max(if(place = 2, host, NULL)) AS second"),
        )
    )
    return lookup(hosts, candidates, ["cluster_name"])


def with_new_primary(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``new_primary`` to promote for each event, or null if no action is needed.

    ``candidates`` comes from `with_candidates`. The second candidate is promoted if the first
    fails, and the first is promoted if any other host fails.
    """
    successors = database_hosts(candidates).selectExpr(
        "host AS initiator",
        f"'{PRIMARY_DOWN_EVENT}' AS event_name",
        "cluster_name",
        "if(host = first, second, first) AS new_primary",
    )
    return lookup(events, successors, ["initiator", "event_name"])


def filter_failovers(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the events that trigger a promotion."""
    return with_new_primary(events, candidates).filter("new_primary IS NOT NULL")


def failover_actions(promotions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Expand each failover into one row per action.

    The actions promote one host, repoint the non-candidate replicas and reroute the proxy.
    """
    # Every failover needs promote and reroute, so emit them once per cluster, on its first host.
    actions = database_hosts(candidates).selectExpr(
        "cluster_name",
        "host",
        """explode(CASE host WHEN first THEN array('promote', 'reroute')
                             WHEN second THEN array()
                             ELSE array('repoint') END) AS action""",
    )
    return (
        lookup(promotions, actions, ["cluster_name"], "inner")
        .filter("action <> 'repoint' OR host <> initiator")
        .withColumn("live_hosts", F.array_remove(F.split("live_nodes", ","), ""))
        .selectExpr(
            "source",
            "line_no",
            "action",
            "decode(action, 'promote', new_primary, 'reroute', source, host) AS target",
            "ts",
            "initiator",
            "new_primary",
            "array_contains(live_hosts, new_primary) AS candidate_live",
        )
    )


def floating_name_history(promotions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the target of each proxy's floating hostname before and after each of its failovers.

    The hostname starts at the first candidate and moves only when its target fails, so it always
    points to one of the two candidates. After either fails it points to the other, regardless of
    prior state, so looking up the last such failure replaces a sequential replay of the events.
    """
    failovers = lookup(
        promotions, candidates.select("host", "first", "second"), {"source": "host"}
    )
    events = failovers.selectExpr(
        "source",
        "line_no",
        "ts",
        "initiator",
        "new_primary",
        "first",
        "if(initiator IN (first, second), new_primary, NULL) AS settles_on",
    )
    return (
        with_neighbours(events, LINE_ORDER, before={"settled_on": F.col("settles_on")})
        .withColumn("holder_before", F.coalesce("settled_on", "first"))
        .selectExpr(
            "* EXCEPT (first, settles_on, settled_on)",
            "coalesce(settles_on, holder_before) AS holder_after",
            "holder_before <=> initiator AS moved",
        )
    )


def lag_exposure(
    promotions: DataFrame,
    probes: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each promoted host's replication lag at the time of the failover.

    Uses the host's latest lag reading within `EVIDENCE_MINUTES` before the event.
    """
    promoted_hosts = promotions.selectExpr("new_primary AS host").distinct()
    readings = lookup(
        lag_readings(probes), promoted_hosts, ["host"], "inner"
    ).selectExpr(
        "host AS new_primary",
        "probed_at AS ts",
        "false AS is_event",
        "probe_id",
        "lag_s",
    )
    events = promotions.selectExpr(
        "source", "line_no", "ts", "new_primary", "true AS is_event"
    )
    timeline = with_neighbours(
        union_all([events, readings]).distinct(),
        Series.by_time(["new_primary"], "ts", "is_event", "probe_id"),
        before={"reading": F.expr("if(is_event, NULL, struct(ts, probe_id, lag_s))")},
    )
    exposure = first_match(
        {
            "unknown": "lag_s IS NULL",
            "low": f"lag_s <= {thresholds.restore_at_lag_s}",
            "high": f"lag_s >= {thresholds.relax_at_lag_s}",
        },
        otherwise="medium",
    )
    recent_reading = F.expr(
        f"if(reading.ts >= ts - INTERVAL {EVIDENCE_MINUTES} MINUTES, reading, NULL)"
    )
    return (
        timeline.filter("is_event")
        .withColumn("reading", recent_reading)
        .select(
            "source",
            "line_no",
            "ts",
            "new_primary",
            "reading.probe_id",
            "reading.lag_s",
        )
        .withColumn("exposure", exposure)
    )
