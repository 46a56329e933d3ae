"""Replication topology inferred from host probes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match
from fleetkeeper.model import DATABASE_ROLES
from fleetkeeper.operators.chains import traverse_chains
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.health import THREADS_RUNNING, database_hosts, with_status
from fleetkeeper.operators.keyed import latest_per_key

_PROBE_ORDER = ["probed_at", "probe_id"]


def observed_roles(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Infer each database host's role from its latest probe. A host with replicas is a primary."""
    role = first_match(
        {
            "unknown": "probed_at IS NULL",
            "unreachable": "NOT port_open",
            "primary": "replica_count > 0",
        },
        otherwise="replica",
    )
    return (
        _hosts_with_latest_probe(probes, hosts)
        .withColumn("observed_role", role)
        .selectExpr(
            "host",
            "cluster_name",
            "declared_role",
            "probed_at",
            "if(port_open, replica_count, NULL) AS replica_count",
            "observed_role",
            "observed_role = declared_role AS as_declared",
        )
    )


def select_endpoints(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Select the write and read endpoints for each cluster.

    Writes go to the first responsive host with replicas, and reads to the first without.
    A single-host cluster uses that host for both.
    """

    def first_host_expr(condition: str) -> str:
        matching_host = f"min(if(answered AND {condition}, place, NULL)).host"
        return f"if(count(*) = 1, min(if(answered, host, NULL)), {matching_host})"

    return (
        _hosts_with_latest_probe(probes, hosts)
        .withColumn("place", F.struct("list_pos", "host"))
        .groupBy("cluster_name")
        .agg(
            F.expr(f"{first_host_expr('replica_count > 0')} AS write_host"),
            F.expr(f"{first_host_expr('replica_count = 0')} AS read_host"),
            F.expr("count_if(answered AND replica_count > 0) AS primaries"),
        )
    )


def select_region_endpoints(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Select the endpoints of each region's first writable cluster, preferring replicated ones.

    Both endpoints come from the same cluster, since no other cluster receives its writes.
    """
    clusters = hosts.filter(F.col("declared_role").isin(*DATABASE_ROLES))
    endpoints = select_endpoints(probes, hosts).join(
        clusters.select("region", "cluster_name").distinct(), "cluster_name"
    )
    sort_key = "struct(primaries = 0, cluster_name, write_host, read_host)"
    candidate = f"if(write_host IS NULL, NULL, {sort_key})"
    return (
        endpoints.groupBy("region")
        .agg(
            F.expr(f"min({candidate}) AS chosen"), F.expr("sum(primaries) AS primaries")
        )
        .select("region", "chosen.write_host", "chosen.read_host", "primaries")
    )


def detect_role_drift(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Find sweeps where a cluster had no writer, multiple writers, or one declared as a replica.

    A writer has replicas but no upstream, which excludes relays. Single-host clusters are skipped.
    """
    members = database_hosts(hosts)
    replicated_clusters = members.groupBy("cluster_name").count().filter("count > 1")
    members = lookup(members, replicated_clusters, ["cluster_name"], "left_semi")
    is_writer = "port_open AND replica_count > 0 AND upstream_host IS NULL AS writes"
    finding = first_match(
        {
            "no_writer": "writers = 0",
            "split_brain": "writers > 1",
            "undeclared_writer": "first.declared_role = 'replica'",
        }
    )
    return (
        lookup(_latest_in_sweep(probes, members, is_writer), members, ["host"], "inner")
        .groupBy("sweep_id", "cluster_name")
        .agg(
            F.expr("min(probed_at) AS swept_at"),
            F.expr("count_if(writes) AS writers"),
            F.expr(
                "min(if(writes, struct(list_pos, host, declared_role), NULL)) AS first"
            ),
        )
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "sweep_id",
            "cluster_name",
            "swept_at",
            "finding",
            "writers",
            "first.host AS first_writer",
        )
    )


def replication_roots(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Traverse each reachable host's upstream chain within a sweep and sum the replication lag."""
    latest = _latest_in_sweep(
        probes, database_hosts(hosts), "port_open", "upstream_host", "lag_s"
    )
    edges = latest.filter("port_open").selectExpr(
        "sweep_id", "host AS node", "upstream_host AS next", "lag_s AS weight"
    )
    return traverse_chains(edges, ["sweep_id"]).selectExpr(
        "sweep_id",
        "node AS host",
        "outcome",
        "reached AS end_host",
        "CAST(hops AS int) AS hops",
        "total AS total_lag_s",
    )


def repair_plan(stops: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each stopped replica's previous upstream and its repair outcome at the next probe."""
    adjacent_probes = (
        lookup(
            with_status(probes), stops.select("host", "stopped_at"), ["host"], "inner"
        )
        .selectExpr("*", f"port_open AND {THREADS_RUNNING} AS running")
        .withColumn("probe", F.struct(*_PROBE_ORDER, "upstream_host", "running"))
        .groupBy("host")
        .agg(
            F.expr(
                "max(if(port_open AND probed_at <= stopped_at, probe, NULL)) AS earlier"
            ),
            F.expr("min(if(probed_at > stopped_at, probe, NULL)) AS later"),
        )
    )
    outcome = first_match(
        {
            "not_a_replica": "earlier.upstream_host IS NULL",
            "no_position": "log_file IS NULL OR log_pos IS NULL",
            "unverified": "later IS NULL",
            "fixed": "later.running",
        },
        otherwise="not_fixed",
    )
    return stops.join(adjacent_probes, "host", "left").select(
        "host",
        "stopped_at",
        "log_file",
        "log_pos",
        "earlier.upstream_host",
        F.col("later.probed_at").alias("checked_at"),
        outcome.alias("outcome"),
    )


def _hosts_with_latest_probe(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    statuses = with_status(probes).selectExpr(
        "host",
        *_PROBE_ORDER,
        "port_open",
        "replica_count",
        "port_open AND replica_hosts IS NOT NULL AS answered",
    )
    return database_hosts(hosts).join(
        latest_per_key(statuses, ["host"], _PROBE_ORDER), "host", "left"
    )


def _latest_in_sweep(probes: DataFrame, hosts: DataFrame, *exprs: str) -> DataFrame:
    """Select ``exprs`` from the latest probe of each given host in each sweep."""
    host_probes = lookup(with_status(probes), hosts.select("host"), ["host"], "inner")
    rows = host_probes.selectExpr("sweep_id", "host", *_PROBE_ORDER, *exprs)
    return latest_per_key(rows, ["sweep_id", "host"], _PROBE_ORDER)
