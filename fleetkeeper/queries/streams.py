"""Streaming jobs, each run until it has processed all available data in the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetkeeper.model import HOSTS, LINE_ITEM_CHANGES, LINE_ITEMS, LOG_LINES, PROBES
from fleetkeeper.queries.migrations import ADD_PRICE_FLAG
from fleetkeeper.sources.snapshot import Snapshot
from fleetkeeper.streaming import logs, probes
from fleetkeeper.streaming.online_change import OnlineSchemaChange


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON alert per finding and chat channel."""
    snapshot = Snapshot(spark, data_dir)
    job = probes.AlertStream(snapshot.open_store(), snapshot.read(HOSTS))
    job.catch_up(snapshot.stream(PROBES))
    return job.store.read(probes.ALERTS)


def hysteresis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's flush-mode changes, ignoring late-arriving probes."""
    snapshot = Snapshot(spark, data_dir)
    job = probes.HysteresisStream(snapshot.open_store(), snapshot.read(HOSTS))
    job.catch_up(snapshot.stream(PROBES))
    job.close()
    return job.store.read(probes.MODE_CHANGES)


def host_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database host's latest status and the times it was last up and last down."""
    snapshot = Snapshot(spark, data_dir)
    job = probes.HostStateStream(snapshot.open_store(), snapshot.read(HOSTS))
    job.catch_up(snapshot.stream(PROBES))
    return job.store.read(probes.HOST_STATES)


def failover_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replicas to promote and repoint, and the proxy to reroute, per failed primary."""
    snapshot = Snapshot(spark, data_dir)
    job = logs.FailoverStream(snapshot.open_store(), snapshot.read(HOSTS))
    job.catch_up(snapshot.stream(LOG_LINES))
    return job.store.read(logs.FAILOVER_DECISIONS)


def monitor_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines, runs, warnings and errors per monitor and hour."""
    snapshot = Snapshot(spark, data_dir)
    job = logs.MonitorLogStream(snapshot.open_store())
    job.catch_up(snapshot.stream(LOG_LINES))
    return job.store.read(logs.HOURLY_COUNTS)


def stuck_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitor runs that were slow, were superseded by the next run, or are still open."""
    snapshot = Snapshot(spark, data_dir)
    job = logs.StuckRunStream(snapshot.open_store())
    job.catch_up(snapshot.stream(LOG_LINES))
    return job.store.read(logs.STUCK_RUNS)


def catch_up_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed to a line item shadow table and return its changed rows and tombstones."""
    snapshot = Snapshot(spark, data_dir)
    job = OnlineSchemaChange(snapshot.open_store(), LINE_ITEMS, [ADD_PRICE_FLAG])
    job.begin()
    job.catch_up(snapshot.stream(LINE_ITEM_CHANGES))
    return job.changed_rows()
