"""Replication health queries over probes and logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.functions.times import time_literal
from fleetkeeper.model import HOSTS, LOG_LINES, PROBES
from fleetkeeper.operators import alerts, failover, health, lag_models, logs, topology
from fleetkeeper.plans import lag_risk, monitor
from fleetkeeper.queries import RUN_TIME
from fleetkeeper.session import materialize, scratch_folder
from fleetkeeper.sources.snapshot import Snapshot

TRAINING_CUTOFF = datetime(2025, 1, 6)


def monitor_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor: write its log, alerts and mode changes, and summarize each sweep."""
    store = Snapshot(spark, data_dir).open_store()
    log_file = f"{scratch_folder(spark, 'logs')}/fleet/monitor.log"
    return monitor.run_monitor(store, store.read(PROBES), store.read(HOSTS), log_file)


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the thread states, lag and upstream host from each probe's status text."""
    probes_df = health.with_status(Snapshot(spark, data_dir).read(PROBES))
    return probes_df.select(
        "probe_id",
        "host",
        "probed_at",
        "io_running",
        "sql_running",
        "lag_s",
        "upstream_host",
    ).distinct()


def classify_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each database probe, adding its severity level and notification flag."""
    return health.with_severity(_load_classified_probes(spark, data_dir))


def lag_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database host's log-flush mode after each of its probes."""
    return health.with_flush_mode(_load_classified_probes(spark, data_dir)).drop("code")


def health_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's consecutive unhealthy probes into incidents, with time to recovery."""
    return health.group_incidents(_load_classified_probes(spark, data_dir))


def host_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability, replication failures, lag and relaxed flushing per host and day."""
    return health.daily_availability(_load_classified_probes(spark, data_dir))


def proxy_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closed proxy ports, flagging the first in each sweep."""
    return alerts.proxy_failures(*_read_probes_and_hosts(spark, data_dir))


def replica_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database host's attached replica count and its observed and declared roles."""
    return topology.observed_roles(*_read_probes_and_hosts(spark, data_dir))


def pick_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the writer and reader hosts for each cluster."""
    return topology.select_endpoints(*_read_probes_and_hosts(spark, data_dir))


def pick_region_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the writer and export hosts for jobs that specify only a region."""
    return topology.select_region_endpoints(*_read_probes_and_hosts(spark, data_dir))


def role_drift_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sweeps in which a cluster had no writer, multiple writers, or an undeclared writer."""
    return topology.detect_role_drift(*_read_probes_and_hosts(spark, data_dir))


def replication_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each host's replication chain per sweep, and the lag along the chain."""
    return topology.replication_roots(*_read_probes_and_hosts(spark, data_dir))


def read_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monitor's text log into typed rows."""
    return logs.parse_monitor_lines(
        logs.monitor_lines(_read_log_lines(spark, data_dir).distinct())
    )


def archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the monitor log into weekly folders and list each week with its expiry status."""
    snapshot = Snapshot(spark, data_dir)
    return monitor.rotate_log(snapshot.open_store(), snapshot.read(LOG_LINES), RUN_TIME)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each monitor run, or null if it never finished."""
    return logs.monitor_runs(logs.run_markers(_read_log_lines(spark, data_dir))).drop(
        "next_started_at"
    )


def last_stop_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log file and position at which each host's replication last stopped."""
    return logs.last_stop_positions(_read_log_lines(spark, data_dir))


def replica_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each stopped replica's restart position, upstream host, and whether it has resumed."""
    snapshot = Snapshot(spark, data_dir)
    stops_df = materialize(logs.last_stop_positions(snapshot.read(LOG_LINES)), "stops")
    with snapshot.open_store().draft() as draft:
        return draft.put(
            "replica_repair_plan", topology.repair_plan(stops_df, snapshot.read(PROBES))
        )


def read_topology_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the arguments that proxies passed to the failover hook into typed rows."""
    return failover.topology_events(_read_log_lines(spark, data_dir)).drop("line_text")


def failover_lag_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promoted host's replication lag just before each failover."""
    snapshot = Snapshot(spark, data_dir)
    events_df = failover.topology_events(snapshot.read(LOG_LINES))
    promotions_df = failover.filter_failovers(
        events_df, failover.with_candidates(snapshot.read(HOSTS))
    )
    return failover.lag_exposure(promotions_df, snapshot.read(PROBES))


def floating_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target of each proxy's floating hostname before and after each failover."""
    snapshot = Snapshot(spark, data_dir)
    candidates_df = failover.with_candidates(snapshot.read(HOSTS))
    promotions_df = failover.filter_failovers(
        failover.topology_events(snapshot.read(LOG_LINES)), candidates_df
    )
    return failover.floating_name_history(promotions_df, candidates_df)


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly replication lag percentiles per region."""
    return lag_models.weekly_percentiles(_load_lag_samples(spark, data_dir))


def lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear model per host that predicts its next lag from its current lag."""
    samples_df = _load_lag_samples(spark, data_dir)
    with Snapshot(spark, data_dir).open_store().draft() as draft:
        return draft.put("lag_lines", lag_models.fit_lag_lines(samples_df))


def lag_breach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of next-probe lag breach probability up to the cutoff; score later probes."""
    features_df = lag_models.build_breach_features(_load_lag_samples(spark, data_dir))
    labeled_df = materialize(features_df.filter("breached IS NOT NULL"), "examples")
    store = Snapshot(spark, data_dir).open_store()
    lag_risk.train(store, labeled_df, until=TRAINING_CUTOFF)
    holdout_df = labeled_df.filter(F.col("probed_at") >= time_literal(TRAINING_CUTOFF))
    return lag_risk.score(store, holdout_df)


def _read_probes_and_hosts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.read(PROBES), snapshot.read(HOSTS)


def _load_classified_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.classify_distinct_probes(*_read_probes_and_hosts(spark, data_dir))


def _load_lag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_models.lag_samples(*_read_probes_and_hosts(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(LOG_LINES)
