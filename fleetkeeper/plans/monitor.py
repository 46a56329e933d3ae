"""Batch jobs for health monitoring and monitor log rotation. Neither connects to any host."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.times import weekly_partition_spec, week_start
from fleetkeeper.operators import alerts, health, logs
from fleetkeeper.operators.alerts import DEFAULT_MONITOR, MonitorSettings
from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.plans.upkeep import append_unseen
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.store import Draft, TableStore
from fleetkeeper.sources.text_files import write_lines

SWEEP_ALERTS = "sweep_alerts"
SWEEP_MODE_CHANGES = "sweep_mode_changes"
UNLISTED_PROBES = "unlisted_probes"
LOG_ARCHIVE = "monitor_log_archive"
UNDATED_LINES = "undated_monitor_lines"

_FINDING_COLUMNS = [
    *health.HEALTH_CHECK_COLUMNS,
    "sweep_id",
    "level",
    "notify",
    "message",
]
_MODE_CHANGE_COLUMNS = [
    "probe_id",
    "sweep_id",
    "host",
    "probed_at",
    "lag_s",
    "flush_mode",
]


def run_monitor(
    store: TableStore,
    probes: DataFrame,
    hosts: DataFrame,
    log_dir: str,
    settings: MonitorSettings = DEFAULT_MONITOR,
) -> DataFrame:
    """Run health checks on all probes and return one summary row per sweep.

    Writes a text log to the new directory ``log_dir``, and the tables ``sweep_alerts``,
    ``sweep_mode_changes`` and ``unlisted_probes``.
    """
    flagged_probes = lookup(
        probes, hosts.selectExpr("host", "true AS listed"), ["host"]
    )
    findings = (
        alerts.findings(probes, hosts, settings).select(_FINDING_COLUMNS).distinct()
    )
    findings, sweeps = run_in_parallel(
        store.spark,
        [
            lambda: materialize(findings, "findings"),
            lambda: materialize(_aggregate_sweep_probes(flagged_probes), "sweeps"),
        ],
    )
    signals = health.filter_flush_signals(findings, settings.limits)
    mode_changes = health.with_flush_mode(signals, settings.limits).filter("changed")
    tables = {
        SWEEP_MODE_CHANGES: mode_changes.select(_MODE_CHANGE_COLUMNS),
        SWEEP_ALERTS: alerts.alerts(findings, settings),
        UNLISTED_PROBES: flagged_probes.filter("listed IS NULL")
        .drop("listed")
        .distinct(),
    }
    write_log = partial(write_lines, alerts.sweep_log(sweeps, findings), log_dir)
    with store.draft() as draft:
        run_in_parallel(store.spark, [write_log, partial(draft.put_all, tables)])
    return _summarize_sweeps(sweeps, findings, store.read(SWEEP_MODE_CHANGES), settings)


def rotate_log(
    store: TableStore,
    log_lines: DataFrame,
    run_time: datetime,
    retention_days: int = logs.RETENTION_DAYS,
) -> DataFrame:
    """Archive monitor log lines, partitioned by ISO week, and truncate expired partitions.

    Lines that are already archived are skipped. Returns the log's line counts per week.
    """
    last_expired_week = logs.last_expired_monday(run_time, retention_days)
    lines = logs.monitor_lines(log_lines)
    dated = lines.filter("ts IS NOT NULL")

    def update_archive(draft: Draft) -> None:
        draft.create_if_absent(LOG_ARCHIVE, lines.schema, weekly_partition_spec("ts"))
        for week in draft.partitions(LOG_ARCHIVE, "ts"):
            if week <= str(last_expired_week):
                draft.truncate(LOG_ARCHIVE, {"ts": week})
        retained = dated.filter(week_start("ts") > last_expired_week)
        append_unseen(draft, LOG_ARCHIVE, retained, ["source", "line_no", "ts"])

    with store.draft() as draft:
        undated = lines.filter("ts IS NULL").drop("ts")
        quarantine_undated = partial(
            append_unseen, draft, UNDATED_LINES, undated, undated.columns
        )
        run_in_parallel(
            store.spark, [partial(update_archive, draft), quarantine_undated]
        )
    return logs.weekly_counts(dated, run_time, retention_days)


def _aggregate_sweep_probes(probes: DataFrame) -> DataFrame:
    """Compute each sweep's time range, probe count and number of probes of unlisted hosts."""
    return (
        probes.select("sweep_id", "probe_id", "probed_at", "listed")
        .distinct()
        .groupBy("sweep_id")
        .agg(
            F.expr("min(probed_at) AS started_at"),
            F.expr("max(probed_at) AS ended_at"),
            F.expr("count(*) AS probes"),
            F.expr("count_if(listed IS NULL) AS unlisted"),
        )
    )


def _summarize_sweeps(
    sweeps: DataFrame,
    findings: DataFrame,
    mode_changes: DataFrame,
    settings: MonitorSettings,
) -> DataFrame:
    alert_count = F.array_size(alerts.channels_of(settings)).alias("sent")
    inputs = [sweeps, findings.select("sweep_id", "level", alert_count), mode_changes]
    return (
        union_all(inputs)
        .groupBy("sweep_id")
        .agg(
            *[F.max(name).alias(name) for name in sweeps.columns if name != "sweep_id"],
            F.expr("count_if(level = 'ERROR') AS errors"),
            F.expr("count_if(level = 'WARNING') AS warnings"),
            F.expr("nvl(sum(sent), 0) AS alerts"),
            F.expr("count(flush_mode) AS mode_changes"),
        )
    )
