"""Derive health checks, flush modes, incidents and availability from raw probes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match
from fleetkeeper.functions.status import parse_status_columns
from fleetkeeper.functions.times import seconds_between
from fleetkeeper.model import DATABASE_ROLES
from fleetkeeper.operators.frames import lookup, with_pushdown_barrier
from fleetkeeper.operators.ordered import Series, with_neighbours

DURABLE_FLUSH, RELAXED_FLUSH = 1, 2

# Health codes by severity level. The "ok" code has no level.
CODES_BY_LEVEL = {
    "ERROR": ("primary_down", "router_down", "admin_down"),
    "WARNING": ("replica_down", "replicas_missing", "replication_broken", "lag_high"),
    "INFO": ("lag_info",),
}
# Codes for a running replica. They are logged but do not trigger alerts.
LAG_CODES = ("lag_high", "lag_info")

THREADS_RUNNING = "(io_running <=> 'Yes' AND sql_running <=> 'Yes')"

PROBE_ORDER = Series.by_time(["host"], "probed_at", "probe_id")
HEALTH_CHECK_COLUMNS = ["probe_id", "host", "probed_at", "lag_s", "code"]


@dataclass(frozen=True)
class Thresholds:
    """Monitor thresholds for raising warnings and for relaxing and restoring log flushing."""

    max_lag_s: int = 3600
    min_replicas: int = 3
    relax_at_lag_s: int = 100
    restore_at_lag_s: int = 10


DEFAULT_THRESHOLDS = Thresholds()


def database_hosts(hosts: DataFrame) -> DataFrame:
    return hosts.filter(F.col("declared_role").isin(*DATABASE_ROLES))


def with_status(probes: DataFrame) -> DataFrame:
    """Add thread states, ``lag_s``, ``upstream_host`` and ``replica_count`` to raw probes."""
    num_replicas = F.expr("coalesce(array_size(array_compact(replica_hosts)), 0)")
    return probes.withColumns(
        {**parse_status_columns("status_text"), "replica_count": num_replicas}
    )


def lag_readings(probes: DataFrame) -> DataFrame:
    """Return the probes that report a lag, including duplicates."""
    parsed = with_status(probes.filter("status_text <> ''"))
    readings = parsed.select("probe_id", "host", "probed_at", "lag_s")
    return with_pushdown_barrier(readings, "lag_s").filter("lag_s IS NOT NULL")


def health_code(thresholds: Thresholds) -> Column:
    """Return a database probe's health code. If the port is open, only the observed role is used."""
    return first_match(
        {
            "primary_down": "NOT port_open AND declared_role = 'primary'",
            "replica_down": "NOT port_open",
            "replicas_missing": f"replica_count > 0 AND replica_count < {thresholds.min_replicas}",
            "ok": "replica_count > 0",
            "replication_broken": f"NOT {THREADS_RUNNING}",
            "lag_high": f"lag_s > {thresholds.max_lag_s}",
        },
        otherwise="lag_info",
    )


def classify_probes(
    probes: DataFrame, hosts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return database probes with status, host details and ``code``, including duplicates."""
    db_probes = lookup(with_status(probes), database_hosts(hosts), ["host"], "inner")
    return db_probes.withColumn("code", health_code(thresholds))


def with_severity(findings: DataFrame) -> DataFrame:
    """Add the severity ``level`` and ``notify`` flag for each ``code``."""
    code = F.col("code")
    level = first_match(
        {level: code.isin(*codes) for level, codes in CODES_BY_LEVEL.items()}
    )
    return findings.withColumns(
        {"level": level, "notify": ~code.isin("ok", *LAG_CODES)}
    )


def classify_distinct_probes(
    probes: DataFrame, hosts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return deduplicated health checks. Status text is parsed and dropped before the shuffle."""
    return (
        classify_probes(probes, hosts, thresholds)
        .select(*HEALTH_CHECK_COLUMNS)
        .distinct()
    )


def _flush_signal(thresholds: Thresholds) -> Column:
    """Return the target flush mode for a health check, or null to keep the current mode."""
    lag = F.col("lag_s")
    target_mode = F.when(lag >= thresholds.relax_at_lag_s, RELAXED_FLUSH).when(
        lag <= thresholds.restore_at_lag_s, DURABLE_FLUSH
    )
    return F.when(F.col("code").isin(*LAG_CODES), target_mode)


def filter_flush_signals(checks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Keep the health checks with a flush signal. Only these can change the flush mode."""
    return checks.filter(_flush_signal(thresholds).isNotNull())


def with_flush_mode(
    checks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    start_mode: Column | None = None,
) -> DataFrame:
    """Add the resulting ``flush_mode`` and a ``changed`` flag to deduplicated health checks.

    The mode is the last non-null signal, so no sequential replay is needed. Each host starts in
    ``start_mode``, which defaults to durable flushing if null or omitted.
    """
    signal = _flush_signal(thresholds)
    start_cols = [] if start_mode is None else [start_mode]
    previous_mode = F.coalesce("_last_signal", *start_cols, F.lit(DURABLE_FLUSH))
    new_mode = F.coalesce(signal, previous_mode)
    return (
        with_neighbours(checks, PROBE_ORDER, before={"_last_signal": signal})
        .withColumns({"flush_mode": new_mode, "changed": new_mode != previous_mode})
        .drop("_last_signal")
    )


def group_incidents(checks: DataFrame) -> DataFrame:
    """Group each host's consecutive warnings and errors into incidents.

    Probes belong to the same incident if they share the same next healthy probe.
    """
    is_unhealthy = F.col("code").isin(
        *CODES_BY_LEVEL["ERROR"], *CODES_BY_LEVEL["WARNING"]
    )
    recovery = F.when(~is_unhealthy, F.struct("probed_at", "probe_id"))
    failed = with_neighbours(checks, PROBE_ORDER, after={"recovery": recovery}).filter(
        is_unhealthy
    )
    return (
        with_severity(failed)
        .groupBy("host", "recovery")
        .agg(
            F.expr("min(struct(probed_at, probe_id, code)) AS first"),
            F.expr("max(probed_at) AS last_bad_at"),
            F.expr("count(*) AS probes"),
            F.expr("count_if(notify) AS alerts"),
            F.expr("if(bool_or(level = 'ERROR'), 'ERROR', 'WARNING') AS worst_level"),
        )
        .selectExpr(
            "first.probe_id AS first_probe_id",
            "host",
            "first.probed_at AS started_at",
            "first.code AS first_code",
            "* EXCEPT (host, recovery, first)",
            "recovery.probed_at AS recovered_at",
        )
        .withColumn("seconds_to_recover", seconds_between("started_at", "recovered_at"))
    )


def daily_availability(
    checks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate deduplicated health checks by host and day. The flush mode persists across days."""
    return (
        with_flush_mode(checks, thresholds)
        .groupBy("host", F.expr("CAST(probed_at AS date) AS probe_date"))
        .agg(
            F.expr("count(*) AS probes"),
            F.expr(
                "avg(int(code NOT IN ('primary_down', 'replica_down'))) AS availability"
            ),
            F.expr("count_if(code = 'replication_broken') AS broken_probes"),
            F.expr("max(lag_s) AS max_lag_s"),
            F.expr("avg(lag_s) AS mean_lag_s"),
            F.expr(f"count_if(flush_mode = {RELAXED_FLUSH}) AS relaxed_probes"),
        )
    )


def host_states(
    checks: DataFrame, previous_states: DataFrame | None = None
) -> DataFrame:
    """Return each host's latest health check and when it was last seen up and down.

    Every aggregate is a max, so merging ``previous_states`` is idempotent and order-independent.
    """
    states = checks.selectExpr(
        *HEALTH_CHECK_COLUMNS,
        "if(port_open, probed_at, NULL) AS last_up_at",
        "if(port_open, NULL, probed_at) AS last_down_at",
    )
    return (
        (states if previous_states is None else states.unionByName(previous_states))
        .groupBy("host")
        .agg(
            F.expr("max(struct(probed_at, probe_id, code, lag_s)) AS latest"),
            F.expr("max(last_up_at) AS last_up_at"),
            F.expr("max(last_down_at) AS last_down_at"),
        )
        .selectExpr(
            "host",
            "latest.probe_id",
            "latest.probed_at",
            "latest.code",
            "latest.lag_s",
            "last_up_at",
            "last_down_at",
        )
    )
