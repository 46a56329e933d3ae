"""Streaming jobs on the probe stream. Host lists are static."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetkeeper.functions.times import weekly_partition_spec, time_literal
from fleetkeeper.operators import alerts, health
from fleetkeeper.operators.alerts import DEFAULT_MONITOR, MonitorSettings
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.health import DEFAULT_THRESHOLDS, Thresholds
from fleetkeeper.operators.keyed import latest_per_key
from fleetkeeper.plans.upkeep import append_unseen
from fleetkeeper.session import run_in_parallel
from fleetkeeper.sources.store import Draft
from fleetkeeper.streaming.job import StreamJob

ALERTS = "alerts"
HOST_STATES = "host_states"
MODE_CHANGES = "flush_mode_changes"
CURRENT_MODES = "flush_modes"
RECENT_SIGNALS = "recent_flush_signals"
LATE_PROBES = "late_probes"

_WEEKLY_PARTITION_SPEC = weekly_partition_spec("probed_at")
_WATERMARK_KEY = "flush_mode_watermark"
_MODE_CHANGE_SCHEMA = "probe_id bigint, host string, probed_at timestamp_ntz, lag_s bigint, flush_mode int"


@dataclass(frozen=True)
class AlertStream(StreamJob):
    """Appends one JSON alert per finding and channel to the ``alerts`` table without sending it."""

    hosts: DataFrame
    settings: MonitorSettings = DEFAULT_MONITOR

    def prepare(self, stream: DataFrame) -> DataFrame:
        return alerts.alerts(
            alerts.findings(stream, self.hosts, self.settings), self.settings
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        append_unseen(
            draft,
            ALERTS,
            batch,
            ["probe_id", "code", "channel"],
            _WEEKLY_PARTITION_SPEC,
        )


@dataclass(frozen=True)
class HostStateStream(StreamJob):
    """Maintains each database host's latest health status in the ``host_states`` table."""

    hosts: DataFrame
    limits: Thresholds = DEFAULT_THRESHOLDS

    def prepare(self, stream: DataFrame) -> DataFrame:
        classified_df = health.classify_probes(stream, self.hosts, self.limits)
        return classified_df.select(*health.HEALTH_CHECK_COLUMNS, "port_open")

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        previous_states = draft.read(HOST_STATES) if draft.has(HOST_STATES) else None
        draft.put(HOST_STATES, health.host_states(batch, previous_states))


@dataclass(frozen=True)
class HysteresisStream(StreamJob):
    """Appends each change of a replica's flush mode to ``flush_mode_changes``.

    Probes must arrive in ``received_at`` order. Those delayed by more than ``max_delay`` go to
    ``late_probes``, so no on-time probe can be older than the watermark (the latest arrival time
    minus ``max_delay``). Signals are buffered in ``recent_flush_signals`` until the watermark
    passes them, then applied in event-time order.
    """

    hosts: DataFrame
    limits: Thresholds = DEFAULT_THRESHOLDS
    max_delay: timedelta = timedelta(seconds=600)

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        watermark = self._watermark(draft)
        before_watermark = F.col("probed_at") < time_literal(watermark)
        is_late = before_watermark | (
            F.expr("received_at - probed_at") > F.lit(self.max_delay)
        )
        classified_df = health.classify_probes(
            batch.filter(~is_late), self.hosts, self.limits
        )
        signals = health.filter_flush_signals(classified_df, self.limits).select(
            health.HEALTH_CHECK_COLUMNS
        )
        if draft.has(RECENT_SIGNALS):
            signals = signals.unionByName(
                draft.read(RECENT_SIGNALS).filter(~before_watermark)
            )
        (max_received_at,), *_ = run_in_parallel(
            draft.spark,
            [
                batch.agg(F.max("received_at")).first,
                partial(draft.put, RECENT_SIGNALS, signals.distinct()),
                lambda: append_unseen(
                    draft,
                    LATE_PROBES,
                    batch.filter(is_late),
                    ["probe_id"],
                    _WEEKLY_PARTITION_SPEC,
                ),
            ],
        )
        should_advance = (
            max_received_at is not None and max_received_at - watermark > self.max_delay
        )
        self._advance(
            draft, max_received_at - self.max_delay if should_advance else watermark
        )

    def close(self) -> None:
        """Apply all buffered signals. Call this once the stream has ended permanently."""
        with self.store.draft() as draft:
            self._advance(draft, datetime.max)

    def _watermark(self, draft: Draft) -> datetime:
        stored = draft.marks.get(_WATERMARK_KEY)
        return datetime.fromisoformat(stored) if stored else datetime.min

    def _advance(self, draft: Draft, watermark: datetime) -> None:
        """Apply signals between the old and new watermarks, starting from each host's stored mode."""
        start = time_literal(self._watermark(draft))
        end = time_literal(watermark)
        probed_at = F.col("probed_at")
        ready_df = draft.read(RECENT_SIGNALS).filter(
            (probed_at >= start) & (probed_at < end)
        )
        for table in (MODE_CHANGES, CURRENT_MODES):
            draft.create_if_absent(table, StructType.fromDDL(_MODE_CHANGE_SCHEMA))
        modes = draft.read(CURRENT_MODES)
        enriched_df = lookup(
            ready_df, modes.selectExpr("host", "flush_mode AS start_mode"), ["host"]
        )
        replayed_df = health.with_flush_mode(
            enriched_df, self.limits, F.col("start_mode")
        )
        history_df = modes.unionByName(
            draft.append(MODE_CHANGES, replayed_df.filter("changed"))
        )
        draft.put(
            CURRENT_MODES,
            latest_per_key(history_df, ["host"], health.PROBE_ORDER.order),
        )
        draft.marks[_WATERMARK_KEY] = watermark.isoformat()
