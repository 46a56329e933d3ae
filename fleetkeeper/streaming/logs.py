"""Streaming jobs for shipped log lines, which may be duplicated or arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.times import weekly_partition_spec, hour_start, week_start
from fleetkeeper.operators import failover, logs
from fleetkeeper.operators.frames import lookup
from fleetkeeper.plans.upkeep import append_unseen
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.store import Draft
from fleetkeeper.streaming.job import StreamJob

TOPOLOGY_EVENTS = "topology_events"
INVALID_EVENTS = "invalid_topology_events"
FAILOVER_DECISIONS = "failover_decisions"
HOURLY_TALLIES = "monitor_hourly_tallies"
HOURLY_COUNTS = "monitor_hourly_counts"
QUARANTINED_LINES = "quarantined_monitor_lines"
RUN_MARKERS = "monitor_run_markers"
MARKER_WEEKS = "monitor_marker_weeks"
STUCK_RUNS = "stuck_runs"

_LINE_KEY_COLUMNS = ["source", "line_no"]
# Lines without a valid timestamp are partitioned by line number.
_LINE_PARTITION_SPEC = {"line_no": "line_no DIV 65536"}


@dataclass(frozen=True)
class FailoverStream(StreamJob):
    """Appends the failover actions for each failed primary to ``failover_decisions``.

    Every valid event is logged in ``topology_events``, with a null ``new_primary`` if it needs no
    action. Invalid events go to ``invalid_topology_events``. No host is contacted.
    """

    hosts: DataFrame

    def prepare(self, stream: DataFrame) -> DataFrame:
        return logs.filter_log_lines(stream, "hook")

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        events = failover.parse_hook_calls(batch)
        invalid_events = events.filter("NOT valid").select(
            *_LINE_KEY_COLUMNS, "line_text"
        )
        quarantine_task = partial(
            append_unseen,
            draft,
            INVALID_EVENTS,
            invalid_events,
            _LINE_KEY_COLUMNS,
            _LINE_PARTITION_SPEC,
        )
        decision_task = partial(
            self._decide, draft, events.filter("valid").drop("line_text")
        )
        run_in_parallel(draft.spark, [decision_task, quarantine_task])

    def _decide(self, draft: Draft, events: DataFrame) -> None:
        candidates = failover.with_candidates(self.hosts)
        events_with_primary = failover.with_new_primary(events, candidates)
        new_events = append_unseen(
            draft,
            TOPOLOGY_EVENTS,
            events_with_primary,
            _LINE_KEY_COLUMNS,
            weekly_partition_spec("ts"),
        )
        promotions = new_events.filter("new_primary IS NOT NULL")
        draft.append(
            FAILOVER_DECISIONS, failover.failover_actions(promotions, candidates)
        )


@dataclass(frozen=True)
class MonitorLogStream(StreamJob):
    """Maintains ``monitor_hourly_counts``, rewriting only the weekly partitions a batch affects."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return logs.monitor_lines(stream)

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        missing_ts_lines = batch.filter("ts IS NULL").drop("ts")
        quarantine_task = partial(
            append_unseen,
            draft,
            QUARANTINED_LINES,
            missing_ts_lines,
            _LINE_KEY_COLUMNS,
            _LINE_PARTITION_SPEC,
        )
        count_task = partial(self._count, draft, batch.filter("ts IS NOT NULL"))
        run_in_parallel(draft.spark, [count_task, quarantine_task])

    def _count(self, draft: Draft, lines: DataFrame) -> None:
        parsed_lines = logs.parse_monitor_lines(lines).withColumn(
            "hour_start", hour_start("ts")
        )
        batch_tallies = logs.hourly_tallies(parsed_lines)
        partition_spec = weekly_partition_spec("hour_start")
        draft.create_if_absent(HOURLY_TALLIES, batch_tallies.schema, partition_spec)
        draft.create_if_absent(
            HOURLY_COUNTS, logs.hourly_counts(batch_tallies).schema, partition_spec
        )
        merged_tallies = draft.rewrite(
            HOURLY_TALLIES, partial(logs.hourly_tallies, parsed_lines), parsed_lines
        )
        draft.rewrite(
            HOURLY_COUNTS, lambda _: logs.hourly_counts(merged_tallies), merged_tallies
        )


@dataclass(frozen=True)
class StuckRunStream(StreamJob):
    """Maintains ``stuck_runs``: monitor runs that hang or were overlapped by a later run.

    A late-arriving marker can update or retract a result. For each source in a batch, runs are
    therefore recomputed between a start marker before the new markers and one after them. Markers
    and results are partitioned by week, and an index with one row per source and week identifies
    the partitions to recompute.
    """

    slow_after: int = logs.SLOW_RUN_SECONDS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return logs.run_markers(stream)

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        new_markers = append_unseen(
            draft, RUN_MARKERS, batch, _LINE_KEY_COLUMNS, weekly_partition_spec("ts")
        )
        week_index = self._index(draft, new_markers)
        if not draft.has(STUCK_RUNS):
            draft.put(
                STUCK_RUNS,
                self._findings(new_markers),
                weekly_partition_spec("started_at"),
            )
            return
        new_line_ranges = new_markers.groupBy("source").agg(
            F.expr("min(line_no) AS low"), F.expr("max(line_no) AS high")
        )
        recompute_ranges = (
            lookup(week_index, new_line_ranges, ["source"], "inner")
            .selectExpr("*", "explode(array(first_start, last_start)) AS start")
            .groupBy("source")
            .agg(
                F.expr("nvl(max(if(start < low, start, NULL)), min(low)) AS reopen_at"),
                F.expr("min(if(start > high, start, NULL)) AS settled_at"),
            )
        )
        recompute_ranges = materialize(recompute_ranges, "reopened")
        affected_weeks = (
            lookup(week_index, recompute_ranges, ["source"], "inner")
            .filter(
                "last_line >= reopen_at AND (first_line <= settled_at) IS NOT FALSE"
            )
            .selectExpr("week AS ts", "week AS started_at")
        )
        markers = lookup(
            draft.read(RUN_MARKERS, affected_weeks),
            recompute_ranges,
            ["source"],
            "inner",
        ).filter("line_no >= reopen_at AND (line_no <= settled_at) IS NOT FALSE")
        in_recompute_range = F.expr(
            "(line_no >= reopen_at) IS TRUE AND (line_no < settled_at) IS NOT FALSE"
        )
        recomputed_runs = lookup(
            self._findings(markers), recompute_ranges, ["source"]
        ).filter(in_recompute_range)

        def replace_stale_runs(existing_runs: DataFrame) -> DataFrame:
            return (
                lookup(existing_runs, recompute_ranges, ["source"])
                .filter(~in_recompute_range)
                .unionByName(recomputed_runs)
            )

        draft.rewrite(STUCK_RUNS, replace_stale_runs, affected_weeks)

    def _index(self, draft: Draft, new_markers: DataFrame) -> DataFrame:
        """Update the min/max line numbers of all markers and of start markers per source and week."""
        start_line = F.when(F.col("is_start"), F.col("line_no"))
        week_index = new_markers.select(
            "source", week_start("ts"), "line_no", "line_no", start_line, start_line
        ).toDF("source", "week", "first_line", "last_line", "first_start", "last_start")
        if draft.has(MARKER_WEEKS):
            week_index = week_index.unionByName(draft.read(MARKER_WEEKS))
        agg_exprs = [
            (F.min if "first" in name else F.max)(name).alias(name)
            for name in week_index.columns[2:]
        ]
        return draft.put(
            MARKER_WEEKS, week_index.groupBy("source", "week").agg(*agg_exprs)
        )

    def _findings(self, markers: DataFrame) -> DataFrame:
        return logs.stuck_runs(logs.monitor_runs(markers), self.slow_after)
