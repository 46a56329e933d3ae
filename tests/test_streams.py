"""Tests that streaming jobs match batch results regardless of batching, restarts and replays."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import HOSTS, LINE_ITEM_CHANGES, LINE_ITEMS, LOG_LINES, PROBES
from fleetkeeper.queries import load_sql
from fleetkeeper.queries.migrations import ADD_PRICE_FLAG
from fleetkeeper.sources.snapshot import Snapshot
from fleetkeeper.sources.store import TableStore
from fleetkeeper.streaming import logs, probes
from fleetkeeper.streaming.job import StreamJob
from fleetkeeper.streaming.online_change import OnlineSchemaChange
from tests.support import (
    T0,
    assert_matches_sql,
    to_multiset,
    host,
    log_line,
    probe,
    status_text,
)

NUM_BATCHES = 4


@pytest.fixture
def data(spark, odd_dir):
    return Snapshot(spark, odd_dir)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Stream a table to a job in micro-batches, restarting the job from storage for each one."""

    def run_in_batches(job, table, order_by=None):
        arrow_table = pq.read_table(Path(odd_dir, f"{table}.parquet"))
        arrow_table = arrow_table.sort_by(order_by) if order_by else arrow_table
        input_dir = tmp_path / f"{table}.parquet"
        input_dir.mkdir()
        batch_size = -(-len(arrow_table) // NUM_BATCHES)
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                arrow_table.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            restarted_job = replace(job, store=TableStore(spark, job.store.folder.uri))
            restarted_job.catch_up(Snapshot(spark, str(tmp_path)).stream(table))
        return job.store

    return run_in_batches


def test_alerts_match_batch_result(data, feed, odd_dir):
    store = feed(probes.AlertStream(data.open_store(), data.read(HOSTS)), PROBES)
    assert_matches_sql(
        store.read(probes.ALERTS).drop("payload"), odd_dir, load_sql("raised_alerts")
    )


def test_host_states_match_batch_result(data, feed, odd_dir):
    store = feed(probes.HostStateStream(data.open_store(), data.read(HOSTS)), PROBES)
    assert_matches_sql(
        store.read(probes.HOST_STATES), odd_dir, load_sql("host_state_stream")
    )


def test_flush_mode_changes_match_batch_result(data, feed, odd_dir):
    job = probes.HysteresisStream(data.open_store(), data.read(HOSTS))
    store = feed(job, PROBES, order_by="received_at")
    job.close()
    assert_matches_sql(
        store.read(probes.MODE_CHANGES), odd_dir, load_sql("hysteresis_stream")
    )
    late_probes_sql = """
        SELECT DISTINCT probe_id FROM host_probes
        WHERE received_at > probed_at + INTERVAL 600 SECONDS"""
    assert_matches_sql(
        store.read(probes.LATE_PROBES).select("probe_id"), odd_dir, late_probes_sql
    )


def test_signal_is_buffered_until_watermark_passes(fleet):
    probe_rows = [
        probe(1, "db1", 100, status_text=status_text(0)),
        probe(2, "db1", 50, delay=600, status_text=status_text(500)),
        probe(3, "db1", 700, status_text=status_text(50)),
        probe(4, "db1", 701, status_text=status_text(50)),
    ]
    snapshot = fleet(db_hosts=[host("db1", "replica")], host_probes=probe_rows)
    job = probes.HysteresisStream(snapshot.open_store(), snapshot.read(HOSTS))
    for probe_id, expected in enumerate([[], [], [(2, 2)], [(2, 2), (1, 1)]], 1):
        job.process(snapshot.read(PROBES).filter(f"probe_id = {probe_id}"), probe_id)
        assert to_multiset(
            job.store.read(probes.MODE_CHANGES), "probe_id", "flush_mode"
        ) == to_multiset(expected)


def test_failover_decisions_match_batch_result(data, feed, odd_dir):
    store = feed(logs.FailoverStream(data.open_store(), data.read(HOSTS)), LOG_LINES)
    assert_matches_sql(
        store.read(logs.FAILOVER_DECISIONS), odd_dir, load_sql("failover_decisions")
    )
    for table, is_valid in [(logs.TOPOLOGY_EVENTS, True), (logs.INVALID_EVENTS, False)]:
        events_sql = f"""
            SELECT source, line_no FROM ({load_sql("read_topology_events")})
            WHERE valid = {is_valid}"""
        assert_matches_sql(
            store.read(table).select("source", "line_no"), odd_dir, events_sql
        )


def test_hourly_counts_match_batch_result(data, feed, odd_dir):
    store = feed(logs.MonitorLogStream(data.open_store()), LOG_LINES)
    assert_matches_sql(
        store.read(logs.HOURLY_COUNTS), odd_dir, load_sql("monitor_log_stream")
    )
    null_timestamp_sql = f"""
        SELECT source, line_no, message AS line_text FROM ({load_sql("read_monitor_log")})
        WHERE ts IS NULL"""
    assert_matches_sql(store.read(logs.QUARANTINED_LINES), odd_dir, null_timestamp_sql)


@pytest.mark.parametrize("order_by", [None, "line_no"])
def test_stuck_runs_match_batch_result(data, feed, odd_dir, order_by):
    store = feed(logs.StuckRunStream(data.open_store()), LOG_LINES, order_by)
    assert_matches_sql(
        store.read(logs.STUCK_RUNS), odd_dir, load_sql("stuck_run_stream")
    )


def test_late_batch_reads_only_affected_weekly_partitions(spark, fleet):
    def make_run_marker(week, line_offset, text):
        return log_line(
            "m", 10 * week + line_offset, f"{T0 + timedelta(weeks=week)} Script {text}"
        )

    history = fleet(
        log_lines=[make_run_marker(week, 0, "started") for week in range(12)]
    )
    job = logs.StuckRunStream(history.open_store())
    job.process(job.prepare(history.read(LOG_LINES)), 0)
    # Corrupt the files for weeks unaffected by the late record, so that any read of them fails.
    marker_files, stuck_run_files = (
        sorted(job.store.read(t).inputFiles())
        for t in (logs.RUN_MARKERS, logs.STUCK_RUNS)
    )
    unaffected_paths = {
        Path(urlparse(uri).path)
        for files in (marker_files, stuck_run_files)
        for uri in files[:5] + files[7:]
    }
    original_contents = {path: path.read_bytes() for path in unaffected_paths}
    for path in unaffected_paths:
        path.write_bytes(b"unreadable")
    late_data = fleet(log_lines=[make_run_marker(5, 1, "finished")])
    job.process(job.prepare(late_data.read(LOG_LINES)), 1)
    for path, content in original_contents.items():
        path.write_bytes(content)
    stuck_runs = to_multiset(job.store.read(logs.STUCK_RUNS), "line_no")
    assert stuck_runs == to_multiset([10 * week] for week in range(12) if week != 5)


def test_online_schema_change_applies_change_feed_then_cuts_over(data, feed, odd_dir):
    job = OnlineSchemaChange(data.open_store(), LINE_ITEMS, [ADD_PRICE_FLAG])
    job.begin()
    store = feed(job, LINE_ITEM_CHANGES)
    assert_matches_sql(job.changed_rows(), odd_dir, load_sql("catch_up_changes"))
    assert_matches_sql(store.read(LINE_ITEMS.name), odd_dir, "FROM uvli_line_items")
    job.switch()
    assert_matches_sql(
        store.read(LINE_ITEMS.name), odd_dir, load_sql("alter_table_online")
    )
    assert (
        store.read(LINE_ITEMS.name).schema[ADD_PRICE_FLAG.column].metadata["not_null"]
    )


class AppendOnlyStream(StreamJob):
    """Streaming job that appends without deduplicating, so any replay produces duplicate rows."""

    def merge(self, draft, batch_df):
        draft.append("copy", batch_df.select("probe_id"))


@pytest.mark.parametrize("crash_after", ["merge", "process"])
def test_crash_before_or_after_commit_preserves_exactly_once_output(
    data, monkeypatch, crash_after
):
    job = AppendOnlyStream(data.open_store())
    original_method = getattr(AppendOnlyStream, crash_after)

    def call_then_crash(*args):
        original_method(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendOnlyStream, crash_after, call_then_crash)
        job.catch_up(data.stream(PROBES))
    job.catch_up(data.stream(PROBES))
    assert to_multiset(job.store.read("copy")) == to_multiset(
        data.read(PROBES), "probe_id"
    )


def test_streaming_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(InvalidRequestError, match="no table"):
        Snapshot(spark, str(tmp_path)).stream(PROBES)
