"""Tests for the health monitor's rules, outputs and log rotation."""

from datetime import datetime

from fleetkeeper.model import HOSTS, LOG_LINES, PROBES
from fleetkeeper.operators import health, logs
from fleetkeeper.plans import monitor
from fleetkeeper.plans.upkeep import unused_folders
from fleetkeeper.sources.text_files import read_log_files
from tests.support import to_multiset, host, log_line, probe, status_text

CLUSTER = [host("db0", "primary"), host("db1", "replica", 1), host("px", "proxy")]


def make_lag_probes(*lags):
    return [
        probe(n, "db1", n * 5000, status_text=status_text(lag))
        for n, lag in enumerate(lags)
    ]


def test_flush_mode_is_unchanged_between_thresholds(fleet):
    snapshot = fleet(
        db_hosts=CLUSTER, host_probes=make_lag_probes(50, 100, 50, 11, 10, 99)
    )
    modes_df = health.with_flush_mode(
        health.classify_distinct_probes(snapshot.read(PROBES), snapshot.read(HOSTS))
    )
    assert [row.flush_mode for row in modes_df.orderBy("probe_id").collect()] == [
        1,
        2,
        2,
        2,
        1,
        1,
    ]


def test_parses_fields_at_end_of_large_status_text(fleet):
    noise_lines = "Last_Error: Master_Host: no\n" * 50_000
    snapshot = fleet(
        host_probes=[
            probe(1, "db1", 0, status_text=noise_lines + " " * 10**6 + status_text(4))
        ]
    )
    actual = to_multiset(
        health.with_status(snapshot.read(PROBES)), "upstream_host", "lag_s"
    )
    assert actual == to_multiset([("db0", 4)])


def test_thresholds_are_configurable(fleet):
    snapshot = fleet(
        db_hosts=CLUSTER,
        host_probes=[*make_lag_probes(5, 6), probe(2, "db0", 0, replica_hosts=["db1"])],
    )
    thresholds = health.Thresholds(max_lag_s=5, min_replicas=1)
    codes = to_multiset(
        health.classify_probes(snapshot.read(PROBES), snapshot.read(HOSTS), thresholds),
        "probe_id",
        "code",
    )
    assert codes == to_multiset(enumerate(["lag_info", "lag_high", "ok"]))


def test_monitor_log_round_trips_through_log_parser(spark, fleet, tmp_path):
    lagging_probe = probe(2, "db1", 1, status_text=status_text(120))
    probes = [
        probe(1, "db0", 0, port_open=False),
        lagging_probe,
        lagging_probe,
        probe(3, "px", 2, port_open=False),
        probe(4, "stray", 7),
    ]
    snapshot = fleet(db_hosts=CLUSTER, host_probes=probes)
    store = snapshot.open_store()
    monitor.run_monitor(
        store,
        snapshot.read(PROBES),
        snapshot.read(HOSTS),
        str(tmp_path / "mon" / "monitor.log"),
    )

    lines_df = read_log_files(spark, str(tmp_path))
    parsed_df = logs.parse_monitor_lines(logs.monitor_lines(lines_df))
    assert sorted(
        to_multiset(parsed_df, "line_no", "level", "subject_host", "role", "lag_s")
    ) == [
        (1, None, None, None, None),
        (2, "ERROR", "db0", "primary", None),
        (3, "INFO", "db1", "replica", 120),
        (4, "ERROR", "px", None, None),
        (5, None, None, None, None),
    ]
    assert to_multiset(
        logs.monitor_runs(logs.run_markers(lines_df)), "source", "seconds"
    ) == to_multiset([("mon", 7)])
    assert to_multiset(store.read(monitor.SWEEP_ALERTS), "probe_id") == to_multiset(
        [[1], [1], [3]]
    )
    assert to_multiset(
        store.read(monitor.SWEEP_MODE_CHANGES), "probe_id", "flush_mode"
    ) == to_multiset([(2, 2)])
    assert to_multiset(store.read(monitor.UNLISTED_PROBES), "host") == to_multiset(
        [["stray"]]
    )


def test_log_rotation_partitions_by_week_and_enforces_retention(fleet):
    texts = ["2024-12-29 23:59:59 a", "2024-12-30 00:00:00 b", "torn", " ", None]
    snapshot = fleet(
        log_lines=[log_line("mon", n, text) for n, text in enumerate(texts)] * 2
    )
    store = snapshot.open_store()

    for _ in range(2):
        monitor.rotate_log(
            store, snapshot.read(LOG_LINES), datetime(2025, 1, 14, 23, 59)
        )
        weeks = store.current().partitions(monitor.LOG_ARCHIVE, "ts")
        assert weeks == {"2024-12-23", "2024-12-30"}
        assert to_multiset(store.read(monitor.LOG_ARCHIVE), "line_no") == to_multiset(
            [[0], [1]]
        )
        assert to_multiset(
            store.read(monitor.UNDATED_LINES), "line_text"
        ) == to_multiset([["torn"]])

    monitor.rotate_log(
        store, snapshot.read(LOG_LINES).filter("line_no = 0"), datetime(2025, 1, 15)
    )
    assert to_multiset(store.read(monitor.LOG_ARCHIVE), "line_no") == to_multiset([[1]])
    assert any(folder.endswith("=2024-12-23") for folder in unused_folders(store))
