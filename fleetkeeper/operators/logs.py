"""Parse and aggregate the monitor log and database error logs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import extract_number, first_match, null_if_empty
from fleetkeeper.functions.times import (
    TIME_PATTERN,
    DATE_PATTERN,
    strip_leading_timestamp,
    extract_timestamp,
    parse_leading_timestamp,
    seconds_between,
    week_start,
)
from fleetkeeper.operators.frames import with_pushdown_barrier
from fleetkeeper.operators.keyed import latest_per_key
from fleetkeeper.operators.ordered import Series, with_neighbours

# Literal strings in the monitor log.
START_MARKER = "Script started"
FINISH_MARKER = "Script finished"
ROLE_LABELS = {"master": "primary", "slave": "replica"}

# Error log phrase for stopped replication, and the position of the log file field in that line.
STOP_PHRASE = "replication stopped"
STOP_FILE_FIELD = 15

RETENTION_DAYS = 15
SLOW_RUN_SECONDS = 60

LINE_ORDER = Series.by_number(["source"], "line_no")

_LEVEL = r"\A\[(INFO|WARNING|ERROR)\] "
_SUBJECT = rf"(?<![^ ])([^ ]++)(?: \(({'|'.join(ROLE_LABELS)})\))? IP:"
_LAG = r"(?s)\AReplication lag on .* is (\d{1,18})\z"

# Counters for the hourly report, defined as predicates on a parsed line.
HOURLY_COUNTERS = {
    "line_count": "true",
    "runs_started": f"level IS NULL AND message = '{START_MARKER}'",
    "runs_finished": f"level IS NULL AND message = '{FINISH_MARKER}'",
    "warnings": "level = 'WARNING'",
    "errors": "level = 'ERROR'",
}


def filter_log_lines(log_lines: DataFrame, log_name: str) -> DataFrame:
    """Return the given log's lines, including duplicates, with ``host`` renamed to ``source``."""
    filtered = log_lines.filter(F.col("log_name") == log_name)
    return filtered.selectExpr("host AS source", "line_no", "line_text")


def monitor_lines(log_lines: DataFrame) -> DataFrame:
    """Return non-blank monitor log lines with their leading timestamp, if valid, as ``ts``."""
    lines = filter_log_lines(log_lines, "monitor").filter("trim(line_text) <> ''")
    return with_pushdown_barrier(
        lines.withColumn("ts", parse_leading_timestamp("line_text")), "ts"
    )


def parse_monitor_lines(lines: DataFrame) -> DataFrame:
    """Parse `monitor_lines` into level, subject, lag and message. Undated lines stay unparsed."""
    rest = F.col("rest")
    stripped = F.when(
        parse_leading_timestamp(rest).isNotNull(), strip_leading_timestamp(rest)
    ).otherwise(rest)
    role = first_match(
        {role: f"label = '{label}'" for label, role in ROLE_LABELS.items()}
    )
    return (
        lines.withColumn(
            "rest",
            F.when(F.col("ts").isNotNull(), strip_leading_timestamp("line_text")),
        )
        .withColumn("rest", stripped)
        .withColumn("level", null_if_empty(F.regexp_extract(rest, _LEVEL, 1)))
        .withColumn(
            "said",
            F.expr("substr(rest, coalesce(length(level) + length('[] '), 0) + 1)"),
        )
        .withColumn("label", F.regexp_extract("said", _SUBJECT, 2))
        .select(
            "source",
            "line_no",
            "ts",
            "level",
            null_if_empty(F.regexp_extract("said", _SUBJECT, 1)).alias("subject_host"),
            role.alias("role"),
            extract_number("said", _LAG).alias("lag_s"),
            F.coalesce("said", "line_text").alias("message"),
        )
    )


def run_markers(log_lines: DataFrame) -> DataFrame:
    """Return start and finish markers with ``ts`` and ``is_start``, including duplicates."""
    line = F.col("line_text")
    pattern = rf"\A({DATE_PATTERN} {TIME_PATTERN}) (?:{START_MARKER}|{FINISH_MARKER})\z"
    return (
        filter_log_lines(log_lines, "monitor")
        .filter(line.endswith(START_MARKER) | line.endswith(FINISH_MARKER))
        .withColumns(
            {
                "ts": extract_timestamp(line, pattern),
                "is_start": line.endswith(START_MARKER),
            }
        )
        .filter("ts IS NOT NULL")
        .drop("line_text")
    )


def monitor_runs(markers: DataFrame) -> DataFrame:
    """Return one row per start marker, with the run's last finish time and the next start time."""
    start_expr = "if(is_start, struct(line_no, ts), NULL)"
    linked = with_neighbours(
        markers.distinct(), LINE_ORDER, before={"earlier_start": F.expr(start_expr)}
    )
    # A start marker opens a run and ends the previous one; a finish belongs to the preceding start.
    run_events = linked.selectExpr(
        "*", f"explode(array({start_expr}, earlier_start)) AS run"
    )
    return (
        run_events.filter("run IS NOT NULL")
        .groupBy(
            "source", F.expr("run.line_no AS start_no"), F.expr("run.ts AS started_at")
        )
        .agg(
            F.expr("max_by(ts, if(is_start, NULL, line_no)) AS finished_at"),
            F.expr(
                "max(if(is_start AND line_no > run.line_no, ts, NULL)) AS next_started_at"
            ),
        )
        .withColumnRenamed("start_no", "line_no")
        .withColumn("seconds", seconds_between("started_at", "finished_at"))
    )


def stuck_runs(runs: DataFrame, slow_threshold_s: int = SLOW_RUN_SECONDS) -> DataFrame:
    """Return runs with a ``problem``: slow, unfinished when the next run started, or still open."""
    problem = first_match(
        {
            "slow": f"seconds > {slow_threshold_s}",
            "overtaken": "finished_at IS NULL AND next_started_at IS NOT NULL",
            "open": "finished_at IS NULL",
        }
    )
    return runs.select(
        "source",
        "line_no",
        "started_at",
        problem.alias("problem"),
        "seconds",
        "next_started_at",
    ).filter("problem IS NOT NULL")


def hourly_tallies(parsed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Build 64-bit bitmaps of the line numbers that match each counter, per source and hour.

    Setting a bit is idempotent, so lines need no deduplication and overlapping ``earlier``
    bitmaps can be merged without double counting.
    """
    bitmaps = parsed.selectExpr(
        "source",
        "hour_start",
        "shiftright(line_no, 6) AS word",
        *[
            f"if({condition}, shiftleft(1L, CAST(line_no & 63 AS int)), 0L) AS {name}"
            for name, condition in HOURLY_COUNTERS.items()
        ],
        "lag_s AS max_lag_s",
    )
    return (
        (bitmaps if earlier is None else bitmaps.unionByName(earlier))
        .groupBy("source", "hour_start", "word")
        .agg(
            *[F.expr(f"bit_or({name}) AS {name}") for name in HOURLY_COUNTERS],
            F.expr("max(max_lag_s) AS max_lag_s"),
        )
    )


def hourly_counts(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("source", "hour_start").agg(
        *[F.expr(f"sum(bit_count({name})) AS {name}") for name in HOURLY_COUNTERS],
        F.expr("max(max_lag_s) AS max_lag_s"),
    )


def last_expired_monday(
    run_time: datetime, retention_days: int = RETENTION_DAYS
) -> date:
    """Return the inclusive start-date cutoff for expired weeks.

    A week expires once more than ``retention_days`` full days have passed since it ended.
    """
    return run_time.date() - timedelta(weeks=1, days=retention_days + 1)


def weekly_counts(
    dated_lines: DataFrame, run_time: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Count distinct lines per source and ISO week, and flag ``expired`` weeks."""
    return (
        dated_lines.groupBy("source", week_start("ts").alias("week_start"))
        .agg(F.count_distinct("line_no").alias("line_count"))
        .selectExpr(
            "source",
            "week_start",
            "extract(YEAROFWEEK FROM week_start) AS iso_year",
            "weekofyear(week_start) AS iso_week",
            "line_count",
            f"week_start <= DATE '{last_expired_monday(run_time, retention_days)}' AS expired",
        )
    )


def last_stop_positions(log_lines: DataFrame) -> DataFrame:
    """Return each host's last replication stop position. A truncated last line yields nulls."""
    line = F.col("line_text")
    stopped_at = extract_timestamp(
        line, rf"\A({DATE_PATTERN}T{TIME_PATTERN}\.\d{{6}})Z "
    )
    stop_events = (
        filter_log_lines(log_lines, "error")
        .filter(line.contains(STOP_PHRASE))
        .withColumn("stopped_at", stopped_at)
        .filter("stopped_at IS NOT NULL")
    )
    file_field = F.split_part(line, F.lit(" "), F.lit(STOP_FILE_FIELD))
    return latest_per_key(stop_events, ["source"], ["line_no"]).select(
        F.col("source").alias("host"),
        "line_no",
        "stopped_at",
        null_if_empty(F.translate(file_field, "'", "")).alias("log_file"),
        extract_number(line, r" (\d{1,18})\z").alias("log_pos"),
    )
