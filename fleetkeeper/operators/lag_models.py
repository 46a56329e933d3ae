"""Statistics and forecasts of replication lag, for tuning the monitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.functions.times import week_start
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.health import (
    DEFAULT_THRESHOLDS,
    PROBE_ORDER,
    database_hosts,
    lag_readings,
)
from fleetkeeper.operators.ordered import quantiles, with_neighbours

PERCENTILES = (50, 95, 99)
MAX_GAP = "INTERVAL 120 SECONDS"
MIN_PAIRS = 10
# Pseudo-count given to the coarser level's rate when smoothing a finer level's rate.
PRIOR_WEIGHT = 20
UNKNOWN_RISK = 0.5


def lag_samples(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return deduplicated lag readings for database hosts."""
    regions = database_hosts(hosts).select("host", "region")
    return lookup(lag_readings(probes), regions, ["host"], "inner").distinct()


def weekly_percentiles(samples: DataFrame) -> DataFrame:
    """Compute lag percentiles per region and week from a lag histogram."""
    group_cols = ["region", "week_start"]
    weekly_samples = samples.withColumn("week_start", week_start("probed_at"))
    return (
        quantiles(weekly_samples, group_cols, "lag_s", [*PERCENTILES, 100], 100)
        .groupBy(group_cols)
        .agg(
            F.expr("max(total_rows) AS samples"),
            F.expr("max(lag_s) AS max_lag_s"),
            *[
                F.expr(f"max(if(step = {p}, lag_s, NULL)) AS p{p}_lag_s")
                for p in PERCENTILES
            ],
        )
    )


def with_adjacent_lags(samples: DataFrame) -> DataFrame:
    """Add ``previous_lag_s`` and ``next_lag_s`` (null beyond ``MAX_GAP``), and ``next_at``."""
    sample = F.struct("probed_at", "lag_s")
    adjacent = with_neighbours(
        samples, PROBE_ORDER, {"_last": sample}, {"_next": sample}
    )
    return adjacent.selectExpr(
        "* EXCEPT (_last, _next)",
        f"if(probed_at <= _last.probed_at + {MAX_GAP}, _last.lag_s, NULL) AS previous_lag_s",
        f"if(_next.probed_at <= probed_at + {MAX_GAP}, _next.lag_s, NULL) AS next_lag_s",
        "_next.probed_at AS next_at",
    )


def fit_lag_lines(samples: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model of log lag for each host and forecast the next lag.

    The fit needs only running moments, so it is a plain aggregation.
    """
    points = with_adjacent_lags(samples).selectExpr(
        "*", "if(next_lag_s IS NULL, NULL, log1p(lag_s)) AS x", "log1p(next_lag_s) AS y"
    )
    can_fit = f"count(y) >= {MIN_PAIRS} AND min(x) < max(x) AND min(y) < max(y)"
    return (
        points.groupBy("host")
        .agg(
            F.expr("count(y) AS pairs"),
            F.expr("max(if(next_at IS NULL, lag_s, NULL)) AS last_lag_s"),
            F.expr(f"if({can_fit}, regr_slope(y, x), NULL) AS slope"),
            F.expr(f"if({can_fit}, regr_intercept(y, x), NULL) AS intercept"),
        )
        .selectExpr("*", "expm1(intercept + slope * log1p(last_lag_s)) AS next_lag_s")
    )


def build_breach_features(
    samples: DataFrame, breach_lag_s: int = DEFAULT_THRESHOLDS.relax_at_lag_s
) -> DataFrame:
    """Build point-in-time features, with a label if the next sample is within ``MAX_GAP``.

    The features are ``side`` (whether the lag is at or above the threshold), ``band`` (the log2
    ratio of lag to threshold, binned in steps of 0.5) and ``trend`` since the previous sample.
    """
    return with_adjacent_lags(samples).selectExpr(
        "probe_id",
        "host",
        "probed_at",
        "lag_s",
        f"next_lag_s >= {breach_lag_s} AS breached",
        "next_at",
        f"lag_s >= {breach_lag_s} AS side",
        f"greatest(-6, least(6, floor(2 * log2((lag_s + 1) / {breach_lag_s + 1})))) AS band",
        "CAST(coalesce(sign(lag_s - previous_lag_s), 0) AS int) AS trend",
    )


def fit_breach_model(examples: DataFrame) -> DataFrame:
    """Estimate breach rates by side, band and trend, shrinking each level towards its parent.

    Shrinkage lets a cell with few examples fall back on the coarser estimate. The model has under
    a hundred rows regardless of input size, and fitting it takes one aggregation.
    """
    cells = examples.groupBy("side", "band", "trend").agg(
        F.expr("count(breached) AS examples"), F.expr("count_if(breached) AS breaches")
    )

    def estimate_rate(prior_col: str | None, *group_cols: str) -> Column:
        window = Window.partitionBy(*group_cols)
        breaches = F.sum("breaches").over(window)
        total = F.sum("examples").over(window)
        if prior_col is None:
            return breaches / total
        return (breaches + PRIOR_WEIGHT * F.col(prior_col)) / (total + PRIOR_WEIGHT)

    return (
        cells.filter("examples > 0")
        .withColumn("side_risk", estimate_rate(None, "side"))
        .withColumn("band_risk", estimate_rate("side_risk", "side", "band"))
        .withColumn("trend_risk", estimate_rate("band_risk", "side", "band", "trend"))
    )


def score_breach_risk(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` from the most specific model level that matches the sample's features."""
    levels = {
        "trend_risk": ["side", "band", "trend"],
        "band_risk": ["side", "band"],
        "side_risk": ["side"],
    }
    for risk_col, join_keys in levels.items():
        features = lookup(
            features, model.select(*join_keys, risk_col).distinct(), join_keys
        )
    return features.withColumn("risk", F.coalesce(*levels, F.lit(UNKNOWN_RISK))).drop(
        *levels
    )
