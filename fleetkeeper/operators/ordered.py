"""Ordered window computations that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here each key's rows are split into consecutive
blocks. Each block is aggregated to one row, a window over those rows computes the values carried
over from other blocks, and a second window computes the final result within each block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetkeeper.operators.frames import lookup, union_all
from fleetkeeper.session import materialize


@dataclass(frozen=True)
class Series:
    """A window specification that partitions rows by ``keys`` and sorts them by ``order``.

    ``block`` is a SQL expression that must be non-decreasing in that order. Block width affects
    only how work is distributed: a task holds one block of rows, or one row per block of a key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str

    @classmethod
    def by_time(
        cls, keys: Sequence[str], column: str, *tiebreakers: str, seconds: int = 3600
    ) -> Series:
        epoch_seconds = (
            f"CAST({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"
        )
        return cls(keys, (column, *tiebreakers), f"{epoch_seconds} DIV {seconds}")

    @classmethod
    def by_number(
        cls, keys: Sequence[str], column: str, *tiebreakers: str, width: int = 16384
    ) -> Series:
        return cls(keys, (column, *tiebreakers), f"{column} DIV {width}")


def with_neighbours(
    df: DataFrame,
    series: Series,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the nearest non-null values from the rows strictly ``before`` or ``after`` each row.

    For a non-null value this is equivalent to ``lag`` or ``lead``. For a conditional value it acts
    as a forward or backward fill, and over a union of two tables it is an as-of join.
    """
    before, after = before or {}, after or {}
    sort_key = f"struct({', '.join(series.order)})"
    column_specs = [(name, "max_by", "lag") for name in before]
    column_specs += [(name, "min_by", "lead") for name in after]
    return _scan_by_block(
        df.withColumns({**before, **after}),
        series,
        summaries=[
            F.expr(
                f"{agg_func}({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}"
            )
            for name, agg_func, _ in column_specs
        ],
        scan=lambda window: {
            name: F.expr(f"{offset_func}({name}) IGNORE NULLS").over(window)
            for name, _, offset_func in column_specs
        },
    )


def with_sum_before(
    df: DataFrame, series: Series, name: str, value: Column
) -> DataFrame:
    """Add the exclusive running sum of an integer ``value``, starting at 0 for each key."""

    def prefix_sum(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))}

    return _scan_by_block(
        df.withColumn(name, value), series, [F.sum(name).alias(name)], prefix_sum
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, for sort columns with no natural blocks, such as strings.

    Range partitions serve as the blocks. Their bounds are sampled, so the partitioned data is
    materialized to keep block assignments stable.
    """
    blocks = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    series = Series(keys, order_by, "_slice")
    numbered = with_sum_before(materialize(blocks, "sliced"), series, name, F.lit(1))
    return numbered.withColumn(name, F.col(name) + 1).drop("_slice")


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    steps: Sequence[int],
    num_steps: int,
) -> DataFrame:
    """Compute exact quantiles of an integer column from each key's histogram.

    Returns one row per key and ``step``, with the smallest value of ``column`` whose cumulative
    count (``rows_through``) reaches ``step / num_steps`` of the key's ``total_rows``.
    """
    histogram = df.groupBy(*keys, column).count()
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("total_rows"))
    cumulative = with_sum_before(
        histogram, Series.by_number(keys, column), "below", F.col("count")
    )
    return (
        lookup(cumulative, totals, keys)
        .withColumn("rows_through", F.expr("below + count"))
        .withColumn("step", F.explode(F.lit(list(steps))))
        .filter(
            f"step * total_rows BETWEEN below * {num_steps} + 1 AND rows_through * {num_steps}"
        )
        .select(*keys, "step", "total_rows", column, "rows_through")
    )


def _scan_by_block(
    df: DataFrame,
    series: Series,
    summaries: Sequence[Column],
    scan: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Apply ``scan`` across blocks, then within each block. It must exclude the current row."""
    df = df.selectExpr("*", f"{series.block} AS _block", "0 AS _edge")
    cross_block_window = Window.partitionBy(*series.keys).orderBy("_block")
    block_window = Window.partitionBy(*series.keys, "_block").orderBy(
        "_edge", *series.order
    )
    # Pass in the values from other blocks as a sentinel row at each end of the block.
    sentinel_rows = (
        df.groupBy(*series.keys, "_block")
        .agg(*summaries)
        .withColumns(scan(cross_block_window))
        .selectExpr("*", "explode(array(-1, 1)) AS _edge")
    )
    scanned = union_all([df, sentinel_rows]).withColumns(scan(block_window))
    return scanned.filter("_edge = 0").drop("_block", "_edge")
