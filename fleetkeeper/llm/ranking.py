"""Global row numbers and prefix sums without an unpartitioned window over all rows.

Rows are range-partitioned and sorted. Only one aggregate row per partition is ever combined
globally, so the broadcast size is bounded by the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetkeeper.llm.runtime import checkpoint_table

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def range_sort(
    df: DataFrame, sort_cols: Sequence[Column | str], label: str
) -> DataFrame:
    """Sort globally and add a monotonically increasing, non-consecutive ``position`` column.

    Range boundaries are sampled, so the result is checkpointed to keep positions stable.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint_table(
        sorted_df.withColumn("position", F.monotonically_increasing_id()), label
    )


def with_row_number(sorted_df: DataFrame, name: str) -> DataFrame:
    """Add consecutive, zero-based row numbers to range-sorted rows without shuffling them."""
    local_index = F.col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    offset_df = _with_partition_offsets(sorted_df, {name: F.lit(1)})
    return offset_df.withColumn(name, F.col("_inherited")[name] + local_index).drop(
        "_slice", "_inherited"
    )


def with_prefix_sums(sorted_df: DataFrame, **values: Column) -> DataFrame:
    """Add the sum of each value over all preceding rows of a range-sorted DataFrame."""
    local_sums = _exclusive_prefix_sums(
        values.items(), Window.partitionBy("_slice").orderBy("position")
    )
    global_sums = {
        name: F.col("_inherited")[name] + total for name, total in local_sums.items()
    }
    return (
        _with_partition_offsets(sorted_df, values)
        .withColumns(global_sums)
        .drop("_slice", "_inherited")
    )


def _with_partition_offsets(
    sorted_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    partitioned_df = sorted_df.withColumn("_slice", F.shiftright("position", _ROW_BITS))
    totals_df = partitioned_df.groupBy("_slice").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    prefix_sums = _exclusive_prefix_sums(
        ((name, F.col(name)) for name in values), Window.orderBy("_slice")
    )
    offsets = F.struct(*(total.alias(name) for name, total in prefix_sums.items()))
    return partitioned_df.join(
        F.broadcast(totals_df.select("_slice", offsets.alias("_inherited"))), "_slice"
    )


def _exclusive_prefix_sums(
    values: Iterable[tuple[str, Column]], window: WindowSpec
) -> dict[str, Column]:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        for name, value in values
    }
