"""Indexes implemented as a sort order, so that lookups can skip files using Parquet statistics.

A single index is a plain sort. Multiple indexes share a Z-order: each index value is replaced by
its dense rank, and the ranks' bits are interleaved. The leading bits identify a *zone*, and no file
spans two zones. With two bits per index, a zone covers a quarter of each index's distinct values,
so the average lookup reads about a quarter of the rows or less, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from fleetkeeper.functions.columns import INDEXES, quoted
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.ordered import with_position
from fleetkeeper.session import run_in_parallel, materialize

ZONE = "index_zone"
ROWS_PER_TASK = 1_000_000

_ZONE_BITS_PER_INDEX = 2
_RANK_BITS = 16


def get_indexes(schema: StructType) -> list[list[str]]:
    """Return the columns of each of a table's indexes, in index creation order."""
    entries = sorted(
        (int(index_id), position, field.name)
        for field in schema
        for index_id, position in field.metadata.get(INDEXES, {}).items()
    )
    indexes: dict[int, list[str]] = {}
    for index_id, _, name in entries:
        indexes.setdefault(index_id, []).append(name)
    return list(indexes.values())


def with_indexes(rows: DataFrame, indexes: Sequence[Sequence[str]]) -> DataFrame:
    """Store the index definitions in column metadata so that they survive column renames."""
    for field in rows.schema:
        positions = {
            str(n): list(i).index(field.name)
            for n, i in enumerate(indexes)
            if field.name in i
        }
        metadata = {
            name: value for name, value in field.metadata.items() if name != INDEXES
        }
        if positions != field.metadata.get(INDEXES, {}):
            rows = rows.withMetadata(
                field.name, metadata | ({INDEXES: positions} if positions else {})
            )
    return rows


def range_sort(
    rows: DataFrame, sort_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition the rows and sort within each partition.

    The range key is salted with a hash of the integer columns so a hot key can span partitions.
    """
    sort_cols = list(map(quoted, sort_cols))
    integer_cols = [
        quoted(f.name) for f in rows.schema if isinstance(f.dataType, IntegralType)
    ]
    range_keys = [*sort_cols, F.xxhash64(*sort_cols, *integer_cols)]
    return rows.repartitionByRange(
        *([num_partitions] if num_partitions else []), *range_keys
    ).sortWithinPartitions(sort_cols)


def sort_by_z_order(
    rows: DataFrame, indexes: Sequence[Sequence[str]], partition_cols: Sequence[str]
) -> DataFrame:
    """Sort rows by ``partition_cols``, then by the indexes' Z-order, and add the `ZONE` column.

    Small tables get fewer zones: at most the square root of the row count.
    """
    bits = min(_RANK_BITS, 62 // len(indexes))
    rank_cols = [f"_rank_{index_id}" for index_id in range(len(indexes))]
    rank_jobs = [
        partial(_rank_index_values, rows, *entry, bits)
        for entry in zip(indexes, rank_cols)
    ]
    for index, (ranks, row_count) in zip(
        indexes, run_in_parallel(rows.sparkSession, rank_jobs)
    ):
        rows = lookup(rows, ranks, index)
    z_order_expr = " | ".join(
        f"shiftleft(shiftright({rank_col}, {bit}) & 1, {bit * len(rank_cols) + offset})"
        for bit in range(bits)
        for offset, rank_col in enumerate(reversed(rank_cols))
    )
    zone_bits = min(
        _ZONE_BITS_PER_INDEX * len(rank_cols), max(row_count.bit_length() - 1, 0) // 2
    )
    zoned = rows.withColumn("_z", F.expr(z_order_expr)).withColumn(
        ZONE, F.shiftright("_z", bits * len(rank_cols) - zone_bits)
    )
    return range_sort(
        zoned.drop(*rank_cols),
        [*partition_cols, ZONE, "_z"],
        row_count // ROWS_PER_TASK + 1,
    ).drop("_z")


def _rank_index_values(
    rows: DataFrame, index: Sequence[str], name: str, bits: int
) -> tuple[DataFrame, int]:
    """Return the distinct index values with ranks scaled to ``bits``, and the input row count."""
    columns = list(map(quoted, index))
    value_counts = materialize(
        rows.groupBy(columns).agg(F.expr("count(*) AS _rows")), "values"
    )
    distinct_count, row_count = value_counts.selectExpr(
        "count(*)", "nvl(sum(_rows), 0)"
    ).first()
    ranked = with_position(value_counts.select(columns), [], columns, name)
    scaled_rank = F.expr(f"shiftleft({name} - 1, {bits}) DIV {max(distinct_count, 1)}")
    return materialize(ranked.withColumn(name, scaled_rank), "ranks"), row_count
