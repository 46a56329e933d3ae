"""Checks that verify a job's output before it is committed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetkeeper.errors import VerificationError
from fleetkeeper.functions.digests import aggregate_hashes, row_hash
from fleetkeeper.operators.frames import union_all


def verify_row_count(table: str, expected_df: DataFrame, written_df: DataFrame) -> None:
    """Raise if the DataFrames' row counts differ. No column values are read."""
    tagged_df = expected_df.selectExpr("true AS old").unionByName(
        written_df.selectExpr("false AS old")
    )
    expected_count, actual_count = tagged_df.selectExpr(
        "count_if(old)", "count_if(NOT old)"
    ).first()
    if expected_count != actual_count:
        raise VerificationError(
            f"the new copy of {table} has {actual_count} rows instead of {expected_count}"
        )


def verify_values(
    table: str, expected_dfs: Sequence[DataFrame], written_dfs: Sequence[DataFrame]
) -> None:
    """Raise if row counts or checksums differ. Scans each DataFrame once without shuffling rows."""
    hashes = union_all(
        df.selectExpr(f"{row_hash(df.schema)} AS {side}")
        for side, dfs in {"old": expected_dfs, "new": written_dfs}.items()
        for df in dfs
    )
    summary_df = hashes.selectExpr(
        "count(old)",
        "count(new)",
        f"{aggregate_hashes('old')} = {aggregate_hashes('new')}",
    )
    expected_count, actual_count, checksums_match = summary_df.first()
    if expected_count != actual_count:
        raise VerificationError(
            f"the new copy of {table} has {actual_count} rows instead of {expected_count}"
        )
    if not checksums_match:
        raise VerificationError(
            f"the new copy of {table} has other values than it should"
        )
