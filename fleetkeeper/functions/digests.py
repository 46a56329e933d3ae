"""Order-independent checksums for comparing two sets of rows.

They detect accidental changes, such as a corrupt file or a lossy cast. They are not cryptographic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from fleetkeeper.functions.columns import LOSSLESS_JSON_OPTIONS, quoted

_JSON_OPTIONS = ", ".join(
    f'"{text}"' for option in LOSSLESS_JSON_OPTIONS.items() for text in option
)


def row_hash(fields: Iterable[StructField]) -> str:
    """Build SQL for a 64-bit hash of a row's values, independent of column order."""
    hash_inputs = []
    for field in sorted(fields, key=lambda field: field.name):
        column = quoted(field.name)
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        value_expr = f"to_json({column}, map({_JSON_OPTIONS}))" if is_nested else column
        # Spark's hash skips nulls, so (1, null) and (null, 1) would collide without the null flags.
        hash_inputs += [f"{column} IS NULL", value_expr]
    return f"xxhash64({', '.join(hash_inputs)})"


def aggregate_hashes(hash_expr: str) -> str:
    """Build SQL that sums row hashes. Unlike with XOR, duplicate rows don't cancel out.

    Summing wide decimals is slow, so each hash is split into three bit ranges. Each is summed as a
    bigint, which is safe for 2^41 rows, and the exact total is reassembled once per group.
    """
    bit_ranges = {
        1 << 44: f"shiftright({hash_expr}, 44)",
        1 << 22: f"shiftright({hash_expr}, 22) & {(1 << 22) - 1}",
        1: f"({hash_expr}) & {(1 << 22) - 1}",
    }
    partial_sums = (
        f"CAST(sum({bits}) AS decimal(19)) * {weight}BD"
        for weight, bits in bit_ranges.items()
    )
    return f"CAST(nvl({' + '.join(partial_sums)}, 0) AS string)"
