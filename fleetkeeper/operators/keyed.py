"""Updates, upserts and comparisons of keyed tables, implemented as projections and joins."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import quoted
from fleetkeeper.operators.frames import conform, lookup, union_all
from fleetkeeper.operators.sieve import split_by_prefilter, anti_join_keys
from fleetkeeper.session import materialize

ID_BUCKETS = 1024
COPIES_PER_BLOCK = 1 << 16


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    values = F.struct(*[quoted(name) for name in rows.columns if name not in key])
    latest = rows.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*key, "_latest.*")


def drop_superseded_rows(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimized for stored rows with few duplicate keys.

    Key hashes are counted first, and only rows with a duplicate hash are shuffled and sorted.
    If there are none, ``rows`` is returned unchanged.
    """
    key_hash = F.xxhash64(*key)
    counts = rows.groupBy(key_hash.alias("_repeat")).count()
    dup_hashes = materialize(counts.filter("count > 1").select("_repeat"), "keys")
    if dup_hashes.isEmpty():
        return rows
    candidates, unique_rows = (
        rows.join(dup_hashes, key_hash == F.col("_repeat"), how)
        for how in ("left_semi", "left_anti")
    )
    return latest_per_key(candidates, key, order_by).unionByName(unique_rows)


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Assign ``values`` where the condition is true, preserving column types and metadata."""
    schema = rows.schema
    assignments = {
        name: F.when(condition, value.cast(schema[name].dataType))
        .otherwise(F.col(quoted(name)))
        .alias(name, metadata=schema[name].metadata)
        for name, value in values.items()
    }
    return rows.withColumns(assignments)


def shared_keys(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys of ``target`` that are also in ``incoming``, shuffling only key columns."""
    matched_keys = target.select(*key).join(
        incoming.select(*key), list(key), "left_semi"
    )
    return materialize(matched_keys, "keys")


def replace_into(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert by whole-row replacement.

    An incoming row replaces the target row with the same key; all other target rows are retained.
    Missing columns take their defaults, never the old values. With ``order_by``, the latest
    incoming row per key is used; without it, the incoming keys must be unique.

    For a large target, pass the result of `shared_keys` as ``replaced`` so that nearly all
    retained rows avoid a shuffle.
    """
    if replaced is None:
        keys = incoming.select(*key).distinct() if order_by else incoming.select(*key)
        retained = target.join(keys, list(key), "left_anti")
    else:
        retained = anti_join_keys(target, replaced, key)
    upserts = latest_per_key(incoming, key, order_by) if order_by else incoming
    return conform(retained, target.schema).unionByName(conform(upserts, target.schema))


def with_upsert_origin(
    merged: DataFrame, incoming: DataFrame, replaced: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each row's upsert outcome as ``origin``: ``kept``, ``replaced`` or ``inserted``."""
    origins = (
        union_all([incoming.select(*key), replaced.selectExpr("*", "true AS _met")])
        .groupBy(*key)
        .agg(F.expr("if(any(_met), 'replaced', 'inserted') AS origin"))
    )
    labelled = lookup(merged, materialize(origins, "origins"), key)
    return labelled.fillna({"origin": "kept"})


def count_rows_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence counts, ``in_left`` and ``in_right``.

    Rows are compared by grouping on every column, so the comparison is null-safe and unaffected
    by hash collisions.
    """
    combined = union_all([left.selectExpr("*", "true AS _left"), right])
    return combined.groupBy([quoted(name) for name in left.columns]).agg(
        F.expr("count(_left) AS in_left"), F.expr("count(*) - count(_left) AS in_right")
    )


def find_missing_copies(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows to append so a keyless table has at least as many copies as ``incoming``.

    This is a null-safe multiset difference: the n-th copy of an incoming row matches the n-th
    copy in ``target``. Only unmatched copies are returned, so merging is idempotent. Nearly all
    rows that are absent from ``target`` avoid a shuffle.
    """
    dtypes = {quoted(name): dtype for name, dtype in incoming.dtypes}
    hashable_cols = [
        name for name, dtype in dtypes.items() if not re.search("map<|variant", dtype)
    ]
    incoming, unmatched = split_by_prefilter(incoming, target, hashable_cols)
    # Grouping normalizes -0.0 to 0.0. To preserve it, also group floating-point columns by their
    # string representation and take their values from an input row.
    float_cols = [
        name for name, dtype in dtypes.items() if re.search("float|double", dtype)
    ]
    aliases = {name: f"_exact_{i}" for i, name in enumerate(float_cols)}
    both = union_all(
        [incoming.selectExpr("*", "1 AS _gain"), target.selectExpr("*", "-1 AS _gain")]
    )
    deltas = both.groupBy(
        *dtypes, *(F.expr(f"string({name})") for name in float_cols)
    ).agg(
        F.expr("sum(_gain) AS _gain"),
        *(F.any_value(name).alias(aliases[name]) for name in float_cols),
    )
    exprs = (f"{aliases.get(name, name)} AS {name}" for name in dtypes)
    return (
        repeated(deltas.filter("_gain > 0"), "_gain")
        .selectExpr(*exprs)
        .unionByName(unmatched)
    )


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (must be positive), spreading large counts across tasks."""
    blocks = rows.selectExpr(
        "*", f"explode(sequence({copies}, 1, -{COPIES_PER_BLOCK})) AS _to_go"
    )
    explode_expr = f"explode(sequence(1, least(_to_go, {COPIES_PER_BLOCK}))) AS _copy"
    return (
        blocks.hint("repartition").selectExpr("*", explode_expr).drop("_to_go", "_copy")
    )


def symmetric_diff(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return rows whose counts differ, with the ``side`` that has more and its extra ``copies``."""
    count_diff = F.expr("in_left - in_right")
    side = F.when(count_diff > 0, sides[0]).otherwise(sides[1])
    return (
        count_rows_by_side(left, right)
        .filter(count_diff != 0)
        .withColumns({"side": side, "copies": F.abs(count_diff)})
        .drop("in_left", "in_right")
    )


def with_unused_ids(
    new_rows: DataFrame, table: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Assign new rows ids above the maximum id that ``table`` has in their region.

    Rows are hashed by ``natural_key`` into buckets with interleaved id sequences. This avoids
    numbering a whole region in one task and is deterministic across task retries. The ids are
    not contiguous, and on overflow they continue below the minimum id.
    """
    id_range = F.struct(
        F.min(id_column).alias("lowest"), F.max(id_column).alias("highest")
    )
    used_ranges = table.groupBy("region").agg(id_range.alias("_used"))
    bucketed = new_rows.withColumn(
        "_lane", F.pmod(F.xxhash64(*natural_key), F.lit(ID_BUCKETS))
    )
    row_num = F.row_number().over(
        Window.partitionBy("region", "_lane").orderBy(*natural_key)
    )
    offset = (row_num.cast("bigint") - 1) * ID_BUCKETS + F.col("_lane") + 1
    new_id = F.expr(
        "nvl(try_add(nvl(_used.highest, 0), _offset), _used.lowest - _offset)"
    )
    numbered = lookup(bucketed.withColumn("_offset", offset), used_ranges, ["region"])
    return numbered.withColumn(id_column, new_id).drop("_lane", "_offset", "_used")
