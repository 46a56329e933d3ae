"""Tests for keyed updates, upserts and comparisons."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fleetkeeper.operators import keyed
from fleetkeeper.operators.alterations import AddColumn
from fleetkeeper.operators.tenants import soft_disable
from tests.support import to_multiset


def test_upsert_keeps_latest_row_and_uses_defaults_for_omitted_columns(spark):
    target_df = spark.createDataFrame(
        [(1, "old", True), (2, "old", True)], "id int, text string, on boolean"
    )
    target_df = AddColumn("t", "mark", "string", default=";").apply(target_df)
    target_df = keyed.update_where(target_df, F.lit(True), {"mark": F.lit("x")})
    source_df = spark.createDataFrame(
        [(2, None, 9), (2, "first", 8), (3, "new", 1)], "id int, text string, seq int"
    )
    expected = to_multiset(
        [(1, "old", True, "x"), (2, None, False, ";"), (3, "new", False, ";")]
    )

    merged_df = keyed.replace_into(target_df, source_df, ["id"], ["seq"])
    assert to_multiset(merged_df) == expected
    matched_keys = keyed.shared_keys(merged_df, source_df, ["id"])
    assert (
        to_multiset(
            keyed.replace_into(merged_df, source_df, ["id"], ["seq"], matched_keys)
        )
        == expected
    )


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 2), (None, 3)], "a int, b int")
    swapped_df = keyed.update_where(
        df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")}
    )
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (None, 3)])


def test_symmetric_diff_counts_duplicates_and_distinguishes_null_positions(spark):
    left_df = spark.createDataFrame(
        [("a", None), ("b", "b"), ("b", "b"), ("b", "b"), (None, None)],
        "x string, y string",
    )
    right_df = spark.createDataFrame(
        [(None, "a"), ("b", "b"), (None, None)], left_df.schema
    )
    expected = [("a", None, "left", 1), (None, "a", "right", 1), ("b", "b", "left", 2)]
    assert to_multiset(keyed.symmetric_diff(left_df, right_df)) == to_multiset(expected)


def test_new_ids_are_unused_and_do_not_depend_on_row_order(spark):
    existing_df = spark.sql("SELECT 'US' AS region, 500L AS id")
    new_df = spark.range(3000).selectExpr("'US' AS region", "string(id) AS login")
    rows_with_ids = to_multiset(
        keyed.with_unused_ids(new_df, existing_df, "id", ["login"])
    )
    assert len({row[2] for row in rows_with_ids if row[2] > 500}) == 3000
    assert (
        to_multiset(
            keyed.with_unused_ids(
                new_df.orderBy(F.desc("login")), existing_df, "id", ["login"]
            )
        )
        == rows_with_ids
    )


def test_soft_disable_rejects_zero_id_overflow_and_collisions(spark):
    tenant_ids = [0, 3, 4, 4_000_000, 2148, 10**13]
    settings_df = spark.createDataFrame(
        [("US", n) for n in tenant_ids] + [("EU", 3)],
        "region string, cfas_cfac_id long",
    )
    to_disable_df = settings_df.filter(
        "region = 'US' AND cfas_cfac_id <> 4000000"
    ).toDF("region", "tenant_id")
    assert to_multiset(
        soft_disable(settings_df, to_disable_df), "cfas_cfac_id", "outcome"
    ) == to_multiset(
        [
            (0, "refused_id"),
            (3_000_000, "disabled"),
            (4, "refused_collision"),
            (4_000_000, "untouched"),
            (2_148_000_000, "disabled"),
            (10**13, "refused_id"),
            (3, "untouched"),
        ]
    )


def test_find_missing_copies_returns_multiset_difference(spark, monkeypatch):
    monkeypatch.setattr(keyed, "COPIES_PER_BLOCK", 3)
    rng = random.Random(1)
    values = [None, 0.0, -0.0, float("nan"), 1.5]
    source_rows, target_rows = (
        [(rng.choice([None, "", "a"]), rng.choice(values)) for _ in range(size)]
        for size in (90, 60)
    )
    dfs = (
        spark.createDataFrame(rows, "text string, x double")
        for rows in (source_rows, target_rows)
    )
    actual = Counter(
        repr(tuple(row)) for row in keyed.find_missing_copies(*dfs).collect()
    )
    assert actual == Counter(map(repr, source_rows)) - Counter(map(repr, target_rows))
