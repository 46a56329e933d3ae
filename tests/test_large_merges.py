"""Tests that shared transfer steps return exact results while minimizing full-row shuffles."""

from fleetkeeper.functions.digests import aggregate_hashes
from fleetkeeper.operators.keyed import latest_per_key, drop_superseded_rows
from tests.support import to_multiset, count_shuffled_rows


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark):
    key_expr = "CASE WHEN id < 5 THEN NULL WHEN id < 20 THEN id % 3 ELSE id END AS key"
    df = spark.range(2000).selectExpr(key_expr, "id AS line_no", "string(id) AS note")
    latest_df = drop_superseded_rows(df, ["key"], ["line_no"])
    assert 0 < count_shuffled_rows(latest_df, "note") <= 20
    assert to_multiset(latest_df) == to_multiset(
        latest_per_key(df, ["key"], ["line_no"])
    )


def test_digest_is_exact_sum_without_per_row_decimal_addition(spark):
    values = [2**63 - 1, 2**63 - 1, 2**63 - 1, -(2**63), -1, 0, 2**22, 2**44 + 5]
    literals = ", ".join(f"{value}L" for value in values)
    hashes_df = spark.range(3, numPartitions=3).selectExpr(
        f"explode(array({literals}, NULL)) AS hash"
    )
    digest_df = hashes_df.selectExpr(f"{aggregate_hashes('hash')} AS digest")
    assert (
        count_shuffled_rows(digest_df, "decimal") == 0 < count_shuffled_rows(digest_df)
    )
    assert digest_df.first()[0] == str(3 * sum(values))
    assert (
        hashes_df.filter("hash IS NULL").selectExpr(aggregate_hashes("hash")).first()[0]
        == "0"
    )
