"""Tests that merging into a keyless table shuffles only potential duplicates."""

from fleetkeeper.operators.keyed import find_missing_copies
from tests.support import to_multiset, count_shuffled_rows


def test_unmatched_source_rows_are_not_shuffled(spark):
    columns = "nullif(id DIV 2, 0) AS amount", "binary(string(id DIV 2)) AS token"
    source_df, target_df = (
        spark.range(size).selectExpr(*columns) for size in (4000, 5)
    )
    missing_df = find_missing_copies(source_df, target_df)
    assert 0 < count_shuffled_rows(missing_df, "token") < 50
    assert to_multiset(missing_df.selectExpr("amount", "string(token)")) == to_multiset(
        (n // 2, str(n // 2)) for n in range(5, 4000)
    )
