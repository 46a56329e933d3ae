"""Tests that merging a large key set into a table avoids shuffling unmatched rows."""

import pytest

from fleetkeeper.operators import sieve
from fleetkeeper.operators.keyed import replace_into
from tests.support import to_multiset, session_settings, count_shuffled_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
KEY = ["region", "id"]


@pytest.fixture(autouse=True)
def all_keys_count_as_many(monkeypatch):
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)


@pytest.fixture
def stored(spark):
    return spark.range(5000).selectExpr("'US' AS region", "id", "'old' AS note")


def test_upsert_shuffles_few_unchanged_rows(spark, stored):
    incoming_df = stored.filter("id % 100 = 0").replace("old", "new")
    with session_settings(spark, NO_BROADCAST_CONF):
        merged_df = replace_into(
            stored, incoming_df, KEY, replaced=incoming_df.select(KEY)
        )
        assert count_shuffled_rows(merged_df) < 300
    assert to_multiset(merged_df, "note") == {("old",): 4950, ("new",): 50}


@pytest.mark.parametrize("words", [1, sieve.WORDS])
@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_prefiltered_joins_are_exact_with_nulls_duplicates_and_saturated_filter(
    spark, monkeypatch, words, id_type
):
    monkeypatch.setattr(sieve, "WORDS", words)
    columns = (
        "if(id % 7 = 0, NULL, 'US') AS region",
        "nullif(id % 200 - 50, 3) AS id",
        "id AS n",
    )
    df = spark.range(400).selectExpr(*columns)
    keys_df = df.filter("n % 3 = 2").selectExpr("region", f"{id_type}(id) AS id")
    assert to_multiset(sieve.semi_join_keys(df, keys_df, KEY)) == to_multiset(
        df.join(keys_df, KEY, "left_semi")
    )
    assert to_multiset(sieve.anti_join_keys(df, keys_df, KEY)) == to_multiset(
        df.join(keys_df, KEY, "left_anti")
    )
