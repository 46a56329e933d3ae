"""Tests for data skipping when multiple indexes share one clustered file layout."""

import random
from math import isqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import LINE_ITEMS
from fleetkeeper.operators.alterations import (
    CreateIndex,
    DropIndex,
    RenameColumn,
    altered,
)
from fleetkeeper.operators.clustering import get_indexes
from fleetkeeper.plans.alter import alter_tables, with_file_number
from fleetkeeper.queries.migrations import add_second_index
from fleetkeeper.sources.store import TableStore
from tests.support import assert_matches_sql, to_multiset, line_item, sum_scan_metric

ITEMS = LINE_ITEMS.name
TENANT = "uvli_cfac_id"
SKU = "uvli_sku"


def assert_lookups_skip_most_files(df):
    rows = df.select(TENANT, SKU, "file_no").collect()
    files = {row.file_no for row in rows}
    assert files == set(range(1, len(files) + 1)) and len(files) <= isqrt(len(rows))
    for column in (TENANT, SKU):
        file_stats = []
        for file_no in files:
            file_values = [row[column] for row in rows if row.file_no == file_no]
            if non_null_values := [value for value in file_values if value is not None]:
                file_stats.append(
                    (min(non_null_values), max(non_null_values), len(file_values))
                )
        values = {row[column] for row in rows} - {None}
        rows_scanned = (
            sum(size for low, high, size in file_stats if low <= value <= high)
            for value in values
        )
        assert mean(rows_scanned) <= 0.31 * len(rows)


def test_add_second_index_preserves_rows_and_both_indexes(spark, larger_sample_dir):
    result_df = add_second_index(spark, larger_sample_dir)
    assert_matches_sql(result_df.drop("file_no"), larger_sample_dir, f"FROM {ITEMS}")
    assert_lookups_skip_most_files(result_df)


def test_add_second_index_preserves_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir
):
    for data_dir in (odd_dir, empty_dir):
        assert_matches_sql(
            add_second_index(spark, data_dir).drop("file_no"), data_dir, f"FROM {ITEMS}"
        )


def test_data_skipping_handles_skew_nulls_and_rewrites(spark, fleet):
    rng = random.Random(1)
    tenant_ids = [*range(20), *[10] * 60]
    skus = [*"abcdefghijklmnopqrsé😀", *[None] * 40]
    items = [
        line_item("US", rng.choice(tenant_ids), n, sku=rng.choice(skus))
        for n in range(1000)
    ]
    store = fleet(uvli_line_items=items).open_store()
    alter_tables(store, [CreateIndex(ITEMS, [TENANT])])
    store = TableStore(spark, store.folder.uri)
    alter_tables(store, [CreateIndex(ITEMS, [SKU])])
    with store.draft() as draft:
        draft.rewrite(ITEMS, lambda df: df.withColumn("uvli_note", F.lit("later")))

    assert get_indexes(store.read(ITEMS).schema) == [[TENANT], [SKU]]
    assert_lookups_skip_most_files(with_file_number(store.read(ITEMS)))
    for column, value in ((TENANT, 2), (SKU, "r")):
        result_df = store.read(ITEMS).filter(F.col(column) == value).select("uvli_id")
        assert to_multiset(result_df) == to_multiset(
            [item["uvli_id"]] for item in items if item[column] == value
        )
        assert 0 < sum_scan_metric(result_df, "numOutputRows") < 200


def test_indexes_track_column_renames_and_can_be_dropped(fleet):
    steps = [
        CreateIndex(ITEMS, columns)
        for columns in ([SKU, TENANT], [TENANT], [SKU, TENANT])
    ]
    df = altered(fleet().read(ITEMS), [*steps, RenameColumn(ITEMS, SKU, "code")])
    assert get_indexes(df.schema) == [["code", TENANT], [TENANT]]
    assert get_indexes(altered(df, [DropIndex(ITEMS, ["code", TENANT])]).schema) == [
        [TENANT]
    ]
    with pytest.raises(InvalidRequestError, match="missing_index"):
        altered(df, [DropIndex(ITEMS, ["code"])])
