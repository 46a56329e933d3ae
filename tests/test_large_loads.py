"""Tests that loading a new table and verifying a load avoid a full copy or shuffle."""

from fleetkeeper.model import LINE_ITEMS
from fleetkeeper.operators.keyed import replace_into
from fleetkeeper.plans import arrivals
from tests.support import to_multiset, line_item, count_shuffled_rows


def test_checksum_detects_corrupted_new_row_without_full_shuffle(
    spark, fleet, monkeypatch
):
    store = fleet(uvli_line_items=[line_item("EU", 1, n) for n in (1, -1)]).open_store()
    transfers_df = spark.range(2).selectExpr(
        "id request_id", "'EU' dst_region", "id dst_id", "false mask"
    )
    source_df = spark.range(4000).selectExpr(
        "'EU' region", "id % 2 uvli_cfac_id", "id uvli_id", "string(id) uvli_note"
    )
    monkeypatch.setattr(
        arrivals, "replace_into", lambda *args: replace_into(*args).replace("10", "x")
    )
    with store.draft() as draft:
        load = arrivals.DestinationLoader(draft, transfers_df).load(
            LINE_ITEMS, source_df, bounds=None
        )
    counts_df = arrivals.tenant_counts([load])
    assert count_shuffled_rows(counts_df) < 100
    actual = to_multiset(
        counts_df,
        "tenant_id",
        "rows_moved",
        "rows_replaced",
        "rows_after",
        "rows_missing",
    )
    assert actual == to_multiset([(0, 2000, 0, 2000, 1), (1, 2000, 1, 2001, 0)])
