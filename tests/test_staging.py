"""Tests for sanitizing entire regions."""

import pytest

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import SETTINGS, SIDE_ROWS, STAGING_REGIONS, USERS
from fleetkeeper.operators.masking import Overwrite, audit_unmasked_values
from fleetkeeper.plans.sanitize import sanitize, truncate_side_tables
from fleetkeeper.sources.snapshot import Snapshot
from tests.support import to_multiset


def test_sanitize_fully_masks_only_target_regions_and_is_idempotent(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    store = snapshot.open_store()
    assert not sanitize(store, STAGING_REGIONS).filter("rows_changed > 0").isEmpty()

    tables = {table: store.read(table.name) for table in (SETTINGS, USERS, SIDE_ROWS)}
    assert audit_unmasked_values(tables, STAGING_REGIONS).isEmpty()
    non_staging_filter = f"region NOT IN {STAGING_REGIONS}"
    for table, df in tables.items():
        assert df.dtypes == snapshot.read(table.name).dtypes
        assert to_multiset(df.filter(non_staging_filter)) == to_multiset(
            snapshot.read(table.name).filter(non_staging_filter)
        )
    assert sanitize(store, STAGING_REGIONS).filter("rows_changed > 0").isEmpty()


def test_sanitize_requires_regions_and_accepts_custom_policy(spark, odd_dir):
    store = Snapshot(spark, odd_dir).open_store()
    with pytest.raises(InvalidRequestError):
        sanitize(store, [])
    sanitize(store, ["TS"], [Overwrite("names", USERS, "cfus_name", "Someone")])
    assert set(to_multiset(store.read(USERS.name, region="TS"), "cfus_name")) == {
        ("Someone",)
    }


def test_truncate_preserves_schema_and_files_of_other_tables(spark, odd_dir):
    store = Snapshot(spark, odd_dir).open_store()
    file_sets = []
    original_df = store.read(SIDE_ROWS.name)
    for region in ("EU", "US"):
        with store.draft() as draft:
            truncate_side_tables(draft, ["webhooks"], [region])
        file_sets.append(set(store.read(SIDE_ROWS.name).inputFiles()))
    truncated_df = store.read(SIDE_ROWS.name, table_name="webhooks", region="EU")
    assert truncated_df.isEmpty() and truncated_df.dtypes == original_df.dtypes
    assert file_sets[1] == {
        path for path in file_sets[0] if "=US/by_table_name=webhooks/" not in path
    }
