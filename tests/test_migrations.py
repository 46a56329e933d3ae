"""Tests for schema changes and migration scripts."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from fleetkeeper.errors import InvalidRequestError, VerificationError
from fleetkeeper.model import (
    SCHEMA_CHANGES,
    LINE_ITEM_CHANGES,
    LINE_ITEMS,
    REGIONS,
    SIDE_ROWS,
    USERS,
)
from fleetkeeper.operators.alterations import (
    AddColumn,
    CreateIndex,
    DeleteRows,
    DropColumn,
    RenameColumn,
    RequireColumn,
    RetypeColumn,
    UpdateRows,
    violations,
)
from fleetkeeper.plans import alter
from fleetkeeper.plans.upkeep import unused_folders
from fleetkeeper.sources.store import TableStore
from tests.support import (
    to_multiset,
    line_item,
    listed,
    side_row,
    make_registry_row,
    user,
)

ITEMS = LINE_ITEMS.name
OLD_TIMESTAMP = datetime(2020, 1, 1)


@pytest.fixture
def store(fleet):
    return fleet(
        uvli_line_items=[
            line_item("US", 1, 1, price=Decimal(10), sku="a", term="n/a"),
            line_item("EU", 1, 1, price=Decimal(20), sku=None, term=" 12"),
            line_item("TS", 1, 1, price=Decimal(30), sku="c"),
        ],
        cfus_users=[user("US", 1, 1), user("US", 2, 1), user("EU", 2, 1)],
        accounts_partitions=[make_registry_row("acme", "US", 1)],
        partitions_by_instance=listed(REGIONS, "scratch"),
        side_table_rows=[
            side_row(
                "TS",
                SCHEMA_CHANGES,
                1,
                "db_manager",
                script_name="raise.sql",
                last_applied=OLD_TIMESTAMP,
            ),
            *[side_row(region, "scratch", 1) for region in ("US", "EU")],
        ],
    ).open_store()


def read_prices(store):
    return dict(to_multiset(store.read(ITEMS), "region", "uvli_price").keys())


def read_ledger(store):
    return to_multiset(
        store.read(SIDE_ROWS.name, table_name=SCHEMA_CHANGES),
        "region",
        "script_name",
        "last_applied",
    )


@pytest.mark.parametrize("default", [False, 0, "0"])
def test_add_column_persists_default_and_not_null_constraint(spark, store, default):
    alter.alter_tables(
        store, [AddColumn(ITEMS, "flag", "boolean", default, True, after="uvli_id")]
    )
    df = TableStore(spark, store.folder.uri).read(ITEMS)
    assert df.columns[:3] == ["uvli_id", "flag", "region"]
    assert df.schema["flag"].metadata == {"default": default, "not_null": True}
    assert to_multiset(df, "flag") == {(False,): 3}


@pytest.mark.parametrize(
    "step",
    [
        AddColumn(ITEMS, "UVLI_SKU", "string"),
        AddColumn(ITEMS, "new", "string", after="absent"),
        AddColumn(ITEMS, "new", "string", not_null=True),
        RenameColumn(ITEMS, "uvli_sku", "uvli_note"),
        DropColumn(ITEMS, "absent"),
        DropColumn("absent", "uvli_sku"),
        RequireColumn(ITEMS, "uvli_sku"),
        RetypeColumn(ITEMS, "uvli_term", "int"),
    ],
    ids=repr,
)
def test_invalid_step_aborts_migration_before_any_write(store, step):
    version = store.current()
    with pytest.raises(InvalidRequestError):
        alter.alter_tables(store, [DropColumn(USERS.name, "cfus_name"), step])
    assert store.current() is version and unused_folders(store) == []


def test_row_count_mismatch_prevents_commit(store, monkeypatch):
    version = store.current()
    expected_df = store.read(ITEMS)
    monkeypatch.setattr(alter, "checked", lambda df, steps: expected_df)
    with pytest.raises(VerificationError, match="2 rows instead of 3"):
        alter.alter_tables(store, [DeleteRows(ITEMS, "region = 'US'")])
    assert store.current() is version


@pytest.mark.parametrize(
    "step", [DeleteRows(ITEMS, "true"), DropColumn(ITEMS, "uvli_id")], ids=repr
)
def test_online_migration_must_preserve_keys(store, step):
    with pytest.raises(InvalidRequestError, match="online"):
        alter.alter_online(store, LINE_ITEMS, [step], store.read(LINE_ITEM_CHANGES))


def test_violations_preserve_original_values(store):
    steps = {
        "gone": DropColumn(ITEMS, "uvli_price"),
        "lost": RetypeColumn(ITEMS, "uvli_term", "int"),
    }
    violations_df = violations(store.read(ITEMS), steps)
    assert to_multiset(violations_df, "uvli_term", "uvli_price", "lost") == to_multiset(
        [("n/a", 10, True)]
    )


def test_index_sort_order_is_maintained_after_update(store):
    alter.alter_tables(store, [CreateIndex(ITEMS, ["uvli_price"])])
    alter.alter_tables(store, [UpdateRows(ITEMS, {"uvli_price": "-uvli_price"})])
    assert [row.uvli_price for row in store.read(ITEMS).collect()] == [-30, -20, -10]
