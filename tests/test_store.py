"""Tests for the table store's copy-on-write commits."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetkeeper.errors import ConcurrentModificationError, InvalidRequestError
from fleetkeeper.operators.alterations import RequireColumn
from fleetkeeper.plans.upkeep import append_unseen, compact, unused_folders
from fleetkeeper.sources.store import TableStore
from tests.support import to_multiset, read_stored_values

ROWS = [("US", 1), ("US", 2), ("EU", 3), ("", 4), ("a/b=%*", 5), (None, 6)]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.draft() as draft:
        draft.put(
            "t",
            spark.createDataFrame(ROWS, "region string, n int"),
            {"region": "region"},
        )
    return store


def negated(rows):
    return rows.withColumn("n", -F.col("n"))


def test_copied_store_reads_same_rows_from_new_location(spark, store, tmp_path):
    copy_path = shutil.copytree(tmp_path / "a store", tmp_path / "elsewhere")
    copied_df = TableStore(spark, str(copy_path)).read("t")
    assert to_multiset(copied_df) == to_multiset(ROWS)
    assert all("/elsewhere/" in path for path in copied_df.inputFiles())


def test_readers_do_not_see_uncommitted_changes(store):
    original_df = store.read("t")
    with store.draft() as draft:
        draft.rewrite("t", negated)
        assert to_multiset(draft.read("t")) == to_multiset(negated(original_df))
        assert to_multiset(store.read("t")) == to_multiset(ROWS)
    assert to_multiset(store.read("t")) == to_multiset(negated(original_df))
    assert to_multiset(original_df) == to_multiset(ROWS)


def test_failed_draft_commits_nothing_and_orphaned_directory_is_reported(store):
    assert unused_folders(store) == []
    with pytest.raises(ZeroDivisionError), store.draft() as draft:
        draft.rewrite("t", negated)
        draft.marks["done"] = True
        raise ZeroDivisionError
    assert to_multiset(store.read("t")) == to_multiset(ROWS)
    assert store.current().marks == {}
    assert len(unused_folders(store)) == 1


def test_rewrite_preserves_files_of_unaffected_partitions(store):
    files_before = set(store.read("t").inputFiles())
    with store.draft() as draft:
        draft.rewrite("t", negated, touching=store.read("t").filter("n IN (4, 5)"))
    assert len(files_before - set(store.read("t").inputFiles())) == 2
    assert sorted(row.n for row in store.read("t").collect()) == [-5, -4, 1, 2, 3, 6]


def test_rewrite_can_move_rows_into_unselected_partition(store):
    with store.draft() as draft:
        draft.rewrite(
            "t", lambda rows: rows.replace("EU", "US"), store.read("t").filter("n = 3")
        )
    assert to_multiset(store.read("t", region="US"), "n") == to_multiset(
        [[1], [2], [3]]
    )


def test_scope_keeps_own_schema_and_is_included_in_rewrites(store):
    with store.draft() as draft:
        extended_df = draft.read("t", region="EU").withColumn("extra", F.lit("x"))
        draft.put_scopes("t", [([{"region": "EU"}], extended_df)])
        draft.rewrite("t", negated)
    assert to_multiset(store.read("t", region="EU")) == to_multiset([("EU", -3, "x")])
    assert to_multiset(store.read("t", region="US")) == to_multiset(
        [("US", -1), ("US", -2)]
    )
    assert to_multiset(store.read("t"), "region", "n") == to_multiset(
        (region, -n) for region, n in ROWS
    )


def test_scoped_read_uses_partition_pruning(store, capsys):
    df = store.read("t", region="a/b=%*")
    assert to_multiset(df) == to_multiset([ROWS[4]]) and to_multiset(
        store.read("t", region="")
    ) == to_multiset([ROWS[3]])
    df.explain("formatted")
    assert "PartitionFilters: [isnotnull(by_region" in capsys.readouterr().out


def test_scoped_truncate_removes_rows_from_data_files(spark, store):
    with store.draft() as draft:
        draft.truncate("t", {"region": "US", "n": "1"})
    assert to_multiset(store.read("t")) == to_multiset(ROWS[1:])
    assert sorted(read_stored_values(store, "t", "n")) == [2, 3, 4, 5, 6]


def test_concurrent_drafts_on_different_tables_both_commit(spark, store):
    other_store = TableStore(spark, store.folder.uri)
    with store.draft() as first_draft, other_store.draft() as second_draft:
        first_draft.truncate("t", {"region": "US"})
        second_draft.put("u", spark.range(3))
    assert (
        to_multiset(store.read("t")) == to_multiset(ROWS[2:])
        and store.read("u").count() == 3
    )


def test_empty_append_registers_no_directory(spark, store):
    with store.draft() as draft:
        draft.append("u", spark.range(3))
        draft.append("u", spark.range(3).filter("id < 0"))
    assert len(store.current().folders("u")) == 1


def test_write_conflict_rejects_later_commit(spark, store):
    other_store = TableStore(spark, store.folder.uri)
    with pytest.raises(
        ConcurrentModificationError
    ), store.draft() as rejected_draft, other_store.draft() as accepted_draft:
        rejected_draft.rewrite("t", negated)
        accepted_draft.truncate("t", {"region": "US"})
    assert to_multiset(store.read("t")) == to_multiset(ROWS[2:])


def test_not_null_constraint_is_enforced_on_later_writes(spark, store):
    with store.draft() as draft:
        draft.rebuild("t", RequireColumn("t", "n").apply)
    with pytest.raises(
        PySparkException, match="n must not be null"
    ), store.draft() as draft:
        draft.append("t", spark.sql("SELECT 'US' AS region"))
    assert to_multiset(store.read("t")) == to_multiset(ROWS)


def test_append_unseen_deduplicates_and_compaction_preserves_rows(spark, store):
    incoming_df = spark.createDataFrame(
        [("US", 2), ("US", 7), ("US", 7)], "region string, n int"
    )
    with store.draft() as draft:
        assert to_multiset(
            append_unseen(draft, "t", incoming_df, ["n"])
        ) == to_multiset([("US", 7)])
    regions = {region for region, _ in ROWS}
    assert len(store.read("t").inputFiles()) > len(regions)
    compact(store, "t")
    assert len(store.read("t").inputFiles()) == len(regions)
    assert to_multiset(store.read("t")) == to_multiset([*ROWS, ("US", 7)])


def test_reading_unknown_table_raises(store):
    with pytest.raises(InvalidRequestError, match="no table"):
        store.read("absent")
