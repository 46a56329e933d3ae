"""Tests for SQL string predicates and schema-preserving updates."""

from pyspark.sql import functions as F

from fleetkeeper.functions.columns import NOT_NULL, one_of
from fleetkeeper.model import SIDE_ROWS
from fleetkeeper.operators.frames import create_literal_df
from fleetkeeper.operators.keyed import update_where
from fleetkeeper.sources.catalog import ActiveTables
from fleetkeeper.sources.snapshot import Snapshot


def test_one_of_handles_special_characters_and_empty_list(spark):
    edge_cases = ["", "it's", "back\\slash", "${spark.app.name}", "é😀"]
    df = create_literal_df(spark, zip([*edge_cases, "other", None]), "name string")
    assert [
        row.name for row in df.filter(one_of("name", edge_cases)).collect()
    ] == edge_cases
    assert df.filter(one_of("name", [])).isEmpty()


def test_active_table_filter_is_pushed_down(spark, sample_dir, capsys):
    tables = Snapshot(spark, sample_dir).open_store().current()
    is_active = ActiveTables(tables).is_active(SIDE_ROWS)
    tables.read(SIDE_ROWS.name).filter(is_active).explain("formatted")
    assert "In(table_name, [" in capsys.readouterr().out


def test_update_preserves_column_order_types_and_metadata(spark):
    df = create_literal_df(
        spark, [(1, 1, "a"), (2, 2, "b")], "id int, n int, note string"
    )
    df = df.withMetadata("n", {NOT_NULL: True})
    updated_df = update_where(df, F.col("id") == 2, {"n": F.lit("7")})
    assert updated_df.dtypes == df.dtypes
    assert updated_df.schema["n"].metadata == {NOT_NULL: True}
    assert updated_df.collect() == [(1, 1, "a"), (2, 7, "b")]
