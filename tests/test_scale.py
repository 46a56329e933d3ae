"""Tests that physical plans scale to large and skewed tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.ordered import Series, with_neighbours
from fleetkeeper.queries import all_queries
from fleetkeeper.session import materialize, scratch_folder
from tests.support import session_settings

NUM_ROWS = 120_000
# Simulate a cluster where no table can be broadcast and a hot key is too large for one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def largest_task_share(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in partition_sizes_df.collect()) / NUM_ROWS


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("+- == Initial Plan ==")[0]


def test_lookup_splits_hot_key_when_joining_an_aggregate(spark, skewed):
    key_counts_df = skewed.groupBy("key").count()
    with session_settings(spark, LARGE_TABLE_CONF):
        assert largest_task_share(skewed.join(key_counts_df, "key", "left")) > 0.33
        assert largest_task_share(lookup(skewed, key_counts_df, ["key"])) < 0.1


def test_ordered_scan_splits_hot_key(spark, skewed):
    series = Series.by_number(["key"], "id", width=1024)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert (
            largest_task_share(
                with_neighbours(skewed, series, {"previous": F.col("id")})
            )
            < 0.1
        )


@pytest.mark.parametrize(
    "name", ["lag_hysteresis", "health_incidents", "run_durations"]
)
def test_ordered_scan_reads_and_parses_input_once(spark, sample_dir, capsys, name):
    plan = get_final_plan(all_queries()[name](spark, sample_dir), capsys)
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "_text" in line
    ]
    assert len(scans) == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    "name",
    [
        "catalog_parity",
        "failover_lag_exposure",
        "locate_range_partition",
        "tenant_scan",
    ],
)
def test_plan_requires_no_broadcast_cross_join_or_python_udf(
    spark, sample_dir, capsys, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(all_queries()[name](spark, sample_dir), capsys)
    assert not any(
        node in plan for node in ("Broadcast", "CartesianProduct", "Python", "InPandas")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_final_plan(all_queries()["blank_secrets"](spark, sample_dir), capsys)
    assert "EqualTo(table_name,cfss_server_settings)" in plan
    assert "body" not in plan and "Exchange" not in plan


def test_tenant_scan_pushes_down_region_and_id_range_filters(spark, sample_dir, capsys):
    all_queries()["tenant_scan"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(region,US)" in plan and "GreaterThanOrEqual(uvli_cfac_id" in plan


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3), "x").inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidRequestError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")
