"""Helpers for building small snapshots and comparing results."""

from __future__ import annotations

import shutil
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetkeeper.model import SCHEMAS
from fleetkeeper.sources.store import TableStore

T0 = datetime(2025, 1, 1)

_DUCKDB_TYPES = {
    "timestamp_ntz": "timestamp",
    "array<string>": "string[]",
    "array<struct<": "struct(",
    ">>": ")[]",
}


def create_arrow_table(table: str, records: Sequence[Mapping]) -> pa.Table:
    schema_ddl = SCHEMAS[table]
    for spark_type, duckdb_type in _DUCKDB_TYPES.items():
        schema_ddl = schema_ddl.replace(spark_type, duckdb_type)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE shape ({schema_ddl})")
        schema = pa.table(conn.table("shape")).schema
    return pa.Table.from_pylist(list(records), schema)


def write_snapshot(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against a snapshot in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def read_stored_values(store: TableStore, table: str, column: str) -> list:
    """Read a column directly from all Parquet files of a table's current version."""
    paths = (unquote(urlparse(uri).path) for uri in store.read(table).inputFiles())
    return [
        value
        for path in paths
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


def copy_store(store: TableStore, target_dir: Path) -> TableStore:
    """Return a copy of the store, opened as a new process would, that a test can safely modify."""
    return TableStore(
        store.spark, str(shutil.copytree(urlparse(store.folder.uri).path, target_dir))
    )


def sum_scan_metric(df: DataFrame, metric: str, column: str = "") -> int:
    """Execute ``df`` and sum ``metric`` over the Parquet scans that read ``column``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        if (
            node.nodeName().startswith("Scan parquet")
            and column in node.schema().catalogString()
        ):
            return node.metrics().apply(metric).value()
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema contains ``column``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        child_total = sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(expected_rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra + missing
    ), f"{data_dir}: unexpected {extra[:3]}, missing {missing[:3]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_registry_row(account_name: str, region: str, tenant_id: int) -> dict:
    return {"account_name": account_name, "region": region, "partition_id": tenant_id}


def listed(
    regions: Iterable[str], *tables: str, schema: str = "configuration"
) -> list[dict]:
    return [
        {
            "region": region,
            "schema_name": schema,
            "table_name": table,
            "skip_table": False,
        }
        for region in regions
        for table in tables
    ]


def request(request_id: int, job: str, region: str, **arguments) -> dict:
    return {
        "request_id": request_id,
        "requested_at": T0,
        "job_name": job,
        "region": region,
    } | arguments


def user(region: str, tenant_id: int, user_id: int, **values) -> dict:
    prefixed_fields = {f"cfus_{name}": value for name, value in values.items()}
    return {
        "region": region,
        "cfus_cfac_id": tenant_id,
        "cfus_id": user_id,
    } | prefixed_fields


def line_item(region: str, tenant_id: int, item_id: int, **values) -> dict:
    prefixed_fields = {f"uvli_{name}": value for name, value in values.items()}
    return {
        "region": region,
        "uvli_cfac_id": tenant_id,
        "uvli_id": item_id,
    } | prefixed_fields


def make_settings_row(region: str, tenant_id: int, **values) -> dict:
    prefixed_fields = {f"cfas_{name}": value for name, value in values.items()}
    return {"region": region, "cfas_cfac_id": tenant_id} | prefixed_fields


def side_row(
    region: str, table: str, row_id: int, schema: str = "configuration", **values
) -> dict:
    return {
        "region": region,
        "schema_name": schema,
        "table_name": table,
        "row_id": row_id,
    } | values


def change(seq: int, op: str, row: Mapping) -> dict:
    return {"change_seq": seq, "changed_at": T0, "change_op": op, **row}


def host(name: str, role: str, position: int = 0, cluster: str = "c1") -> dict:
    return {
        "host": name,
        "cluster_name": cluster,
        "region": "US",
        "declared_role": role,
        "list_pos": position,
    }


def status_text(
    lag: int | str, upstream: str = "db0", io: str = "Yes", sql: str = "Yes"
) -> str:
    return (
        f"  Master_Host: {upstream}\n  Slave_IO_Running: {io}\n"
        f"  Slave_SQL_Running: {sql}\n  Seconds_Behind_Master: {lag}"
    )


def probe(
    probe_id: int, host_name: str, offset_s: float, delay: float = 0, **values
) -> dict:
    probed_at = T0 + timedelta(seconds=offset_s)
    return {
        "probe_id": probe_id,
        "sweep_id": 1,
        "host": host_name,
        "probed_at": probed_at,
        "received_at": probed_at + timedelta(seconds=delay),
        "port_open": True,
    } | values


def log_line(
    host_name: str, line_no: int, text: str | None, log_name: str = "monitor"
) -> dict:
    return {
        "host": host_name,
        "log_name": log_name,
        "line_no": line_no,
        "line_text": text,
    }
