"""Spark session utilities for checkpointing intermediate tables and setting up Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from fleetkeeper.session import materialize, scratch_folder

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_settings_lock = threading.Lock()
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}


def checkpoint_table(
    df: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    The table survives executor loss, so upstream shuffle files are no longer needed. They are
    cleaned up immediately, which limits a long job's shuffle disk usage to one step at a time.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label, compression)


def checkpoint_bucketed(
    df: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Like `checkpoint_table`, but bucketed so joins and aggregations on ``key`` don't shuffle it."""
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, label))
    bucketed_df = spark.table(table_name)
    # Spark only gets bucketing metadata from the catalog. The DataFrame and files survive the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last thread exits."""
    with _settings_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors' Python workers and limit the Arrow batch size.

    A worker needs tens of times a batch's size in memory. An existing session limit is preserved.
    Otherwise our default stays set, since it must apply whenever the lazy result is evaluated.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "1m")
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{scratch_folder(spark, 'library')}.zip"
    )
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(path, False)
    try:
        stream.write(_zip_library())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toString())
    _prepared_contexts.add(sc)


def broadcast_factory[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast a bounded-size factory. Each worker calls it once for all its tasks in a stage."""
    prepare_workers(spark)
    broadcast_var = spark.sparkContext.broadcast(_LazyValue(factory))
    return lambda: broadcast_var.value.built


class _LazyValue[T]:
    def __init__(self, factory: Callable[[], T]):
        self._build = factory

    @cached_property
    def built(self) -> T:
        return self._build()


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
