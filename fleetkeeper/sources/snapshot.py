"""Read a snapshot: a folder with one ``<table>.parquet`` file or folder per fleet table.

Dumps and logs may also be stored as raw files, in ``dump_lines/<region>/<account>/`` and
``log_lines/<host>/``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import (
    DUMP_LINES,
    LOG_LINES,
    SCHEMAS,
    SIDE_ROWS,
    TENANT_TABLES,
    TenantTable,
)
from fleetkeeper.session import scratch_folder
from fleetkeeper.sources.files import Folder
from fleetkeeper.sources.store import TableStore
from fleetkeeper.sources.text_files import read_bundle_files, read_log_files

_FILE_READERS = {DUMP_LINES: read_bundle_files, LOG_LINES: read_log_files}


class Snapshot:
    """Read-only fleet tables. Schemas are declared, never inferred."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def read(self, table: str) -> DataFrame:
        if table in _FILE_READERS and self._folder.exists(table):
            return _FILE_READERS[table](self.spark, self._folder.resolve(table))
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def side_tables(self, *names: str) -> DataFrame:
        return self.read(SIDE_ROWS.name).filter(F.col("table_name").isin(*names))

    def tenant_tables(
        self, tables: Iterable[TenantTable] = TENANT_TABLES
    ) -> dict[TenantTable, DataFrame]:
        return {table: self.read(table.name) for table in tables}

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream: existing files, oldest first, then new files as they arrive."""
        if not self._folder.exists(self._path(table)):
            raise InvalidRequestError(
                f"there is no table {table} in {self._folder.uri}"
            )
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source only accepts a single file through a glob pattern.
        return reader.parquet(self._path("{" + table + "}"))

    def open_store(self, root: str | None = None) -> TableStore:
        """Open a store at ``root`` or in scratch space, seeding missing tables from this snapshot.

        No data is copied, and the snapshot itself is never modified.
        """
        store = TableStore(self.spark, root or scratch_folder(self.spark, "store"))
        with store.draft() as draft:
            for table, schema in SCHEMAS.items():
                if not draft.has(table):
                    draft.attach(table, self._path(table), StructType.fromDDL(schema))
        return store

    def _path(self, table: str) -> str:
        return self._folder.resolve(f"{table}.parquet")
