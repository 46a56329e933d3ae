"""Read and write folders of text files as tables of numbered lines.

Spark writes text output as a folder of part files. Such a folder is read as one logical file, just
like a plain file. Large files are read in splits rather than whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import DUMP_LINES, SCHEMAS
from fleetkeeper.operators.frames import create_empty_df, lookup
from fleetkeeper.sources.files import Folder

_PACKED_LINES_PATH = f"{DUMP_LINES}.parquet"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_lines(lines: DataFrame, folder: str, levels: Sequence[str] = ()) -> None:
    """Write ``line_text`` to a new folder, partitioned by the ``levels`` columns."""
    lines.select(*levels, "line_text").write.partitionBy(*levels).text(
        folder, lineSep="\n"
    )


def read_written_lines(
    spark: SparkSession, folder: str, levels: Sequence[str]
) -> DataFrame:
    """Read the output of `write_lines`. Row order is not guaranteed."""
    schema = ", ".join(f"{name} string" for name in ("line_text", *levels))
    if not Folder(spark, folder).list():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).text(folder, lineSep="\n").fillna("", list(levels))


def read_numbered_lines(
    spark: SparkSession, folder: str, levels: Sequence[str]
) -> DataFrame:
    """Recursively read text files as ``line_text`` rows with a 1-based ``line_no`` per file.

    The trailing segments of each file's path populate the ``levels`` columns.
    """
    split_keys = ["part", "offset"]
    lines = _scan_text_files(spark, folder)
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy(*split_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.coalesce(F.sum("count").over(preceding_splits), F.lit(0))
    splits = lines.groupBy("file", *split_keys).count()
    splits = splits.select(
        *split_keys, *_extract_path_columns(levels), lines_before.alias("lines_before")
    )
    split_row_number = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("arrival")
    )
    lines_with_id = lines.withColumn("arrival", F.monotonically_increasing_id())
    numbered_lines = lines_with_id.withColumn("place", split_row_number)
    return lookup(numbered_lines, splits, split_keys, "inner").selectExpr(
        *levels, "lines_before + place AS line_no", "line_text"
    )


def write_packed_bundles(lines: DataFrame, folder: str) -> None:
    """Compact the lines of many small files into a few large Parquet files, without a shuffle.

    Assigns a ``line_no`` that is unique within each file but not consecutive.
    """
    numbered_lines = lines.withColumn("line_no", F.monotonically_increasing_id() + 1)
    numbered_lines.write.parquet(
        Folder(lines.sparkSession, folder).resolve(_PACKED_LINES_PATH),
        compression="zstd",
    )


def read_bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``dump_lines`` rows from packed bundles, falling back to ``<region>/<account>/<file>``."""
    if (root := Folder(spark, folder)).exists(_PACKED_LINES_PATH):
        return spark.read.schema(SCHEMAS[DUMP_LINES]).parquet(
            root.resolve(_PACKED_LINES_PATH)
        )
    return read_numbered_lines(spark, folder, ["region", "account_name", "file_name"])


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<host>/<log name>.log`` files under a folder into the ``log_lines`` schema."""
    lines = read_numbered_lines(spark, folder, ["host", "log_name"])
    return lines.withColumn(
        "log_name", F.regexp_replace("log_name", r"\.log(\.gz)?\z", "")
    )


def _scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    if not Folder(spark, folder).exists():
        raise InvalidRequestError(f"there is no folder {folder}")
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.regexp_replace("_metadata.file_path", r"/part-\d+-[^/]*\z", "").alias("file"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line_text"),
    )


def _extract_path_columns(levels: Sequence[str]) -> list[Column]:
    """Extract the trailing segments of the ``file`` URI, taking the value from ``level=value``."""
    columns = []
    for position, level in enumerate(levels, start=-len(levels)):
        segment = _unquote(F.split_part("file", F.lit("/"), F.lit(position)))
        value = _unquote(
            F.regexp_replace(segment, rf"\A{level}=({_HIVE_DEFAULT_PARTITION}\z)?", "")
        )
        columns.append(
            F.when(segment.startswith(f"{level}="), value)
            .otherwise(segment)
            .alias(level)
        )
    return columns


def _unquote(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
