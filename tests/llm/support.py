"""Test helpers and small corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "ÄÖ no break space \x1c\x85 \x00 😀 İ",
    "line\r\nline\r\n\n\nline\n \n \nline",
    "x" * 3000,
)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(words: int, seed: int, line_words: int = 20) -> str:
    """Generate sentences from random syllables and English function words."""
    rng = random.Random(seed)
    syllables = "an ba co de el fi go hu in jo ka lu me no or pa qui re st tu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sizes = (min(line_words, words - offset) for offset in range(0, words, line_words))
    return "\n".join(
        " ".join(generate_word() for _ in range(size)).capitalize() + "."
        for size in sizes
    )


def run_sql(sql: str, **tables: DataFrame) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_texts(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffled records with a top-level or nested ``text`` field."""

    def count_shuffled(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffled(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled(node.plan())
        child_total = sum(
            count_shuffled(node.children().apply(i))
            for i in range(node.children().size())
        )
        if (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_shuffled(df._jdf.queryExecution().executedPlan())


@contextmanager
def broadcasts_up_to(spark: SparkSession, size: int) -> Iterator[None]:
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, size)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_threshold)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
