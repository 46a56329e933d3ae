"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import quoted

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash, since ids may be null or duplicated.

    The fields are nullable to match keys read back from Parquet. Otherwise, joining the two would
    cast one side and reshuffle texts that are already partitioned by key.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<id: long, text_hash: long>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [F.col(quoted(name)) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct into the columns ``names``, replacing any that already exist.

    The struct is expanded through a generator so that downstream filters don't recompute it.
    """
    return df.select(
        *other_columns(df, names), F.inline(F.array(struct_col)).alias(*names)
    )


def key_documents(documents: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Return documents as ``(key, row)``, nesting columns to avoid clashes with temporary ones."""
    row = F.struct(*other_columns(documents, exclude))
    return documents.select(document_key().alias("key"), row.alias("row"))
