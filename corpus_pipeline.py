"""Five-stage pipeline that turns raw documents into training tokens.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``labels`` tables. All stages but the last preserve their input columns, including extra ones. Empty
input produces empty output, and long texts are never truncated. See the operators' docstrings for
how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.llm import bpe, queries
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.llm.simhash import drop_near_duplicates
from fleetkeeper.llm.substring_dedup import remove_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Without labels, only null and blank texts are dropped."""
    model = queries.fit_default_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return _unpack_other_columns(
        model.score(_pack_other_columns(docs)).filter("predicted = 1")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents emptied as a result.

    ``n_chars`` is recomputed for modified texts. Other rows are unchanged.
    """
    deduped_df = remove_repeated_passages(
        _pack_other_columns(docs, "doc_id"), queries.PASSAGE_WORDS
    )
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(n_removed > 0, length(text), rest.n_chars)")
        deduped_df = deduped_df.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _unpack_other_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default source mix. Each document appears zero, one or two times."""
    return _unpack_other_columns(
        queries.plan_default_mix(
            _pack_other_columns(docs, "doc_id", "source")
        ).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and check the round trip. A null text yields no tokens."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "source", "text"), queries.read_default_vocabulary()
    )
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "ids",
        "CAST(size(ids) AS long) AS n_tokens",
        "decoded = CAST(coalesce(text, '') AS binary) AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs


def _pack_other_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and ``columns``, and pack the rest into a struct operators won't overwrite."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("text", *columns, passthrough.alias("rest"))


def _unpack_other_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("rest").withField("text", F.col("text")).alias("row")
    ).select("row.*")
