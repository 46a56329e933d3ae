"""Predefined queries that each apply one operator to a full table with default settings.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``. Texts are
hashed so that results are cheap to compare. Queries expressible in plain SQL have a DuckDB
reference implementation in ``sql/<query>.sql``, which the tests compare them against.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeeper.llm import bpe, lexical_search, trie_bpe
from fleetkeeper.llm.alignment import (
    SIZE_COLUMNS,
    align_tokens,
    format_token_groups,
    read_tokenizer,
)
from fleetkeeper.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from fleetkeeper.llm.html_text import extract_main_text
from fleetkeeper.llm.mixing import MixPlan, mix_sources
from fleetkeeper.llm.neighbours import build_index
from fleetkeeper.llm.pretokens import PACKED_ID_DTYPE
from fleetkeeper.llm.quality_classifier import QualityModel, fit_quality_model
from fleetkeeper.llm.quality_rules import BASE_RULES, apply_rules
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.llm.sharding import shard_documents
from fleetkeeper.llm.simhash import find_near_duplicate_groups
from fleetkeeper.llm.substring_dedup import remove_repeated_passages
from fleetkeeper.llm.token_links import (
    SUPPORT_COLUMNS,
    count_links,
    compute_link_support,
)
from fleetkeeper.llm.word_trie import MergeModel

NUM_SHARDS = 40
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PASSAGE_WORDS = 50
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
HITS_PER_ITEM = 10
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MERGES_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_sql_file(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fit_default_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on two thirds of the labels, holding out the rest for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling 5, 2, 1, a 150% word budget and at most two epochs."""
    return mix_sources(documents, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_default_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the token ranks of the multilingual BPE vocabulary."""
    return bpe.read_ranks(tokenizer_path(VOCABULARY_FILE, tokenizer_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    return shard_documents(documents, NUM_SHARDS, keep=["doc_id", checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_default_quality_model(documents, read_table(spark, data_dir, "labels"))
    held_out = _is_held_out().alias("held_out")
    return model.score(documents).select("doc_id", held_out, "score", "predicted")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, pass/fail status and failed quality rules."""
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, read_default_vocabulary()).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate words removed from each document and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        text_or_empty(), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(documents, PASSAGE_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours and recall for embeddings with ids divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return build_index(vectors).search(queries, NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the default mix, along with its source's target."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).report()


def trie_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its packed ids and decoded output."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = MergeModel.read(tokenizer_path(MERGES_FILE))
    return trie_bpe.round_trip(documents, model, packed=True).selectExpr(
        "doc_id",
        f"length(ids) DIV {PACKED_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's alignment between two tokenizers and its corpus-wide link support."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = (
        read_tokenizer(tokenizer_path(name)) for name in (MERGES_FILE, PIECES_FILE)
    )
    aligned = checkpoint_table(
        align_tokens(documents, *tokenizers).drop("text"), "aligned", "zstd"
    )
    digest = F.sha2(format_token_groups(), 256).alias("digest")
    return compute_link_support(
        aligned, count_links(aligned), ["doc_id", *SIZE_COLUMNS, digest]
    ).selectExpr(
        "doc_id",
        *SIZE_COLUMNS,
        *SUPPORT_COLUMNS,
        "if(n_groups = 0, '', digest) AS groups_sha256",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.search(*tables, HITS_PER_ITEM)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
