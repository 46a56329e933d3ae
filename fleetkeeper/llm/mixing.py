"""Mix sources to target weights using weighted fair queueing. Runs entirely in the JVM.

Each source is a queue of its shuffled documents, repeated up to ``max_epochs`` times. A
document's virtual finish time is its source's cumulative word count, including that document,
divided by the source's target. Sorting by finish time interleaves the queues so that every prefix
of the stream has the target proportions; the stream is then truncated at the budget.

Only document sizes are sorted, always with range partitioning, so even a very large source is
distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.corpus import (
    WORD_PATTERN,
    document_key,
    other_columns,
    text_or_empty,
)
from fleetkeeper.llm.ranking import range_sort, with_prefix_sums
from fleetkeeper.llm.runtime import checkpoint_table
from fleetkeeper.operators.frames import create_literal_df, lookup

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``corpus``. ``queue`` has one row per document and epoch."""

    corpus: DataFrame
    queue: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row.

        ``taken`` is the number of words sampled across all epochs.
        """
        sampled_words = F.sum(F.expr("if(chosen, size, 0)")).alias("taken")
        columns = ("doc_id", "size", "source_size", "target")
        return self.queue.groupBy("place", *columns).agg(sampled_words).drop("place")

    def documents(self) -> DataFrame:
        """Return the mixed stream, with one row for each time a document is sampled.

        ``epoch`` is the zero-based repetition index, and ``offset`` is the number of preceding
        words in the stream. Input columns with these names are replaced. Rows with the same id,
        text and source are treated as interchangeable.
        """
        stream = self.queue.filter("chosen").select("key", "epoch", "offset")
        sampled = lookup(stream, self._originals(), ["key"], "inner")
        return sampled.select("row.*", "epoch", "offset")

    def _originals(self) -> DataFrame:
        """Deduplicate to one ``row`` per ``key``, shuffling only the rows with duplicate keys."""
        row = F.struct(*other_columns(self.corpus, ("epoch", "offset")))
        rows = self.corpus.select(_source_document_key(), row.alias("row"))
        key_counts = self.queue.filter("epoch = 0").groupBy("key").count()
        duplicate_keys = checkpoint_table(
            key_counts.filter("count > 1").select("key"), "shared-keys"
        )
        deduplicated = lookup(
            rows, duplicate_keys, ["key"], "left_semi"
        ).dropDuplicates(["key"])
        return lookup(rows, duplicate_keys, ["key"], "left_anti").unionByName(
            deduplicated
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of whole documents with ``budget_share`` times the corpus's word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by
    weight. The result is deterministic for a given seed, regardless of input partitioning.

    Null is treated as its own source, and null text has size 0. Duplicate rows and rows with a null
    id are queued normally; ties in finish time are broken by source order. Empty input produces an
    empty mix. Other columns are ignored. Documents are never split, so a source may miss its target
    by the length of a very long document.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget of at least 0, and at least one epoch"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = checkpoint_table(
        documents.select(_source_document_key(), "doc_id", "source", size), "sizes"
    )
    sources, budget = _targets(
        _assign_source_weights(sizes, weights), budget_share, max_epochs
    )

    shuffle_order = [F.asc_nulls_last("source"), F.xxhash64(F.lit(seed), "key"), "key"]
    queues = with_prefix_sums(
        range_sort(sizes, shuffle_order, "queues"), before=F.col("size")
    )
    cumulative_words = "epoch * source_size + before - before_source + size"
    finish_times = (
        lookup(queues.withColumnRenamed("position", "place"), sources, ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish", F.expr(f"try_divide({cumulative_words}, target)"))
        .select(
            "key", "doc_id", "size", "source_size", "target", "place", "epoch", "finish"
        )
    )
    stream = range_sort(
        finish_times, [F.asc_nulls_last("finish"), "place", "epoch"], "stream"
    )
    within_budget = F.col("finish").isNotNull() & (F.expr("offset + size") <= budget)
    queue = with_prefix_sums(stream, offset=F.col("size")).withColumn(
        "chosen", within_budget
    )
    return MixPlan(documents, queue)


def _source_document_key():
    return document_key().withField("source", F.col("source")).alias("key")


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sorted_totals = range_sort(totals, [F.asc_nulls_last("source")], "sources")
    sources = with_prefix_sums(
        sorted_totals, turn=F.lit(1), before_source=F.col("source_size")
    )
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sizes.sparkSession, weights.items(), "source string, weight double"
        )
        sources = lookup(sources, weights_df, ["source"]).fillna({"weight": 0.0})
    else:
        weight_array = F.lit([float(weight) for weight in weights])
        sources = sources.withColumn(
            "weight", weight_array[(F.col("turn") % len(weights)).cast("int")]
        )
    return checkpoint_table(sources.drop("position", "turn"), "weights")


def _targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Add ``target = min(cap, level * weight)``, using water-filling so targets sum to the budget.

    Sources reach their caps in order of ``cap / weight``. Each position in that order yields a
    candidate level, assuming only the preceding sources are capped. The solution is their maximum.
    """
    sources = sources.withColumn(
        "cap", F.expr(f"if(weight > 0, source_size * {max_epochs}, 0)")
    )
    total_words, capacity = (
        total or 0 for total in sources.agg(F.sum("source_size"), F.sum("cap")).first()
    )
    budget = float(min(total_words * budget_share, capacity))
    by_cap_ratio = range_sort(
        sources.filter("weight > 0"), [F.expr("cap / weight").desc()], "caps"
    )
    uncapped = with_prefix_sums(
        by_cap_ratio, weights=F.col("weight"), caps=F.col("cap")
    )
    remaining_budget = budget - (capacity - F.expr("caps + cap"))
    level = (
        uncapped.agg(F.max(remaining_budget / F.expr("weights + weight"))).first()[0]
        or 0.0
    )
    return sources.withColumn("target", F.least("cap", F.col("weight") * level)), budget
