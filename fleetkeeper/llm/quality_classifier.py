"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Labels are per document, so lines inherit their document's label. Training sequences concatenate
chunks from different documents so that the CRF also learns transitions between labels.
A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.arrays import (
    hash_combine,
    flat_values,
    list_array,
    list_lengths,
    counts_to_indices,
)
from fleetkeeper.llm.corpus import text_or_empty, with_struct_fields
from fleetkeeper.llm.crf import LinearChains, minimise
from fleetkeeper.llm.line_features import NUM_FEATURES, WORD_BUCKETS, Lines
from fleetkeeper.llm.runtime import prepare_workers

_LINES_PER_CHUNK = 16
_CHAIN_LINES = 64
_LINE_BATCH_SIZE = 50_000
_SAMPLE_SCHEMA = (
    "draw long, place long, label int, features array<float>, buckets array<int>, "
    "shares array<float>"
)


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line features, hashed words and label transitions."""

    feature_weights: np.ndarray
    word_weights: np.ndarray
    transition: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``line_scores`` and ``predicted`` (1 if ``score >= 0.5``).

        The score depends only on the full ``text``, so duplicate rows get the same score. Blank
        lines are skipped, and null or blank text scores 0. Empty input gives empty output. No
        shuffle is needed. Existing columns with the same names are overwritten. Even very long
        texts are scored as a single sequence of lines, in linear time and memory.
        """
        prepare_workers(documents.sparkSession)

        @F.arrow_udf("score double, line_scores array<float>, predicted int")
        def line_quality(texts: pa.Array) -> pa.Array:
            return self._judge(Lines.of(texts))

        output_columns = ["score", "line_scores", "predicted"]
        return with_struct_fields(
            documents, line_quality(text_or_empty()), output_columns
        )

    def _judge(self, lines: Lines) -> pa.StructArray:
        word_weight_sums = np.bincount(
            lines.word_line, self.word_weights[lines.word_bucket]
        )
        emission = word_weight_sums / np.bincount(lines.word_line)
        for start in range(0, len(emission), _LINE_BATCH_SIZE):
            batch = slice(start, start + _LINE_BATCH_SIZE)
            emission[batch] += (lines.features(batch) * self.feature_weights).sum(
                axis=1
            )
        marginals = LinearChains(lines.per_text).marginals(emission, self.transition)
        text_idx = counts_to_indices(lines.per_text)[0]
        num_texts = len(lines.per_text)
        text_lengths = np.maximum(np.bincount(text_idx, lines.length, num_texts), 1)
        score = (
            np.bincount(text_idx, marginals * lines.length, num_texts) / text_lengths
        )
        line_scores = list_array(lines.per_text, marginals.astype(np.float32))
        return pa.StructArray.from_arrays(
            [score, line_scores, (score >= 0.5).astype(np.int32)],
            ["score", "line_scores", "predicted"],
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 30_000,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit the CRF to ``labels``, which has the columns ``doc_id`` and ``quality`` (0 or 1).

    Samples up to ``max_documents`` labelled documents by hash and passes the features of up to
    ``max_lines`` lines to the optimiser, regardless of corpus size. Null or invalid labels and ids
    with conflicting labels are ignored. With no usable labels, every line scores 0.5.

    Null or blank texts contribute no lines, and very long texts are sampled in chunks. Duplicate
    rows of a sampled document all count. Only the id, text and label columns are used.
    """
    prepare_workers(documents.sparkSession)
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sampled_lines = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("text", "doc_id").alias("draw"),
            F.col("label").cast("int"),
            "text",
        )
        .mapInArrow(_extract_labelled_lines, _SAMPLE_SCHEMA)
        .orderBy("draw", "place")
        .limit(max_lines)
    )
    return _fit(sampled_lines.toArrow(), l2_penalty)


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one bounded-size row per line. Lines in a chunk share the sampling key ``draw``."""
    for batch in batches:
        lines = Lines.of(batch["text"])
        text_idx, line_numbers = counts_to_indices(lines.per_text)
        sample_keys = hash_combine(
            np.asarray(batch["draw"]).view(np.uint64)[text_idx],
            line_numbers // _LINES_PER_CHUNK,
        )
        line_bucket_keys, counts = np.unique_counts(
            lines.word_line * WORD_BUCKETS + lines.word_bucket
        )
        line_idx, buckets = np.divmod(line_bucket_keys, WORD_BUCKETS)
        term_freqs = counts / np.bincount(lines.word_line)[line_idx]
        features = lines.features().astype(np.float32).ravel()
        yield pa.record_batch(
            {
                "draw": sample_keys.view(np.int64),
                "place": line_numbers,
                "label": np.asarray(batch["label"])[text_idx],
                "features": list_array(np.full(len(text_idx), NUM_FEATURES), features),
                "buckets": list_array(np.bincount(line_idx), buckets.astype(np.int32)),
                "shares": list_array(
                    np.bincount(line_idx), term_freqs.astype(np.float32)
                ),
            }
        )


def _fit(sample: pa.Table, l2_penalty: float) -> QualityModel:
    labels = np.asarray(sample["label"])
    features = (
        flat_values(sample["features"]).reshape(-1, NUM_FEATURES).astype(np.float64)
    )
    line_idx, _ = counts_to_indices(list_lengths(sample["buckets"]))
    buckets = flat_values(sample["buckets"]).astype(np.int64)
    term_freqs = flat_values(sample["shares"])
    chains = LinearChains(np.bincount(np.arange(len(labels)) // _CHAIN_LINES))

    def build_model(weights: np.ndarray) -> QualityModel:
        return QualityModel(
            weights[:NUM_FEATURES], weights[NUM_FEATURES:-4], weights[-4:].reshape(2, 2)
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(weights)
        emission = np.einsum("lf,f->l", features, model.feature_weights)
        emission += np.bincount(
            line_idx, model.word_weights[buckets] * term_freqs, len(labels)
        )
        loss, emission_grad, transition_grad = chains.loss(
            emission, model.transition, labels
        )
        feature_grad = np.einsum("lf,l->f", features, emission_grad)
        word_grad = np.bincount(
            buckets, emission_grad[line_idx] * term_freqs, WORD_BUCKETS
        )
        gradient = np.concatenate((feature_grad, word_grad, transition_grad.ravel()))
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    return build_model(minimise(objective, np.zeros(NUM_FEATURES + WORD_BUCKETS + 4)))
