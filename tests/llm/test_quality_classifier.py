"""Test CRF inference against enumeration, and classifier accuracy on held-out documents."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetkeeper.llm import queries
from fleetkeeper.llm.crf import LinearChains
from fleetkeeper.llm.line_features import Lines
from fleetkeeper.llm.quality_classifier import fit_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def junk(words, seed):
    """Generate synthetic spam by uppercasing prose and inserting dollar signs."""
    return prose(words, seed).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(prose if n % 3 else junk)(20 + n % 90, n) for n in range(240)]
    labels = [(n, int(n % 3 > 0)) for n in range(240)] + [
        (1, 1),
        (2, 0),
        (4, None),
        (None, 0),
        (5, 7),
    ]
    return fit_quality_model(
        documents(spark, enumerate(texts)), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 4])
    emission = rng.normal(size=8)
    transition = rng.normal(size=(2, 2))
    labellings = np.array(list(product((0, 1), repeat=8)))
    transition_counts = np.zeros((len(labellings), 2, 2))
    for i, labelling in enumerate(labellings):
        for chain in np.split(labelling, np.cumsum(lengths)):
            for label_pair in pairwise(chain):
                transition_counts[i][label_pair] += 1
    probs = np.exp(
        labellings @ emission + (transition_counts * transition).sum(axis=(1, 2))
    )
    probs /= probs.sum()

    chains = LinearChains(lengths)
    assert chains.marginals(emission, transition) == pytest.approx(probs @ labellings)
    loss, emission_grad, transition_grad = chains.loss(
        emission, transition, labellings[77]
    )
    assert loss == pytest.approx(-np.log(probs[77]))
    assert emission_grad == pytest.approx(probs @ labellings - labellings[77])
    assert transition_grad == pytest.approx(
        np.tensordot(probs, transition_counts, 1) - transition_counts[77]
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    clean_text = prose(160, seed=900)
    spam_text = junk(80, seed=901)
    result = model.score(
        documents(spark, [(1, f"{clean_text}\n\n{spam_text}")])
    ).first()
    assert [round(score) for score in result.line_scores] == [1] * 8 + [0] * 4
    assert result.score == pytest.approx(
        len(clean_text) / len(clean_text + spam_text), abs=0.05
    )


def test_score_depends_only_on_text_for_edge_case_long_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(100_000, seed=902), "word\n" * 60_000]
    docs_df = documents(
        spark, [*enumerate(texts), *((None, text) for text in reversed(texts))]
    )
    scores = to_multiset(
        model.score(add_conflicting_columns(docs_df, "Score", "predicted")),
        "text",
        "score",
    )
    assert set(scores.values()) == {2}
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(score == 0 for text, score in scores if not (text or "").strip())
    assert model.score(documents(spark, [(1, None)])).first().predicted == 0
    assert model.score(docs_df.limit(0)).count() == 0


def test_model_without_labelled_lines_accepts_non_empty_text(spark):
    docs_df = documents(spark, [(1, prose(50, seed=1)), (2, None)])
    untrained_model = fit_quality_model(
        docs_df, create_df(spark, [(2, 0)], LABELS_SCHEMA)
    )
    assert to_multiset(
        untrained_model.score(docs_df), "doc_id", "score", "predicted"
    ) == to_multiset([(1, 0.5, 1), (2, 0.0, 0)])


def test_learns_word_dependent_labels(spark):
    texts = [
        prose(150, n).replace(" the ", " cat " if n % 2 else " dog ")
        for n in range(300)
    ]
    docs_df = documents(spark, enumerate(texts))
    trained_model = fit_quality_model(
        docs_df, create_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    )
    assert (
        trained_model.score(docs_df.filter("doc_id >= 200"))
        .filter("predicted = doc_id % 2")
        .count()
        >= 85
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    scores_df = queries.quality_scores(spark, larger_sample_dir)
    confusion_matrix = to_multiset(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.98 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.9 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )

    flipped_quality = F.expr(
        "if(crc32(CAST(doc_id AS string)) % 3 = 1, 1 - quality, quality)"
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores_df
    )


def test_score_is_length_weighted_marginal_over_all_labellings(spark, model):
    # Scale down the weights so the marginals don't saturate at 0 or 1, which would mask errors.
    low_confidence_model = replace(model, feature_weights=model.feature_weights / 10)
    texts = [f"{prose(50, n)}\n\n{junk(7 * n, n)}\n{prose(n, n)}" for n in range(1, 7)]
    for row in low_confidence_model.score(documents(spark, enumerate(texts))).collect():
        lines = Lines.of(pa.array([row.text]))
        emission = (
            lines.features(slice(0, len(lines.length)))
            @ low_confidence_model.feature_weights
        )
        for line_idx in range(len(emission)):
            emission[line_idx] += low_confidence_model.word_weights[
                lines.word_bucket[lines.word_line == line_idx]
            ].mean()
        labellings = np.array(list(product((0, 1), repeat=len(emission))))
        transition_scores = low_confidence_model.transition[
            labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        potentials = np.exp(labellings @ emission + transition_scores)
        expected = np.average(
            potentials @ labellings / potentials.sum(), weights=lines.length
        )
        assert 0.001 < expected < 0.999 and row.score == pytest.approx(
            expected, abs=1e-6
        )
