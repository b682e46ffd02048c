"""Test the attention network's gradients and the classifier's accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hailwind.llm import gated_attention
from hailwind.llm.gated_attention import (
    GatedAttention,
    forward,
    gradients,
    init_weights,
)
from hailwind.llm.passages import N_FEATURES, extract_passage_features
from hailwind.llm.quality_classifier import fit_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

LABELS = "doc_id long, label int"


def get_corrupted_passage_index(doc_id):
    """Return the index (0-7) of the corrupted passage for odd IDs, or None for even IDs."""
    return random.Random(doc_id).randrange(8) if doc_id % 2 else None


def text_of(doc_id):
    # Deliberately corrupt one passage in every other document to create negative examples.
    passages = [generate_text(doc_id * 8 + i, 64) for i in range(8)]
    if (corrupted_index := get_corrupted_passage_index(doc_id)) is not None:
        passages[corrupted_index] = passages[corrupted_index].replace("g", "$")
    return "\n".join(passages)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.4, w.shape) for name, w in init_weights(5, rng).items()
    }
    inputs = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])

    def compute_loss(overrides):
        scores = forward(weights | overrides, inputs, bounds).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    grads = gradients(weights, inputs, bounds, labels)
    for name, weight in weights.items():
        step = 1e-6 * rng.normal(size=weight.shape)
        loss_delta = compute_loss({name: weight + step}) - compute_loss(
            {name: weight - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(grads[name] * step), rel=1e-4)


def test_training_cost_is_bounded_for_large_bags(monkeypatch):
    def gradients_spy(weights, inputs, *args):
        batch_sizes.append(len(inputs))
        return gradients(weights, inputs, *args)

    batch_sizes = []
    bounds = np.array([0, 20_000, 20_001, 40_001])
    monkeypatch.setattr(gated_attention, "gradients", gradients_spy)
    GatedAttention.fit(
        np.ones((bounds[-1], 3)), bounds, np.array([1, 0, 1]), steps=50, seed=0
    )
    assert (
        20_000 <= min(batch_sizes)
        and max(batch_sizes) < 21_000
        and sum(batch_sizes) < 150_000
    )


def test_passage_features_are_independent_of_batching():
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 64), generate_text(2, 65), " "]
    ]
    features, bounds = extract_passage_features(pa.array(texts), 64)
    per_text_features = [
        extract_passage_features(pa.array([text]), 64)[0] for text in texts
    ]
    assert np.diff(bounds).tolist() == [1] * 9 + [5, 1, 1, 2, 1]
    assert features.shape[1] == N_FEATURES
    assert np.array_equal(features, np.concatenate(per_text_features))


def test_learns_to_detect_corrupted_passages_from_document_labels(spark):
    docs = with_conflicting_columns(make_documents(spark, map(text_of, range(400))))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
    edge_case_labels = [(1, None), (None, 1), (2, 1), (9999, 0)]
    model = fit_quality_model(
        docs, table(spark, LABELS, labels + edge_case_labels), steps=400
    )

    held_out = model.score(docs).filter("doc_id >= 300").collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 2 == 0) for row in held_out])
        >= 0.97
    )
    corrupted = [row for row in held_out if row.doc_id % 2]
    assert (
        np.mean(
            [
                row.top_passage == get_corrupted_passage_index(row.doc_id)
                for row in corrupted
            ]
        )
        >= 0.9
    )

    shuffled_df = docs.union(docs.limit(5)).repartition(3)
    retrained_model = fit_quality_model(
        shuffled_df, table(spark, LABELS, labels), steps=400
    )
    edge_case_df = make_documents(spark, make_edge_case_rows())
    scores = model.score(edge_case_df).collect()
    assert to_multiset(scores) == to_multiset(
        retrained_model.score(edge_case_df.coalesce(1))
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scores)


@pytest.mark.parametrize(
    ("bound", "bags"), [({"max_documents": 7}, 7), ({"max_passages": 30}, 3)]
)
def test_training_sample_respects_limits_and_keeps_documents_whole(
    spark, monkeypatch, bound, bags
):
    captured_bounds = []
    monkeypatch.setattr(
        GatedAttention, "fit", lambda _, bounds, *args: captured_bounds.append(bounds)
    )
    labels_df = table(spark, LABELS, [(doc_id, 1) for doc_id in range(20)])
    fit_quality_model(
        make_documents(spark, map(text_of, range(20))), labels_df, **bound
    )
    assert np.diff(captured_bounds[0]).tolist() == [8] * bags


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs, table(spark, LABELS, []))
    assert [row.score for row in model.score(docs).collect()] == [0.5] * len(
        EDGE_CASE_TEXTS
    )
