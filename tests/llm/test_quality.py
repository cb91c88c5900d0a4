import random

import numpy as np
import pytest

from adtally.llm.quality import (
    LabelModel,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from adtally.llm.signals import ABSTAIN, GOOD, JUNK
from adtally.llm.training import SparseFeatures, fit_logistic, sigmoid
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents,
    prose,
    collect_records,
    table,
    with_clashing_columns,
)

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTORS = (
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words[:15] * 8),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:25] for _ in range(6)),
)


def make_mixed_quality_texts(seed: int, count: int) -> list[str]:
    """Generate synthetic texts, corrupting every seventh one."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(40, 300)) for _ in range(count)]
    return [
        text if n % 7 else TEXT_CORRUPTORS[n % 4](text.split())
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *enumerate(make_mixed_quality_texts(0, 700)),
        (None, "No id."),
        (700, None),
        *[(701, "Twice.")] * 2,
    ]
    return fit_quality(with_clashing_columns(table(spark, rows)))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.95, 0.9, 0.8, 0.6, 0.97])
    junk_accuracy = np.array([0.9, 0.7, 0.85, 0.55, 0.5])
    is_good = rng.random((60_000, 1)) < 0.75
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, good_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.75, abs=0.01)
    assert label_model.accuracy_on_good == pytest.approx(good_accuracy, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.02)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(500, 4))
    weights = np.array([2, -1, 0, 0.5])
    fitted_weights, _ = fit_logistic(
        SparseFeatures.of(features), sigmoid(features @ weights), np.ones(500), 1e-9
    )
    assert fitted_weights == pytest.approx(weights, abs=0.01)


def test_filter_drops_only_low_quality_unseen_texts(spark, model):
    filtered_df = filter_by_quality(
        make_documents(spark, make_mixed_quality_texts(1, 280)), model
    )
    assert [row["doc_id"] for row in collect_records(filtered_df)] == [
        n for n in range(280) if n % 7
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    long_text = prose(
        random.Random(2), 150_000, "ka lo mi nu pe ra si to ba de fu go hi ju wa ze"
    )
    corrupted_text = long_text[:5000] + TEXT_CORRUPTORS[0](long_text.split())
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, corrupted_text),
        (4, long_text),
        (5, "Kalo."),
        *[(None, "Mi nupe ra.")] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "'old' AS accepted"
    )
    actual = collect_records(score_quality(docs, model))
    assert [row["score"] for row in actual[:3]] == [0.0] * 3
    assert [row["accepted"] for row in actual] == [False] * 4 + [True] * 4
    assert score_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("seen", [0, 1, 200])
def test_filter_keeps_all_documents_in_clean_corpus(spark, seen):
    rng = random.Random(3)
    docs = make_documents(spark, [prose(rng, rng.randint(1, 200)) for _ in range(200)])
    assert (
        filter_by_quality(docs, fit_quality(docs.filter(f"doc_id < {seen}"))).count()
        == 200
    )
