"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation (Dawid and Skene, 1979) uses
their agreement to estimate each labeller's accuracy on good and junk documents, which converts a
document's votes into a probabilistic label. A linear classifier on hashed features is trained on
those labels, and only that classifier is used at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import (
    pack_columns,
    select_non_null_texts,
    stored,
    unpack_columns,
)
from adtally.llm.signals import (
    GOOD,
    JUNK,
    LABELLERS,
    Labeller,
    QualitySignals,
    hashed_features,
)
from adtally.llm.training import SampleLimit, fit_logistic, sample_by_label, sigmoid
from adtally.llm.words import apply_text_udf, iter_chunk_slices

# The label model is fitted on counts of at most 3 ** MAX_LABELLERS distinct vote patterns.
MAX_LABELLERS = 12
_EM_STEPS = 100
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM, given one vote pattern per row and its document count.

        Each junk vote halves the initial posterior, which breaks the symmetry between the classes.
        Add-one smoothing keeps all estimates away from 0 and 1.
        """
        voted_good = votes == GOOD
        voted_junk = votes == JUNK
        posterior = 0.5 ** voted_junk.sum(axis=1)
        for _ in range(_EM_STEPS):
            good_counts = counts * posterior
            junk_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ voted_good + 1)
                / (good_counts @ (voted_good | voted_junk) + 2),
                (junk_counts @ voted_junk + 1)
                / (junk_counts @ (voted_good | voted_junk) + 2),
            )
            posterior = model.posterior(votes)
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return prior log-odds of good and each labeller's good and junk log-likelihood ratios."""
        tpr = self.accuracy_on_good
        tnr = self.accuracy_on_junk
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return float(prior_log_odds), np.log(tpr / (1 - tnr)), np.log((1 - tpr) / tnr)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        prior_log_odds, good_llr, junk_llr = self.log_odds()
        return sigmoid(
            prior_log_odds + (votes == GOOD) @ good_llr + (votes == JUNK) @ junk_llr
        )


@dataclass(frozen=True)
class QualityModel:
    """The classifier's weights and the label model that produced its training labels."""

    weights: np.ndarray
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> pa.Array:
        features = hashed_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 1
        return pa.array(np.where(has_words, sigmoid(features.dot(self.weights)), 0.0))


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a sample within ``sample_limit``.

    Rows with a null ID or no words are excluded from training. If the corpus is empty or contains
    no junk, the model accepts every text that has words.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    doc_votes = stored(_apply_labellers(select_non_null_texts(docs), labellers))
    patterns = doc_votes.groupBy("votes").count().orderBy("votes").toArrow()
    votes = _vote_matrix(patterns, len(labellers))
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(votes, counts)

    sample = sample_by_label(
        docs, _build_training_examples(doc_votes, label_model), sample_limit
    )
    labels = sample["label"].to_numpy()
    texts = sample["text"].combine_chunks()
    class_sizes = np.bincount(label_model.posterior(votes) >= 0.5, counts, 2)
    sample_weights = class_sizes[labels] / np.bincount(labels)[labels]
    targets = label_model.posterior(_vote_matrix(sample, len(labellers)))
    first, *rest = (
        hashed_features(texts[chunk]).summed() for chunk in iter_chunk_slices(texts)
    )
    weights, _ = fit_logistic(first.above(rest), targets, sample_weights, _L2_PENALTY)
    return QualityModel(weights, label_model)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability the full text is good) and ``accepted`` (``score >= threshold``).

    The score depends only on the text, so duplicate rows get the same score and IDs may be null.
    Short or very long texts are not penalized. Null texts and texts without words score 0. Other
    columns pass through, and empty input produces empty output.
    """
    scored = pack_columns(docs, score=apply_text_udf(model.scores, "double"))
    return unpack_columns(
        scored, "score", (F.col("score") >= threshold).alias("accepted")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, unchanged."""
    return docs.filter(apply_text_udf(model.scores, "double") >= threshold)


def _apply_labellers(texts: DataFrame, labellers: Sequence[Labeller]) -> DataFrame:
    def compute_votes(batch: pa.Array) -> pa.Array:
        signals = QualitySignals(batch)
        votes = np.column_stack([labeller.votes(signals) for labeller in labellers])
        vote_lists = pa.FixedSizeListArray.from_arrays(
            pa.array(votes.ravel()), len(labellers)
        )
        return vote_lists.cast(pa.list_(pa.int8()))

    votes = apply_text_udf(compute_votes, "array<tinyint>").alias("votes")
    non_blank_texts = texts.filter(F.col("text").rlike(r"\S"))
    return non_blank_texts.select("doc_id", F.octet_length("text").alias("size"), votes)


def _build_training_examples(
    doc_votes: DataFrame, label_model: LabelModel
) -> DataFrame:
    """Deduplicate by ``doc_id`` and label each document with its most likely class."""
    log_odds, *vote_llrs = label_model.log_odds()
    for labeller_idx, (good_llr, junk_llr) in enumerate(
        np.transpose(vote_llrs).tolist()
    ):
        vote = F.col("votes")[labeller_idx]
        log_odds += (
            F.when(vote == GOOD, good_llr).when(vote == JUNK, junk_llr).otherwise(0.0)
        )
    deduped = doc_votes.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.min("votes").alias("votes")
    )
    return stored(deduped.withColumn("label", (log_odds >= 0).cast("int")))


def _vote_matrix(table: pa.Table, n_labellers: int) -> np.ndarray:
    return table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_labellers)
