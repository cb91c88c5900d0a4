"""Empirical Bayes smoothing of click-through rates with a shared beta-binomial prior.

A campaign with ``k`` clicks and ``n`` impressions contributes three log-likelihood terms: one in
``k``, one in ``n - k`` and one in ``n``. Three histograms are therefore sufficient statistics.
Spark builds them in one pass, and optimizing the two parameters never rescans the campaigns.
The histograms are exact and small: ``N`` events allow at most ``sqrt(2 * N)`` distinct counts.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PARAMETER_RANGE = (0.01, 10_000.0)

_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class BetaPrior:
    alpha: float
    beta: float


def smoothed_ctr(counts: DataFrame, prior: BetaPrior) -> DataFrame:
    """Add the prior mean as ``prior_ctr`` and the posterior mean as ``smoothed_ctr``, in percent."""
    strength = prior.alpha + prior.beta
    posterior_mean = (F.least("clicks", "impressions") + prior.alpha) / (
        F.col("impressions") + strength
    )
    return counts.withColumns(
        {
            "prior_ctr": F.lit(prior.alpha / strength) * 100,
            "smoothed_ctr": posterior_mean * 100,
        }
    )


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a maximum-likelihood prior to ``impressions`` and ``clicks``; uniform if there is no data."""
    histograms = _histograms(counts)
    if not histograms:
        return BetaPrior(1.0, 1.0)
    min_param, max_param = PARAMETER_RANGE

    def log_likelihood(alpha: float, beta: float) -> float:
        return (
            _log_rising_factorials(alpha, *histograms["successes"])
            + _log_rising_factorials(beta, *histograms["failures"])
            - _log_rising_factorials(alpha + beta, *histograms["trials"])
        )

    def optimize_params(strength: float) -> tuple[float, float]:
        """Optimize at fixed ``alpha + beta``, where the likelihood is unimodal in ``alpha / beta``."""

        def odds_to_params(odds: float) -> tuple[float, float]:
            return strength * odds / (1 + odds), strength / (1 + odds)

        lower_bound = max(min_param, strength - max_param)
        max_odds = (strength - lower_bound) / lower_bound
        return odds_to_params(
            _maximize(
                lambda odds: log_likelihood(*odds_to_params(odds)),
                1 / max_odds,
                max_odds,
            )
        )

    def profile_log_likelihood(strength: float) -> float:
        return log_likelihood(*optimize_params(strength))

    # The profile likelihood may be multimodal, so a coarse grid search picks the peak to refine.
    grid = np.geomspace(2 * min_param, 2 * max_param, 29)
    peak_idx = int(np.argmax([profile_log_likelihood(strength) for strength in grid]))
    strength = _maximize(
        profile_log_likelihood,
        grid[max(peak_idx - 1, 0)],
        grid[min(peak_idx + 1, len(grid) - 1)],
    )
    prior = BetaPrior(*optimize_params(strength))
    log.info("fitted %s", prior)
    return prior


def _histograms(counts: DataFrame) -> dict[str, np.ndarray]:
    """Return the sorted distinct values and their frequencies for each likelihood term."""
    successes = F.least("clicks", "impressions")
    terms = counts.where(F.col("impressions") > 0).select(
        successes.alias("successes"),
        (F.col("impressions") - successes).alias("failures"),
        F.col("impressions").alias("trials"),
    )
    values = terms.unpivot([], terms.columns, "term", "value")
    bins = (
        values.groupBy("term", "value").count().toArrow().sort_by("value").to_pandas()
    )
    return {
        term: group[["value", "count"]].to_numpy(float).T
        for term, group in bins.groupby("term")
    }


def _log_rising_factorials(
    start: float, lengths: np.ndarray, weights: np.ndarray
) -> float:
    """Compute the weighted sum of ``lgamma(start + length) - lgamma(start)``.

    ``lengths`` must be sorted in ascending order.
    """
    x = lengths + start
    # Stirling's series is accurate to 1e-10 for x >= 8; the few smaller values use math.lgamma.
    log_gamma = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi)
    log_gamma += (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    num_small = np.searchsorted(x, 8)
    log_gamma[:num_small] = [math.lgamma(value) for value in x[:num_small]]
    return float(np.sum(weights * (log_gamma - math.lgamma(start))))


def _maximize(objective: Callable[[float], float], low: float, high: float) -> float:
    """Find the argmax of a unimodal function by golden-section search on a log scale."""
    a, b = math.log(low), math.log(high)
    best = a + _GOLDEN_RATIO * (b - a)
    best_value = objective(math.exp(best))
    while abs(b - a) > 1e-9:
        candidate = a + _GOLDEN_RATIO * (best - a)
        candidate_value = objective(math.exp(candidate))
        if candidate_value > best_value:
            b = best
            best = candidate
            best_value = candidate_value
        else:
            a, b = b, candidate
    return math.exp(best)
