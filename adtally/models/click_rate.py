"""Predict a campaign's daily click rate with logistic regression.

Ids have too high a cardinality to use directly as features, so they are target-encoded with
historical click rates: the advertiser rate is smoothed toward the platform rate, and the campaign
rate toward the advertiser rate. Each training row uses only counts from earlier days, so the model
learns how predictive that history is.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.operators.counts import campaign_lookup, sum_columns
from adtally.operators.frames import literal_rows
from adtally.operators.joins import join_lookup
from adtally.operators.staging import materialize
from adtally.session import run_concurrently

log = logging.getLogger(__name__)

_COUNTS = ("impressions", "clicks")
# Prior strength: at this many impressions, the observed rate and the prior have equal weight.
_PRIOR_IMPRESSIONS = 200
# Features are quantized to this step, so the solver iterates over a grid of bounded size.
_GRID_STEP = 1 / 16
_FEATURE_COUNT = 9
_MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class LogLosses:
    """Mean log loss per impression; None when there are no impressions."""

    model: float | None
    baseline: float | None


def build_examples(traffic: DataFrame, campaign: DataFrame) -> DataFrame:
    """Keep campaign days with impressions, cap clicks at impressions and join campaign fields."""
    return (
        traffic.filter(F.col("impressions") > 0)
        .withColumn("clicks", F.least(*_COUNTS))
        .join(campaign_lookup(campaign, "advertiser_id", "bid"), "campaign_id")
    )


@dataclass(frozen=True)
class ClickRateModel:
    """A fitted regression, with the per-campaign counts and base rate of its training data."""

    regression: LogisticRegressionModel
    history: DataFrame
    base_rate: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> ClickRateModel:
        # Pseudo-counts of 0.5 per class keep the base rate and the fit well-defined for any input.
        impressions, clicks = train_df.agg(*sum_columns(*_COUNTS)).first()
        base_rate = ((clicks or 0) + 0.5) / ((impressions or 0) + 1)
        pseudo_counts = literal_rows(
            train_df.sparkSession,
            [([0.0] * _FEATURE_COUNT, 1.0, 0.5)],
            "features array<double>, impressions double, clicks double",
        )
        grid = _with_historical_counts(train_df).groupBy(
            _build_features(base_rate).alias("features")
        )
        weighted_examples = (
            materialize(grid.agg(*sum_columns(*_COUNTS)))
            .unionByName(pseudo_counts)
            .selectExpr(
                "features",
                "stack(2, 1, clicks, 0, impressions - clicks) AS (label, rows)",
            )
            .withColumn("features", array_to_vector("features"))
        )
        regression = LogisticRegression(weightCol="rows", regParam=1e-4, tol=1e-5).fit(
            weighted_examples
        )
        history = train_df.groupBy("campaign_id", "advertiser_id").agg(
            *sum_columns(*_COUNTS)
        )
        return cls(regression, history, base_rate)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClickRateModel:
        return cls(
            LogisticRegressionModel.load(f"{model_dir}/regression"),
            spark.read.parquet(f"{model_dir}/history"),
            spark.read.parquet(f"{model_dir}/base_rate").first().base_rate,
        )

    def save(self, model_dir: str) -> None:
        """Save the model to a new directory."""
        spark = self.history.sparkSession
        base_rate_df = literal_rows(spark, [(self.base_rate,)], "base_rate double")
        write_jobs = [
            lambda: self.regression.save(f"{model_dir}/regression"),
            lambda: self.history.write.parquet(f"{model_dir}/history"),
            lambda: base_rate_df.write.parquet(f"{model_dir}/base_rate"),
        ]
        run_concurrently(spark, write_jobs)

    def score(self, campaign_days: DataFrame) -> DataFrame:
        """Add ``click_probability`` to rows of campaign id, advertiser id, bid and day."""
        df = campaign_days
        for level in ("advertiser", "campaign"):
            totals = self.history.groupBy(f"{level}_id").agg(
                *(
                    F.sum(count_col).alias(f"{level}_{count_col}")
                    for count_col in _COUNTS
                )
            )
            df = join_lookup(df, totals, [f"{level}_id"], "campaign_id", "left")
        df = df.withColumn("features", array_to_vector(_build_features(self.base_rate)))
        probability = F.greatest(
            vector_to_array("probability")[1], F.lit(_MIN_PROBABILITY)
        )
        probability = F.least(probability, F.lit(1 - _MIN_PROBABILITY))
        scored = self.regression.transform(df)
        return scored.select(
            *campaign_days.columns, probability.alias("click_probability")
        )

    def evaluate(self, scored: DataFrame) -> LogLosses:
        """Compute the log loss of the model and of a baseline that always predicts the base rate."""
        clicks = F.col("clicks")
        non_clicks = F.col("impressions") - F.col("clicks")

        def log_loss(p: Column) -> Column:
            return -F.sum(clicks * F.log(p) + non_clicks * F.log1p(-p)) / F.sum(
                "impressions"
            )

        losses = scored.agg(
            log_loss(F.col("click_probability")), log_loss(F.lit(self.base_rate))
        )
        result = LogLosses(*losses.first())
        log.info("%s", result)
        return result


def _with_historical_counts(campaign_days: DataFrame) -> DataFrame:
    """Add cumulative campaign and advertiser counts, excluding the current row's day."""

    def sum_preceding_days(level: str) -> list[Column]:
        window = Window.partitionBy(f"{level}_id").orderBy("day")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return [
            F.sum(count_col).over(preceding).alias(f"{level}_{count_col}")
            for count_col in _COUNTS
        ]

    keys = ["advertiser_id", "day"]
    advertisers = (
        campaign_days.groupBy(keys)
        .agg(*sum_columns(*_COUNTS))
        .select(*keys, *sum_preceding_days("advertiser"))
    )
    joined = join_lookup(campaign_days, advertisers, keys, "campaign_id", "left")
    return joined.select("*", *sum_preceding_days("campaign"))


def _build_features(base_rate: float) -> Column:
    """Build features: advertiser lift over platform, campaign lift over advertiser, bid, weekday."""

    def smoothed_rate(prior: Column, level: str) -> Column:
        impressions, clicks = (
            F.zeroifnull(f"{level}_{count_col}") for count_col in _COUNTS
        )
        return (clicks + prior * _PRIOR_IMPRESSIONS) / (
            impressions + _PRIOR_IMPRESSIONS
        )

    def log_odds(rate: Column) -> Column:
        return F.log((rate + _MIN_PROBABILITY) / (1 - rate + _MIN_PROBABILITY))

    platform_rate = F.lit(base_rate)
    advertiser_rate = smoothed_rate(platform_rate, "advertiser")
    numeric_features = [
        log_odds(advertiser_rate) - log_odds(platform_rate),
        log_odds(smoothed_rate(advertiser_rate, "campaign"))
        - log_odds(advertiser_rate),
        F.log1p(F.greatest("bid", F.lit(0))),
    ]
    return F.array(
        *(F.rint(feature / _GRID_STEP) * _GRID_STEP for feature in numeric_features),
        *((F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)),
    )
