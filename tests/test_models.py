"""Test that models match reference implementations and beat their baselines on held-out days."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally import Sources
from adtally.models import click_rate, forecast, queries, segments, smoothing
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    at,
    campaign,
    data_dir,
    make_event,
    collect_sorted_rows,
    run_sql,
    settings,
    write_sources,
)

COUNTS_BY_KEY_SQL = """
    SELECT campaign_id, {key}, sum(shown)::BIGINT, sum(1 - shown)::BIGINT
    FROM (SELECT *, 1 AS shown FROM ad_impressions UNION ALL SELECT *, 0 FROM ad_clicks)
    WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
    GROUP BY ALL
"""


def count_events_by(folder, key_expr):
    """Return impression and click counts, keyed by campaign id and a SQL expression's value."""
    return {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            run_sql(folder, COUNTS_BY_KEY_SQL.format(key=key_expr))
        )
    }


def build_hourly_matrices(folder):
    hourly_counts = {
        key: n for key, n in count_events_by(folder, "hour(created_at)").items() if n[0]
    }
    ids = sorted({id for id, _ in hourly_counts})
    counts = np.array(
        [[hourly_counts.get((id, hour), (0, 0)) for hour in range(24)] for id in ids]
    )
    return ids, *np.moveaxis(counts.reshape(-1, 24, 2), 2, 0)


def write_downsampled_sources(start, source_dir, output_dir):
    tables = {
        spec.name: pq.read_table(f"{source_dir}/{spec.name}.parquet").to_pylist()
        for spec in INPUT_TABLES
    }
    for name in ("ad_impressions", "ad_clicks"):
        tables[name] = [
            row
            for row in tables[name]
            if row["id"] % 2 or (row["created_at"] or start) < start
        ]
    return write_sources(output_dir, **tables)


def beta_binomial_log_likelihood(alpha, beta, counts):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    capped = [(n, min(n, k)) for n, k in counts]
    return sum(
        log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta) for n, k in capped
    )


def assert_maximizes_likelihood(prior, counts):
    multipliers = [1 + step / 500 for step in (-5, -1, 0, 1, 5)]
    candidates = [
        (prior.alpha * a, prior.beta * b) for a in multipliers for b in multipliers
    ]
    candidates += [
        (a, b) for a in np.geomspace(0.01, 1e4, 19) for b in np.geomspace(0.01, 1e4, 19)
    ]
    best = max(
        beta_binomial_log_likelihood(*np.clip(params, 0.01, 1e4), counts)
        for params in candidates
    )
    assert beta_binomial_log_likelihood(prior.alpha, prior.beta, counts) >= best - 1e-5


def test_prior_histograms_preserve_large_counts_exactly(spark):
    counts_df = spark.range(10**9, 10**9 + 3).selectExpr(
        "id AS impressions", "7 AS clicks"
    )
    values, frequencies = smoothing._histograms(counts_df)["trials"]
    assert (values - 10**9).tolist() == [0, 1, 2] and frequencies.tolist() == [1, 1, 1]


def test_smoothed_ctr_uses_maximum_likelihood_prior(spark, any_dir):
    result_df = queries.smoothed_campaign_ctr(spark, any_dir)
    rows = collect_sorted_rows(result_df)
    totals = count_events_by(any_dir, "'all'")
    ids = collect_sorted_rows(Sources.in_folder(spark, any_dir).campaign.select("id"))
    assert [row[:3] for row in rows] == [
        (id, *totals.get((id, "all"), (0, 0))) for (id,) in ids
    ]

    prior = smoothing.fit_prior(result_df)
    assert_maximizes_likelihood(prior, totals.values())
    for _, n, k, prior_ctr, smoothed_ctr in rows:
        assert prior_ctr == pytest.approx(
            100 * prior.alpha / (prior.alpha + prior.beta)
        )
        expected = 100 * (min(n, k) + prior.alpha) / (n + prior.alpha + prior.beta)
        assert smoothed_ctr == pytest.approx(expected)


@pytest.mark.parametrize(
    "counts",
    [
        [(100, 0), (7, 0)],
        [(100, 100), (3, 9)],
        [(50, 0), (50, 50), (20, 0)],
        [(100, 10)] * 30,
        [(10**7 + 997 * n, 10**5 + 3001 * n) for n in range(200)],
    ],
    ids=["no clicks", "all clicked", "all or nothing", "no spread", "large counts"],
)
def test_fit_prior_handles_edge_cases(spark, counts):
    prior = smoothing.fit_prior(
        spark.createDataFrame(counts, "impressions long, clicks long")
    )
    assert_maximizes_likelihood(prior, counts)
    assert all(
        0.01 - 1e-9 <= value <= 10_000 + 1e-6 for value in (prior.alpha, prior.beta)
    )


def test_hour_adjusted_ctr_matches_dense_matrix_scaling(spark, any_dir):
    def safe_divide(a, b):
        return np.divide(a, b, out=np.zeros(len(a)), where=b != 0)

    ids, impressions, clicks = build_hourly_matrices(any_dir)
    factors = np.ones(24)
    for _ in range(20):
        rates = safe_divide(clicks.sum(axis=1), impressions @ factors)
        factors = safe_divide(clicks.sum(axis=0), rates @ impressions)
    adjusted = [
        100 * rate * np.average(factors, weights=impressions.sum(axis=0))
        for rate in rates
    ]
    expected = list(zip(ids, impressions.sum(axis=1), clicks.sum(axis=1), adjusted))
    assert_same_rows(
        collect_sorted_rows(queries.hour_adjusted_ctr(spark, any_dir)), expected
    )


def test_click_model_scores_every_holdout_campaign_day(spark, any_dir):
    rows = collect_sorted_rows(queries.click_rate_model(spark, any_dir))
    assert [row[:4] for row in rows] == [
        (id, day, n, min(n, k))
        for (id, day), (n, k) in count_events_by(any_dir, "created_at::DATE").items()
        if n and day >= date(2025, 2, 1)
    ]
    assert all(0 < row[4] < 1 for row in rows)


def test_click_model_beats_global_ctr_baseline_on_holdout(spark, tmp_path):
    scored_df = queries.click_rate_model(
        spark, data_dir("sf0.1"), str(tmp_path / "model")
    )
    losses = click_rate.ClickRateModel.load(spark, str(tmp_path / "model")).evaluate(
        scored_df
    )
    n, k, p = np.array([row[2:] for row in collect_sorted_rows(scored_df)]).T
    assert losses.model == pytest.approx(
        -(k * np.log(p) + (n - k) * np.log(1 - p)).sum() / n.sum()
    )
    assert losses.model < 0.995 * losses.baseline


def test_holdout_events_do_not_leak_into_click_probabilities(
    spark, awkward_dir, tmp_path
):
    downsampled_dir = write_downsampled_sources(at("2025-02-01"), awkward_dir, tmp_path)
    full, downsampled = (
        {
            row[:2]: row[4]
            for row in collect_sorted_rows(queries.click_rate_model(spark, folder))
        }
        for folder in (awkward_dir, downsampled_dir)
    )
    assert downsampled and downsampled == pytest.approx(
        {key: full[key] for key in downsampled}, rel=1e-9
    )


def test_click_model_handles_empty_training_set(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        campaign=[campaign(1, "-1.00", advertiser_id=None)],
        ad_impressions=[make_event(1, 1, "2025-02-02")],
    )
    assert queries.click_rate_model(
        spark, folder
    ).first().click_probability == pytest.approx(0.5)


def test_forecast_covers_one_week_per_active_campaign(spark, any_dir):
    impression_counts = {
        key: n
        for key, (n, _) in count_events_by(any_dir, "created_at::DATE").items()
        if n
    }
    week = [date(2025, 2, 22) + timedelta(days) for days in range(7)]
    active_ids = sorted(
        {id for id, day in impression_counts if day + timedelta(7) in week}
    )
    rows = collect_sorted_rows(queries.forecast_daily_impressions(spark, any_dir))
    assert [row[:4] for row in rows] == [
        (
            id,
            day,
            impression_counts.get((id, day), 0),
            impression_counts.get((id, day - timedelta(7)), 0),
        )
        for id in active_ids
        for day in week
    ]
    assert all(0 <= row[4] < math.inf for row in rows)


def test_forecast_training_includes_older_history(make_sources):
    def run_forecast(december_days: int) -> list[float]:
        days = ["2025-02-20"] * 20 + [
            f"2024-12-{1 + n:02}" for n in range(december_days)
        ]
        impressions = [make_event(id, 1, day) for id, day in enumerate(days)]
        sources = make_sources(campaign=[campaign(1)], ad_impressions=impressions)
        forecast_df = forecast.forecast_week(
            sources.impressions, sources.campaign, date(2025, 2, 22)
        )
        return [row[4] for row in collect_sorted_rows(forecast_df)]

    assert sum(run_forecast(31)) > 1.05 * sum(run_forecast(0))


def test_forecast_matches_dense_grid_reference(spark, awkward_dir):
    start = date(2025, 2, 22)
    daily_counts = count_events_by(awkward_dir, "created_at::DATE")
    rows = collect_sorted_rows(queries.forecast_daily_impressions(spark, awkward_dir))
    flights_df = Sources.in_folder(spark, awkward_dir).campaign.select(
        "id", "start_date", "end_date"
    )
    active_flights = [
        flight
        for flight in collect_sorted_rows(flights_df)
        if flight[0] in {row[0] for row in rows}
    ]
    offsets = np.arange(-10_000, 7)
    days = [start + timedelta(int(offset)) for offset in offsets]

    def get_flight_offset(day, start_date, end_date):
        if start_date and day < start_date:
            return max((day - start_date).days, -8)
        return min((day - end_date).days, 8) if end_date and day > end_date else 0

    flight_offsets = np.array(
        [
            [get_flight_offset(day, *dates) for day in days]
            for _, *dates in active_flights
        ]
    )
    counts = np.array(
        [
            [daily_counts.get((id, day), [0])[0] for day in days]
            for id, *_ in active_flights
        ]
    )
    weekday = np.broadcast_to([day.weekday() for day in days], counts.shape)
    weight = np.where(offsets < 0, 0.5 ** (-offsets / forecast.HALF_LIFE_DAYS), 0)
    in_flight_weight = (flight_offsets == 0) @ weight
    in_flight_mean = (
        (counts * (flight_offsets == 0))
        @ weight
        / np.where(in_flight_weight > 0, in_flight_weight, 1)
    )
    observed = counts * weight * (in_flight_mean > 0)[:, None]
    expected = np.outer(in_flight_mean, weight)
    exposure = np.ones(counts.shape)
    for feature, fit_mask in ((weekday, flight_offsets == 0), (flight_offsets, True)):
        for value in np.unique(feature):
            mask = (feature == value) & fit_mask
            exposure[feature == value] *= (observed[mask].sum() + 1) / (
                expected[mask].sum() + 1
            )
    initial_level = (counts @ weight / (exposure @ weight))[:, None]
    level = (
        np.minimum(counts, initial_level * exposure * 2 + 3)
        @ weight
        / (exposure @ weight)
    )
    assert [row[4] for row in rows] == pytest.approx(
        (level[:, None] * exposure[:, -7:]).ravel()
    )


def test_forecast_beats_seasonal_naive_baseline(spark):
    errors = forecast.evaluate(
        queries.forecast_daily_impressions(spark, data_dir("sf0.1"))
    )
    assert errors.forecast < 0.9 * errors.last_week


def test_holdout_events_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    downsampled_dir = write_downsampled_sources(at("2025-02-22"), awkward_dir, tmp_path)
    full, downsampled = (
        collect_sorted_rows(
            queries.forecast_daily_impressions(spark, folder).drop("actual")
        )
        for folder in (awkward_dir, downsampled_dir)
    )
    assert_same_rows(downsampled, full)


def test_campaigns_are_assigned_to_nearest_stored_centroid(spark, warehouse, any_dir):
    rows = collect_sorted_rows(
        queries.campaign_segments(spark, any_dir, warehouse.root)
    )
    ids, impressions, _ = build_hourly_matrices(any_dir)
    eligible = impressions.sum(axis=1) >= 50
    assert [row[:2] for row in rows] == list(
        zip(np.array(ids)[eligible], impressions.sum(axis=1)[eligible])
    )
    if not rows:
        return

    profiles = impressions[eligible] / impressions[eligible].sum(axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[3] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    for segment, size, centroid in collect_sorted_rows(
        warehouse.read(segments.SEGMENT_PROFILES)
    ):
        assert (size, centroid) == (
            np.sum(labels == segment),
            pytest.approx(centroids[segment]),
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_halve_inertia_and_are_independent_of_partitioning(spark, scale):
    folder = data_dir(scale)
    rows = collect_sorted_rows(queries.campaign_segments(spark, folder))
    _, impressions, _ = build_hourly_matrices(folder)
    profiles = (impressions / impressions.sum(axis=1, keepdims=True))[
        impressions.sum(axis=1) >= 50
    ]
    assert (
        sum(row[3] for row in rows)
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_same_rows(
            collect_sorted_rows(queries.campaign_segments(spark, folder)), rows
        )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_profiles_get_separate_segments(spark, distinct):
    hour = F.when(F.col("id") < distinct, F.col("id")).otherwise(0)
    hourly_counts_df = spark.range(500).select(
        F.col("id").alias("campaign_id"),
        hour.alias("hour"),
        F.lit(50).alias("impressions"),
    )
    assigned_df = segments.assign_segments(segments.delivery_profiles(hourly_counts_df))
    assert assigned_df.select("segment").distinct().count() == distinct
