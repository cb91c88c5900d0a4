"""Test that skew-safe operators match their simple, single-task equivalents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally import Sources
from adtally.functions.amounts import ratio_sort_keys
from adtally.functions.text import format_percent
from adtally.operators.joins import join_lookup, find_orphans
from adtally.operators.matching import match_in_order
from adtally.operators.nearby import Lookback, to_timeline
from adtally.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    add_running_aggregates,
    add_running_totals,
    assign_slices,
)
from adtally.operators.ranges import (
    MAX_RANGES,
    compute_covering_ranges,
    build_id_range_filter,
)
from adtally.operators.selection import select_rows_at_ranks
from adtally.reports import queries
from adtally.reports.clicks import CLICK_DELAY
from tests.support import with_read_counter, sort_rows, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame: a third of rows have key 0, a sixth a null key, and half share a value."""
    noise = F.pmod(F.xxhash64("id"), F.lit(100_000))
    return spark.range(NUM_ROWS, numPartitions=4).select(
        (F.col("id") * 2**30 - 2**44).alias("id"),
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 6 != 1, noise % 2000)
        .alias("key"),
        F.when(noise % 2 == 0, 7).otherwise(noise - 50_000).alias("value"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, as_if_large):
    lookup_df = spark.range(1500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("looked_up")
    )
    salted_df = join_lookup(skewed, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_matches_int_and_long_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(1500).select(F.col("id").cast("int").alias("key"))
    assert (
        join_lookup(skewed, lookup_df, ["key"], "id").count()
        == skewed.join(lookup_df, "key").count()
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large
):
    joined_df = join_lookup(
        skewed, spark.range(1500).toDF("key"), ["key"], "id", "left"
    )
    partition_sizes = Counter(
        partition
        for (partition,) in collect_sorted_rows(
            joined_df.select(F.spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < NUM_ROWS / 5


def test_salted_join_detects_hot_keys_from_precomputed_counts(
    spark, skewed, as_if_large
):
    df, read_counter = with_read_counter(skewed)
    counts_df = skewed.groupBy("key", F.col("value") > 0).count()
    joined_df = join_lookup(
        df, spark.range(1500).toDF("key"), ["key"], "id", "left", counts_df
    )
    partition_sizes = Counter(
        partition
        for (partition,) in collect_sorted_rows(
            joined_df.select(F.spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < NUM_ROWS / 5
    assert partition_sizes.total() == read_counter.value == NUM_ROWS


def test_ranges_cover_all_values_and_exclude_large_gaps(spark):
    clustered_df = spark.range(10**9, 10**9 + 500).union(spark.range(7, 8))
    assert compute_covering_ranges(clustered_df, F.col("id")) == [
        (7, 7),
        (10**9, 10**9 + 499),
    ]
    assert compute_covering_ranges(clustered_df.limit(0), F.col("id")) == []

    sparse_df = spark.range(3000).select(F.xxhash64("id").alias("id"))
    assert len(compute_covering_ranges(sparse_df, F.col("id"))) == MAX_RANGES
    assert sparse_df.filter(build_id_range_filter(sparse_df)).count() == 3000


def test_find_orphans_returns_rows_with_unmatched_keys(spark, skewed, as_if_large):
    parent_df = spark.range(1, 1500).toDF("key")
    expected_df = skewed.filter("key = 0 OR key >= 1500").select("id")
    assert collect_sorted_rows(
        find_orphans(skewed, parent_df, "key", "id").select("id")
    ) == collect_sorted_rows(expected_df)


def test_running_aggregates_match_per_key_windows(skewed, as_if_large):
    df = skewed.dropna()
    keys = ["key"]
    order = ["value", "id"]
    sparse_id = F.when(F.col("value") % 4001 == 0, F.col("id"))
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("value")),
        "greatest": RunningAggregate(F.max, sparse_id),
        "least_later": RunningAggregate(F.min, sparse_id, after=True),
    }
    sliced_df = assign_slices(df, keys, order)
    expected_df = df.withColumns(
        {name: agg.over(agg.value, keys, order) for name, agg in aggregates.items()}
    )

    result_df = add_running_aggregates(sliced_df, keys, order, **aggregates)
    assert collect_sorted_rows(
        result_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(sliced_df.groupBy(SLICE_COLUMN).count())
        )
        < NUM_ROWS / 5
    )


def test_running_totals_match_global_window(skewed, as_if_large):
    order = [F.desc("value"), "id"]
    result_df, totals = add_running_totals(
        skewed, order, position=F.lit(1), size=F.abs("value")
    )
    window = Window.orderBy(*order)
    expected_df = skewed.select(
        "*", F.row_number().over(window), F.sum(F.abs("value")).over(window)
    )

    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert totals == {
        "position": NUM_ROWS,
        "size": skewed.agg(F.sum(F.abs("value"))).first()[0],
    }


@pytest.mark.parametrize("sortable_rows", [1, 3000, 10**6])
def test_rank_selection_matches_full_sort(spark, skewed, sortable_rows):
    df = skewed.dropna()
    ranks = [
        (key, rank) for key in (0, 1, 2, 9999) for rank in (1, 3, 5000, 10_000, 10_001)
    ]
    targets_df = spark.createDataFrame(ranks, "key long, rank long")
    targets_df = targets_df.withColumn("wanted", F.col("rank"))
    bucket_exprs = [F.floor(F.col("value") / 1000)]
    result_df = select_rows_at_ranks(
        df, targets_df, ["key"], "value", bucket_exprs, sortable_rows
    )

    window = Window.partitionBy("key")
    ranked_df = df.withColumn(
        "wanted", F.row_number().over(window.orderBy("value", "id"))
    )
    expected_df = ranked_df.withColumn("group_rows", F.count("*").over(window))
    expected_df = expected_df.join(targets_df, ["key", "wanted"], "left_semi")
    assert collect_sorted_rows(
        result_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def match_sequentially(probes, events, lookback):
    def sort_by_time(rows):
        return sorted(rows, key=lambda row: (row[2], row[0]))

    queues = defaultdict(deque)
    for id, campaign_id, timestamp in sort_by_time(events):
        queues[campaign_id].append((timestamp, id))
    for id, campaign_id, timestamp in sort_by_time(probes):
        unmatched = queues[campaign_id]
        while unmatched and timestamp - unmatched[0][0] > lookback.farthest:
            unmatched.popleft()
        in_window = unmatched and timestamp - unmatched[0][0] >= lookback.nearest
        yield id, campaign_id, unmatched.popleft()[1] if in_window else None


@pytest.mark.parametrize(
    ("probe_count", "event_count"), [(1500, 1500), (2000, 700), (500, 2500)]
)
def test_matching_preserves_queue_state_across_slices(
    spark, probe_count, event_count, as_if_large
):
    rng = random.Random(probe_count)
    lookback = Lookback(nearest=1, farthest=40)
    probes, events = (
        [
            (id, rng.choice([1, 1, 1, 2]), rng.randrange(-300, 300))
            for id in range(count)
        ]
        for count in (probe_count, event_count)
    )
    schema = "id long, campaign_id long, at long"
    dfs = [spark.createDataFrame(rows, schema) for rows in (probes, events)]
    expected = sort_rows(match_sequentially(probes, events, lookback))
    assert collect_sorted_rows(match_in_order(*dfs, lookback)) == expected


def test_click_matching_equals_sequential_reference(spark, any_dir):
    sources = Sources.in_folder(spark, any_dir)
    clicks, impressions = (
        collect_sorted_rows(to_timeline(df))
        for df in (sources.clicks, sources.impressions)
    )
    expected = sort_rows(match_sequentially(clicks, impressions, CLICK_DELAY))
    assert collect_sorted_rows(queries.click_matching(spark, any_dir)) == expected


def test_ratios_sort_exactly_beyond_double_precision(spark):
    big = 10**17
    pairs = [(big, big + 1), (big - 1, big), (big + 1, big + 2), (7, 2), (0, 5), (1, 3)]
    keys = ratio_sort_keys(F.col("part"), F.col("whole"))
    ordered = (
        spark.createDataFrame(pairs, "part long, whole long").orderBy(*keys).collect()
    )
    assert ordered == sorted(pairs, key=lambda pair: Fraction(*pair))


def test_percentages_round_half_to_even(spark):
    expected = {
        (1, 800): "0.12%",
        (3, 800): "0.38%",
        (1, 20_000): "0.00%",
        (5, 0): "0.00%",
    }
    expected |= {
        (2, 3): "66.67%",
        (1, 3): "33.33%",
        (7, 1): "700.00%",
        (1, 7): "14.29%",
    }
    df = spark.createDataFrame(list(expected), "part long, whole long")
    formatted_rows = collect_sorted_rows(
        df.withColumn("text", format_percent("part", "whole"))
    )
    assert {(part, whole): text for part, whole, text in formatted_rows} == expected
