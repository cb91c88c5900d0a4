"""Test that samples and generated tables are exactly sized, uniform and deterministic per seed."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally import Sources, Warehouse
from adtally.intake.constraints import check_constraints
from adtally.functions.draws import random_long
from adtally.operators.sampling import exact_sample
from adtally.schemas import AD_CLICKS, ADVERTISER, SOURCE_TABLES
from adtally.synthetic import queries
from adtally.synthetic.generator import Generator, add_requested_clicks
from tests.support import (
    at,
    campaign,
    data_dir,
    make_event,
    collect_sorted_rows,
    settings,
)

NOW = datetime(2025, 3, 1)


def expected_sequence_numbers(campaign_ids, ratio):
    sizes = Counter(id for id in campaign_ids if id is not None)
    return sorted(
        (id, n + 1) for id, size in sizes.items() for n in range(int(size * ratio))
    )


@pytest.mark.parametrize("partitions", ["1", "50"])
@pytest.mark.parametrize("ratio", [0, 0.29, 1])
def test_sample_has_exact_group_sizes_and_unchanged_rows(
    spark, awkward_dir, ratio, partitions
):
    impressions_df = Sources.in_folder(spark, awkward_dir).impressions
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        sample_df = exact_sample(impressions_df, "campaign_id", ratio, seed=1)
    population = collect_sorted_rows(impressions_df)
    sampled = collect_sorted_rows(sample_df.select(impressions_df.columns))

    sequence_numbers = collect_sorted_rows(sample_df.select("campaign_id", "pick"))
    assert sequence_numbers == expected_sequence_numbers(
        (row[1] for row in population), ratio
    )
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(population)


def test_sample_size_is_floored_in_double_precision(spark):
    df = spark.range(100).withColumn("campaign_id", F.lit(1))
    assert exact_sample(df, "campaign_id", 0.29, seed=0).count() == 28


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(50_000).withColumn("campaign_id", F.col("id") % 10)

    def collect_sample(df, seed, partitions="8"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            return collect_sorted_rows(exact_sample(df, "campaign_id", 0.1, seed))

    baseline = collect_sample(df, 1)
    assert (
        collect_sample(df.repartition(7).sortWithinPartitions(F.desc("id")), 1, "1")
        == baseline
    )
    shared_ids = {id for *_, id in baseline} & {id for *_, id in collect_sample(df, 2)}
    decile_counts = Counter(id // 5000 for *_, id in baseline)
    assert all(
        420 < count < 580 for count in [len(shared_ids), *decile_counts.values()]
    )


def test_sample_selects_lowest_random_keys_and_splits_skewed_group(spark, as_if_large):
    df = spark.range(30_000).withColumn(
        "campaign_id", F.greatest(F.col("id") % 300, F.lit(200))
    )
    sample_df = exact_sample(df, "campaign_id", 0.1, seed=3)
    window = Window.partitionBy("campaign_id")
    rank = F.row_number().over(
        window.orderBy(F.shiftrightunsigned(random_long("id", "ticket", 3), 1))
    )
    ranked_df = df.select(
        "campaign_id", rank.alias("pick"), "id", F.count("*").over(window)
    )
    assert collect_sorted_rows(sample_df) == [
        row[:3] for row in collect_sorted_rows(ranked_df) if row[1] <= row[3] * 0.1
    ]
    hot_key_df = sample_df.select("campaign_id", F.spark_partition_id()).filter(
        "campaign_id = 200"
    )
    assert max(Counter(collect_sorted_rows(hot_key_df)).values()) < 670


def test_sample_rejects_ratio_above_one(spark):
    with pytest.raises(ValueError, match="ratio"):
        exact_sample(spark.range(1), "id", 1.5, seed=0)


def test_generated_clicks_follow_distinct_impressions_of_known_campaigns(
    spark, warehouse
):
    sources = Sources.in_folder(spark, data_dir("sf0.01"))
    campaign_ids = {id for (id,) in collect_sorted_rows(sources.campaign.select("id"))}
    impressions = {
        id: (c, ts)
        for id, c, ts, _ in collect_sorted_rows(sources.impressions)
        if c in campaign_ids and ts
    }
    clicks = collect_sorted_rows(
        queries.generate_clicks(spark, data_dir("sf0.01"), warehouse.root)
    )

    assert [row[:2] for row in clicks] == expected_sequence_numbers(
        (c for c, _ in impressions.values()), 0.1
    )
    assert (
        len({row[2] for row in clicks})
        == len({row[3] for row in clicks})
        == len(clicks)
    )
    assert all(
        impressions[impression_id][0] == campaign_id
        for campaign_id, _, _, impression_id, _ in clicks
    )
    delays = {
        (ts - impressions[impression_id][1]).total_seconds()
        for *_, impression_id, ts in clicks
    }
    assert delays == set(range(1, 121))
    stored_clicks = collect_sorted_rows(warehouse.read(queries.GENERATED_CLICKS))
    assert stored_clicks == sorted(
        (id, campaign_id, ts) for campaign_id, _, id, _, ts in clicks
    )


def test_generated_dataset_values_are_within_expected_ranges(spark, warehouse):
    campaigns = queries.generate_dataset(
        spark, data_dir("sf0.1"), warehouse.root
    ).collect()
    names = {
        f"Campaign_{advertiser_id}_{n}"
        for advertiser_id in range(1, 1001)
        for n in (1, 2, 3)
    }
    assert sorted(c.name for c in campaigns) == sorted(names)
    assert all(c.name.split("_")[1] == str(c.advertiser_id) for c in campaigns)
    assert {c.start_date for c in campaigns} == {date(2025, 3, 1)}
    assert {(c.impressions, c.clicks) for c in campaigns} == {(100, 10)}
    assert {(c.end_date - c.start_date).days for c in campaigns} == set(range(7, 31))
    assert (min(c.bid for c in campaigns), max(c.bid for c in campaigns)) == (
        Decimal("0.5"),
        5,
    )
    assert all(50 <= c.budget <= 500 for c in campaigns)

    impressions_df = Sources.in_folder(spark, warehouse.root).impressions
    min_ts, max_ts = impressions_df.agg(
        F.min("created_at"), F.max("created_at")
    ).first()
    assert (NOW - min_ts, max_ts) == (timedelta(days=7, hours=23, minutes=59), NOW)


def test_same_seed_generates_same_tables_regardless_of_partition_count(spark):
    tables = []
    for partitions, seed in (("1", 5), ("7", 5), ("7", 6)):
        warehouse = Warehouse.at(spark)
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            Generator(warehouse, NOW, seed).add_dataset()
        tables.append(
            [collect_sorted_rows(warehouse.read(spec)) for spec in SOURCE_TABLES]
        )
    assert [len(rows) for rows in tables[0]] == [2, 6, 600, 60]
    assert tables[0] == tables[1] != tables[2]


def test_appended_rows_continue_id_sequence_and_satisfy_constraints(spark, warehouse):
    generator = Generator(warehouse, NOW)
    generator.add_dataset()
    generator.add_dataset(advertisers=5, impressions_each=1000, click_ratio=0.08)
    assert [warehouse.read(spec).count() for spec in SOURCE_TABLES] == [
        7,
        21,
        15_600,
        1260,
    ]

    assert generator.add_clicks(range(0, 2), 0.12).orderBy("campaign_id").collect() == [
        (0, "no_impressions", 0),
        (1, "ok", 100),
    ]
    assert warehouse.read(AD_CLICKS).filter("campaign_id = 1").count() == 22
    violations_df = check_constraints(
        Warehouse.at(spark), Sources.in_folder(spark, warehouse.root)
    )
    assert violations_df.filter("violations > 0").isEmpty()


def test_requested_clicks_report_rejection_reasons_and_continue_id_sequence(
    spark, warehouse, make_sources
):
    impressions = [make_event(-n, 1, f"2025-01-{1 + n:02}") for n in range(25)]
    sources = make_sources(
        campaign=[campaign(1), campaign(2)],
        ad_impressions=[
            *impressions,
            make_event(1, 2, None),
            make_event(2, 3, "2025-01-01"),
        ],
        ad_clicks=[make_event(500, 1, None)],
    )
    table = warehouse.table(AD_CLICKS)
    requested_df = spark.range(1, 5).toDF("campaign_id")
    table.append(sources.clicks)
    status_df = add_requested_clicks(
        table, requested_df, sources.impressions, sources.campaign, 0.5
    )
    assert collect_sorted_rows(status_df) == [
        (1, "ok", 25),
        (2, "no_impressions", 0),
        (3, "unknown_campaign", 1),
        (4, "no_impressions", 0),
    ]
    existing_click, *new_clicks = collect_sorted_rows(table.read())
    assert existing_click == (500, 1, None, None) and [
        row[0] for row in new_clicks
    ] == list(range(501, 513))
    assert len({row[2].day for row in new_clicks}) == 12
    assert all(1 <= (row[2] - at("2025-01-01")).seconds <= 120 for row in new_clicks)


def test_advertiser_names_get_numeric_suffix_after_z(warehouse):
    assert Generator(warehouse, NOW).add_advertisers(28) == range(1, 29)
    names = [
        row[1].removeprefix("Advertiser ")
        for row in collect_sorted_rows(warehouse.read(ADVERTISER))
    ]
    assert names == [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A2", "B2"]


def test_add_campaigns_requires_existing_advertiser(warehouse):
    with pytest.raises(LookupError, match="advertiser"):
        Generator(warehouse, NOW).add_campaigns(range(1, 2), each=1)
