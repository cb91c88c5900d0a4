"""End-to-end CLI tests, from data generation to reporting."""

from __future__ import annotations

import pytest

from adtally import Database
from adtally.cli import main
from adtally.schemas import AD_CLICKS, DAILY_CLICKS, FACT_CLICKS, SOURCE_TABLES
from tests.support import assert_same_rows, collect_sorted_rows

BUDGET_UTILIZATION_SQL = """
    SELECT campaign_id, sum(d.bid)::double / d.budget * 100, sum(d.bid)::double, d.budget::double
    FROM (TABLE fact_impressions UNION ALL TABLE fact_impressions_archive)
    JOIN campaign_dimension d USING (campaign_id)
    GROUP BY campaign_id, d.budget
"""


def test_pipeline_runs_end_to_end(spark, warehouse, tmp_path, capsys):
    root = warehouse.root
    main(["init", root])
    main(["generate", root, "dataset", "--now", "2025-03-03"])
    main(["generate", root, "advertisers", "--advertisers", "1"])
    main(["generate", root, "campaigns", "--parent-id", "3", "--campaigns", "1"])
    with pytest.raises(SystemExit, match="no_impressions"):
        main(["generate", root, "clicks", "--parent-id", "7"])
    main(["generate", root, "impressions", "--parent-id", "7", "--impressions", "50"])
    main(["generate", root, "clicks", "--parent-id", "7", "--ratio", "0.5"])
    main(["stats", root])
    expected_line = "Campaign_3_1         Advertiser A    50           25       50.00%"
    assert expected_line in capsys.readouterr().out

    main(["refresh", root, root])
    main(["backfill", root, root, "impression", "202502"])
    main(["repair", root, root])
    main(["archive", root, "2025-02-27"])
    main(["compact", root, "fact_impressions"])
    main(["unused", root])
    assert f"{root}/fact_impressions/write=" in capsys.readouterr().out

    main(["kpi", root, "budget_utilization", "--out", str(tmp_path / "kpi")])
    main(["query", root, "budget_utilization", "--out", str(tmp_path / "query")])
    main(["sql", root, BUDGET_UTILIZATION_SQL, "--out", str(tmp_path / "sql")])
    kpi_rows, query_rows, sql_rows = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("kpi", "query", "sql")
    )
    assert len(kpi_rows) == 7 and kpi_rows == query_rows
    assert_same_rows(sql_rows, kpi_rows)

    for flags in ([], ["--mirror-daily"]):
        database = Database.embedded(spark)
        main(["publish", root, database.url, "--batch-size", "50", *flags])
        assert collect_sorted_rows(database.read(DAILY_CLICKS)) == collect_sorted_rows(
            warehouse.read(DAILY_CLICKS)
        )


def test_stream_processes_landing_directory(spark, warehouse, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    spark.read.parquet(f"{awkward_dir}/ad_clicks.parquet").write.parquet(
        f"{landing_dir}/ad_clicks"
    )
    main(["stream", awkward_dir, warehouse.root, "fact_clicks", str(landing_dir)])
    assert not warehouse.read(FACT_CLICKS).isEmpty()

    daily_command = [
        "stream",
        awkward_dir,
        warehouse.root,
        "daily_clicks",
        str(landing_dir),
    ]
    main(daily_command)
    total_sql = "SELECT sum(count_of_clicks) AS clicks FROM daily_clicks"
    main(["sql", warehouse.root, total_sql, "--out", str(tmp_path / "total")])
    total_clicks = spark.read.parquet(f"{tmp_path}/total").first().clicks
    assert total_clicks == warehouse.read(FACT_CLICKS).count()
    main([*daily_command, "--fold"])
    assert not warehouse.read(DAILY_CLICKS).isEmpty()


def test_reset_requires_yes_flag(spark, warehouse, awkward_dir):
    main(["init", warehouse.root, "--exports", awkward_dir])
    with pytest.raises(SystemExit):
        main(["reset", warehouse.root])
    assert not warehouse.read(AD_CLICKS).isEmpty()
    main(["reset", warehouse.root, "--yes"])
    assert all(warehouse.read(spec).isEmpty() for spec in SOURCE_TABLES)


def test_query_parses_string_parameters(spark, awkward_dir, tmp_path):
    command = [
        "query",
        awkward_dir,
        "campaigns_in_flight",
        "--out",
        str(tmp_path / "days"),
    ]
    with pytest.raises(SystemExit, match="no parameter last_day"):
        main([*command, "--set", "last_day", "2028-01-01"])
    main([*command, "--set", "calendar_end", "2028-01-01"])
    assert spark.read.parquet(str(tmp_path / "days")).count() == 2558 + 365
