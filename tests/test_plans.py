"""Tests for the physical plan properties that the jobs need in order to scale."""

import inspect
import re

import pytest

from hazemill.analytics import sensors
from hazemill.plans import transform
from hazemill.queries import REPORTING_PERIOD, analysis, enrichment, quality, summaries
from hazemill.queries.catalog import get_all_queries
from hazemill.sources import extracts
from hazemill.sources.datasets import Network

REPORT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if inspect.getmodule(query) in (summaries, enrichment, quality, analysis)
}
PYTHON_UDF_QUERIES = {"station_trend"}


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_and_single_partition_bottlenecks(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(REPORT_QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert ("Python" in plan) == (name in PYTHON_UDF_QUERIES)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate(key" in child_node and "partial_" in child_node


def test_station_summary_scans_three_columns_once(spark, awkward_dir, plan_of):
    plan = plan_of(summaries.station_summary(spark, awkward_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<station_id:string,station_type:string,pm25:double>"
    ]
    assert "Join" not in plan


def test_imputation_does_not_shuffle_readings(spark, awkward_dir, plan_of):
    assert "hashpartitioning" not in plan_of(
        enrichment.filled_standard(spark, awkward_dir)
    )


def test_timestamps_and_csv_lines_are_parsed_once(spark, awkward_dir, plan_of):
    assert plan_of(analysis.rolling_24h_aqi(spark, awkward_dir)).count("RLIKE") == 1
    accepted_df = extracts.select_accepted(
        extracts.parse_deliveries(Network(spark, awkward_dir).deliveries)
    )
    assert plan_of(accepted_df).count("split(line") == 1


def test_period_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    network = Network(spark, awkward_dir)
    plan = plan_of(
        sensors.station_completeness(
            network.readings, network.stations, REPORTING_PERIOD
        )
    )
    assert "GreaterThanOrEqual(timestamp,2025-11-01 00:00:00)" in plan


def test_daily_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(analysis.worst_stations_daily(spark, awkward_dir)),
    )


def test_date_filter_on_daily_view_prunes_partitions(
    spark, awkward_dir, warehouse, plan_of
):
    transform.store_enriched(Network(spark, awkward_dir).readings, warehouse)
    plan = plan_of(spark.table("daily_stats").filter("date = '2025-11-15'"))
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-11-15", plan)
