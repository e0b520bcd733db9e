"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from farehouse.operators import frames
from farehouse.operators.cleaning import clean_trips
from farehouse.operators.zones import ZoneLookup
from farehouse.queries.dataset import Dataset
from farehouse.reports import marts, revenue, routes, star, traffic
from tests.builders import list_data_files, trip, values


@pytest.fixture(scope="module")
def data(spark, sample_folder):
    return Dataset(spark, sample_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def test_deduplication_uses_partial_limit_before_single_shuffle(data, plan_of):
    plan = plan_of(clean_trips(data.history))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_mart_pushes_down_predicates_and_prunes_unused_columns(data, plan_of):
    plan = plan_of(marts.daily_metrics(clean_trips(data.history)), "formatted")
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "trip_note" not in plan
    assert "md5" not in plan


def test_top_routes_applies_partial_limit_before_shuffle(data, plan_of):
    plan = plan_of(routes.top_routes(clean_trips(data.history), k=7))
    assert "row_number(), 7, Partial" in plan


def test_zone_lookup_is_broadcast_only_within_size_limit(
    spark, data, plan_of, monkeypatch
):
    def explain_zone_join():
        return plan_of(
            ZoneLookup(data.table("zones")).with_pickup_borough(data.history)
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in explain_zone_join()
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 1000)
        assert "Broadcast" not in explain_zone_join()


@pytest.mark.parametrize(
    "report",
    [
        marts.tip_rates,
        marts.payment_share,
        routes.top_route_changes,
        routes.route_percentiles,
        revenue.revenue_subtotals,
        revenue.revenue_trend,
        traffic.hourly_net_flow,
        traffic.peak_concurrency,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition(
    data, plan_of, report
):
    plan = plan_of(report(data.zones.with_pickup_borough(clean_trips(data.history))))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_only_large_partitions_are_split_into_multiple_files(spark, lake):
    table = lake.partitioned("sized", {"id": "bigint"}, by="size")
    df = spark.range(200_000, numPartitions=8)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"):
        table.replace_partitions(df.withColumn("size", F.lit("large")))
        table.put_partition("also_large", df)
        table.put_partition("small", df.filter("id % 1000 = 0"))
    assert len(list_data_files(table, "large")) > 1
    assert len(list_data_files(table, "also_large")) > 1
    assert len(list_data_files(table, "small")) == 1


def test_facts_with_outlier_date_are_aggregated_before_shuffle_join(
    frame, zones, lake, plan_of
):
    raw_df = frame(trip(), trip("9024-01-15"))
    fact_df = lake.save("fact", star.fact_trip(clean_trips(raw_df)))
    calendar_df = lake.save(
        "calendar", star.dim_datetime(fact_df).select("date_id", "is_weekend")
    )
    flows_df = star.borough_flows(fact_df, zones.zones, calendar_df)
    plan = plan_of(flows_df)
    assert "SortMergeJoin" in plan
    plan_above_fact_scan = plan[: re.search(r"FileScan.*total_amount", plan).start()]
    assert plan_above_fact_scan.rfind("partial_count") > plan_above_fact_scan.rfind(
        "Exchange"
    )
    assert sum(values(flows_df, "trip_count")) == 2
