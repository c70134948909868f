"""Test physical plan properties that query results on small tables cannot reveal."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallymill.catalog import QUERIES
from tallymill.operators import joins, ranking
from tallymill.operators.joins import broadcast_if_small, has_hot_key, join_lookup
from tallymill.operators.ranking import with_position
from tallymill.plans.market import archive, competitors, vendors
from tallymill.session import spark_settings
from tallymill.sinks import KeyedTable
from tallymill.sources.tables import read_table
from tallymill.storage import materialize
from tests.compare import assert_rows

WEEK = date(2025, 7, 6)
ONE_SCAN_PER_TABLE = {
    "daily_funnel_history": 1,
    "funnel_in_order": 1,
    "funnel_trailing_28_days": 1,
    "sales_kpis_calendar_rollup": 1,
    "won_deal_activation": 3,
    "customer_activity": 3,
    "churn_tier_migration": 2,
    "mrr_at_risk": 2,
    "revenue_monthly_movements": 1,
    "gmv_week_over_week": 1,
    "competitor_top_movers": 1,
    "category_price_elasticity": 1,
    "vendor_schema_drift": 1,
}


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_columns(df) -> list[str]:
    """Return the input columns of each shuffle exchange in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df))


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[float]:
    """Record the row count of each shuffle run while materializing an intermediate result."""
    row_counts = []

    def materialize_spy(df):
        result = materialize(df)
        row_counts.extend(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", get_query_plan(df)),
            )
        )
        return result

    for module in (joins, ranking, vendors):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


@pytest.mark.parametrize("name, tables", ONE_SCAN_PER_TABLE.items())
def test_reports_scan_tables_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, name, tables
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("ReadSchema") == tables
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_churn_job_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(QUERIES["customer_activity"](spark, sample_dir))
    assert "GreaterThanOrEqual(login_date,2025-04-01)" in plan
    assert "GreaterThanOrEqual(transaction_date,2025-04-01)" in plan
    assert "EqualTo(is_active,true)" in plan
    assert "received_at" not in plan


def test_dates_and_response_bodies_are_parsed_once(spark, sample_dir):
    assert (
        get_query_plan(QUERIES["daily_funnel_history"](spark, sample_dir)).count(
            "RLIKE"
        )
        == 1
    )
    plan = get_query_plan(QUERIES["vendor_schema_drift"](spark, sample_dir))
    assert plan.count("StructField(data,") == 1


def test_top_movers_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "3, Partial" in get_query_plan(
        QUERIES["competitor_top_movers"](spark, sample_dir)
    )


def test_join_with_aggregate_splits_skewed_partition(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with spark_settings(spark, skew_join_conf):
        joined = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined)


def test_ranked_rows_are_not_reshuffled_after_sort(spark, sample_dir):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for name in ("ordinal_rank", "competitor_market_share"):
            plan = get_query_plan(QUERIES[name](spark, sample_dir))
            assert not re.search(r"\bExchange|Window", plan)


def test_competitor_totals_are_materialized_before_sort(spark, sample_dir):
    with patch.object(
        competitors, "with_position", wraps=with_position
    ) as with_position_spy:
        QUERIES["competitor_market_share"](spark, sample_dir)
    assert not get_shuffle_columns(with_position_spy.call_args.args[0])


def test_tie_detection_does_not_shuffle_all_competitors(table, shuffled_rows):
    rows = [
        ("amber", WEEK, None, "Toys", str(n), float(max(n, 2))) for n in range(2000)
    ]
    shares = competitors.market_shares(table("vendor_reports", rows))
    assert [count for count in shuffled_rows if count > 200] == [2000]
    expected_ranks = [(str(n), min(2000 - n, 1998)) for n in range(2000)]
    assert_rows(shares.select("competitor", "gmv_rank"), expected_ranks)


def test_large_tie_group_is_ranked_across_multiple_partitions(spark, table):
    totals = [9.0] * 2 + [5.0] * 600 + [1.0]
    rows = [
        ("amber", WEEK, None, "Toys", str(n), total) for n, total in enumerate(totals)
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shares = competitors.market_shares(table("vendor_reports", rows))
    assert (
        shares.where("total_gmv = 5").select(F.spark_partition_id()).distinct().count()
        > 4
    )
    assert_rows(shares.groupBy("gmv_rank").count(), [(1, 2), (3, 600), (603, 1)])


def test_hot_key_detection_includes_null_keys(spark, table):
    df = table("key int", [(key,) for key in [None, -1] * 500 + list(range(2000))])
    hot_keys = {key for (key,) in df.where(has_hot_key(df, ["key"])).collect()}
    assert {None, -1} <= hot_keys and len(hot_keys) < 200
    assert df.where(has_hot_key(df.limit(0), ["key"])).isEmpty()


def test_vendor_comparison_groups_reports_in_one_shuffle(spark, sample_dir):
    with patch.object(vendors, "materialize", wraps=materialize) as materialize_spy:
        vendors.compare_vendors(read_table(spark, sample_dir, "vendor_reports"))
    (grouped_df,) = materialize_spy.call_args_list[0].args
    assert len(get_shuffle_columns(grouped_df.select("*"))) == 1


def test_hot_key_is_preaggregated_before_shuffle(table, shuffled_rows):
    rows = [
        (vendor, WEEK, None, "Toys", "A", n + 1.0)
        for vendor in "ab"
        for n in range(2000)
    ]
    pairs = vendors.compare_vendors(table("vendor_reports", rows))
    assert_rows(pairs, [("Toys", "a", "b", 1, 1.0, 0.0, 100.0)])
    assert max(shuffled_rows) < 400


def test_median_sort_prunes_columns_and_spreads_ties_across_partitions(spark, table):
    keys = [(WEEK, None, "Toys", str(n)) for n in range(600)]
    rows = [
        (vendor, *key, gmv) for vendor, gmv in (("a", 1.0), ("b", 3.0)) for key in keys
    ]
    with (
        spark_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
        patch.object(ranking, "materialize", wraps=materialize) as materialize_spy,
    ):
        pairs = vendors.compare_vendors(table("vendor_reports", rows))
    assert_rows(pairs, [("Toys", "a", "b", 600, 3.0, 100.0, 100.0)])
    (sorted_df,) = materialize_spy.call_args.args
    assert not {"week_ending", "competitor", "gap_pct"} & set(sorted_df.columns)
    assert sorted_df.select("_slice").distinct().count() > 3


def test_upsert_shuffles_incoming_and_stored_reports_once_each(spark, table, warehouse):
    reports = table("vendor_reports", [("amber", WEEK, "2025-07-01", "Toys", "A", 5.0)])
    archive.upsert_restatements(reports, warehouse)
    with (
        spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(KeyedTable, "upsert") as upsert_mock,
    ):
        archive.upsert_restatements(reports, warehouse)
        _, changes = upsert_mock.call_args.args
        assert len(get_shuffle_columns(changes)) == 2


def test_table_is_broadcast_only_within_size_limit(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for size in (10, 11):
            joined = spark.range(50).join(
                broadcast_if_small(spark.range(size), max_bytes=80), "id"
            )
            assert ("Broadcast" in get_query_plan(joined)) == (size == 10)
