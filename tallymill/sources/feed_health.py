"""Feed health reports: delivery status, schema drift and truncation by record limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.json_values import is_number, is_text
from tallymill.functions.numbers import zero_if_null
from tallymill.functions.text import normalized_name
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.periods import fill_missing_periods
from tallymill.sources.feeds import (
    VENDOR_FEED,
    Feed,
    feed_records,
    raw_records,
    record_count,
)
from tallymill.storage import materialize

_LIMIT_SHARDS = 1024


def vendor_status(responses: DataFrame) -> DataFrame:
    """Return the feed status (ok, empty, failed or missing) for every vendor and week.

    A week is loadable if at least one vendor's status is ok.
    """
    delivery_counts_df = materialize(
        responses.withColumn("size", record_count(VENDOR_FEED))
        .groupBy("vendor_source", "week_ending")
        .agg(
            F.count("*").alias("responses"),
            F.count("size").alias("usable_responses"),
            zero_if_null(F.sum("size")).alias("records"),
        )
    )
    weeks = delivery_counts_df.agg(F.collect_set("week_ending")).scalar()
    expected_df = (
        delivery_counts_df.select("vendor_source")
        .distinct()
        .withColumn("week_ending", F.explode(weeks))
    )
    status = (
        F.when(F.col("records") > 0, "ok")
        .when(F.col("usable_responses") > 0, "empty")
        .when(F.col("responses") > 0, "failed")
        .otherwise("missing")
    )
    is_loadable = F.max("records").over(Window.partitionBy("week_ending")) > 0
    return fill_missing_periods(expected_df, delivery_counts_df).withColumns(
        {"feed_status": status, "week_loadable": is_loadable}
    )


def vendor_fields(responses: DataFrame) -> DataFrame:
    """Count records per vendor, week and raw field name, broken down by value type.

    ``is_new`` flags the first week a raw name appears, unless it is also the vendor's first week.
    """
    value = F.col("value")
    field_stats_df = (
        raw_records(responses, VENDOR_FEED)
        .withColumn("raw_name", F.explode_outer(F.array_distinct(F.map_keys("record"))))
        .withColumn("value", F.col("record")[F.col("raw_name")])
        .groupBy("vendor_source", "week_ending", "raw_name")
        .agg(
            normalized_name("raw_name").alias("clean_name"),
            F.count("*").alias("records"),
            F.count_if(value.isNull() | F.is_variant_null(value)).alias("null_values"),
            F.count_if(is_number(value)).alias("number_values"),
            F.count_if(is_text(value)).alias("text_values"),
        )
    )

    def is_first_week(*partition_by: str) -> Column:
        return F.col("week_ending") == F.min("week_ending").over(
            Window.partitionBy(*partition_by)
        )

    is_new = ~is_first_week("vendor_source") & is_first_week(
        "vendor_source", "raw_name"
    )
    return field_stats_df.withColumn("is_new", is_new).filter(
        F.col("raw_name").isNotNull()
    )


def limit_records_per_delivery(
    responses: DataFrame, feed: Feed, limit: int
) -> DataFrame:
    """Return each delivery's first ``limit`` records by fetch order, with the number dropped.

    Responses are filtered by cumulative record count, first per shard and then across the few that
    remain, so a high-volume day is never sorted by one task. Only selected responses are exploded.
    """
    size, offset = F.col("size"), F.col("ahead")
    shard_window = Window.partitionBy(
        *feed.delivery, F.pmod(F.hash("payload_id"), _LIMIT_SHARDS)
    )
    delivery_window = Window.partitionBy(*feed.delivery)

    def count_preceding_records(window) -> Column:
        return F.sum(size).over(window.orderBy("fetched_at", "payload_id")) - size

    total = F.sum(F.when(offset == 0, F.col("in_shard"))).over(delivery_window)
    selected_df = (
        responses.withColumn("size", record_count(feed))
        .withColumns(
            {
                "ahead": count_preceding_records(shard_window),
                "in_shard": F.sum(size).over(shard_window),
            }
        )
        .filter((size > 0) & (offset < limit))
        .select(
            "payload_id",
            total.alias("total"),
            count_preceding_records(delivery_window).alias("ahead"),
        )
        .filter(offset < limit)
    )
    return (
        feed_records(
            responses.join(broadcast_if_small(selected_df), "payload_id"),
            feed,
            renumber=True,
        )
        .withColumn("record_rank", (offset + F.col("record_number")).cast("int"))
        .withColumn("records_cut", F.greatest(F.col("total") - limit, F.lit(0)))
        .filter(F.col("record_rank") <= limit)
        .drop("ahead", "total")
    )
