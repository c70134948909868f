"""Track each customer's current and furthest sales stage, allowing for out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import position_in, value_at
from tallymill.functions.dates import epoch_seconds
from tallymill.plans.sales.events import customer_events
from tallymill.sinks import KeyedTable, Warehouse
from tallymill.stages import DEAL_STAGES, FUNNEL_STAGES
from tallymill.streaming.runner import read_landing_stream, run_available_now

DEAL_STAGE_TABLE = KeyedTable(
    "live",
    "deal_stages",
    "customer_id bigint, current_stage string, first_event_time timestamp_ntz, "
    "last_event_time timestamp_ntz, furthest_stage_order int",
    key=("customer_id",),
)


def update_deal_stages(landing: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Upsert the customers that have new events. The state is one small row per customer."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        DEAL_STAGE_TABLE.upsert(warehouse, batch_df)

    stages_df = aggregate_deal_stages(
        read_landing_stream(warehouse.spark, landing, "sales_events")
    )
    run_available_now(
        stages_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
    )


def aggregate_deal_stages(events_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into one row per customer.

    Ties on event time resolve to the later stage.
    """
    position = F.col("position")
    radix = len(DEAL_STAGES) + 1
    # Pack time and stage into one number so Spark can use fast, fixed-width aggregation buffers.
    latest_packed = F.max(epoch_seconds("event_time") * radix + position)
    return (
        customer_events(events_df)
        .withColumn("position", position_in("stage_name", DEAL_STAGES))
        .filter(position.isNotNull())
        .groupBy("customer_id")
        .agg(
            value_at(F.pmod(latest_packed, radix).cast("int"), DEAL_STAGES).alias(
                "current_stage"
            ),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.max(F.when(position <= len(FUNNEL_STAGES), position)).alias(
                "furthest_stage_order"
            ),
        )
    )
