"""Match each won deal to its originating lead, even if the lead arrives after the win."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import HOUR_SECONDS, epoch_seconds, parse_time, utc_time
from tallymill.functions.text import strip
from tallymill.operators.cleaning import add_constant_columns
from tallymill.operators.joins import with_previous
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.sources.tables import SCHEMAS
from tallymill.stages import LEAD, WON
from tallymill.storage import materialize
from tallymill.streaming.carry import StreamState, quarantine_late_rows
from tallymill.streaming.runner import read_landing_stream, run_available_now

MAX_LEAD_AGE_DAYS = 90
MAX_DELAY_DAYS = 7

PENDING_EVENTS_STATE = StreamState(
    "lead_to_win_waiting",
    "customer_id bigint, event_time timestamp_ntz, is_win boolean, lead_time timestamp_ntz",
    key=("customer_id", "event_time", "is_win"),
)
MATCHES_TABLE = Table(
    "live",
    "lead_to_win",
    "customer_id bigint, won_time timestamp_ntz, lead_time timestamp_ntz, hours_to_win double, "
    "batch_id bigint",
    partition_by=("batch_id",),
)
LATE_EVENTS_TABLE = Table(
    "live",
    "sales_events_out_of_turn",
    f"{SCHEMAS['sales_events']}, batch_id bigint",
    partition_by=("batch_id",),
)


def update_lead_to_win(landing: str, warehouse: Warehouse, checkpoint: str) -> int:
    """Write each win with the customer's latest lead in the prior 90 days, once the match is final.

    Events more than seven days late are dropped, so a win stays pending for that long. Of the leads
    behind the watermark, only each customer's latest is kept in state, until it is too old to
    match. A stream-stream join would instead pair every lead with every win for a hot key.

    Only customers with new or newly expired events are rewritten. Returns the number of events
    received on time but landed behind the watermark; these are quarantined in `LATE_EVENTS_TABLE`.
    """
    late_counts, event_time = {}, F.col("event_time")
    is_eligible = _is_within_watermark(utc_time("received_at"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_committed, previous_clock = PENDING_EVENTS_STATE.resume(warehouse, batch_id)
        if is_committed:
            return
        is_late = _is_within_watermark(_clock_to_timestamp(previous_clock)).eqNullSafe(
            False
        )
        clock, late_counts[batch_id] = quarantine_late_rows(
            batch_df,
            batch_id,
            previous_clock,
            is_eligible & is_late,
            LATE_EVENTS_TABLE,
            warehouse,
        )
        incoming_df = batch_df.filter(is_eligible & ~is_late).select(
            "customer_id",
            parse_time("event_date").alias("event_time"),
            (strip("stage_name") == WON).alias("is_win"),
        )
        watermark = _subtract_days(_clock_to_timestamp(clock), MAX_DELAY_DAYS)
        state_df = PENDING_EVENTS_STATE.concerned(
            warehouse, incoming_df, _has_expired(clock) & ~_has_expired(previous_clock)
        )
        events_df = state_df.drop("lead_time").unionByName(incoming_df).distinct()
        matched_df = materialize(_with_lead_time(events_df))

        finalized_df = add_constant_columns(
            _select_matches(matched_df.filter(event_time < watermark)),
            batch_id=batch_id,
        )
        MATCHES_TABLE.load(warehouse, finalized_df, Mode.REPLACE_PARTITIONS)

        retained_leads_df = (
            matched_df.filter((event_time < watermark) & ~_has_expired(clock))
            .groupBy("customer_id", "is_win")
            .agg(F.max(event_time).alias("event_time"))
        )
        pending_df = matched_df.filter(event_time >= watermark).unionByName(
            retained_leads_df, allowMissingColumns=True
        )
        PENDING_EVENTS_STATE.save(warehouse, state_df, pending_df, batch_id, clock)

    stream_df = read_landing_stream(warehouse.spark, landing, "sales_events")
    run_available_now(stream_df.writeStream.foreachBatch(process_batch), checkpoint)
    return sum(late_counts.values())


def read_all_matches(warehouse: Warehouse) -> DataFrame:
    """Return the finalized matches, plus pending wins with their provisional leads."""
    pending_df, (batch_id, _) = PENDING_EVENTS_STATE.rows(
        warehouse
    ), PENDING_EVENTS_STATE.progress(warehouse)
    finalized_df = MATCHES_TABLE.read(warehouse).filter(F.col("batch_id") <= batch_id)
    return finalized_df.drop("batch_id").unionByName(_select_matches(pending_df))


def _is_within_watermark(as_of: Column) -> Column:
    """Check whether a raw event is a customer's lead or win within the allowed delay at ``as_of``."""
    is_relevant = F.col("customer_id").isNotNull() & strip("stage_name").isin(LEAD, WON)
    return is_relevant & (
        parse_time("event_date") >= _subtract_days(as_of, MAX_DELAY_DAYS)
    )


def _has_expired(clock: int | None) -> Column:
    """Check whether a win's match is final or a lead is too old to match any new win."""
    watermark = _subtract_days(_clock_to_timestamp(clock), MAX_DELAY_DAYS)
    lead_cutoff = _subtract_days(watermark, MAX_LEAD_AGE_DAYS)
    return F.col("event_time") < F.when(F.col("is_win"), watermark).otherwise(
        lead_cutoff
    )


def _with_lead_time(events_df: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    lead_time = F.col("lead_time")
    matched_df = with_previous(
        events_df,
        "customer_id",
        ["event_time", "is_win"],
        F.when(~F.col("is_win"), event_time),
        "lead_time",
    )
    is_within_lookback = lead_time >= _subtract_days(event_time, MAX_LEAD_AGE_DAYS)
    return matched_df.withColumn("lead_time", F.when(is_within_lookback, lead_time))


def _select_matches(matched_df: DataFrame) -> DataFrame:
    hours_to_win = (
        epoch_seconds("event_time") - epoch_seconds("lead_time")
    ) / HOUR_SECONDS
    return matched_df.filter("is_win").select(
        "customer_id",
        F.col("event_time").alias("won_time"),
        "lead_time",
        hours_to_win.alias("hours_to_win"),
    )


def _subtract_days(timestamp: Column, days: int) -> Column:
    return timestamp - F.make_dt_interval(F.lit(days))


def _clock_to_timestamp(clock: int | None) -> Column:
    return utc_time(F.timestamp_micros(F.lit(clock).cast("long")))
