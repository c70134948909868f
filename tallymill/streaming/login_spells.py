"""Group login days into sessions ("spells" in the tables) separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import utc_date
from tallymill.operators.cleaning import add_constant_columns
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.sources.tables import SCHEMAS
from tallymill.storage import materialize
from tallymill.streaming.carry import StreamState, quarantine_late_rows
from tallymill.streaming.runner import read_landing_stream, run_available_now

SESSION_GAP_DAYS = 30
MAX_DELAY_DAYS = 7

_SESSION_SCHEMA = "customer_id bigint, spell_start date, spell_end date, login_days int, logins bigint"
OPEN_SESSIONS_STATE = StreamState(
    "login_spells_open", _SESSION_SCHEMA, key=("customer_id", "spell_start")
)
CLOSED_SESSIONS_TABLE = Table(
    "live",
    "login_spells_finished",
    f"{_SESSION_SCHEMA}, batch_id bigint",
    partition_by=("batch_id",),
)
LATE_LOGINS_TABLE = Table(
    "live",
    "logins_out_of_turn",
    f"{SCHEMAS['customer_logins']}, batch_id bigint",
    partition_by=("batch_id",),
)


def update_login_spells(landing: str, warehouse: Warehouse, checkpoint: str) -> int:
    """Write the sessions that no eligible login can extend, and keep the open ones in state.

    A login is eligible if it arrives 0 to 7 days after its date. An open session is stored as
    intervals: one for all days behind the watermark, and one for each day that can still receive
    logins. Only customers with new logins or a newly expired interval are rewritten. Returns the
    number of logins received on time but landed behind the watermark; these are quarantined in
    `LATE_LOGINS_TABLE`.
    """
    late_counts = {}
    login_date = F.col("login_date")
    interval_end = F.col("spell_end")
    is_received_on_time = F.datediff(utc_date("received_at"), login_date).between(
        0, MAX_DELAY_DAYS
    )
    is_eligible = F.col("customer_id").isNotNull() & is_received_on_time

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_committed, previous_clock = OPEN_SESSIONS_STATE.resume(warehouse, batch_id)
        if is_committed:
            return
        is_late = (login_date < _watermark_date(previous_clock)).eqNullSafe(True)
        clock, late_counts[batch_id] = quarantine_late_rows(
            batch_df,
            batch_id,
            previous_clock,
            is_eligible & is_late,
            LATE_LOGINS_TABLE,
            warehouse,
        )
        incoming_df = _to_daily_intervals(batch_df.filter(is_eligible & ~is_late))
        state_df = OPEN_SESSIONS_STATE.concerned(
            warehouse,
            incoming_df,
            _is_session_closed(interval_end, clock)
            & ~_is_session_closed(interval_end, previous_clock),
        )
        open_day = F.when(
            F.col("spell_start") >= _watermark_date(clock), F.col("spell_start")
        )
        intervals_df = state_df.unionByName(incoming_df).withColumn(
            "open_day", open_day
        )
        last_login = F.max(interval_end).over(
            Window.partitionBy("customer_id", "spell")
        )
        flagged_df = _assign_session_ids(
            _preaggregate_intervals(intervals_df)
        ).withColumn("finished", _is_session_closed(last_login, clock))
        sessions_df = materialize(
            _aggregate_sessions(flagged_df, "finished", "open_day").drop("open_day")
        )
        closed_df = add_constant_columns(
            sessions_df.filter("finished"), batch_id=batch_id
        )
        CLOSED_SESSIONS_TABLE.load(warehouse, closed_df, Mode.REPLACE_PARTITIONS)
        OPEN_SESSIONS_STATE.save(
            warehouse, state_df, sessions_df.filter("NOT finished"), batch_id, clock
        )

    stream_df = read_landing_stream(warehouse.spark, landing, "customer_logins")
    run_available_now(stream_df.writeStream.foreachBatch(process_batch), checkpoint)
    return sum(late_counts.values())


def read_all_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all closed and open sessions as of the last committed batch."""
    intervals_df, (batch_id, _) = OPEN_SESSIONS_STATE.rows(
        warehouse
    ), OPEN_SESSIONS_STATE.progress(warehouse)
    closed_df = CLOSED_SESSIONS_TABLE.read(warehouse).filter(
        F.col("batch_id") <= batch_id
    )
    return closed_df.drop("batch_id").unionByName(
        _aggregate_sessions(_assign_session_ids(intervals_df))
    )


def _to_daily_intervals(logins_df: DataFrame) -> DataFrame:
    return logins_df.select(
        "customer_id",
        F.col("login_date").alias("spell_start"),
        F.col("login_date").alias("spell_end"),
        F.lit(1).alias("login_days"),
        F.lit(1).alias("logins"),
    )


def _preaggregate_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge duplicate days, and merge finalized days in buckets too narrow to span a session gap.

    Partial aggregation reduces hot keys before the shuffle. Distinct days are counted with a
    bitmask; a multi-day interval from state is left unchanged.
    """
    start_day = F.unix_date("spell_start")
    bucket_days = SESSION_GAP_DAYS + 1
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(start_day, bucket_days)
    )
    multi_day_key = F.when(F.col("login_days") > 1, F.col("login_days"))
    return intervals_df.groupBy(
        "customer_id", "open_day", F.floor(start_day / bucket_days), multi_day_key
    ).agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.greatest(F.bit_count(F.bit_or(day_bit)), F.max("login_days")).alias(
            "login_days"
        ),
        F.sum("logins").alias("logins"),
    )


def _assign_session_ids(intervals_df: DataFrame) -> DataFrame:
    """Number each customer's sessions. Expects at most one interval per customer and day."""
    customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
    gap_days = F.datediff("spell_start", F.lag("spell_end").over(customer_window))
    return intervals_df.withColumn(
        "spell", F.count_if(gap_days > SESSION_GAP_DAYS).over(customer_window)
    )


def _aggregate_sessions(sessionized_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    return (
        sessionized_df.groupBy("customer_id", "spell", *extra_group_cols)
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("login_days").cast("int").alias("login_days"),
            F.sum("logins").alias("logins"),
        )
        .drop("spell")
    )


def _watermark_date(clock: int | None) -> Column:
    return F.date_sub(
        utc_date(F.timestamp_micros(F.lit(clock).cast("long"))), MAX_DELAY_DAYS
    )


def _is_session_closed(last_login: Column, clock: int | None) -> Column:
    return F.datediff(_watermark_date(clock), last_login) > SESSION_GAP_DAYS
