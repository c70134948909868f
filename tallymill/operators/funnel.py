"""Funnel analysis: customer counts per stage and stage-to-stage conversion rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import column, position_in, value_at
from tallymill.functions.dates import HOUR_SECONDS, epoch_seconds
from tallymill.functions.numbers import percent, round_scaled, sum_if
from tallymill.operators.periods import count_trailing_distinct


def stage_positions(stages: Sequence[str]) -> range:
    """Return the 1-based positions of ``stages``, which must be non-empty and unique."""
    if not stages or len(set(stages)) != len(stages):
        raise ValueError(
            f"A funnel needs one or more different stages, not {list(stages)}"
        )
    return range(1, len(stages) + 1)


def users_per_stage(
    position: Column, customer: Column, stages: Sequence[str]
) -> Column:
    """Aggregate already distinct (stage position, customer) rows into an array of stage counts."""
    return F.array(
        *[F.count(F.when(position == i, customer)) for i in stage_positions(stages)]
    )


def funnel_conversion(
    events: DataFrame,
    stage_col: str,
    customer_col: str,
    stages: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the funnel for each ``by`` group, with one row per stage (see `build_funnel_rows`).

    Distinct customers are counted independently per stage, so conversion can exceed 100%. Events
    with an unlisted stage or a null customer are not counted, but their group is still returned.
    """
    visits = events.select(
        *by,
        position_in(stage_col, stages).alias("_position"),
        column(customer_col).alias("_customer"),
    ).distinct()
    counts = users_per_stage(F.col("_position"), F.col("_customer"), stages)
    return build_funnel_rows(
        visits.groupBy(*by).agg(counts.alias("counts")), stages, by
    )


def build_funnel_rows(
    df: DataFrame, stages: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Explode each group's ``counts`` array into stage rows with percentages to one decimal.

    ``conversion_pct`` is 100 for the first stage and between two empty stages; any other division
    by zero returns null. Uses no window functions, so it also supports streaming DataFrames.
    """
    users = F.col("users")
    prev_users = F.col("prev_users")
    no_drop_off = prev_users.isNull() | (users == prev_users)
    conversion = F.when(no_drop_off, 100.0).otherwise(
        round_scaled(percent(users, prev_users), 1)
    )
    return _explode_stages(df, stages).select(
        *by,
        "stage",
        "stage_order",
        "users",
        "prev_users",
        conversion.alias("conversion_pct"),
        round_scaled(100 - conversion, 1).alias("drop_off_pct"),
        round_scaled(percent(users, F.col("counts")[0]), 1).alias("pct_of_total"),
    )


def trailing_funnel(
    events: DataFrame,
    stage_col: str,
    customer_col: str,
    day_col: str,
    stages: Sequence[str],
    days: int,
) -> DataFrame:
    """Count exact distinct customers per stage over the trailing ``days``, for each event date."""
    visits = events.withColumn("_position", position_in(stage_col, stages))
    trailing = count_trailing_distinct(
        visits, customer_col, day_col, {"users": days}, ["_position"]
    )
    counts = [sum_if(F.col("_position") == i, "users") for i in stage_positions(stages)]
    daily = (
        trailing.groupBy(day_col)
        .agg(F.array(*counts).alias("counts"), F.bool_or("visited").alias("visited"))
        .filter("visited")
    )
    share = percent("users", F.col("counts")[0]).alias("pct_of_total")
    return _explode_stages(daily, stages).select(
        day_col, "stage", "stage_order", "users", share
    )


def ordered_funnel(
    events: DataFrame,
    stage_col: str,
    customer_col: str,
    time_col: str,
    stages: Sequence[str],
) -> DataFrame:
    """Count each stage's total ``users`` and those who first completed all prior stages in order.

    Events with equal timestamps count as in order. To avoid collecting a customer's full history
    in one task, each hour is reduced to a small state transition table that maps stages completed
    at its start to stages completed at its end. Applying these in order gives the final stage.
    """
    positions = stage_positions(stages)
    steps = events.select(
        column(customer_col).alias("customer"),
        column(time_col).cast("timestamp_ntz").alias("time"),
        position_in(stage_col, stages).alias("position"),
    ).dropna()

    def apply_step(acc: Column, step: Column) -> Column:
        return F.transform(
            acc, lambda state: state + (step["position"] == state + 1).cast("int")
        )

    hourly_transitions = (
        steps.groupBy(
            "customer", F.floor(epoch_seconds("time") / HOUR_SECONDS).alias("hour")
        )
        .agg(F.sort_array(F.collect_set(F.struct("time", "position"))).alias("steps"))
        .withColumn("table", F.aggregate("steps", F.lit([0, *positions]), apply_step))
    )
    transitions = F.sort_array(F.collect_list(F.struct("hour", "table")))
    customer_progress = hourly_transitions.groupBy("customer").agg(
        F.aggregate(transitions, F.lit(0), lambda state, x: x["table"][state]).alias(
            "passed"
        ),
        *[
            F.bool_or(F.array_contains("steps.position", i)).alias(f"in_{i}")
            for i in positions
        ],
    )
    totals = customer_progress.agg(
        F.array(*[F.count_if(F.col("passed") >= i) for i in positions]).alias("counts"),
        F.array(*[F.count_if(f"in_{i}") for i in positions]).alias("any_order"),
    )
    return _explode_stages(totals, stages).select(
        "stage",
        "stage_order",
        F.element_at("any_order", F.col("stage_order")).alias("users"),
        F.col("users").alias("users_in_order"),
        percent("users", "prev_users").alias("conversion_pct"),
    )


def _explode_stages(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    index = F.col("_index")
    return df.select("*", F.posexplode("counts").alias("_index", "users")).withColumns(
        {
            "stage": value_at(index + 1, stages),
            "stage_order": index + 1,
            "prev_users": F.get("counts", index - 1),
        }
    )
