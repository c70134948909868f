"""Data quality checks for the jobs' input tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_time
from tallymill.functions.numbers import finite
from tallymill.functions.text import strip
from tallymill.operators.cleaning import require_columns
from tallymill.operators.quality import EveryRow, ForeignKey, NotEmpty, Unique, evaluate
from tallymill.stages import FUNNEL_STAGES


def check_sources(
    events: DataFrame, accounts: DataFrame, logins: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per table and check. Pass it to `quality.enforce` for a quality gate."""
    customer_fk_check = ForeignKey("known_customer", "customer_id", accounts)
    results = [
        _check_table(
            "sales_events",
            events,
            ["stage_name", "event_date", "deal_value"],
            _non_negative_check("deal_value"),
            EveryRow("readable_date", parse_time("event_date").isNotNull()),
            EveryRow("listed_stage", strip("stage_name").isin(*FUNNEL_STAGES)),
        ),
        _check_table(
            "customer_accounts",
            accounts,
            ["customer_id", "mrr"],
            _non_negative_check("mrr"),
            Unique("unique_id", "customer_id"),
        ),
        _check_table("customer_logins", logins, ["customer_id"], customer_fk_check),
        _check_table(
            "customer_transactions",
            transactions,
            ["transaction_id", "customer_id", "amount"],
            _non_negative_check("amount"),
            Unique("unique_id", "transaction_id"),
            customer_fk_check,
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def _check_table(
    table_name: str, df: DataFrame, required_cols: list[str], *checks
) -> DataFrame:
    require_columns(df, required_cols, table_name)
    return evaluate(df, [NotEmpty(), *checks]).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def _non_negative_check(amount_col: str) -> EveryRow:
    return EveryRow("no_negative_value", finite(amount_col) >= 0)
