"""Registry of built-in queries and the independent DuckDB SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import queries as model_queries
from tallymill.operators import queries as operator_queries
from tallymill.plans.churn import queries as churn_queries
from tallymill.plans.market import queries as market_queries
from tallymill.plans.revenue import queries as revenue_queries
from tallymill.plans.sales import queries as sales_queries
from tallymill.sinks import queries as sink_queries
from tallymill.sources import queries as source_queries
from tallymill.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sales_queries,
    churn_queries,
    revenue_queries,
    market_queries,
    source_queries,
    operator_queries,
    sink_queries,
    stream_queries,
    model_queries,
)
_SHARED_VIEWS = Path(__file__).parent / "sources" / "sql" / "views"

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_expected_sql(query: Query) -> str | None:
    """Load a query's reference SQL from the adjacent ``sql`` folder; None for inexact queries."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_views(sql_path.read_text()) if sql_path.exists() else None


def with_shared_views(sql: str) -> str:
    """Make a statement self-contained by prepending the shared views it references as CTEs."""
    view_definitions = {
        path.stem: path.read_text() for path in _SHARED_VIEWS.glob("*.sql")
    }
    ctes = {}

    def add_referenced_views(statement: str) -> None:
        for token in re.findall(r"\w+", statement):
            if token in view_definitions and token not in ctes:
                add_referenced_views(view_definitions[token])
                ctes[token] = f"{token} AS (\n{view_definitions[token]})"

    add_referenced_views(sql)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    )
