"""Check that the README's example runs and the queries it lists exist."""

import re
from datetime import date
from pathlib import Path

from tallymill.catalog import QUERIES
from tests.compare import assert_rows

README = (Path(__file__).parent.parent / "README.md").read_text()


def test_library_example_runs(spark, table, warehouse):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    events = [
        (1, "Trial", "2025-01-05"),
        (2, "Trial ", "2025-01-06"),
        (1, "Paid", "2025-02-01"),
    ]
    namespace = {
        "spark": spark,
        "raw_events": table("USER_ID int, step string, event_date string", events),
        "users": table("idle_days int", [(25,)]),
        "orders": table(
            "user_id int, ordered_at date, total double", [(1, date(2025, 6, 1), 9.0)]
        ),
    }
    exec(example.replace("/data/warehouse", warehouse.root), namespace)
    funnel_df = warehouse.read("reports", "trial_funnel").select(
        "stage", "conversion_pct"
    )
    assert_rows(funnel_df, [("Trial", 100.0), ("Paid", 50.0)])
    assert namespace["tiers"].first().churn_risk_tier == "medium_risk"
    assert namespace["segments"].first().recency_days == 29


def test_listed_reports_exist():
    report_names = re.findall(r"`(\w+)`", "".join(re.findall(r"\? \|.*", README)))
    assert report_names and set(report_names) <= QUERIES.keys()
