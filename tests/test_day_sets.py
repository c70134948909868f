"""Compare bitmap-encoded day sets with Python's built-in sets."""

from datetime import date, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.operators.day_sets import EPOCH, DaySet, pack_days, unpack_days
from tests.compare import assert_rows

days = st.dates(date(1969, 10, 1), date(1970, 6, 1))
FULL_BLOCK = [EPOCH + timedelta(offset) for offset in range(63)]


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.sets(days, min_size=1), min_size=15, max_size=30), days, days)
@example(
    [set(FULL_BLOCK[:size]) for size in range(1, 64)], FULL_BLOCK[0], FULL_BLOCK[-1]
)
@example([{day} for day in FULL_BLOCK], date(1800, 1, 1), date(9000, 1, 1))
def test_packed_days_match_python_sets(table, day_sets, start_date, end_date):
    rows = [(key, day) for key, day_set in enumerate(day_sets) for day in day_set]
    blocks = pack_days(
        table("key int, day date", [*rows, *rows, (0, None)]), ["key"], "day"
    )
    assert_rows(unpack_days(blocks, "day").select("key", "day"), rows)

    subset = DaySet.stored().since(F.lit(start_date)).up_to(F.lit(end_date))
    actual = blocks.groupBy("key").agg(
        F.sum(subset.size()), F.min(subset.first()), F.max(subset.last())
    )
    expected_subsets = [
        [day for day in day_set if start_date <= day <= end_date]
        for day_set in day_sets
    ]
    assert_rows(
        actual,
        [
            (
                key,
                len(days_in_range),
                min(days_in_range, default=None),
                max(days_in_range, default=None),
            )
            for key, days_in_range in enumerate(expected_subsets)
        ],
    )
