from collections import Counter

import pytest

from tallymill.llm.mixing import plan_curriculum
from tallymill.session import spark_settings
from tests.compare import assert_rows
from tests.llm.conftest import EDGE_CASE_ROWS


def make_corpus(**doc_counts: int) -> list[tuple]:
    """Build the given number of two-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]


def test_redistributes_budget_from_exhausted_sources(documents):
    rows = [
        *make_corpus(B=5, a=100, é=30),
        *[(900 + n, "two words", None) for n in range(65)],
    ]
    usage = plan_curriculum(documents(rows), [[4, 2], [1], [1, 3, 1]], 1.5, 2).usage()
    # The 600-word budget is split 3:1:2:3. Three sources are exhausted; "a" covers the shortfall.
    assert_rows(
        usage.groupBy("source_size", "target").sum("taken"),
        [(10, 20.0, 20), (200, 200.0, 200), (60, 120.0, 120), (130, 260.0, 260)],
    )


def test_positions_follow_inverse_cdf_of_source_schedule(documents):
    schedules = {"flat": [1], "rising": [0, 2], "late": [0, 0, 4]}
    docs = documents(make_corpus(flat=50, rising=50, late=50, unlisted=50))
    plan = plan_curriculum(docs, schedules, budget=0.75)
    scheduled = (
        plan.draws.dropna(subset="position").orderBy("position", "key").collect()
    )
    quantiles = [(rank + 0.5) / 50 for rank in range(50)]
    assert_rows(
        [(row.source, row.position) for row in scheduled],
        [("flat", quantile) for quantile in quantiles]
        + [("rising", quantile**0.5) for quantile in quantiles]
        + [("late", 0.5 + quantile**0.5 / 2) for quantile in quantiles],
    )
    ordered = plan.documents()
    assert ordered.dtypes == docs.dtypes
    assert [row.doc_id for row in ordered.collect()] == [
        row.key.doc_id for row in scheduled
    ]


def test_edge_case_rows_are_counted_and_sampled_as_planned(documents):
    plan = plan_curriculum(documents(EDGE_CASE_ROWS), [[3], [1], [2]], 1.5, 2)
    usage = plan.usage().collect()
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows([(row.doc_id, row.size) for row in usage], sizes)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in usage)
    planned_ids = [
        row.doc_id for row in usage if row.size for _ in range(row.taken // row.size)
    ]
    assert Counter(row.doc_id for row in plan.documents().collect()) == Counter(
        planned_ids
    )


def test_sampling_depends_on_seed_not_partitioning(spark, documents):
    def get_sampled_word_counts(rows, seed):
        usage = (
            plan_curriculum(documents(rows), [[1]], 1.4, 2, seed=seed).usage().collect()
        )
        assert abs(sum(row.taken for row in usage) - usage[0].target) <= 9 / 2
        return {row.doc_id: row.taken for row in usage}

    rows = [(doc_id, "word " * (doc_id % 10), "web") for doc_id in range(300)]
    baseline = get_sampled_word_counts(rows, 1)
    with spark_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            get_sampled_word_counts(rows[::-1], 1)
            == baseline
            != get_sampled_word_counts(rows, 2)
        )


@pytest.mark.parametrize(
    "schedules", [[], [[]], {"web": [1, -1]}, {"web": [float("nan")]}]
)
def test_rejects_invalid_schedules(documents, schedules):
    with pytest.raises(ValueError, match="schedule"):
        plan_curriculum(documents(), schedules)
