from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

from tallymill.models.markov import count_stage_transitions
from tallymill.stages import DEAL_STAGES
from tests.compare import assert_rows


def test_counts_transitions_within_and_across_days(table):
    rng, start = Random(3), datetime(2025, 1, 1)
    events = [
        (
            customer_id,
            start + timedelta(hours=rng.randrange(200)),
            rng.randint(1, len(DEAL_STAGES)),
        )
        for customer_id, count in enumerate([1, 2, 5, 12, 300])
        for _ in range(count)
    ]
    expected = Counter()
    for customer_id in {event[0] for event in events}:
        stage_path = [
            stage_order
            for event_customer_id, _, stage_order in sorted(set(events))
            if event_customer_id == customer_id
        ]
        expected.update(pairwise([None, *stage_path]))
    rows = [
        (customer_id, DEAL_STAGES[stage_order - 1], str(event_time))
        for customer_id, event_time, stage_order in events
    ]
    transitions_df = count_stage_transitions(table("sales_events", rows + rows[:9]))
    assert_rows(
        transitions_df, [(*transition, count) for transition, count in expected.items()]
    )
