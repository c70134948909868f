"""Run status tracking and logging for feed jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import in_range
from tallymill.sources.feeds import Delivery, Feed, extract

log = logging.getLogger(__name__)


@dataclass
class FeedRun:
    """Summary of a feed run: deliveries, failed periods with their reasons, and loaded row counts.

    ``missing`` lists the expected sources that did not respond for a period, and ``unlisted`` lists
    the unexpected sources that did.
    """

    deliveries: list[Delivery]
    missing: list[tuple[date, str]] = field(default_factory=list)
    unlisted: list[tuple[date, str]] = field(default_factory=list)
    failed: dict[date, str] = field(default_factory=dict)
    rows_loaded: dict[str, int] = field(default_factory=dict)

    def fail(self, period: date, reason: str) -> None:
        """Mark a period as failed (nothing is loaded for it) and log the reason."""
        self.failed.setdefault(period, reason)
        log.warning("%s failed: %s", period, reason)

    @property
    def periods(self) -> list[date]:
        """The periods that have landed and not failed."""
        return sorted(
            {delivery.period for delivery in self.deliveries} - self.failed.keys()
        )

    def periods_with(self, *fields: str) -> list[date]:
        """Return the `periods` in which each of ``fields`` was sent by at least one source."""
        sent = {
            (delivery.period, name)
            for delivery in self.deliveries
            for name in delivery.fields_sent
        }
        return [
            period
            for period in self.periods
            if all((period, name) in sent for name in fields)
        ]


def start_run(
    responses: DataFrame,
    feed: Feed,
    start_date: date | None,
    end_date: date | None,
    interval: timedelta,
    sources: Sequence[str] | None = None,
    extractor: Callable[[DataFrame, Feed], tuple[DataFrame, list[Delivery]]] = extract,
) -> tuple[DataFrame, FeedRun]:
    """Extract the periods from ``start_date`` to ``end_date`` and mark empty ones as failed.

    With only ``start_date``, extract that single period; with neither date, extract all landed periods.
    If expected ``sources`` are given, missing sources are reported and unlisted ones are excluded.
    """
    end_date = end_date or start_date
    if start_date and start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty")
    responses, unlisted = (
        responses.filter(in_range(feed.period, start_date, end_date)),
        [],
    )
    if sources is not None:
        is_listed = F.col(feed.source).isin(list(sources))
        unlisted_df = responses.filter(~is_listed).select(*feed.delivery).distinct()
        responses, unlisted = responses.filter(is_listed), sorted(
            map(tuple, unlisted_df.collect())
        )
    records, deliveries = extractor(responses, feed)
    for delivery in deliveries:
        log.log(
            logging.INFO if delivery.records_extracted else logging.WARNING,
            "%s",
            delivery,
        )

    received = {(delivery.period, delivery.source) for delivery in deliveries}
    periods = {period for period, _ in [*received, *unlisted]}
    if start_date:
        periods |= {
            start_date + n * interval
            for n in range((end_date - start_date) // interval + 1)
        }
    run = FeedRun(
        deliveries, sorted(set(product(periods, sources or ())) - received), unlisted
    )
    for reason, delivery_keys in (
        ("no response", run.missing),
        ("not listed, left out", run.unlisted),
    ):
        for period, source in delivery_keys:
            log.warning("%s %s: %s", period, source, reason)
    non_empty_periods = {
        delivery.period for delivery in deliveries if delivery.records_extracted
    }
    for period in sorted(periods - non_empty_periods):
        run.fail(period, "no records")
    return records, run
