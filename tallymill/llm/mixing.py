"""Data mixing with source weights that change over the course of training.

A schedule lists a source's weight at evenly spaced points from the start of training to its end,
with linear interpolation between them. Its integral determines the source's share of the budget,
and its shape determines when those words are consumed. A document's position is the point in
training at which cumulative demand covers the preceding documents plus half of the document itself.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import column
from tallymill.functions.numbers import zero_if_null, sum_if
from tallymill.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    with_documents,
)
from tallymill.llm.shuffling import with_shuffled_offsets
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import with_position
from tallymill.storage import stored

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]


@dataclass(frozen=True)
class Curriculum:
    """A data mix. ``draws`` has a row per document and epoch; sampled rows have a ``position``."""

    docs: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's source size, source target and number of words sampled."""
        return (
            self.draws.groupBy("row", "key.doc_id", "size", "source_size", "target")
            .agg(
                sum_if(F.col("position").isNotNull(), "size").alias("taken"),
                F.min("position").alias("first_position"),
            )
            .drop("row")
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all columns, including repeats, sorted by position."""
        sampled = self.draws.filter("position IS NOT NULL").select("key", "position")
        return (
            with_documents(sampled, self.docs)
            .orderBy("position", "key")
            .select("document.*")
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    budget: float = 1.0,
    max_epochs: int = 1,
    source_column: str = "source",
    seed: int = 0,
) -> Curriculum:
    """Allocate ``budget`` times the corpus word count across sources and order their documents.

    ``schedules`` maps sources to schedules; unlisted sources are excluded. A list of schedules is
    assigned round-robin to the sources in code point order, nulls last. No source is used more than
    ``max_epochs`` times; any shortfall is redistributed to the others by weight. Each epoch is
    shuffled independently, and a source misses its target by at most half a document. Documents
    without words are never sampled, and duplicate rows count as separate documents.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    sizes = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key(),
            column(source_column).cast("string").alias("source"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        ),
        "sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(_with_demand(sources, schedules), "sources")
    scale = _solve_words_per_weight(sources, budget, max_epochs)
    target = F.least(
        F.col("source_size") * float(max_epochs), F.col("demand.weight") * scale
    )
    epochs = F.greatest(F.ceil(F.try_divide("target", "source_size")), F.lit(1))
    draws = join_lookup(
        sizes, sources.withColumn("target", target), ["source"]
    ).withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
    draws = with_shuffled_offsets(
        draws, ["source", "epoch"], ["key"], F.col("size"), seed
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size") / 2
    )
    is_sampled = (F.col("size") > 0) & (midpoint <= F.col("target"))
    draws = draws.withColumn(
        "share", F.when(is_sampled, F.try_divide(midpoint, "target"))
    )
    return Curriculum(
        docs, _invert_cumulative_demand(draws).drop("demand", "before", "total")
    )


def _demand_curve(schedule: Schedule) -> Column:
    """Build a struct of a schedule's points, the cumulative area at each, and its mean weight."""
    if not schedule or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            f"A schedule needs finite weights that are not negative: {schedule}"
        )
    points = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    areas = list(
        accumulate(
            ((left + right) / 2 for left, right in pairwise(points)), initial=0.0
        )
    )
    return F.struct(
        F.lit(points).alias("points"),
        F.lit(areas).alias("areas"),
        F.lit(areas[-1] / (len(points) - 1)).alias("weight"),
    )


def _with_demand(sources: DataFrame, schedules: Schedules) -> DataFrame:
    if isinstance(schedules, Mapping):
        demand = F.when(F.lit(False), None)
        for name, schedule in schedules.items():
            demand = demand.when(
                F.col("source").eqNullSafe(name), _demand_curve(schedule)
            )
        return sources.withColumn("demand", demand.otherwise(_demand_curve([0])))
    if not schedules:
        raise ValueError("There must be at least one schedule")
    index = ((F.col("position") - 1) % len(schedules)).cast("int")
    return with_position(sources, [F.asc_nulls_last("source")]).select(
        "source",
        "source_size",
        F.get(F.array(*map(_demand_curve, schedules)), index).alias("demand"),
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Increase the words per unit of weight until uncapped sources cover the remaining budget."""
    weight, scale = F.col("demand.weight"), 0.0
    while True:
        is_capped = F.col("source_size") * max_epochs <= weight * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            zero_if_null(F.sum("source_size")),
            sum_if(is_capped, "source_size"),
            sum_if(~is_capped, weight.cast("decimal(38, 18)")),
        ).first()
        remaining_words = budget * total_words - max_epochs * capped_words
        if not uncapped_weight or remaining_words / float(uncapped_weight) <= scale:
            return scale
        scale = remaining_words / float(uncapped_weight)


def _invert_cumulative_demand(draws: DataFrame) -> DataFrame:
    """Add the ``position``, from 0 to 1, at which cumulative demand reaches ``share``."""
    points = F.col("demand.points")
    areas = F.col("demand.areas")
    segment = F.col("segment")
    residual = F.col("area") - areas[segment]
    start = points[segment]
    slope = points[segment + 1] - points[segment]
    # Solve start * x + slope * x ** 2 / 2 = residual, in a form that also holds for zero slope.
    offset = F.try_divide(
        2 * residual, start + F.sqrt(F.abs(start * start + 2 * slope * residual))
    )
    position = (segment + F.least(offset, F.lit(1.0))) / (F.size(points) - 1)
    return (
        draws.withColumn("area", F.col("share") * F.element_at(areas, -1))
        .withColumn(
            "segment", F.size(F.filter(areas, lambda area: area < F.col("area"))) - 1
        )
        .withColumn("position", F.when(segment >= 0, position))
        .drop("share", "area", "segment")
    )
