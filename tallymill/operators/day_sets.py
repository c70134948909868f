"""Bitmaps of each key's active days, stored as one bit per day in nine-week blocks.

A year of activity compresses to about six longs per key regardless of row count, mostly through
map-side aggregation. Windows and joins on the blocks are therefore small and free of skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, column

BLOCK_DAYS = 63
EPOCH = date(1970, 1, 1)


@dataclass(frozen=True, eq=False)
class DaySet:
    """Column expressions over a day bitmap, where bit n represents n days after ``start``."""

    start: Column
    bits: Column

    @classmethod
    def stored(cls, bitmap_col: str = "days") -> "DaySet":
        """Build a `DaySet` from the columns produced by `pack_days`."""
        return cls(F.col("block_start"), F.col(bitmap_col))

    def since(self, day: ColumnOrName) -> "DaySet":
        """Return the days on or after ``day``."""
        return DaySet(self.start, self.bits.bitwiseAND(self._all_from(column(day))))

    def up_to(self, day: ColumnOrName) -> "DaySet":
        """Return the days on or before ``day``."""
        later_mask = self._all_from(F.date_add(column(day), 1))
        return DaySet(self.start, self.bits.bitwiseAND(F.bitwise_not(later_mask)))

    def size(self) -> Column:
        """Return the number of days in the set."""
        return F.bit_count(self.bits)

    def first(self) -> Column:
        """Return the earliest day, or null if the set is empty."""
        offset = F.bit_count(self.bits.bitwiseXOR(self.bits - 1)) - 1
        return F.when(self.bits > 0, F.date_add(self.start, offset))

    def last(self) -> Column:
        """Return the latest day, or null if the set is empty."""
        # Clear the bit below the highest set bit so log2 cannot round up to the next position.
        masked_bits = self.bits.bitwiseAND(F.bitwise_not(F.shiftright(self.bits, 1)))
        return F.date_add(self.start, (F.log2(masked_bits) + 0.1).cast("int"))

    def _all_from(self, day: Column) -> Column:
        offset = F.least(
            F.greatest(F.datediff(day, self.start), F.lit(0)), F.lit(BLOCK_DAYS)
        )
        return _shift_left(-1, offset)


def block_start(day: ColumnOrName, origin: date = EPOCH) -> Column:
    """Return the start date of the block containing ``day``, with blocks aligned to ``origin``."""
    return F.date_sub(column(day), _block_offset(day, origin)).alias("block_start")


def day_bit(day: ColumnOrName, origin: date = EPOCH) -> Column:
    """Return the bitmask for ``day`` within its block."""
    return _shift_left(1, _block_offset(day, origin))


def pack_days(
    df: DataFrame, keys: Sequence[str], day_col: str, origin: date = EPOCH
) -> DataFrame:
    """Aggregate non-null dates into one ``days`` bitmap per key and ``block_start``."""
    return (
        df.filter(column(day_col).isNotNull())
        .groupBy(*keys, block_start(day_col, origin))
        .agg(F.bit_or(day_bit(day_col, origin)).alias("days"))
    )


def unpack_days(blocks: DataFrame, day_col: str, bitmap_col: str = "days") -> DataFrame:
    """Explode each bitmap into one row per active day, with the date in ``day_col``."""
    return (
        blocks.withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
        )
        .filter(F.bit_get(bitmap_col, F.col("_offset")) == 1)
        .withColumn(day_col, F.date_add("block_start", F.col("_offset")))
        .drop("_offset")
    )


def _block_offset(day: ColumnOrName, origin: date) -> Column:
    return F.pmod(F.datediff(column(day), F.lit(origin)), BLOCK_DAYS)


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), num_bits)
