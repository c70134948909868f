"""Expressions for missing values, monetary amounts, percentages and rounding.

Amounts are summed as integer cents, so totals do not depend on how rows are partitioned.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, column

_CENTS_TYPE = "decimal(38, 0)"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark would sort NaN above every number."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column(value), F.lit(0))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null if it is missing.

    The result has 38-digit precision. Overflow fails the job regardless of ANSI mode.
    """
    amount = column(amount)
    # Casting a double to decimal is slow, and only very large amounts need it.
    fast_path_cents = (
        (amount * 100 + F.signum(amount) / 2).cast("long").cast(_CENTS_TYPE)
    )
    error_message = F.concat(
        F.lit("Too large for an amount of money: "), amount.cast("string")
    )
    return (
        F.when(F.abs(amount) < 1e13, fast_path_cents)
        .when(
            F.abs(amount) < 1e32,
            (amount.cast("decimal(34, 2)") * 100).cast(_CENTS_TYPE),
        )
        .when(F.abs(amount) < math.inf, F.raise_error(error_message))
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to a monetary amount."""
    return column(cents).cast("double") / 100


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum amounts exactly and return the total in cents, or 0 if all are missing."""
    return zero_if_null(F.sum(to_cents(amount)))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts exactly, returning 0 if all are missing."""
    return from_cents(sum_cents(amount))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, column(value))))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(column(part).cast("double"), column(total)) * 100


def percent_or_zero(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a count as a percentage of a total count, or 0 if both are 0."""
    return column(part) / F.greatest(column(total), F.lit(1)) * 100


def round_scaled(value: ColumnOrName, places: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, as NumPy does."""
    scale = 10.0**places
    return F.rint(column(value) * scale) / scale


def round_exact(value: ColumnOrName, places: int) -> Column:
    """Round a double's exact binary value half to even, as Python does.

    ``bround`` uses the shortest decimal representation instead, and rounds 2.675 to 2.68.
    """
    return F.replace(F.format_number(column(value), places), F.lit(",")).cast("double")
