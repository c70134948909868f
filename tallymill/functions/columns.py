"""Helpers for column references and lookups in literal mappings and sequences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(source: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping dots and backticks; return a Column unchanged."""
    if isinstance(source, Column):
        return source
    return F.col("`" + source.replace("`", "``") + "`")


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Spark pushes a downstream filter below the projection, which evaluates the expression twice.
    Filters are not pushed through generators. Select the result directly, without nesting it.
    """
    return F.explode_outer(F.array(value))


def lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null for an unknown or null key."""
    key = column(key)
    result = F.when(F.lit(False), None)
    for mapping_key, value in mapping.items():
        result = result.when(key == mapping_key, value)
    return result


def position_in(value: ColumnOrName, values: Sequence) -> Column:
    """Return the 1-based position of ``value`` in ``values``, or null if it is not found."""
    return lookup(value, {item: position for position, item in enumerate(values, 1)})


def value_at(position: ColumnOrName, values: Sequence) -> Column:
    """Return the element of ``values`` at a 1-based position (the inverse of `position_in`)."""
    return F.get(F.lit(list(values)), column(position) - 1)
