"""Named data-quality checks that report every failure at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import zero_if_null, sum_if
from tallymill.operators.joins import join_lookup


class QualityError(ValueError):
    """Raised when one or more checks fail; ``failed`` lists their names."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"Failed quality checks: {', '.join(failed)}")
        self.failed = list(failed)


@dataclass(frozen=True)
class NotEmpty:
    """Check that the table has at least one row."""

    name: str = "not_empty"


@dataclass(frozen=True)
class HasColumn:
    """Check that the table has the given column."""

    name: str
    column: str


@dataclass(frozen=True, eq=False)
class EveryRow:
    """Check that every row satisfies the condition; a null result counts as a failure."""

    name: str
    condition: Column


@dataclass(frozen=True)
class Unique:
    """Check that a column is unique; all rows with a duplicated value count as failures."""

    name: str
    column: str


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """Check that every value is non-null and exists in the same column of ``parent``."""

    name: str
    column: str
    parent: DataFrame


RowCheck = NotEmpty | HasColumn | EveryRow
Check = RowCheck | Unique | ForeignKey


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``check_name``, ``checked_rows``, ``failing_rows`` and ``passed``.

    Key checks run on per-key row counts. Row-level checks share a scan with the first key check.
    """
    if not checks:
        raise ValueError("There is no check to evaluate")
    key_checks = [check for check in checks if isinstance(check, Unique | ForeignKey)]
    row_checks = [check for check in checks if check not in key_checks]
    batches = [[*row_checks, *key_checks[:1]], *[[check] for check in key_checks[1:]]]
    return reduce(
        DataFrame.unionByName, [_evaluate_single_pass(df, batch) for batch in batches]
    )


def evaluate_groups(
    df: DataFrame, checks: Sequence[RowCheck], groups: DataFrame
) -> DataFrame:
    """Evaluate the checks for each row of ``groups`` (e.g. a calendar), including empty groups."""
    by = groups.columns
    counts = join_lookup(groups, df.groupBy(*by).agg(*_row_counts(checks)), by)
    return _build_check_results(counts, by, checks, df.columns)


def enforce(results: DataFrame) -> None:
    """Raise one `QualityError` listing any failed checks, prefixed by ``table_name`` if present."""
    name_cols = [
        name for name in ("table_name", "check_name") if name in results.columns
    ]
    failed = (
        results.filter(~F.col("passed")).select(F.concat_ws(".", *name_cols)).collect()
    )
    if failed:
        raise QualityError(sorted(name for (name,) in failed))


def find_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Find columns with conflicting values among rows that share a key.

    Returns the key, ``column_name`` and ``versions``, the distinct value count including null.
    Only duplicate keys are compared column by column.
    """
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    value_cols = [name for name in df.columns if name != key]
    return (
        join_lookup(df, duplicate_keys, [key], "inner")
        .withColumns({name: F.col(name).cast("string") for name in value_cols})
        .unpivot(key, value_cols, "column_name", "value")
        .distinct()
        .groupBy(key, "column_name")
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )


def _row_counts(checks: Sequence[Check]) -> list[Column]:
    """Build aggregates for the total row count and the rows passing each `EveryRow` check."""
    pass_counts = [
        F.count_if(check.condition).alias(f"_meeting_{index}")
        for index, check in enumerate(checks)
        if isinstance(check, EveryRow)
    ]
    return [F.count("*").alias("_rows"), *pass_counts]


def _evaluate_single_pass(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks in a single scan. Only the last one may be a key check."""
    last_check = checks[-1]
    keys = [last_check.column] if isinstance(last_check, Unique | ForeignKey) else []
    counts = df.groupBy(*keys).agg(*_row_counts(checks))
    if isinstance(last_check, ForeignKey):
        parent_keys = (
            last_check.parent.select(*keys).distinct().withColumn("_known", F.lit(True))
        )
        counts = counts.join(parent_keys, keys, "left")
    return _build_check_results(counts, [], checks, df.columns)


def _build_check_results(
    counts: DataFrame,
    by: Sequence[str],
    checks: Sequence[Check],
    columns: Sequence[str],
) -> DataFrame:
    total_rows = zero_if_null(F.sum("_rows"))
    results = []
    for index, check in enumerate(checks):
        failing_rows = F.lit(0)
        table_condition = F.lit(True)
        match check:
            case NotEmpty():
                table_condition = total_rows > 0
            case HasColumn():
                table_condition = F.lit(check.column in columns)
            case EveryRow():
                failing_rows = total_rows - zero_if_null(F.sum(f"_meeting_{index}"))
            case Unique():
                failing_rows = sum_if(F.col("_rows") > 1, "_rows")
            case ForeignKey():
                failing_rows = sum_if(F.col("_known").isNull(), "_rows")
        result = F.struct(
            F.lit(check.name).alias("check_name"),
            total_rows.alias("checked_rows"),
            failing_rows.cast("long").alias("failing_rows"),
            (table_condition & (failing_rows == 0)).alias("passed"),
        )
        results.append(result)
    results_df = counts.groupBy(*by).agg(F.array(*results).alias("outcomes"))
    return results_df.select(*by, F.inline("outcomes"))
