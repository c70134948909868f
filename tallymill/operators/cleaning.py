"""Standard DataFrame cleaning steps and related helpers."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from tallymill.functions.columns import column
from tallymill.functions.dates import (
    date_parts,
    parse_iso_local_time,
    parse_iso_offset,
    utc_time,
)
from tallymill.functions.numbers import finite
from tallymill.functions.text import normalize_name, strip


class SchemaError(ValueError):
    """Raised when a DataFrame has missing or conflicting columns."""


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether all named columns exist, for steps that depend on optional columns."""
    return set(names) <= set(df.columns)


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The table"
) -> None:
    """Fail fast with a `SchemaError` listing any missing required columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise SchemaError(f"{table} lacks the required columns {missing}")


def convert_columns(
    df: DataFrame, types: type | tuple[type, ...], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to every top-level column of the given types."""
    matching_cols = [
        field.name for field in df.schema if isinstance(field.dataType, types)
    ]
    return df.withColumns({name: convert(column(name)) for name in matching_cols})


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising `SchemaError` if any of them collide."""
    names = [normalize_name(name) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise SchemaError(f"Several columns would be named {duplicates}")
    return df.toDF(*names)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every string column, preserving case, inner whitespace and empty strings."""
    return convert_columns(df, StringType, strip)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return convert_columns(df, (DoubleType, FloatType), finite)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal.

    At any nesting depth, maps are compared by their sorted entries and variants as JSON.
    """
    keys = [_to_comparable(column(field.name), field.dataType) for field in df.schema]
    if all(key is None for key in keys):
        return df.distinct()
    keys = [column(name) if key is None else key for name, key in zip(df.columns, keys)]
    keyed_df = df.select(F.struct(*keys).alias("key"), F.struct("*").alias("row"))
    return keyed_df.dropDuplicates(["key"]).select("row.*")


def clean_values(df: DataFrame) -> DataFrame:
    """Trim strings and replace NaN and infinities with null, without dropping rows."""
    return nan_as_null(trim_strings(df))


def clean_table(df: DataFrame) -> DataFrame:
    """Normalize column names, clean values, then deduplicate on the cleaned values."""
    return deduplicate_rows(clean_values(normalize_column_names(df)))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN in the named columns with per-column defaults."""
    require_columns(df, defaults)
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return df.withColumns(
        {
            name: F.coalesce(
                finite(name) if name in float_cols else column(name), F.lit(default)
            )
            for name, default in defaults.items()
        }
    )


def add_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Add constant columns, such as the run date."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def parse_timestamps(
    df: DataFrame, col_name: str, *, strict: bool = True, formats: Sequence[str] = ()
) -> DataFrame:
    """Convert a column of ISO 8601 strings, dates or timestamps to ``timestamp_ntz`` in UTC.

    Strings without an offset are treated as UTC. ``formats`` are fallback Spark datetime patterns.
    Unparseable strings raise when the value is evaluated, or become null if ``strict`` is False.
    """
    _, utc_ts = _parse_local_and_utc(df, col_name, strict, formats)
    return df.withColumn(col_name, utc_ts)


def add_date_parts(
    df: DataFrame, col_name: str, *, strict: bool = True, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse a column like `parse_timestamps` and add its `date_parts` as ``<col_name>_<part>``.

    The parts come from the local date in the input, before conversion to UTC.
    """
    local_ts, utc_ts = _parse_local_and_utc(df, col_name, strict, formats)
    parts = {
        f"{col_name}_{part}": value for part, value in date_parts("_as_written").items()
    }
    parsed_df = df.withColumns({col_name: utc_ts, "_as_written": local_ts})
    return parsed_df.withColumns(parts).drop("_as_written")


def union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by normalized column name, filling missing columns with null.

    Numeric types are widened automatically. Columns with any other type conflict are cast to
    string to avoid data loss.
    """
    if not feeds:
        raise ValueError("There is no feed to combine")
    feeds = [normalize_column_names(df) for df in feeds]
    col_types = defaultdict(set)
    for field in (field for df in feeds for field in df.schema):
        if not isinstance(field.dataType, NullType):
            is_numeric = isinstance(field.dataType, NumericType)
            col_types[field.name].add(
                "number" if is_numeric else field.dataType.simpleString()
            )
    conflicts = {name for name, dtypes in col_types.items() if len(dtypes) > 1}
    aligned = [
        df.withColumns(
            {name: column(name).cast("string") for name in conflicts & {*df.columns}}
        )
        for df in feeds
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def _to_comparable(value: Column, data_type: DataType) -> Column | None:
    """Return a comparable form of ``value``, or None if Spark can already compare its type."""

    def convert_nested(child: Column, child_type: DataType) -> Column:
        comparable = _to_comparable(child, child_type)
        return child if comparable is None else comparable

    if not re.search(r"\b(map<|variant\b)", data_type.simpleString()):
        return None
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: convert_nested(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(convert_nested(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, StructType):
        fields = [
            convert_nested(value[field.name], field.dataType) for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)


def _parse_local_and_utc(
    df: DataFrame, col_name: str, strict: bool, formats: Sequence[str]
) -> tuple[Column, Column]:
    """Return the local and UTC timestamp expressions for a column."""
    require_columns(df, [col_name])
    value = column(col_name)
    data_type = df.schema[col_name].dataType
    if not isinstance(data_type, StringType):
        is_tz_aware = isinstance(data_type, TimestampType)
        timestamp = utc_time(value) if is_tz_aware else value.cast("timestamp_ntz")
        return timestamp, timestamp
    text = strip(value)
    utc_text = F.concat(text, F.lit(" Z"))
    fallbacks = [
        utc_time(F.try_to_timestamp(utc_text, F.lit(f"{fmt} X"))) for fmt in formats
    ]
    if strict:
        error_message = F.concat(F.lit(f"Unreadable date in {col_name}: "), value)
        fallbacks.append(F.when(value.isNotNull(), F.raise_error(error_message)))
    local = parse_iso_local_time(text)
    return F.coalesce(local, *fallbacks), F.coalesce(
        local - parse_iso_offset(text), *fallbacks
    )
