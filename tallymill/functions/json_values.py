"""Extract typed values from JSON, returning null instead of failing on a type mismatch."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tallymill.functions.numbers import finite

DECIMAL_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"
RECORDS_TYPE = "array<map<string, variant>>"

_INTEGER_PATTERN = r"^([+-]?\d+)(?:\.0+)?\z"
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_envelope(body: Column, key: str) -> Column:
    """Parse the array under ``key`` in a JSON object into one field map per record.

    The result is null unless the entire body is a single well-formed object, and empty if it has
    no such array. Non-object elements become null and keep their position. A nested value with
    duplicate keys, which variants do not support, becomes ``{"json": <raw JSON string>}``.
    """

    def extract_or_fall_back(parsed: Column) -> Column:
        records = _if_fully_parsed(
            parsed, lambda payload: F.coalesce(payload[key], F.array())
        )
        return F.when(parsed["rejected"].isNull(), records).otherwise(
            _parse_envelope_fallback(body, key)
        )

    return _evaluate_once(
        _parse_wrapped(body, f"`{key}`: {RECORDS_TYPE}"), extract_or_fall_back
    )


def is_text(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant holds a JSON number."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_text(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for other types."""
    return F.when(is_text(value), value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number or a plain decimal string such as ``"1250.00"`` to a finite double."""
    is_numeric = is_number(value) | as_text(value).rlike(DECIMAL_PATTERN)
    return finite(F.when(is_numeric, value).try_cast("double"))


def as_whole_number(value: Column) -> Column:
    """Cast an id or count like `as_number`, but to an exact 64-bit integer; null if fractional."""
    variant_type = F.schema_of_variant(value)
    long_value = value.try_cast("long")
    return (
        F.when(variant_type.isin("BIGINT", "VOID"), long_value)
        .when(
            variant_type == "DOUBLE",
            F.when(long_value == value.try_cast("double"), long_value),
        )
        .otherwise(
            F.regexp_extract(value.cast("string"), _INTEGER_PATTERN, 1).try_cast("long")
        )
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to the field type declared in the feed schema."""
    converters = {
        StringType(): as_text,
        DoubleType(): as_number,
        LongType(): as_whole_number,
    }
    return (
        converters[data_type](value)
        if data_type in converters
        else value.try_cast(data_type)
    )


def _parse_wrapped(body: Column, field_ddl: str) -> Column:
    """Parse the body inside an array, followed by a sentinel, to detect trailing content.

    Spark's parser otherwise stops after the first value. The random key prevents a body from
    closing the wrapper and opening another, or forging the sentinel.
    """
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":true}}]}}'
    schema = f"{_SENTINEL_KEY} array<struct<{field_ddl}, {_SENTINEL_KEY}: boolean>>, rejected string"
    return F.from_json(
        F.concat(F.lit(prefix), body, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def _if_fully_parsed(parsed: Column, func: Callable[[Column], Column]) -> Column:
    payload, sentinel = (F.get(parsed[_SENTINEL_KEY], index) for index in (0, 1))
    is_complete = (
        parsed["rejected"].isNull() & payload.isNotNull() & sentinel[_SENTINEL_KEY]
    )
    return F.when(is_complete, func(payload))


def _parse_envelope_fallback(body: Column, key: str) -> Column:
    """Parse each level of the envelope as strings, tolerating any value type and duplicate keys.

    This would make "5" indistinguishable from 5, so JSON strings get a temporary ``s`` prefix.
    """

    def parse_value(text: Column) -> Column:
        raw_json = F.regexp_replace(text, f'"s{_STRING_CONTENT_PATTERN}"', '"$1"')
        wrapped_json = F.to_variant_object(F.struct(raw_json.alias("json")))
        non_string = F.when(
            text.isNotNull(), F.coalesce(F.try_parse_json(raw_json), wrapped_json)
        )
        return F.when(
            text.startswith("s"), _strip_type_prefix(text).cast("variant")
        ).otherwise(non_string)

    def parse_record(fields: Column) -> Column:
        names = F.array_distinct(F.map_keys(fields))
        values = F.transform(names, lambda name: parse_value(fields[name]))
        return F.map_from_arrays(F.transform(names, _strip_type_prefix), values)

    def parse_element(text: Column) -> Column:
        return F.when(
            text.startswith("{"),
            _evaluate_once(F.from_json(text, "map<string, string>"), parse_record),
        )

    def parse_records(payload: Column) -> Column:
        text = payload[f"s{key}"]
        elements = F.transform(F.from_json(text, "array<string>"), parse_element)
        return F.when(text.startswith("["), elements).otherwise(F.array())

    prefixed_body = F.regexp_replace(body, f'"{_STRING_CONTENT_PATTERN}("?)', '"s$1$2')
    parsed = _parse_wrapped(prefixed_body, f"`s{key}`: string")
    return _evaluate_once(
        parsed, lambda wrapper: _if_fully_parsed(wrapper, parse_records)
    )


def _strip_type_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
