"""Schema inference for reading a feed without a declared schema, preserving every source field.

Common fields get a typed column under their normalised name. Everything else goes to the
`OTHER_FIELDS` column with its raw name and its value as JSON: rare fields, values that do not match
their column's type, and additional keys in a record that normalise to the same name.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallymill.functions import json_values
from tallymill.functions.columns import column
from tallymill.functions.text import normalized_name, strip
from tallymill.sources.feeds import Delivery, Feed, collect_deliveries, feed_entries
from tallymill.storage import materialize

OTHER_FIELDS = "other_fields"
MIN_SHARE = 0.001
# Lowercase placeholders that sources use for missing values in numeric fields.
NULL_MARKERS = ("", "-", "n/a", "na", "nan", "null", "none")


def infer_fields(
    records: DataFrame, reserved: Collection[str] = (), min_share: float = MIN_SHARE
) -> StructType:
    """Infer a schema for fields that make up at least ``min_share`` of all values in ``record``.

    This caps the schema at ``1 / min_share`` columns, regardless of feed size. Each field gets its
    most frequent value type; if it has any JSON numbers, decimal strings also count as numbers.
    Objects and arrays stay nested, as variants.
    """
    value = F.col("value")
    value_type = F.schema_of_variant("value")
    counts_df = materialize(
        records.select(F.explode("record"))
        .groupBy(normalized_name("key").alias("name"))
        .agg(
            F.count("*").alias("values"),
            F.count_if(json_values.is_number(value)).alias("json_numbers"),
            F.count(json_values.as_number(value)).alias("numbers"),
            F.count_if(value.cast("string").rlike(r"^[+-]?\d{1,18}\z")).alias(
                "integers"
            ),
            F.count_if(_is_non_numeric_text(value)).alias("words"),
            F.count_if(value_type == "BOOLEAN").alias("flags"),
            F.count_if(value_type.rlike("^(OBJECT|ARRAY)")).alias("nested"),
        )
    )
    is_common = F.col("values") >= counts_df.agg(F.sum("values")).scalar() * min_share
    fields = StructType()
    for row in sorted(
        counts_df.filter(is_common & ~F.col("name").isin("", *reserved)).collect()
    ):
        numeric_type = LongType() if row.integers == row.numbers else DoubleType()
        type_counts = {
            StringType(): row.words,
            BooleanType(): row.flags,
            VariantType(): row.nested,
        }
        if row.json_numbers:
            type_counts = {numeric_type: row.numbers} | type_counts
        fields.add(row.name, max(type_counts, key=type_counts.get))
    return fields


def extract_inferred(
    responses: DataFrame,
    feed: Feed,
    fields: StructType | None = None,
    reserved: Collection[str] = (),
) -> tuple[DataFrame, list[Delivery]]:
    """Extract like `feeds.extract`, using ``fields`` or an inferred schema, plus `OTHER_FIELDS`."""
    entries = feed_entries(responses, feed)
    if fields is None:
        entries = materialize(entries)
        fields = infer_fields(entries, [*feed.delivery, OTHER_FIELDS, *reserved])
    # Source field names are arbitrary, so use positional aliases until the final select.
    fields_by_alias = {f"_{i}": field for i, field in enumerate(fields)}
    deduplicated_df = materialize(
        _with_field_slots(entries, fields_by_alias)
        .groupBy(
            *feed.delivery, "unusable", "is_record", *fields_by_alias, OTHER_FIELDS
        )
        .agg(F.count("*").alias("copies"))
    )
    date_cols = [
        F.col(alias)
        for alias, field in fields_by_alias.items()
        if field.name == feed.date_field
    ]
    with_date_df = deduplicated_df.withColumn(
        feed.date_field, F.coalesce(*date_cols, F.lit(None)).cast("string")
    )
    output_cols = [
        (
            F.parse_json(alias) if field.dataType == VariantType() else F.col(alias)
        ).alias(field.name)
        for alias, field in fields_by_alias.items()
    ]
    records = deduplicated_df.filter("is_record").select(
        *feed.delivery, *output_cols, OTHER_FIELDS
    )
    return records, collect_deliveries(with_date_df, feed, fields=())


def _with_field_slots(
    entries: DataFrame, fields_by_alias: dict[str, StructField]
) -> DataFrame:
    """Fill each aliased column from the first matching key; put the rest in `OTHER_FIELDS`."""
    names = F.transform(F.map_keys("record"), normalized_name)
    indices = [
        F.array_position("_names", field.name).cast("int") - 1
        for field in fields_by_alias.values()
    ]
    raw_values = F.transform("_places", lambda i: F.get(F.map_values("record"), i))
    typed_cols, mapped_indices = {}, []
    for i, (alias, field) in enumerate(fields_by_alias.items()):
        value = F.col("_sent")[i]
        typed_cols[alias] = _try_cast_value(value, field.dataType)
        is_missing = isinstance(field.dataType, NumericType) & _is_null_marker(value)
        mapped_indices.append(
            F.when(column(alias).isNotNull() | is_missing, F.col("_places")[i])
        )

    def is_unmapped(entry: Column, i: Column) -> Column:
        has_value = entry["value"].isNotNull() & ~F.is_variant_null(entry["value"])
        return has_value & ~F.array_contains("_taken", i)

    def serialize_entry(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"), F.to_json(entry["value"]).alias("json")
        )

    unmapped_fields = F.transform(
        F.filter(F.map_entries("record"), is_unmapped), serialize_entry
    )
    return (
        entries.withColumn("_names", names)
        .withColumn("_places", F.array(*indices).cast("array<int>"))
        .withColumn("_sent", raw_values)
        .withColumns(typed_cols)
        .withColumn(
            "_taken", F.array_compact(F.array(*mapped_indices).cast("array<int>"))
        )
        .withColumn(OTHER_FIELDS, F.sort_array(unmapped_fields))
    )


def _try_cast_value(value: Column, data_type: DataType) -> Column:
    """Cast a value to a comparable form of ``data_type``, returning null on a type mismatch."""
    if data_type == VariantType():
        return F.when(~F.is_variant_null(value), F.to_json(value))
    if data_type == BooleanType():
        return F.when(
            F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
        )
    typed_value = json_values.cast_variant(value, data_type)
    return strip(typed_value) if data_type == StringType() else typed_value


def _is_null_marker(value: Column) -> Column:
    return F.lower(json_values.as_text(value)).isin(*NULL_MARKERS)


def _is_non_numeric_text(value: Column) -> Column:
    return ~json_values.as_text(value).rlike(
        json_values.DECIMAL_PATTERN
    ) & ~_is_null_marker(value)
