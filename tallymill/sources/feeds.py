"""Parse landed API responses into typed, cleaned records.

A response is usable if its HTTP status is 200 to 399 and its entire body is a single JSON object.
Its records are the objects in the array under the feed's key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallymill.functions.dates import parse_time
from tallymill.functions.json_values import cast_variant, parse_envelope
from tallymill.functions.numbers import sum_if
from tallymill.functions.text import normalized_name, strip
from tallymill.sources.json_records import read_records, write_records
from tallymill.sources.tables import SCHEMAS
from tallymill.storage import first_data_file, materialize, stored


@dataclass(frozen=True)
class Feed:
    """The declared schemas of an API's responses and the records they contain."""

    response_schema: str
    key: str
    record_schema: str
    date_field: str
    period: str
    source: str | None = None

    @cached_property
    def fields(self) -> StructType:
        """The parsed record schema, with normalised field names."""
        return StructType.fromDDL(self.record_schema)

    @property
    def delivery(self) -> list[str]:
        """The response columns that uniquely identify a delivery."""
        return [self.period, self.source] if self.source else [self.period]


SALES_FEED = Feed(
    response_schema=SCHEMAS["sales_payloads"],
    key="records",
    record_schema="customer_id bigint, stage_name string, event_date string, deal_value double",
    date_field="event_date",
    period="request_date",
)
VENDOR_FEED = Feed(
    response_schema=SCHEMAS["vendor_payloads"],
    key="data",
    record_schema=(
        "report_date string, category string, competitor string, gmv double, avg_price double, "
        "traffic bigint, inventory bigint"
    ),
    date_field="report_date",
    period="week_ending",
    source="vendor_source",
)


@dataclass(frozen=True)
class Delivery:
    """Ingestion statistics for one source and period."""

    period: date
    source: str | None
    unusable_responses: int
    records_extracted: int
    duplicates_removed: int
    unreadable_dates: int
    fields_sent: list[str]

    def __str__(self) -> str:
        label = f"{self.period} {self.source}" if self.source else str(self.period)
        return (
            f"{label}: {self.records_extracted} records extracted, "
            f"{self.duplicates_removed} duplicates removed, "
            f"{self.unreadable_dates} unreadable dates, "
            f"{self.unusable_responses} unusable responses"
        )


def land_responses(responses: DataFrame, feed: Feed, landing_path: str) -> None:
    """Append responses as JSON files, partitioned by period so a run reads only its own period."""
    projected_df = responses.select(*StructType.fromDDL(feed.response_schema).names)
    write_records(projected_df, landing_path, mode="append", partition_by=[feed.period])


def read_responses(
    spark: SparkSession, path: str, feed: Feed, file_format: str = "json"
) -> DataFrame:
    """Read landed responses with the feed's declared schema."""
    if file_format == "json":
        return read_records(spark, path, feed.response_schema)
    return spark.read.schema(feed.response_schema).format(file_format).load(path)


def response_records(feed: Feed) -> Column:
    """Parse a response's record array with `parse_envelope`; null for an unusable response."""
    return F.when(_is_http_success(), parse_envelope(F.col("body"), feed.key))


def record_count(feed: Feed) -> Column:
    """Return the number of records in a response, or null if it is unusable."""
    return F.array_size(F.array_compact(response_records(feed)))


def raw_records(
    responses: DataFrame, feed: Feed, *, renumber: bool = False
) -> DataFrame:
    """Return one row per ``record``, with its response's columns and its 1-based array index.

    An array can also contain non-record values. ``renumber`` adds ``record_number``,
    which, unlike ``record_index``, does not count them.
    """
    parsed_df = responses.withColumn("_records", response_records(feed)).drop("body")
    index = F.col("_index")
    index_cols = {"record_index": index + 1}
    if renumber:
        non_record_indices = F.transform(
            "_records", lambda record, i: F.when(record.isNull(), i)
        )
        parsed_df = parsed_df.withColumn("_others", F.array_compact(non_record_indices))
        index_cols["record_number"] = (
            index + 1 - F.size(F.filter("_others", lambda i: i < index))
        )
    return (
        parsed_df.select("*", F.posexplode_outer("_records").alias("_index", "record"))
        .filter(F.col("record").isNotNull())
        .withColumns(index_cols)
        .drop("_records", "_others", "_index")
    )


def feed_records(
    responses: DataFrame, feed: Feed, *, renumber: bool = False
) -> DataFrame:
    """Return `raw_records` with the declared fields as typed columns, without cleaning values."""
    return _cast_fields(
        _unpack_fields(raw_records(responses, feed, renumber=renumber), feed), feed
    )


def scan_feed(responses: DataFrame, feed: Feed, quarantine_path: str) -> DataFrame:
    """Return typed records and quarantine unusable responses not already in ``quarantine_path``."""
    spark = responses.sparkSession
    records = F.col("records")
    reason = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(~_is_http_success(), "error_status")
        .otherwise("malformed_body")
    )
    quarantine_record = F.when(
        records.isNull(), F.struct(*responses.columns, reason.alias("reason"))
    )
    entries = responses.withColumn("records", response_records(feed)).select(
        "payload_id",
        *feed.delivery,
        quarantine_record.alias("unusable"),
        F.posexplode_outer(records).alias("index", "record"),
    )
    entries = entries.withColumn(
        "record_index", F.when(F.isnotnull("record"), F.col("index") + 1)
    )
    entries = stored(_cast_fields(_unpack_fields(entries, feed), feed), "feed")
    unusable_df = entries.filter(F.col("unusable").isNotNull()).select("unusable.*")
    if first_data_file(spark, quarantine_path):
        quarantined_df = read_records(spark, quarantine_path, "payload_id bigint")
        unusable_df = unusable_df.join(quarantined_df, "payload_id", "left_anti")
    write_records(unusable_df, quarantine_path, mode="append")
    return entries.dropna(subset="record_index").select(
        "payload_id", "record_index", *feed.delivery, *feed.fields.names
    )


def extract(responses: DataFrame, feed: Feed) -> tuple[DataFrame, list[Delivery]]:
    """Return each delivery's trimmed, deduplicated records and its ingestion statistics."""
    entries = materialize(_deduplicate_entries(responses, feed))
    records = entries.filter("is_record").select(*feed.delivery, *feed.fields.names)
    return records, collect_deliveries(entries, feed, feed.fields.names)


def audit_deliveries(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the same statistics as `extract`, as a DataFrame with the fields of `Delivery`."""
    return _aggregate_delivery_stats(
        _deduplicate_entries(responses, feed), feed, feed.fields.names
    )


def feed_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per ``record``, with the flags ``is_record`` and ``unusable``.

    Responses without records are kept as placeholder rows so they can be counted without reparsing.
    """
    return (
        responses.select(*feed.delivery, response_records(feed).alias("records"))
        .withColumn("unusable", F.col("records").isNull())
        .select(*feed.delivery, "unusable", F.explode_outer("records").alias("record"))
        .withColumn("is_record", F.col("record").isNotNull())
    )


def collect_deliveries(
    entries: DataFrame, feed: Feed, fields: Sequence[str]
) -> list[Delivery]:
    """Collect statistics from deduplicated entries with ``copies`` and per-field ``sent_`` flags."""
    deliveries = [
        Delivery(**row.asDict())
        for row in _aggregate_delivery_stats(entries, feed, fields).collect()
    ]
    return sorted(
        deliveries, key=lambda delivery: (delivery.period, delivery.source or "")
    )


def _deduplicate_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    field_names = feed.fields.names
    presence_flags = {f"sent_{name}": F.col(name).isNotNull() for name in field_names}
    string_cols = [
        field.name for field in feed.fields if isinstance(field.dataType, StringType)
    ]
    return (
        _cast_fields(
            _unpack_fields(feed_entries(responses, feed), feed).withColumns(
                presence_flags
            ),
            feed,
        )
        .withColumns({name: strip(name) for name in string_cols})
        .groupBy(*feed.delivery, "unusable", "is_record", *field_names)
        .agg(
            F.count("*").alias("copies"),
            *[F.bool_or(flag).alias(flag) for flag in presence_flags],
        )
    )


def _aggregate_delivery_stats(
    entries: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    is_record = F.col("is_record")
    present_fields = [F.when(F.bool_or(f"sent_{name}"), name) for name in fields]
    source = F.col(feed.source) if feed.source else F.lit(None).cast("string")
    return entries.groupBy(
        F.col(feed.period).alias("period"), source.alias("source")
    ).agg(
        sum_if(F.col("unusable"), "copies").alias("unusable_responses"),
        sum_if(is_record, "copies").alias("records_extracted"),
        sum_if(is_record, F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(is_record & parse_time(feed.date_field).isNull()).alias(
            "unreadable_dates"
        ),
        F.array_compact(F.array(*present_fields)).alias("fields_sent"),
    )


def _is_http_success() -> Column:
    return F.col("http_status").between(200, 399)


def _unpack_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``record`` with a variant column per declared field, matched by normalised name."""
    field_names = feed.fields.names

    def normalize_key(key: Column) -> Column:
        return F.when(key.isin(field_names), key).otherwise(normalized_name(key))

    def get_field_value(name: str) -> Column:
        return F.get(
            F.map_values("record"), F.array_position("names", name).cast("int") - 1
        )

    return (
        records.withColumn("names", F.transform(F.map_keys("record"), normalize_key))
        .withColumns({name: get_field_value(name) for name in field_names})
        .drop("record", "names")
    )


def _cast_fields(unpacked_df: DataFrame, feed: Feed) -> DataFrame:
    return unpacked_df.withColumns(
        {
            field.name: cast_variant(F.col(field.name), field.dataType)
            for field in feed.fields
        }
    )
