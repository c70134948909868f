"""Tests for feed response parsing. Payloads are synthetic, and some are deliberately malformed."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tallymill.operators.cleaning import convert_columns
from tallymill.sources.feed_health import limit_records_per_delivery
from tallymill.sources.feeds import (
    SALES_FEED,
    VENDOR_FEED,
    extract,
    feed_records,
    scan_feed,
)
from tallymill.sources.inference import extract_inferred
from tests.compare import assert_rows

DAY = date(2025, 7, 6)
NOON = datetime(2025, 7, 6, 12, tzinfo=UTC)


def make_sales_responses(table, *responses):
    rows = [
        (payload_id, DAY, NOON, *response)
        for payload_id, response in enumerate(responses)
    ]
    return table("sales_payloads", rows)


def test_invalid_responses_are_quarantined_once_with_reason(spark, table, tmp_path):
    valid_body = '{"records":\n[{"Customer ID": 1}]}\n'
    invalid = [
        (None, None),
        (500, valid_body),
        (200, valid_body[:-3]),
        (200, valid_body + "x"),
    ]
    responses = make_sales_responses(table, (200, valid_body), *invalid, (204, "{}"))
    for _ in range(2):
        records = scan_feed(responses, SALES_FEED, str(tmp_path / "quarantine"))
    assert_rows(records, [(0, 1, DAY, 1, None, None, None)])
    assert_rows(
        spark.read.json(str(tmp_path / "quarantine")).select("payload_id", "reason"),
        [
            (1, "no_response"),
            (2, "error_status"),
            (3, "malformed_body"),
            (4, "malformed_body"),
        ],
    )


@pytest.mark.parametrize(
    "field, readings",
    [
        (
            "customer_id",
            {str(2**63 - 1): 2**63 - 1, '"007"': 7, "12.0": 12, "1e3": 1000},
        ),
        (
            "customer_id",
            dict.fromkeys([str(2**63), "1.5", '"1e3"', "true", "[1]", "null", "1e30"]),
        ),
        (
            "deal_value",
            {'"1250.00"': 1250.0, "-3": -3.0, "1e-7": 1e-7, "0.00000001": 1e-8},
        ),
        (
            "deal_value",
            dict.fromkeys(['"n/a"', '"NaN"', '"1e3"', '""', "true", "{}", "1e999"]),
        ),
        (
            "stage_name",
            {json.dumps(" a\né"): " a\né", '""': "", "5": None, '["a"]': None},
        ),
    ],
)
@pytest.mark.parametrize("ending", ["]}", ', "a stray value"]}'])
def test_values_are_parsed_as_declared_type(table, field, readings, ending):
    body = (
        '{"records": ['
        + ", ".join(f'{{"{field}": {raw}}}' for raw in readings)
        + ending
    )
    records = feed_records(
        make_sales_responses(table, (200, body)), SALES_FEED
    ).orderBy("record_index")
    assert [row[field] for row in records.collect()] == list(readings.values())


def test_parsing_tolerates_duplicate_keys_and_non_object_elements(table):
    duplicate_keys = (
        '{"records": [{"customer_id": 1, "customer_id": 1, "CUSTOMER_ID": 1}]}'
    )
    non_objects = '{"records": [7, null, {"customer_id": 2}]}'
    records = feed_records(
        make_sales_responses(table, (200, duplicate_keys), (200, non_objects)),
        SALES_FEED,
    )
    assert_rows(records.select("record_index", "customer_id"), [(1, 1), (3, 2)])


def test_response_is_valid_iff_body_is_single_json_object(spark, table, tmp_path):
    valid_bodies = {
        '{"records":[{"customer_id":1,"meta":{"a":1,"a":2}},{"customer_id":2}]}': [
            1,
            2,
        ],
        '{"records":[7,{"customer_id":1,"customer_id":1}]}': [1],
        '{"records":["{\\"customer_id\\":8}",{"customer_id":"9"}],"x":{"a":1,"a":1}}': [
            9
        ],
    }
    malformed_bodies = [
        '{"records":[{"customer_id":3}]}],"x":[{}',
        '{"records":[{"customer_id":4}]}],"ended":true} junk',
        '{"records":[7,{"customer_id":5}]},{}]}',
        '{"records":[7,{"customer_id":6}],"x":"' + '\\"' * 50_000,
    ]
    responses = make_sales_responses(
        table, *[(200, body) for body in [*valid_bodies, *malformed_bodies]]
    )
    records = scan_feed(responses, SALES_FEED, str(tmp_path / "quarantine"))
    assert_rows(
        records.select("payload_id", "customer_id"),
        [
            (i, customer_id)
            for i, ids in enumerate(valid_bodies.values())
            for customer_id in ids
        ],
    )
    quarantined = spark.read.json(str(tmp_path / "quarantine")).select("body")
    assert_rows(quarantined, [(body,) for body in malformed_bodies])


def test_extract_reports_response_and_record_counts(table):
    records = [{"stage_name": "a"}, {"stage_name": " a", "deal_value": None}]
    body = json.dumps({"records": [*records, {"event_date": "2025-07-06"}]})
    cleaned, (delivery,) = extract(
        make_sales_responses(table, (200, body), (503, ""), (200, "{}")), SALES_FEED
    )
    assert cleaned.count() == 2
    assert delivery.fields_sent == ["stage_name", "event_date", "deal_value"]
    assert str(delivery) == (
        "2025-07-06: 3 records extracted, 1 duplicates removed, 1 unreadable dates, "
        "1 unusable responses"
    )


@pytest.mark.parametrize("limit", [1, 7, 500])
def test_record_limit_keeps_earliest_records_in_fetch_order(table, limit):
    rng = random.Random(limit)
    rows, sort_keys = [], []
    for payload_id in range(3000):
        fetched_at = NOON + timedelta(minutes=rng.randrange(30))
        values = rng.choices([{}, {}, {}, 5], k=rng.randrange(6))
        rows.append((payload_id, DAY, fetched_at, 200, json.dumps({"records": values})))
        sort_keys += [
            (fetched_at, payload_id, i)
            for i, value in enumerate(values, 1)
            if value == {}
        ]
    limited_df = limit_records_per_delivery(
        table("sales_payloads", rows), SALES_FEED, limit
    )
    ranked_keys = enumerate(sorted(sort_keys)[:limit], 1)
    assert_rows(
        limited_df.select("record_rank", "payload_id", "record_index", "records_cut"),
        [
            (rank, *sort_key[1:], len(sort_keys) - limit)
            for rank, sort_key in ranked_keys
        ],
    )


def inferred_columns(table, *records) -> dict[str, tuple]:
    bodies = [json.dumps({"data": [record]}) for record in records]
    rows = [(0, f"vendor {n}", DAY, NOON, 200, body) for n, body in enumerate(bodies)]
    merged, _ = extract_inferred(table("vendor_payloads", rows), VENDOR_FEED)
    merged = convert_columns(merged.orderBy("vendor_source"), VariantType, F.to_json)
    return dict(list(zip(merged.columns, zip(*merged.collect())))[2:])


def test_schema_inference_preserves_all_fields(table):
    assert inferred_columns(
        table,
        {
            "GMV": 10,
            "Visits": 3,
            "growth%": 5,
            "growth$": 900,
            "a.b": {"Id": 1},
            "code": "007",
        },
        {
            " gmv": "2.50",
            "visits": "n/a",
            "A.B": {"id": 2},
            "Code": "x",
            "CODE": "y",
            "on": True,
        },
        {
            "gmv": "unknown",
            "tags": [1, "a"],
            "week_ending": "soon",
            "unused": None,
            "copies": 4,
        },
    ) == {
        "a.b": ('{"Id":1}', '{"id":2}', None),
        "code": ("007", "x", None),
        "copies": (None, None, 4),
        "gmv": (10.0, 2.5, None),
        "growth$": (900, None, None),
        "growth%": (5, None, None),
        "on": (None, True, None),
        "tags": (None, None, '[1,"a"]'),
        "unused": (None, None, None),
        "visits": (3, None, None),
        "other_fields": (
            [],
            [("CODE", '"y"')],
            [("gmv", '"unknown"'), ("week_ending", '"soon"')],
        ),
    }


def test_excess_sparse_fields_are_stored_in_other_fields(table):
    columns = inferred_columns(
        table, {f"key {n}": n for n in range(1001)}, {"gmv": 1}, {"gmv": 2}
    )
    assert list(columns) == ["gmv", "other_fields"]
    assert dict(columns["other_fields"][0]) == {f"key {n}": str(n) for n in range(1001)}
