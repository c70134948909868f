import json
import math
from datetime import UTC, date, datetime

import pytest

from tallymill.plans.market import archive
from tallymill.plans.market.queries import (
    vendor_merge_inferred_schema,
    vendor_raw_weekly_load,
)
from tallymill.plans.market.weekly_job import (
    ALL_FIELDS_TABLE,
    GMV_TABLE,
    PRICING_TABLE,
    run_all_fields_job,
    run_competitor_job,
)
from tallymill.sinks import LoadNameError, Warehouse
from tests.compare import assert_rows, list_data_files

FIRST, SECOND, THIRD, FOURTH = (date(2025, 7, day) for day in (6, 13, 20, 27))


def make_vendor_responses(table, responses):
    fetched_at = datetime(2025, 8, 1, tzinfo=UTC)
    rows = [
        (payload_id, vendor, week, fetched_at, status, json.dumps({"data": records}))
        for payload_id, (vendor, week, status, records) in enumerate(responses)
    ]
    return table("vendor_payloads", rows)


def test_failed_vendors_and_missing_fields_are_skipped(table, warehouse, caplog):
    responses = [
        ("amber", FIRST, 200, [{"GMV": 5, "Category": "Toys"}]),
        ("birch", FIRST, 200, [{"category": "Toys"}, {"gmv": 1}]),
        ("cobalt", FIRST, 500, [{"gmv": 9, "category": "Toys"}]),
        (
            "amber",
            SECOND,
            200,
            [{"category": "Toys", "competitor": "A", "avg_price": "2.50"}],
        ),
        ("amber", THIRD, 200, []),
    ]
    run = run_competitor_job(
        make_vendor_responses(table, responses),
        warehouse,
        FIRST,
        FOURTH,
        pricing_table=PRICING_TABLE,
    )
    assert set(run.failed) == {THIRD, FOURTH}
    assert run.rows_loaded["vendor_raw_weekly"] == 4
    assert f"{FIRST} cobalt: 0 records" in caplog.text
    expected_totals = [(FIRST, "Toys", "amber", 5.0), (FIRST, "Toys", "birch", 0.0)]
    assert_rows(GMV_TABLE.read(warehouse), expected_totals)
    assert_rows(PRICING_TABLE.read(warehouse), [(SECOND, "A", 2.5)])


def test_missing_vendors_are_reported_and_unlisted_vendors_excluded(table, warehouse):
    records = [{"category": "Toys", "gmv": 5}]
    responses = [
        ("amber", FIRST, 200, records),
        ("odd", FIRST, 200, records),
        ("odd", SECOND, 200, records),
    ]
    warehouse.load(make_vendor_responses(table, responses), "landed", "vendors")
    expected_vendors = ["amber", "dune"]
    run = run_competitor_job(
        "landed.vendors", warehouse, vendors=expected_vendors, gmv_table="a.b"
    )
    assert run.missing == [(FIRST, "dune"), (SECOND, "amber"), (SECOND, "dune")]
    assert run.unlisted == [(FIRST, "odd"), (SECOND, "odd")] and set(run.failed) == {
        SECOND
    }
    assert_rows(warehouse.read("a", "b"), [(FIRST, "Toys", "amber", 5.0)])


def test_inferred_column_types_are_stable_across_weekly_appends(table, warehouse):
    responses = [
        (
            "amber",
            FIRST,
            200,
            [{"report_date": str(FIRST), "gmv": 5, "meta": {"Id": 1}}] * 2,
        ),
        (
            "amber",
            SECOND,
            200,
            [{"report_date": str(SECOND), "gmv": "lots", "meta": 2, "new": 3}],
        ),
    ]
    for week, duplicate_count in ((FIRST, 1), (SECOND, 0)):
        run = run_all_fields_job(
            make_vendor_responses(table, responses), warehouse, week
        )
        assert [delivery.duplicates_removed for delivery in run.deliveries] == [
            duplicate_count
        ]
    stored = warehouse.source(ALL_FIELDS_TABLE)
    assert_rows(
        stored.selectExpr(
            "report_date", "gmv", "to_json(meta)", "map_from_entries(other_fields)"
        ),
        [
            (FIRST, 5, '{"Id":1}', {}),
            (SECOND, None, "2", {"gmv": '"lots"', "new": "3"}),
        ],
    )


class FailingGmvWarehouse(Warehouse):
    def load(self, df, dataset, table, *args, **options):
        if table == GMV_TABLE.name:
            raise ConnectionError("stopped for the test")
        return super().load(df, dataset, table, *args, **options)


def test_backfill_resumes_after_failure_between_writes(table, warehouse):
    rows = [
        ("amber", week, str(week), "Toys", "A", 5.0) for week in (FIRST, SECOND, SECOND)
    ]
    reports = table("vendor_reports", rows)
    backfill = archive.Backfill("later", first=SECOND)
    archive.Backfill("earlier", last=FIRST).run(reports, warehouse)
    with pytest.raises(ConnectionError):
        backfill.run(reports, FailingGmvWarehouse(warehouse.spark, warehouse.root))
    first_week_totals = (FIRST, "amber", 1, 1, 5.0)
    assert_rows(
        archive.stored_totals(warehouse),
        [first_week_totals, (SECOND, "amber", 1, 0, 0.0)],
    )
    files_after_failure = list_data_files(warehouse.root)

    backfill.run(reports, warehouse)
    assert_rows(
        archive.stored_totals(warehouse),
        [first_week_totals, (SECOND, "amber", 1, 1, 5.0)],
    )
    files_after_resume = list_data_files(warehouse.root)
    backfill.run(reports, warehouse)
    assert files_after_failure < files_after_resume == list_data_files(warehouse.root)


def test_backfill_with_new_name_overwrites_existing_weeks(table, warehouse):
    for name, gmv in (("first", 5.0), ("corrected", 7.0)):
        reports = table(
            "vendor_reports", [("amber", FIRST, str(FIRST), "Toys", "A", gmv)]
        )
        archive.Backfill(name).run(reports, warehouse)
    assert_rows(archive.stored_totals(warehouse), [(FIRST, "amber", 1, 1, 7.0)])
    with pytest.raises(
        LoadNameError, match="first covered the weeks from the first to the last"
    ):
        archive.Backfill("first", first=SECOND).run(reports, warehouse)


def test_upsert_does_not_overwrite_newer_delivery(table, warehouse):
    newer = [("amber", SECOND, "2025-07-01", "Toys", "A", None, 2.0)]
    older = [("amber", FIRST, " 2025-07-01 08:00:00", "Toys ", "A", 9.0, 9.0)]
    invalid_key_rows = [
        ("amber", FIRST, "TBD", "Toys", "A"),
        ("amber", FIRST, "2025-07-01", None, "A"),
    ]
    for rows, row_count in (
        (newer + invalid_key_rows, 1),
        (older + invalid_key_rows, 0),
    ):
        assert (
            archive.upsert_restatements(table("vendor_reports", rows), warehouse)
            == row_count
        )
    latest = archive.LATEST_REPORTS_TABLE.read(warehouse)
    assert_rows(latest.select("week_ending", "gmv", "avg_price"), [(SECOND, None, 2.0)])
    reasons = archive.QUARANTINE_TABLE.read(warehouse).select("reason")
    assert_rows(reasons, [("unreadable_date",), ("no_category",)])


def test_restatements_with_duplicate_empty_and_null_values(table, warehouse):
    def make_row(week, competitor, *metrics, day="2025-07-01"):
        return "amber", week, day, "Toys", competitor, *metrics

    earlier = [
        make_row(FIRST, "A", 1.0),
        make_row(FIRST, " ", math.nan, 9.0),
        make_row(FIRST, "", -1.0),
    ]
    earlier += [
        make_row(FIRST, "A", day="2025-06-30"),
        make_row(FIRST, None),
        make_row(FIRST, "A", day=None),
    ]
    later = [make_row(SECOND, "A"), make_row(SECOND, "A", None, None, None, 0)]
    for rows, row_count in (
        ([], 0),
        (earlier * 2, 3),
        (later, 1),
        ([], 0),
        (earlier, 0),
    ):
        assert (
            archive.upsert_restatements(table("vendor_reports", rows), warehouse)
            == row_count
        )
    latest = archive.LATEST_REPORTS_TABLE.read(warehouse)
    assert_rows(
        latest.select("report_date", "competitor", *archive.REPORT_VERSION_COLUMNS),
        [
            (date(2025, 6, 30), "A", FIRST, None, None, None, None),
            (date(2025, 7, 1), "", FIRST, -1.0, None, None, None),
            (date(2025, 7, 1), "A", SECOND, None, None, None, 0),
        ],
    )
    reasons = archive.QUARANTINE_TABLE.read(warehouse).select("reason")
    assert_rows(reasons, [("no_competitor",), ("unreadable_date",)])


def test_inferred_raw_table_is_superset_of_declared_table(spark, sample_dir):
    declared = vendor_raw_weekly_load(spark, sample_dir)
    inferred = vendor_merge_inferred_schema(spark, sample_dir)
    extra_dtypes = {
        ("panel.info", "string"),
        ("other_fields", "array<struct<name:string,json:string>>"),
    }
    assert set(inferred.dtypes) == set(declared.dtypes) | extra_dtypes
    assert_rows(inferred.select(*declared.columns), declared)
