import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from tallymill.operators import cleaning
from tallymill.operators.rfm import rfm_measures
from tallymill.sources.tables import read_table
from tests.compare import assert_rows


def test_normalises_column_names_and_removes_duplicates(table):
    rows = [(1, 10, 5.0), (2, 45, 2.5), (1, 10, 5.0)]
    raw_df = table("a int, b int, c double", rows).toDF(
        "Customer ID", "A.B", " Deal Value "
    )
    cleaned_df = cleaning.clean_table(raw_df)
    assert cleaned_df.columns == ["customer_id", "a.b", "deal_value"]
    assert_rows(cleaned_df, rows[:2])


def test_resolves_column_names_with_special_characters(table):
    raw_df = table("a string, b double", [(" 2025-01-01", math.nan)]).toDF(
        "Sent.At", "Net `Sum`"
    )
    cleaned_df = cleaning.add_date_parts(cleaning.clean_table(raw_df), "sent.at")
    assert cleaned_df.columns[:3] == ["sent.at", "net_`sum`", "sent.at_year"]
    assert cleaned_df.first()[:3] == (datetime(2025, 1, 1), None, 2025)


def test_rejects_column_name_collisions_after_normalisation(table):
    with pytest.raises(cleaning.SchemaError, match="avg_price"):
        cleaning.clean_table(table("a int, b int").toDF("Avg Price", "avg_price"))


def test_normalises_whitespace_and_nan_but_preserves_case_and_empty_strings(table):
    rows = [
        ("x", None),
        (" x\t", math.nan),
        ("x", math.inf),
        ("X",),
        (" ",),
        (None,),
        (None,),
    ]
    cleaned_df = cleaning.clean_table(table("name string, value double", rows))
    assert_rows(cleaned_df, [("x", None), ("X", None), ("", None), (None, None)])


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    reports = read_table(spark, awkward_dir, "vendor_reports")
    cleaned_df = cleaning.clean_table(reports)
    assert_rows(cleaning.clean_table(cleaned_df), cleaned_df)
    assert_rows(cleaning.clean_table(reports.repartition(7)), cleaned_df)


def test_deduplication_ignores_map_key_order(spark):
    df = spark.sql(
        "VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)), (NULL), (NULL)"
    )
    assert_rows(cleaning.deduplicate_rows(df), [({"a": 1, "b": 2},), (None,)])


@pytest.mark.parametrize(
    "nested",
    [
        "array({})",
        "named_struct('m', {})",
        "map('k', array({}))",
        "to_variant_object({})",
    ],
)
def test_deduplicates_nested_maps_and_variants(spark, nested):
    maps = ["map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", "map('a', 2, 'b', 1)"]
    values = ", ".join([*map(nested.format, maps), "NULL", "NULL"])
    df = spark.sql(f"SELECT ' x' AS row, explode(array({values})) AS key")
    cleaned_df = cleaning.clean_table(df)
    assert (
        cleaned_df.dtypes == df.dtypes
        and [record.row for record in cleaned_df.collect()] == ["x"] * 3
    )


def test_iso_strings_parse_to_utc_with_local_date_parts(table):
    cases = {
        "2025-01-01T02:00:00.5+05:30": (
            datetime(2024, 12, 31, 20, 30, 0, 500_000),
            2025,
        ),
        "2024-12-31 23:30-00:45": (datetime(2025, 1, 1, 0, 15), 2024),
        " 2025-03-09T02:30:00.1234569Z": (
            datetime(2025, 3, 9, 2, 30, 0, 123_456),
            2025,
        ),
        "2025-03-09": (datetime(2025, 3, 9), 2025),
    }
    for suffix in (
        "T10",
        "T24:00",
        "T10:00:60",
        "T10:00.5",
        "Z",
        "T10:00+05:60",
        "T10:00+0530",
    ):
        cases[f"2025-03-09{suffix}"] = (None, None)
    parsed_df = cleaning.add_date_parts(
        table("at string", zip(cases)), "at", strict=False
    )
    assert parsed_df.select("at", "at_year").collect() == list(cases.values())


def test_rfm_parses_iso_dates_and_rejects_other_strings(table):
    def compute_rfm(*date_strings):
        schema = "customer_id int, transaction_date string, amount double"
        return rfm_measures(
            table(schema, [(1, text, 5.0) for text in date_strings]), date(2025, 6, 30)
        )

    assert_rows(
        compute_rfm("2025-06-01T10:00:00", "2025-05-01", None), [(1, 28, 2, 15.0)]
    )
    with pytest.raises(
        PySparkException, match="Unreadable date in transaction_date: soon"
    ):
        compute_rfm("2025-06-01", "soon").collect()


def test_date_parts_use_iso_week_and_calendar_year(table):
    rows = [("2024-03-15",), ("2021-01-01",), ("2024-12-30 23:59:59",), ("2025-02-30",)]
    parsed_df = cleaning.add_date_parts(table("day string", rows), "day", strict=False)
    assert (
        parsed_df.columns
        == "day day_year day_month day_quarter day_week day_weekday".split()
    )
    expected = [
        (datetime(2024, 3, 15), 2024, 3, 1, 11, "Friday"),
        (datetime(2021, 1, 1), 2021, 1, 1, 53, "Friday"),
        (datetime(2024, 12, 30, 23, 59, 59), 2024, 12, 4, 1, "Monday"),
        (None,) * 6,
    ]
    assert_rows(parsed_df, expected)


def test_date_parsing_is_strict_by_default_and_reports_invalid_value(table):
    valid_df = cleaning.add_date_parts(table("day string", [("2024-03-15",)]), "day")
    assert valid_df.first().day_year == 2024
    with pytest.raises(PySparkException, match="Unreadable date in day: TBD"):
        cleaning.add_date_parts(table("day string", [("TBD",)]), "day").collect()


@pytest.mark.parametrize(
    "kind, value, expected",
    [
        ("date", date(2025, 3, 9), datetime(2025, 3, 9)),
        (
            "timestamp",
            datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
            datetime(2025, 3, 9, 2, 30),
        ),
        ("string", " 03/09/2025 02:30", datetime(2025, 3, 9, 2, 30)),
    ],
)
def test_parses_dates_timestamps_and_custom_formats(table, kind, value, expected):
    df = table(f"day {kind}", [(value,)])
    assert_rows(
        cleaning.parse_timestamps(df, "day", formats=["MM/dd/yyyy HH:mm"]),
        [(expected,)],
    )


def test_fills_missing_values_and_adds_constant_columns(table):
    df = table("value double, name string", [(math.nan, None), (2.0, "")])
    filled_df = cleaning.fill_missing(df, {"value": 0.0, "name": "?"})
    load_date = date(2025, 1, 1)
    assert_rows(
        cleaning.add_constant_columns(filled_df, loaded=load_date),
        [(0.0, "?", load_date), (2.0, "", load_date)],
    )


def test_unions_feeds_by_normalised_name_without_data_loss(table):
    first_df = table("GMV bigint, code bigint", [(1, 7)])
    second_df = table("code string, gmv double, visits int", [("n/a", 1.5, 3)])
    combined_df = cleaning.union_feeds([first_df, second_df])
    assert combined_df.dtypes == [
        ("gmv", "double"),
        ("code", "string"),
        ("visits", "int"),
    ]
    assert_rows(combined_df, [(1.0, "7", None), (1.5, "n/a", 3)])
    with pytest.raises(ValueError, match="no feed"):
        cleaning.union_feeds([])
