"""Small synthetic raw tables that cover many edge cases.

The data is skewed, with a third of the rows belonging to one customer. It includes ties,
duplicates, nulls, values on day, tier and DST boundaries, and deliberately malformed JSON bodies.
"""

import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS
from tallymill.stages import DEAL_STAGES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
CUSTOMER_IDS = [2**53 + 1, -7, 0, *range(10**10, 10**10 + 57)]
VENDORS = ["amber", "birch", "cobalt", "Zinc"]
PADDING = ["", "", "", "", "", " ", "\t", "\r\n", "\xa0", "\u3000", "\x1f", "\x85"]
MONEY_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -20.5,
    49.0,
    49.0,
    49.0,
    0.1,
    0.2,
    1234567.89,
]
BAD_DATES = [None, "", "TBD", "2025-02-30", "2025-1-5"]
BAD_DATES += ["2025-01-05T10:00:00", "2025-01-05 24:00:00"]
EDGE_CASE_DATES = [
    date.fromisoformat(day)
    for day in (
        "1969-12-31 2024-06-30 2024-07-01 2024-11-03 2024-12-30 2024-12-31 2025-01-01 2025-03-09 "
        "2025-03-31 2025-04-01 2025-05-01 2025-05-31 2025-06-29 2025-06-30 2025-07-01 2025-07-09"
    ).split()
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html>",
    "{}",
    '{"KEY": null}',
    '{"KEY": []}',
    '{"KEY": {"gmv": 1}}',
    '{"KEY": "[{}]"}',
    '{"KEY": [{}, {"gmv": 1}, {"gmv"',
    '{"KEY": [{}]} trailing',
    '{"KEY": [{}]}}',
    '{"KEY": [{}]}{"KEY": [{}]}',
    '{"KEY": [{}]}, "more": 1',
    "{'KEY': [{}]}",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables to ``data_dir`` as Parquet. Tables not in ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_arrow_table(schema_or_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema or raw table name, padding short rows with nulls."""
    columns = [
        column.split()
        for column in SCHEMAS.get(schema_or_name, schema_or_name).split(",")
    ]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class EdgeCaseGenerator(random.Random):
    """Seeded random generator of edge-case rows."""

    def tables(self) -> dict[str, list[tuple]]:
        """Generate rows for every raw table."""
        return {
            "customer_accounts": self.repeated(self.account, 110),
            "customer_logins": self.repeated(self.login, 700),
            "customer_transactions": self.repeated(self.transaction, 300),
            "account_cancellations": self.repeated(self.cancellation, 30),
            "sales_events": self.repeated(self.event, 1200),
            "vendor_reports": self.repeated(self.report, 2500),
            "sales_payloads": [
                self.sales_response(payload_id) for payload_id in range(90)
            ],
            "vendor_payloads": [
                self.vendor_response(payload_id) for payload_id in range(90)
            ],
        }

    def repeated(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def padded(self, text: str | None) -> str | None:
        return text and self.choice(PADDING) + text + self.choice(PADDING)

    def customer(self) -> int:
        return CUSTOMER_IDS[0] if self.random() < 1 / 3 else self.choice(CUSTOMER_IDS)

    def money(self) -> float | None:
        return (
            self.choice(MONEY_VALUES)
            if self.random() < 0.5
            else self.randrange(10**5) / 100
        )

    def day(self) -> date:
        random_day = date(2024, 7, 1) + timedelta(self.randrange(365))
        return self.choice(EDGE_CASE_DATES) if self.random() < 0.3 else random_day

    def moment(self) -> datetime:
        time_of_day = self.choice(
            [time(0), time(1, 30), time(2, 30), time(6), time(23, 59, 59)]
        )
        return datetime.combine(self.day(), time_of_day)

    def date_text(self, timestamp: datetime) -> str | None:
        text = str(timestamp).removesuffix(self.choice([" 00:00:00", ""]))
        return self.padded(self.choice(BAD_DATES) if self.random() < 0.06 else text)

    def arrival(self, event_time: datetime) -> datetime:
        delay_hours = self.choice(
            [-50, 0, 1, 1, 5, 24, 30, 100, 168, 169, 191, 192, 198, 3000]
        )
        arrival_time = event_time + timedelta(
            hours=delay_hours, microseconds=self.choice([0, 0, 0, -1, 120_000])
        )
        return min(
            max(arrival_time, datetime(2024, 7, 1)), datetime(2025, 7, 1, 6)
        ).replace(tzinfo=UTC)

    def stage(self) -> str | None:
        return self.padded(
            self.choice([*DEAL_STAGES * 3, "On Hold", "closed won", "", None])
        )

    def account(self) -> tuple:
        return (
            self.customer(),
            self.choice(
                [None, "", "007", 'The "A\\B"\nCompany', "株式会社", " Acme", "Acme"]
            ),
            self.choice([None, "", "team", "TEAM", "premier"]),
            self.money(),
            self.padded(self.choice([None, "", "Enterprise", "Mid-Market"])),
            self.choice([None, "", "queue", "queue", " queue", "kim"]),
            self.choice([True, True, True, False, None]),
        )

    def login(self) -> tuple:
        day = self.day()
        arrival_time = self.arrival(datetime.combine(day, time(0)))
        return self.maybe(self.customer()), self.maybe(day), arrival_time

    def transaction(self) -> tuple:
        if self.random() < 0.01:
            return self.randrange(250), 99, None, self.money()
        transaction_id = self.randrange(250)
        customer_id = self.maybe(self.customer())
        return transaction_id, customer_id, self.maybe(self.day()), self.money()

    def cancellation(self) -> tuple:
        return self.choice(CUSTOMER_IDS), self.maybe(self.day())

    def event(self) -> tuple:
        event_time = self.moment()
        customer_id = self.maybe(self.customer())
        return (
            customer_id,
            self.stage(),
            self.date_text(event_time),
            self.money(),
            self.arrival(event_time),
        )

    def report(self) -> tuple:
        week = date(2024, 11, 17) + timedelta(
            weeks=self.choice([*range(12), 13, 14, 20])
        )
        report_time = datetime.combine(week, time(0)) - timedelta(
            self.choice([0, 0, 7, 14])
        )
        return (
            self.choice(VENDORS) + self.choice(["", "", "\t"]),
            week,
            self.date_text(report_time),
            self.padded(
                self.choice(["Toys"] * 12 + ["Books"] * 4 + ["toys", "", None])
            ),
            self.padded(self.choice([*"ABCDEFb", "Ünï", "\U0001f600", "Ａ", "", None])),
            self.money(),
            self.money(),
            self.choice([None, 0, -5, 10, 2500]),
            self.choice([None, 0, 7]),
        )

    def sales_response(self, payload_id: int) -> tuple:
        day = date(2025, 7, self.choice([1, 1, 1, 2, 3, 4]) if payload_id > 3 else 5)
        fields = "customer_id stage_name event_date deal_value".split()[
            : 3 if day.day == 2 else 4
        ]
        rows = self.repeated(self.event, self.randrange(12))
        rows = [(*row[:3], None) for row in rows] if day.day == 3 else rows
        return (
            payload_id,
            day,
            self.fetched(),
            self.status(),
            self.body(payload_id, "records", fields, rows),
        )

    def vendor_response(self, payload_id: int) -> tuple:
        week = date(2025, 7, self.choice([6, 13, 20]) if payload_id > 3 else 27)
        missing_field = {13: "gmv", 20: "avg_price"}.get(week.day)
        schema_fields = (
            "report_date category competitor gmv avg_price traffic inventory".split()
        )
        fields = [
            "Panel.Info" if name == missing_field else name for name in schema_fields
        ]
        rows = [row[2:] for row in self.repeated(self.report, self.randrange(12))]
        body = self.body(payload_id, "data", fields, rows)
        return (
            payload_id,
            self.choice(VENDORS),
            week,
            self.fetched(),
            self.status(),
            body,
        )

    def fetched(self) -> datetime:
        return datetime(2025, 8, self.randint(1, 9), tzinfo=UTC)

    def status(self) -> int | None:
        return self.choice([200] * 30 + [None, 199, 399, 400, 500])

    def body(
        self, payload_id: int, key: str, fields: list[str], rows: list[tuple]
    ) -> str | None:
        if payload_id < 2 * len(MALFORMED_BODIES):
            malformed_body = MALFORMED_BODIES[payload_id // 2]
            return malformed_body and malformed_body.replace("KEY", key)
        records = [
            dict(zip(map(self.spelling, fields), map(self.as_sent, row)))
            for row in rows
        ]
        if self.random() < 0.2:
            records.insert(1, self.choice([None, 5, "text", [{}], {}]))
        return json.dumps({"page": 1, key: records}, indent=self.choice([None, 2]))

    def spelling(self, name: str) -> str:
        return self.choice(
            [name, name, name, name.upper(), f" {name.replace('_', ' ').title()} "]
        )

    def as_sent(self, value):
        if isinstance(value, float) and not math.isfinite(value):
            return str(value)
        if self.random() < 0.06:
            return self.choice(
                [True, 12.5, 12.0, "12.0", "1e3", "n/a", [1], {"a": 1}, 1e-7]
            )
        return (
            str(value)
            if isinstance(value, int | float) and self.random() < 0.2
            else value
        )
