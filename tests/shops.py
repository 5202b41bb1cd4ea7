"""Small shop datasets for tests. All names, addresses and malformed lines are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import INPUT_SCHEMAS

INGEST_DATES = [
    date(2026, 8, 31),
    date(2026, 9, 1),
    date(2026, 9, 3),
    date(2026, 9, 4),
    date(2026, 9, 6),
]
EMPTY_BATCH_DATE = date(2026, 9, 4)

CITIES = [
    *["Pune", " pune\t", "\x0bPUNE", "bangalore", "Bengaluru"],
    *["Bombay", "", "Pune\xa0", "Délhi"],
]
CATEGORIES = [
    "Fashion",
    "fashion ",
    " FASHION",
    "home  and kitchen",
    "Books",
    "garden",
    "",
]
STATUSES = [
    "Delivered",
    "delivered",
    " PLACED",
    "Shipped\n",
    "Returned",
    "canceled",
    "lost",
]
METHODS = ["upi", "Net  Banking", "netbanking", "COD", ""]
CHANNELS = ["Email", "google  ads", "SEO ", "radio", None]
AMOUNTS = [
    *[
        "845.10",
        "Rs. 845.1",
        "INR 1,845.105/-",
        "₹-0.005",
        "12.",
        "1,,2",
        "9999999999.994",
    ],
    *["9999999999.995", "1" * 45, "", "on request", None],
]
DATES = [
    *[
        "2026-03-09",
        "09/03/2026",
        "09-MAR-2026",
        "01-jul-2026",
        "2026-08-30",
        "2031-01-01",
    ],
    *[
        "2026-02-30",
        " 2026-03-09",
        "2026-03-09\n",
        "2026-3-9",
        "09-March-2026",
        "soon",
        "",
        None,
    ],
]
NAMES = [
    "Alba",
    "alba",
    ' Ünal, "& Co" ',
    "two\nlines",
    "a\r\nb\\",
    "#1 😀",
    "￮",
    "",
    None,
]
MALFORMED_LINES = [
    *["", " ", "null", "[1]", '"text"', "<html>502</html>", "{}", '{"event_id":null}'],
    *[
        '{"EVENT_ID":"e1"}',
        '{"nested":{"event_id":"e1"}}',
        '{"event_id":"e1","device":"mob',
    ],
    *['{"event_id":"e1","customer_id":4', r'{"event_id":"e1","device":"x\q}'],
    r'{"event_id":"e1","device":"x\q,"session_id":"s"}',
]
EVENT_TYPES = [
    *[
        "page_view",
        "product_view",
        "product_view",
        " Product_View",
        "add_to_cart",
        "ADD_TO_CART",
    ],
    *["checkout", "purchase", "purchase\t", "wish  list", None],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2026-08-30T10:00:00Z",
        "2026-08-30T10:00:00.000+05:30",
        "2026-08-30T10:00:00.000-0330",
    ],
    *[
        "2026-08-30T10:00:00.000+05",
        "2026-02-30T10:00:00.000Z",
        "1788000000",
        "9" * 25,
        -5,
    ],
    *["253402300800000", "1788000000000\n", "just now", "", None],
]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_click_event(
    ingest_date: date, event_id: object, session_id: object = "s", **fields: object
) -> tuple:
    """Build a raw clickstream row."""
    return (
        json.dumps({"event_id": event_id, "session_id": session_id, **fields}),
        "f.jsonl",
        ingest_date,
    )


def write_extracts(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet extract for each input table. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


class _RandomValueGenerator(random.Random):
    """Generates low-cardinality values so that ties and boundary cases are common."""

    def key(self, max_id: int) -> int:
        """Return a skewed random ID, using the hot key 1 about a third of the time."""
        return 1 if self.random() < 1 / 3 else self.randint(0, max_id)

    def own_id(self, max_id: int) -> int | None:
        return None if self.random() < 0.04 else self.key(max_id)

    def money(self) -> Decimal:
        return Decimal(
            self.choice(["0.00", "10.00", "10.00", "20.00", "-5.50", "99999999.99"])
        )

    def moment(self) -> datetime:
        days = self.choice([0, 1, 7, 8, 9, 10])
        minutes = self.choice([0, 0, 30, 60, 61, 120])
        return parse_utc("2026-08-24T19:30:00") + timedelta(days=days, minutes=minutes)

    def day(self) -> date:
        dates = [
            "1900-01-01",
            "2016-05-05",
            "2025-08-31",
            "2026-06-01",
            "2026-08-30",
            "2026-08-31",
        ]
        return date.fromisoformat(self.choice([*dates, "2026-09-01", "2026-03-09"]))

    def night(self, include_empty_batch: bool = True) -> date:
        return self.choice(
            [
                ingest_date
                for ingest_date in INGEST_DATES
                if include_empty_batch or ingest_date != EMPTY_BATCH_DATE
            ]
        )

    def email(self) -> str:
        domains = ["Mail.Example "] * 8
        domains += ["shop-test.example", "Shop-Test.example ", "shop-test.ex"]
        return f"user{self.randint(0, 9)}@{self.choice(domains)}"

    def event_time(self) -> object:
        timestamp = self.moment() + timedelta(
            milliseconds=self.choice([0, 0, 0, 1, 999])
        )
        millis = round(timestamp.timestamp() * 1000)
        iso = timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        return self.choice(
            [iso] * 5 + [millis, str(millis), self.choice(EDGE_CASE_TIMESTAMPS)]
        )

    def line(self) -> str:
        if self.random() < 0.05:
            return self.choice(MALFORMED_LINES)
        session_id = self.key(150)
        customer_id = self.key(20) if self.random() < 0.01 else session_id % 21
        is_bot = session_id != 1 and self.random() < 0.02
        fields = {
            "event_id": self.choice([f"e{self.randint(0, 1500)}"] * 9 + ["e1", 17]),
            "session_id": self.choice(
                [f"s{session_id}"] * 20 + [f"s{session_id} ", " ", "", None, 5]
            ),
            "customer_id": self.choice([customer_id] * 5 + [None, "3", 2**63, 1.5]),
            "event_type": self.choice(EVENT_TYPES),
            "event_ts": self.event_time(),
            "product_id": self.choice([self.key(14)] * 6 + [None, "1"]),
            "order_id": self.choice([self.key(90), None]),
            "device": self.choice(["mobile", "Mobile", "désktop", None, None, None]),
            "user_agent": self.choice(
                ["CuBOT X", "Python-Requests"] if is_bot else ["Böt", None]
            ),
            "utm_source": self.choice(
                ["email", "Google_Ads", "_seo", "direct", "", None]
            ),
        }
        return json.dumps(
            {name: value for name, value in fields.items() if self.random() > 0.02}
        )


def generate_edge_case_shop(seed: int) -> dict[str, list[tuple]]:
    """Generate random edge-case rows that respect the sources' NOT NULL constraints."""
    rng = _RandomValueGenerator(seed)
    choice = rng.choice
    random_key = rng.key
    random_nullable_id = rng.own_id
    random_amount = rng.money
    random_timestamp = rng.moment
    random_ingest_date = rng.night

    def generate_with_duplicates(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def random_staged_timestamp() -> datetime | None:
        start = choice(
            [
                random_timestamp(),
                parse_utc("1969-12-31T23:59:58"),
                parse_utc("2026-08-31T23:59:59"),
            ]
        )
        return maybe_null(start + timedelta(microseconds=choice([0, 499_999, 500_000])))

    def make_customer() -> tuple:
        name = choice(NAMES) or ""
        return (
            random_nullable_id(18),
            name,
            rng.email(),
            choice(CITIES),
            rng.day(),
            random_timestamp(),
            random_ingest_date(),
        )

    def make_product() -> tuple:
        name = choice([" A\t b ", "A b", "\xa0é"])
        return (
            random_nullable_id(12),
            name,
            choice(CATEGORIES),
            random_amount(),
            random_timestamp(),
            random_ingest_date(),
        )

    def make_order() -> tuple:
        header = (
            random_nullable_id(85),
            random_key(20),
            rng.day(),
            choice(STATUSES),
            random_amount(),
        )
        return (
            *header,
            random_timestamp(),
            random_timestamp(),
            random_ingest_date(False),
        )

    def make_order_item() -> tuple:
        return (
            random_nullable_id(900),
            random_key(90),
            random_key(14),
            choice([1, 1, 2, 0]),
            random_amount(),
            random_timestamp(),
            random_ingest_date(False),
        )

    def make_payment() -> tuple:
        return (
            random_nullable_id(160),
            random_key(90),
            random_amount(),
            choice(METHODS),
            random_timestamp(),
            random_timestamp(),
            random_ingest_date(False),
        )

    def make_supplier_price() -> tuple:
        return (
            random_nullable_id(14),
            choice(NAMES),
            choice(AMOUNTS),
            choice(DATES),
            random_ingest_date(),
        )

    def make_marketing_spend() -> tuple:
        clicks = choice(["1,204", "87 clicks", "87.9", "-3", "", "9" * 20, None])
        return (
            choice(DATES),
            choice(NAMES),
            choice(CHANNELS),
            clicks,
            choice(AMOUNTS),
            random_ingest_date(),
        )

    def make_staged_order() -> tuple:
        amount = choice(
            [
                1.005,
                -2.675,
                0.1 + 0.2,
                9999999999.995,
                1e300,
                float("nan"),
                float("inf"),
            ]
        )
        status = choice(["Placed", "😀" * 20, "x" * 21])
        order_id = maybe_null(rng.randint(1000, 1400))
        header = (
            order_id,
            maybe_null(random_key(25)),
            random_staged_timestamp(),
            maybe_null(status),
            maybe_null(amount),
        )
        return *header, random_staged_timestamp(), random_staged_timestamp()

    watermark = parse_utc("2026-09-01T19:30:00")
    file_names = ["a.jsonl", "A.jsonl", "007", "x y+z%20=.jsonl"]
    return {
        "raw_customers": generate_with_duplicates(110, make_customer),
        "raw_products": generate_with_duplicates(60, make_product),
        "raw_orders": generate_with_duplicates(300, make_order),
        "raw_order_items": generate_with_duplicates(1100, make_order_item),
        "raw_payments": generate_with_duplicates(300, make_payment),
        "raw_supplier_prices": generate_with_duplicates(250, make_supplier_price),
        "raw_marketing_spend": generate_with_duplicates(250, make_marketing_spend),
        "raw_clickstream": generate_with_duplicates(
            1800, lambda: (rng.line(), choice(file_names), random_ingest_date())
        ),
        "staged_orders": generate_with_duplicates(150, make_staged_order),
        "load_control": [
            ("raw_customers", "shop", "full", None, parse_utc("2026-09-06T19:30:00")),
            ("raw_products", "shop", "incremental", "unit_price", watermark),
            ("raw_orders", "shop", "incremental", "updated_at", watermark),
            (
                "raw_order_items",
                "shop",
                "incremental",
                "created_at",
                parse_utc("2027-01-01T00:00:00"),
            ),
            (
                "raw_payments",
                "shop",
                "incremental",
                "paid_at",
                parse_utc("1900-01-01T00:00:00"),
            ),
            ("raw_clickstream", "shop", "full", None, watermark),
            ("Raw_Orders", "shop", "FULL", None, watermark),
        ],
    }
