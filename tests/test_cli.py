"""The command line, from the sources to the exit status. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from tests.shops import INGEST_DATES, parse_utc
from tillhouse.audit.history import source_freshness
from tillhouse.catalog import discover_entry_points
from tillhouse.cli import build_parser
from tillhouse.sources.control import NEVER_LOADED

INGEST_DATE = INGEST_DATES[-1]
MORNING = parse_utc(f"{INGEST_DATE}T10:00")
PRICE = Decimal(5)

CONTROL_ROWS = [
    ("raw_customers", "shop", "full", None, NEVER_LOADED),
    ("raw_products", "shop", "full", None, NEVER_LOADED),
    ("raw_orders", "shop", "incremental", "updated_at", NEVER_LOADED),
    ("raw_order_items", "shop", "incremental", "created_at", NEVER_LOADED),
]


def make_single_sale(status, updated_at=MORNING):
    return {
        "raw_customers": (1, "A", "a@mail.example", "Pune", INGEST_DATE, MORNING),
        "raw_products": (1, "P", "Books", PRICE, MORNING),
        "raw_orders": (1, 1, INGEST_DATE, status, PRICE, MORNING, updated_at),
        "raw_order_items": (1, 1, 1, 1, PRICE, MORNING),
    }


def test_every_entry_point_is_a_documented_command():
    usage = build_parser().format_help()
    assert all(
        name in usage and job.__doc__ for name, job in discover_entry_points().items()
    )
