"""Schema definitions for all inputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)


def _make_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Tables in the shop's database. The first column is the primary key.
DATABASE_TABLES = {
    "raw_customers": _make_schema(
        customer_id=ID,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        signup_date=DATE,
        updated_at=TIME,
    ),
    "raw_products": _make_schema(
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        unit_price=PRICE,
        updated_at=TIME,
    ),
    "raw_orders": _make_schema(
        order_id=ID,
        customer_id=ID,
        order_date=DATE,
        status=TEXT,
        order_amount=AMOUNT,
        created_at=TIME,
        updated_at=TIME,
    ),
    "raw_order_items": _make_schema(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=IntegerType(),
        item_price=PRICE,
        created_at=TIME,
    ),
    "raw_payments": _make_schema(
        payment_id=ID,
        order_id=ID,
        amount=AMOUNT,
        method=TEXT,
        paid_at=TIME,
        updated_at=TIME,
    ),
}

# Foreign keys: each of these tables has a column named after each parent's primary key.
PARENT_TABLES = {
    "raw_orders": ("raw_customers",),
    "raw_order_items": ("raw_orders", "raw_products"),
    "raw_payments": ("raw_orders",),
}

# Maximum lengths of the database's text columns, in characters.
MAX_LENGTHS = {
    "customer_name": 100,
    "email": 150,
    "city": 60,
    "product_name": 120,
    "category": 60,
    "status": 20,
    "method": 20,
}

# These tables arrive as full nightly snapshots; the others are incremental.
SNAPSHOT_TABLES = ("raw_customers", "raw_products")

CSV_FEEDS = {
    "raw_supplier_prices": _make_schema(
        product_id=ID, supplier_name=TEXT, supplier_cost=TEXT, effective_date=TEXT
    ),
    "raw_marketing_spend": _make_schema(
        spend_date=TEXT, campaign=TEXT, channel=TEXT, clicks=TEXT, spend_amount=TEXT
    ),
}

CLICKSTREAM = "raw_clickstream"

# Schemas of the nightly loads: each source's columns plus the row's ingest date.
RAW_TABLES = {
    table: StructType([*schema, StructField("ingest_date", DATE)])
    for table, schema in (
        DATABASE_TABLES
        | CSV_FEEDS
        | {CLICKSTREAM: _make_schema(value=TEXT, file_name=TEXT)}
    ).items()
}

INPUT_SCHEMAS = RAW_TABLES | {
    "load_control": _make_schema(
        table_name=TEXT,
        source_schema=TEXT,
        load_type=TEXT,
        watermark_column=TEXT,
        last_loaded_at=TIME,
    ),
    "staged_orders": _make_schema(
        order_id=ID,
        customer_id=ID,
        order_date=TIME,
        status=TEXT,
        order_amount=DoubleType(),
        created_at=TIME,
        updated_at=TIME,
    ),
    "market_revenue": _make_schema(
        market_id=ID, sale_date=DATE, on_promotion=BooleanType(), revenue=AMOUNT
    ),
    "market_spend": _make_schema(
        market_id=ID, campaign_id=ID, spend_date=DATE, channel=TEXT, spend_amount=AMOUNT
    ),
}

# The fields of one clickstream line.
WEB_EVENT_SCHEMA = _make_schema(
    event_id=TEXT,
    session_id=TEXT,
    customer_id=ID,
    event_type=TEXT,
    event_ts=TEXT,
    product_id=ID,
    order_id=ID,
    device=TEXT,
    user_agent=TEXT,
    utm_source=TEXT,
)


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing from an input or has the wrong type."""


def id_column(table: str) -> str:
    """Return the name of a database table's primary key column."""
    return DATABASE_TABLES[table].names[0]


def silver_name(table: str) -> str:
    """Return the Silver table name for a database table or CSV feed."""
    return table.replace("raw_", "silver_", 1)


def bronze_name(source_table: str) -> str:
    """Return the Bronze table name for a source table, such as ``raw_orders`` for ``orders``."""
    raw_table = f"raw_{source_table.lower()}"
    return raw_table if raw_table in DATABASE_TABLES else source_table


def raw_name(table: str) -> str:
    """Return the name of the database table or CSV feed that a Silver table is built from."""
    return table.replace("silver_", "raw_", 1)


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return _make_schema(**dict.fromkeys(schema.names, TEXT))


def require_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Validate that every expected column exists with the right type. Extra columns are allowed."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {expected_type}"
        for column in expected
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
