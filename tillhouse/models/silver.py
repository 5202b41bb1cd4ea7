"""Silver layer: cleaned, conformed and deduplicated database tables and sheets, at source grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lower, trim, when

from tillhouse.functions.numbers import MONEY_TYPE, amount_in, count_in
from tillhouse.functions.text import normalise_whitespace
from tillhouse.functions.times import ISO_DATE, day, read_date, utc_date
from tillhouse.models import rules
from tillhouse.operators.dedup import keep_first, date_desc, timestamp_desc
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import SNAPSHOT_TABLES, id_column


def get_current_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the current raw row for each id across all batches of a database table.

    This is equivalent to applying the batches in order, so a backlog takes a single pass.
    """
    if table in SNAPSHOT_TABLES:
        # Use the latest full snapshot containing each id, so ids missing from later ones are kept.
        precedence = [date_desc("ingest_date"), timestamp_desc("updated_at")]
    elif table == "raw_order_items":
        # Order lines are immutable.
        precedence = ["ingest_date"]
    else:
        precedence = [timestamp_desc("updated_at"), "ingest_date"]
    key = id_column(table)
    return keep_first(raw.filter(isnotnull(key)), [key], precedence).drop("ingest_date")


def deduplicate_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    """Keep the latest raw row per key and ingest date, as each nightly load would."""
    valid_rows = snapshots.filter(isnotnull(key))
    return keep_first(valid_rows, [key, "ingest_date"], [timestamp_desc("updated_at")])


def _clean_email() -> Column:
    return lower(trim("email"))


def is_test_account(suffix: str = rules.TEST_EMAIL_SUFFIX) -> Column:
    """Check whether a raw customer's email belongs to the QA test domain."""
    return _clean_email().endswith(suffix)


def customers(
    raw_customers: DataFrame, test_suffix: str = rules.TEST_EMAIL_SUFFIX
) -> DataFrame:
    """Return one row per customer. Test accounts are flagged here and filtered out in staging."""
    return get_current_rows(raw_customers, "raw_customers").withColumns(
        {
            "email": _clean_email(),
            "city": rules.CITIES.conform("city"),
            "is_test": is_test_account(test_suffix),
        }
    )


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Return one row per product, with a whitespace-normalised name and a conformed category."""
    return get_current_rows(raw_products, "raw_products").withColumns(
        {
            "product_name": normalise_whitespace("product_name"),
            "category": rules.CATEGORIES.conform("category"),
        }
    )


def orders(raw_orders: DataFrame) -> DataFrame:
    """Return each order's latest version, replacing placeholder dates with the creation date."""
    is_placeholder = col("order_date") == day(rules.PLACEHOLDER_DATE)
    order_date = when(is_placeholder, utc_date("created_at")).otherwise(
        col("order_date")
    )
    return get_current_rows(raw_orders, "raw_orders").withColumns(
        {"order_date": order_date, "status": rules.STATUSES.conform("status")}
    )


def payments(raw_payments: DataFrame) -> DataFrame:
    """Return each payment's latest version. Gateway retries have distinct ids and are kept."""
    latest_payments = get_current_rows(raw_payments, "raw_payments")
    return latest_payments.withColumn("method", rules.PAYMENT_METHODS.conform("method"))


def order_items(raw_order_items: DataFrame) -> DataFrame:
    """Return each order line as first ingested. Resubmissions have distinct ids and are kept."""
    order_lines = get_current_rows(raw_order_items, "raw_order_items")
    return order_lines.withColumn("item_price", col("item_price").cast(MONEY_TYPE))


def parse_price_columns() -> dict[str, Column]:
    """Return expressions that parse the price lists' amount and date strings."""
    return {
        "supplier_cost": amount_in("supplier_cost"),
        "effective_date": read_date(col("effective_date")),
    }


def parse_supplier_prices(raw_supplier_prices: DataFrame) -> DataFrame:
    """Parse the cost and effective date of every price list row."""
    return raw_supplier_prices.withColumns(parse_price_columns())


def clean_supplier_prices(
    raw_supplier_prices: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the price history of the products in ``catalog``, deduplicated on parsed values."""
    distinct = parse_supplier_prices(raw_supplier_prices).drop("ingest_date").distinct()
    return lookup_join(distinct, catalog.select("product_id"), "product_id", "semi")


def parse_spend_columns() -> dict[str, Column]:
    """Return expressions that parse the marketing sheet's numeric and date strings."""
    return {
        "spend_date": read_date(trim("spend_date"), ISO_DATE),
        "clicks": count_in("clicks"),
        "spend_amount": amount_in("spend_amount"),
    }


def parse_marketing_spend(raw_marketing_spend: DataFrame) -> DataFrame:
    """Parse every marketing sheet row into typed columns and conform its channel."""
    channel = rules.CHANNELS.conform("channel")
    return raw_marketing_spend.withColumns(
        {**parse_spend_columns(), "channel": channel}
    )


def marketing_spend(raw_marketing_spend: DataFrame) -> DataFrame:
    """Deduplicate the marketing sheet and drop blank spend. Credits are kept as negative spend."""
    distinct = parse_marketing_spend(raw_marketing_spend).drop("ingest_date").distinct()
    return distinct.filter(isnotnull("spend_amount"))
