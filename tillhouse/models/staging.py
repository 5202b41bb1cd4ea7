"""Staging layer: business rules applied between Silver and Gold. Results are never materialised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.models.rules import LINE_DEDUP_COLUMNS
from tillhouse.operators.dedup import keep_first, date_desc, nulls_last
from tillhouse.operators.joins import lookup_join


def exclude_test_customers(customers: DataFrame) -> DataFrame:
    """Filter out test accounts."""
    return customers.filter(~col("is_test"))


def filter_real_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep orders placed by known, non-test customers."""
    headers = orders.select(
        "order_id", "customer_id", "order_date", "status", "order_amount"
    )
    return lookup_join(
        headers,
        exclude_test_customers(customers).select("customer_id"),
        "customer_id",
        "semi",
    )


def deduplicate_order_lines(order_items: DataFrame) -> DataFrame:
    """Deduplicate resubmitted order lines, keeping the smallest ``order_item_id``."""
    min_id = F.min("order_item_id").alias("order_item_id")
    return (
        order_items.groupBy(*LINE_DEDUP_COLUMNS)
        .agg(min_id)
        .select("order_item_id", *LINE_DEDUP_COLUMNS)
    )


def get_first_payments(payments: DataFrame) -> DataFrame:
    """Return each order's first payment. Later payments are gateway retries."""
    return keep_first(
        payments.drop("updated_at"), ["order_id"], ["paid_at", "payment_id"]
    )


def get_current_costs(supplier_prices: DataFrame) -> DataFrame:
    """Return each product's latest supplier price, breaking ties by lowest cost."""
    order_by = [
        nulls_last("effective_date"),
        date_desc("effective_date"),
        nulls_last("supplier_cost"),
        "supplier_cost",
        nulls_last("supplier_name"),
    ]
    return keep_first(supplier_prices, ["product_id"], order_by)
