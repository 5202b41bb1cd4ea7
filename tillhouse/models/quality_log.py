"""Data quality log: the number of rows affected by each cleaning rule in each nightly run.

Each run covers all batches up to its run date. Instead of reprocessing that history for every run,
each raw row is converted to dated deltas against a rule's count. A cumulative sum over the run
dates then gives every run's counts in a single pass.
"""

from collections.abc import Callable, Collection
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.models import silver
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.operators.joins import lookup_join


class Rule(Enum):
    """Logged cleaning rules, as (table name, description) pairs."""

    TEST_ACCOUNT = ("customers", "test accounts flagged")
    REPEATED_PRICE = ("supplier_price_list", "exact duplicate rows removed")
    UNKNOWN_PRODUCT = ("supplier_price_list", "rows for unknown products dropped")
    REPEATED_SPEND = ("marketing_spend", "exact duplicate rows removed")
    BLANK_SPEND = ("marketing_spend", "blank-spend rows dropped")


LOGGED_RULES_BY_TABLE = {
    "silver_customers": (Rule.TEST_ACCOUNT,),
    "silver_supplier_prices": (Rule.REPEATED_PRICE, Rule.UNKNOWN_PRODUCT),
    "silver_marketing_spend": (Rule.REPEATED_SPEND, Rule.BLANK_SPEND),
}


def _count_deltas(df: DataFrame, *deltas: tuple[Rule, str, Column | int]) -> DataFrame:
    """Emit one count delta per input row and (rule, date column, amount) tuple."""
    entries = [
        {
            "rule": rule.name,
            "run_date": col(date_column),
            "change": lit(amount).cast("int"),
        }
        for rule, date_column, amount in deltas
    ]
    return df.select(explode_rows(*entries))


def _deduplicate_by_first_ingest(df: DataFrame) -> DataFrame:
    """Return distinct rows, with their earliest ingest date as ``arrived``."""
    data_columns = [name for name in df.columns if name != "ingest_date"]
    return df.groupBy(*data_columns).agg(F.min("ingest_date").alias("arrived"))


def _zero_deltas(raw: DataFrame) -> DataFrame:
    """Emit rows without a delta so that every ingest date appears as a run date."""
    return raw.select(col("ingest_date").alias("run_date"))


def _customer_deltas(raw_customers: DataFrame) -> DataFrame:
    """Emit a +1 or -1 delta whenever a snapshot changes a customer's test account flag."""
    test_account_ids = (
        raw_customers.filter(silver.is_test_account()).select("customer_id").distinct()
    )
    history = lookup_join(raw_customers, test_account_ids, "customer_id", "semi")
    test_flag = coalesce(silver.is_test_account(), lit(False)).cast("int")
    # Deduplication bounds each window partition to one row per ingest date.
    customer_window = Window.partitionBy("customer_id").orderBy("ingest_date")
    flag_changes = silver.deduplicate_snapshots(history, "customer_id").select(
        "ingest_date",
        (test_flag - lag(test_flag, 1, 0).over(customer_window)).alias("flip"),
    )
    deltas = _count_deltas(
        flag_changes, (Rule.TEST_ACCOUNT, "ingest_date", col("flip"))
    )
    return union_by_name([deltas, _zero_deltas(raw_customers)])


def _price_deltas(raw_supplier_prices: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Emit deltas for duplicate prices and distinct prices whose product is not yet ingested."""
    product_dates = raw_products.groupBy("product_id").agg(
        F.min("ingest_date").alias("listed")
    )
    distinct = _deduplicate_by_first_ingest(
        silver.parse_supplier_prices(raw_supplier_prices)
    )
    matched_date = when(isnotnull("listed"), greatest("arrived", "listed"))
    raw_deltas = _count_deltas(
        raw_supplier_prices, (Rule.REPEATED_PRICE, "ingest_date", 1)
    )
    distinct_deltas = _count_deltas(
        lookup_join(distinct, product_dates, "product_id").withColumn(
            "known", matched_date
        ),
        (Rule.REPEATED_PRICE, "arrived", -1),
        (Rule.UNKNOWN_PRODUCT, "arrived", 1),
        (Rule.UNKNOWN_PRODUCT, "known", -1),
    )
    return union_by_name([raw_deltas, distinct_deltas, _zero_deltas(raw_products)])


def _spend_deltas(raw_marketing_spend: DataFrame) -> DataFrame:
    """Emit deltas for duplicate rows and blank spend, counting blanks after deduplication."""
    raw_deltas = _count_deltas(
        raw_marketing_spend, (Rule.REPEATED_SPEND, "ingest_date", 1)
    )
    distinct_deltas = _count_deltas(
        _deduplicate_by_first_ingest(silver.parse_marketing_spend(raw_marketing_spend)),
        (Rule.REPEATED_SPEND, "arrived", -1),
        (Rule.BLANK_SPEND, "arrived", isnull("spend_amount")),
    )
    return union_by_name([raw_deltas, distinct_deltas])


def build_quality_log(
    read_raw: Callable[[str], DataFrame],
    tables: Collection[str] = LOGGED_RULES_BY_TABLE,
) -> DataFrame:
    """Build one row per rule and raw ingest date for the Silver tables, including zero counts."""
    delta_builders = {
        "silver_customers": lambda: _customer_deltas(read_raw("raw_customers")),
        "silver_supplier_prices": lambda: _price_deltas(
            read_raw("raw_supplier_prices"), read_raw("raw_products")
        ),
        "silver_marketing_spend": lambda: _spend_deltas(
            read_raw("raw_marketing_spend")
        ),
    }
    rule_aggs = [
        {
            "table_name": rule.value[0],
            "rule": rule.value[1],
            "change": zero_if_null(
                F.sum(when(col("rule") == rule.name, col("change")))
            ),
        }
        for table in tables
        for rule in LOGGED_RULES_BY_TABLE[table]
    ]
    cumulative_window = Window.partitionBy("table_name", "rule").orderBy("run_date")
    return (
        union_by_name(delta_builders[table]() for table in tables)
        .filter(isnotnull("run_date"))
        .groupBy("run_date")
        .agg(explode_rows(*rule_aggs))
        .withColumn("rows_affected", F.sum("change").over(cumulative_window))
        .drop("change")
    )
