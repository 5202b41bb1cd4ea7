"""Gold layer: a star schema of two facts and three dimensions, with data quality expectations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_format,
    dayname,
    dayofweek,
    explode,
    isnotnull,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    sequence,
    trunc,
    year,
)

from tillhouse.functions.times import day, utc_date, utc_midnight, year_month
from tillhouse.models.clickstream import flag_unknown_products, has_bot_agent
from tillhouse.models.rules import CALENDAR_START, FUNNEL_STAGES, STATUSES
from tillhouse.models.staging import exclude_test_customers
from tillhouse.operators.expectations import Expectation
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join

TABLES = ("fact_sales", "fact_web_sessions", "dim_customer", "dim_product", "dim_date")

# The date column used to slice each fact table and partition it by month.
FACT_DATES = {"fact_sales": "order_date", "fact_web_sessions": "session_date"}

EXPECTATIONS = (
    Expectation("fact_sales", "order_item_id", unique=True, not_null=True),
    Expectation("fact_sales", "customer_id", parent=("dim_customer", "customer_id")),
    Expectation("fact_sales", "product_id", parent=("dim_product", "product_id")),
    Expectation("fact_sales", "order_date", parent=("dim_date", "date_day")),
    Expectation("fact_sales", "status", accepted=STATUSES.values),
    Expectation("fact_web_sessions", "session_id", unique=True, not_null=True),
)

FUNNEL_FLAGS = {stage: f"reached_{stage}" for stage in FUNNEL_STAGES}


def _line_revenue() -> Column:
    return col("quantity") * col("item_price")


def build_sales_fact(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per line of the given orders, with its revenue, regardless of order status."""
    return lookup_join(order_lines, orders, "order_id", "inner").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "item_price",
        _line_revenue().alias("gross_revenue"),
        "status",
    )


def sum_lines_by_order(order_lines: DataFrame) -> DataFrame:
    """Sum line revenue into ``gross_revenue`` per ``order_id``."""
    return order_lines.groupBy("order_id").agg(
        F.sum(_line_revenue()).alias("gross_revenue")
    )


def aggregate_sales_by_order(sales_lines: DataFrame) -> DataFrame:
    """Aggregate the sales fact to one row per order."""
    orders = sales_lines.groupBy("order_id", "customer_id", "order_date", "status")
    return orders.agg(F.sum("gross_revenue").alias("gross_revenue"))


def to_partial_sessions(events: DataFrame) -> DataFrame:
    """Convert each event to a partial session for ``combine_sessions`` to aggregate."""
    flags = {
        flag: col("event_type").eqNullSafe(stage).cast("int")
        for stage, flag in FUNNEL_FLAGS.items()
    }
    return events.withColumns(
        {"session_start": col("event_ts"), "events": lit(1), **flags}
    )


def web_sessions(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events to one row per session, dated by session start rather than ingest date.

    ``extra_aggs`` are additional aggregates over each session's events.
    """
    return combine_sessions(to_partial_sessions(events), *extra_aggs)


def build_human_sessions(
    session_events: DataFrame,
    catalog: DataFrame,
    *extra_aggs: Column,
    on_disk: bool = False,
) -> DataFrame:
    """Build ``web_sessions``, filtering out bot sessions and events with unknown products.

    Bot sessions are dropped after aggregation, which avoids a join. Bot events are kept until then
    even if their product is unknown, because they are needed to flag the session.

    Set ``on_disk`` when the events are materialised and cheap to scan twice. Events without a
    product then bypass the catalog join and its shuffle.
    """
    events = session_events.withColumn("_is_bot", has_bot_agent())
    has_product = isnotnull("product_id")
    flagged = flag_unknown_products(
        events.filter(has_product) if on_disk else events, catalog
    )
    filtered_events = flagged.filter(~col("unknown_product") | col("_is_bot"))
    if on_disk:
        filtered_events = union_by_name([filtered_events, events.filter(~has_product)])
    sessions = web_sessions(
        filtered_events, *extra_aggs, bool_or("_is_bot").alias("_is_bot")
    )
    return sessions.filter(~col("_is_bot")).drop("_is_bot")


def combine_sessions(partial_sessions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial sessions. Output rows are valid input, so late events can be merged in."""
    return partial_sessions.groupBy("session_id").agg(
        F.min("session_start").alias("session_start"),
        utc_date(F.min("session_start")).alias("session_date"),
        F.max("customer_id").alias("customer_id"),
        F.max("device").alias("device"),
        F.sum("events").alias("events"),
        *[F.max(flag).alias(flag) for flag in FUNNEL_FLAGS.values()],
        *extra_aggs,
    )


def build_customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per non-test customer, with signup cohort and first order date (any status)."""
    first_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    return (
        exclude_test_customers(customers)
        .join(first_orders, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "city",
            "signup_date",
            utc_midnight(trunc("signup_date", "month")).alias("signup_cohort"),
            "first_order_date",
        )
    )


def build_product_dimension(products: DataFrame, current_costs: DataFrame) -> DataFrame:
    """Build one row per product, with its current supplier cost and unit margin."""
    return products.join(current_costs, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "supplier_cost",
        (col("unit_price") - col("supplier_cost")).alias("unit_margin"),
    )


def build_date_dimension(
    raw_orders: DataFrame, start_date: date = CALENDAR_START
) -> DataFrame:
    """Build one row per day, through the end of the year after the latest order batch."""
    end_date = make_date(year(F.max("ingest_date")) + 1, lit(12), lit(31))
    days = (
        raw_orders.agg(end_date.alias("last_day"))
        .filter(col("last_day") >= day(start_date))
        .select(explode(sequence(day(start_date), "last_day")).alias("date_day"))
    )
    return days.select(
        "date_day",
        date_format("date_day", "yyyyMMdd").cast("int").alias("date_key"),
        year("date_day").alias("year"),
        quarter("date_day").alias("quarter"),
        month("date_day").alias("month"),
        monthname("date_day").alias("month_name"),
        year_month("date_day").alias("year_month"),
        dayofweek("date_day").alias("day_of_week"),
        dayname("date_day").alias("weekday_name"),
    )
