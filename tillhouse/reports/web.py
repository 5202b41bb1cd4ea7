"""Web analytics reports: ordered conversion funnel, abandoned carts and active customers."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.functions.times import (
    DAY,
    SECOND,
    day,
    floor_timestamp,
    to_micros,
    utc_date,
)
from tillhouse.lake import Lake, open_shop
from tillhouse.models.rules import FUNNEL_STAGES
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.intervals import not_followed_within
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import exact_median
from tillhouse.scratch import materialize, materialize_all
from tillhouse.shop import Shop
from tillhouse.sources.store import TableStore

STAGE_COUNT_COLUMNS = dict(
    zip(FUNNEL_STAGES, ("viewed", "carted", "checked_out", "purchased"))
)
ACTIVITY_WINDOWS = (1, 7, 30)


def stage_times(shop: Shop) -> dict[str, DataFrame]:
    """Map each funnel stage to the sessions that reach it in order, with stage timestamps so far.

    The first stage includes all sessions, with a null timestamp for those that never reach it.
    A later stage's timestamp is that of its earliest event at or after the previous stage. Using
    joins and aggregations avoids collecting all of a session's events in one partition.
    """
    first_stage, *later_stages = FUNNEL_STAGES
    ts = col("event_ts")
    event_type = col("event_type")
    all_sessions = shop.sessions_with(
        F.min(when(event_type == first_stage, ts)).alias(first_stage)
    )
    sessions, events = materialize_all(
        all_sessions.select("session_id", "session_date", "device", first_stage),
        shop.silver_web_events.filter(event_type.isin(later_stages)).select(
            "session_id", event_type, ts
        ),
    )
    by_stage = {first_stage: sessions}
    for previous, stage in pairwise(FUNNEL_STAGES):
        by_stage[stage] = materialize(
            lookup_join(
                events.filter(event_type == stage),
                by_stage[previous],
                "session_id",
                "inner",
            )
            .filter(ts >= col(previous))
            .groupBy(*by_stage[previous].columns)
            .agg(F.min(ts).alias(stage))
        )
    return by_stage


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordered funnel session counts and median time to purchase by day and device."""
    by_stage = stage_times(open_shop(spark, data_dir))
    keys = ["session_date", "device"]
    first_stage = FUNNEL_STAGES[0]
    last_stage = FUNNEL_STAGES[-1]
    duration = (unix_micros(last_stage) - unix_micros(first_stage)).alias("took")
    medians = exact_median(
        by_stage[last_stage].select(*keys, duration), keys, "took", "median"
    )
    # Null is a valid grouping key but would not match in a join, so union and re-aggregate.
    stage_dfs = [sessions.select(*keys, stage) for stage, sessions in by_stage.items()]
    stage_dfs[0] = stage_dfs[0].withColumn("session", lit(True))
    return (
        union_by_name([*stage_dfs, medians])
        .groupBy(*keys)
        .agg(
            count("session").alias("session_count"),
            *[count(stage).alias(name) for stage, name in STAGE_COUNT_COLUMNS.items()],
            (F.max("median") / to_micros(SECOND)).alias("median_seconds"),
        )
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that signed-in customers added to the cart but did not order within a day."""
    shop = open_shop(spark, data_dir)
    keys = ["customer_id", "product_id"]
    cart_adds = materialize(
        shop.silver_web_events.filter(col("event_type") == "add_to_cart")
        .select(*keys, "event_ts", floor_timestamp("event_ts", SECOND).alias("at"))
        .dropna()
    )
    order_times = shop.silver_orders.select("order_id", col("created_at").alias("at"))
    carted_lines = lookup_join(
        shop.fact_sales, cart_adds.select(*keys).distinct(), keys, "semi"
    )
    purchases = lookup_join(carted_lines, order_times, "order_id", "inner")
    abandoned = (
        not_followed_within(cart_adds, purchases, keys, "at", DAY)
        .groupBy(*keys)
        .agg(
            count("*").alias("abandoned_adds"),
            F.max("event_ts").alias("last_abandoned_at"),
        )
    )
    matched = lookup_join(
        abandoned, shop.dim_customer.select("customer_id"), "customer_id", "semi"
    )
    return lookup_join(
        matched, shop.silver_products.select("product_id", "unit_price"), "product_id"
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Compute daily event counts and distinct-count sketches of sessions and customers."""
    return (
        events.filter(isnotnull("event_ts"))
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            distinct_sketch("session_id").alias("sessions"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def activity_store(lake: Lake) -> TableStore:
    """Return the table store for ``daily_activity``.

    It is separate from Gold because only the nightly build writes to that layer.
    """
    return TableStore(lake.spark, lake.path("exports", "activity"))


def summarize_activity(daily: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Roll up ``daily_activity`` over an inclusive date range.

    Returns the event count and approximate distinct counts of sessions and customers.
    """
    return daily.filter(col("event_date").between(day(first_day), day(last_day))).agg(
        zero_if_null(F.sum("event_count")).alias("event_count"),
        distinct_estimate("sessions").alias("sessions"),
        distinct_estimate("customers").alias("customers"),
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches, and estimate daily, weekly and monthly active customers from them."""
    events = open_shop(spark, data_dir).silver_web_events
    daily = activity_store(Lake(spark, root)).overwrite(
        "daily_activity", daily_activity(events)
    )
    age_days = col("age")

    def estimate_rolling_distinct(days: int, sketch_column: str) -> Column:
        return distinct_estimate(when(age_days < days, col(sketch_column)))

    return (
        daily.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOWS) - 1)))
        )
        .groupBy(date_add("event_date", age_days).alias("event_date"))
        .agg(
            F.sum(when(age_days == 0, col("event_count"))).alias("event_count"),
            estimate_rolling_distinct(1, "sessions").alias("sessions_1d"),
            *[
                estimate_rolling_distinct(days, "customers").alias(f"customers_{days}d")
                for days in ACTIVITY_WINDOWS
            ],
        )
        .filter(isnotnull("event_count"))
    )
