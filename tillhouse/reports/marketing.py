"""Marketing channel attribution for sessions, orders and revenue."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)

from tillhouse.functions.numbers import sum_money, zero_if_null, safe_divide
from tillhouse.functions.times import shift_timestamp, year_month
from tillhouse.lake import open_shop
from tillhouse.models.rules import CHANNELS, channel_of, is_billable
from tillhouse.operators.dedup import keep_first, nulls_last
from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_previous
from tillhouse.scratch import materialize, materialize_all
from tillhouse.shop import Shop

DIRECT_CHANNEL = "Direct"
ATTRIBUTION_LOOKBACK = timedelta(hours=168)

# Initial Markov chain state of every customer journey.
START_STATE = "Start"


def sessions_with_channel(shop: Shop) -> DataFrame:
    """Return each session with the channel of its earliest UTM-tagged event, defaulting to Direct."""
    event_order = struct(
        nulls_last("event_ts").alias("undated"), "event_ts", "event_id"
    )
    first_source = min_by("utm_source", when(isnotnull("utm_source"), event_order))
    channel = coalesce(channel_of(first_source), lit(DIRECT_CHANNEL))
    return shop.sessions_with(channel.alias("channel")).select(
        "session_id", "customer_id", "session_start", "reached_purchase", "channel"
    )


def with_attributed_channel(
    sessions: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Attribute each direct session to its customer's last non-direct touch within ``lookback``.

    ``sessions`` is read several times.
    """
    is_attributable = isnotnull("customer_id") & isnotnull("session_start")
    is_touch = col("channel") != DIRECT_CHANNEL
    needs_attribution = is_attributable & ~is_touch

    touches = keep_first(
        sessions.filter(is_attributable & is_touch),
        ["customer_id", "session_start"],
        ["session_id"],
    )
    # On timestamp ties, touches sort after direct sessions, so only strictly earlier touches count.
    timeline = with_previous(
        union_by_name([sessions.filter(needs_attribution), touches]).withColumn(
            "is_touch", is_touch
        ),
        ["customer_id"],
        ["session_start", "is_touch", "session_id"],
        touch=when(is_touch, struct("session_start", "channel")),
    )
    is_within_lookback = shift_timestamp("touch.session_start", lookback) >= col(
        "session_start"
    )
    attributed_channel = when(is_within_lookback, col("touch.channel")).otherwise(
        DIRECT_CHANNEL
    )
    return union_by_name(
        [
            timeline.filter(~is_touch).select(
                *sessions.columns, attributed_channel.alias("credited_channel")
            ),
            sessions.filter(~needs_attribution).withColumn(
                "credited_channel", col("channel")
            ),
        ]
    )


def session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's original channel and its attributed channel."""
    return with_attributed_channel(
        materialize(sessions_with_channel(open_shop(spark, data_dir)))
    )


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's monthly spend with the revenue from its attributed web orders."""
    shop = open_shop(spark, data_dir)
    purchases = shop.silver_web_events.filter(col("event_type") == "purchase")
    sessions, first_purchases = materialize_all(
        sessions_with_channel(shop),
        keep_first(
            purchases.select("order_id", "event_id", "session_id"), ["order_id"]
        ),
    )
    attributed_sessions = with_attributed_channel(sessions).select(
        "session_id", col("credited_channel").alias("channel")
    )
    web_orders = first_purchases.join(shop.stg_orders.filter(is_billable()), "order_id")
    attributed_orders = lookup_join(
        web_orders, attributed_sessions, "session_id", "inner"
    ).select(
        year_month("order_date").alias("year_month"),
        "channel",
        "order_id",
        "order_amount",
    )
    channel_spend = shop.stg_marketing_spend.dropna(
        subset=["spend_date", "channel"]
    ).select(
        year_month("spend_date").alias("year_month"),
        "channel",
        "clicks",
        "spend_amount",
    )
    total_spend = sum_money("spend_amount")
    total_revenue = sum_money("order_amount")
    return (
        union_by_name([channel_spend, attributed_orders])
        .groupBy("year_month", "channel")
        .agg(
            total_spend.alias("spend"),
            zero_if_null(F.sum("clicks")).alias("click_count"),
            count("order_id").alias("order_count"),
            total_revenue.alias("revenue"),
            safe_divide(total_spend, count("order_id")).alias("cost_per_order"),
            safe_divide(total_revenue, total_spend).alias("return_on_spend"),
        )
    )


def count_journey_transitions(sessions: DataFrame) -> DataFrame:
    """Count each channel's visits, purchases, journeys and transitions from each state (``arrivals``).

    A customer's journey runs up to and including a purchase, so each journey is identified by the
    customer's most recent prior purchase.
    """
    is_conversion = col("reached_purchase") == 1
    transitions = with_previous(
        sessions.dropna(subset=["customer_id", "session_start"]),
        ["customer_id"],
        ["session_start", "session_id"],
        origin=when(is_conversion, START_STATE).otherwise(col("channel")),
        last_purchase=when(is_conversion, col("session_id")),
    ).fillna(START_STATE, ["origin"])
    origin_states = [START_STATE, DIRECT_CHANNEL, *CHANNELS.values]
    inbound_counts = array(
        *[count_if(col("origin") == origin) for origin in origin_states]
    )
    return transitions.groupBy("channel").agg(
        count("*").alias("visits"),
        count_if(is_conversion).alias("purchases"),
        count_distinct(struct("customer_id", "last_purchase")).alias("journeys"),
        map_from_arrays(lit(origin_states), inbound_counts).alias("arrivals"),
    )


def _conversion_probability(
    channel_stats: list[Row], removed_channel: Row | None = None
) -> float:
    """Return the Markov chain's conversion probability, optionally with one channel removed."""
    if not (
        active_channels := [row for row in channel_stats if row is not removed_channel]
    ):
        return 0.0
    visit_counts = np.diag([row.visits for row in active_channels])
    transition_counts = np.array(
        [
            [dst.arrivals[src.channel] for dst in active_channels]
            for src in active_channels
        ]
    )
    probabilities = np.linalg.solve(
        visit_counts - transition_counts, [row.purchases for row in active_channels]
    )
    start_counts = [row.arrivals[START_STATE] for row in active_channels]
    return float(
        probabilities
        @ start_counts
        / sum(row.arrivals[START_STATE] for row in channel_stats)
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases by removal effect: the relative drop in conversion without each channel."""
    sessions = sessions_with_channel(open_shop(spark, data_dir))
    channel_stats = count_journey_transitions(
        sessions
    ).collect()  # At most six rows: five conformed channels plus Direct
    base_probability = _conversion_probability(channel_stats)
    probabilities = literal_frame(
        spark,
        [
            (
                row.channel,
                row.journeys,
                base_probability,
                _conversion_probability(channel_stats, row),
            )
            for row in channel_stats
        ],
        "channel string, journeys bigint, base_probability double, probability_without double",
    )
    removal_effect = 1 - safe_divide(
        col("probability_without"), col("base_probability")
    )
    total_effect = probabilities.agg(F.sum(removal_effect)).scalar()
    return probabilities.withColumns(
        {
            "removal_effect": removal_effect,
            "credit_share": safe_divide(removal_effect, total_effect),
        }
    )
