"""Web session classifiers for purchase propensity and bot detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    unix_millis,
    when,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.text import normal_form
from tillhouse.functions.times import day
from tillhouse.lake import Lake, open_shop
from tillhouse.learning.classifier import train_and_score, log_size
from tillhouse.models.clickstream import has_bot_agent
from tillhouse.models.rules import CHANNELS, FUNNEL_STAGES, channel_of

BROWSING_EVENT_TYPES = ("page_view", "product_view")
DEVICES = ("desktop", "mobile", "tablet")


def _duration_seconds(timestamp: Column) -> Column:
    return (unix_millis(F.max(timestamp)) - unix_millis(F.min(timestamp))) / 1000


def session_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date, root: str | None = None
) -> DataFrame:
    """Predict the purchase probability of sessions on or after ``cutoff``.

    Features use only page and product views, since cart events would leak the label.
    """

    def when_browsing(col_name: str) -> Column:
        return when(col("event_type").isin(*BROWSING_EVENT_TYPES), col(col_name))

    sessions = open_shop(spark, data_dir).sessions_with(
        *[
            count_if(col("event_type") == event_type).alias(event_type)
            for event_type in BROWSING_EVENT_TYPES
        ],
        count(when_browsing("customer_id")).alias("signed_in"),
        _duration_seconds(when_browsing("event_ts")).alias("seconds"),
        normal_form(F.max(when_browsing("device"))).alias("browsing_device"),
        channel_of(F.max(when_browsing("utm_source"))).alias("channel"),
    )
    page_views = col("page_view")
    product_views = col("product_view")
    seconds = col("seconds")
    features = [
        *map(
            log_size,
            (
                page_views,
                product_views,
                seconds,
                safe_divide(seconds, page_views + product_views - 1),
            ),
        ),
        product_views > 0,
        col("signed_in") > 0,
        safe_divide(col("signed_in"), page_views + product_views),
        *[col("browsing_device") == device for device in DEVICES],
        *[col("channel") == channel for channel in CHANNELS.values],
    ]
    return train_and_score(
        sessions.filter(isnotnull("session_date")).withColumn(
            "label", col("reached_purchase")
        ),
        "session_id",
        features,
        col("session_date") < day(cutoff),
        Lake(spark, root).path("models", "session_purchase"),
    )


def bot_behaviour_model(
    spark: SparkSession, data_dir: str, cutoff: date, root: str | None = None
) -> DataFrame:
    """Score sessions first seen on or after ``cutoff`` for bot-like behaviour.

    The user agent is used only for the label, so crawlers that spoof it can still be detected.
    """
    event_types = ("page_view", *FUNNEL_STAGES)
    sessions = (
        open_shop(spark, data_dir)
        .session_events.groupBy("session_id")
        .agg(
            bool_or(has_bot_agent()).alias("label"),
            F.min("ingest_date").alias("first_seen"),
            count("*").alias("events"),
            count("customer_id").alias("signed_in"),
            _duration_seconds(col("event_ts")).alias("seconds"),
            *[
                count_if(col("event_type") == event_type).alias(event_type)
                for event_type in event_types
            ],
        )
    )
    event_count = col("events")
    seconds = col("seconds")
    features = [
        *map(log_size, (event_count, seconds, safe_divide(seconds, event_count - 1))),
        event_count == 1,
        col("signed_in") > 0,
        *[col(event_type) / event_count for event_type in event_types],
    ]
    return train_and_score(
        sessions,
        "session_id",
        features,
        col("first_seen") < day(cutoff),
        Lake(spark, root).path("models", "bot_behaviour"),
    )
