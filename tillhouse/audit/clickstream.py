"""Clickstream audits: bot sessions, dropped events and late arrivals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, isnull, lit, when

from tillhouse.functions.times import shift_timestamp, utc_date, utc_midnight
from tillhouse.lake import open_shop
from tillhouse.models import clickstream
from tillhouse.models.rules import NIGHTLY_START
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.nights import with_adjacent_nights
from tillhouse.sources.schemas import CLICKSTREAM


def bot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions dropped as bot traffic, with bot event counts and first detection date."""
    events_df = open_shop(spark, data_dir).session_events
    return (
        events_df.withColumn("is_bot", clickstream.has_bot_agent())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("event_count"),
            count_if("is_bot").alias("bot_events"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.min("ingest_date").alias("first_seen"),
            F.min(when(col("is_bot"), col("ingest_date"))).alias("exposed_on"),
        )
        .filter(col("bot_events") > 0)
    )


def dropped_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events dropped for a blank session, a bot session or an unknown product."""
    return open_shop(spark, data_dir).dropped_web_events


def clickstream_line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per ingest date by outcome, attributing drops to the first matching rule."""
    shop = open_shop(spark, data_dir)
    kept_labels = ("kept_with_time", "kept_without_time")
    kept_outcome = when(isnull("event_ts"), "kept_without_time").otherwise(
        "kept_with_time"
    )
    sources = [
        (shop.raw(CLICKSTREAM), lit("line")),
        (shop.quarantine_beside_events(), lit("quarantined")),
        (shop.judged_events, coalesce("drop_reason", kept_outcome)),
    ]
    outcomes_df = union_by_name(
        df.select("ingest_date", outcome.alias("fate")) for df, outcome in sources
    )

    def count(*outcomes: str) -> Column:
        return count_if(col("fate").isin(*outcomes))

    return outcomes_df.groupBy("ingest_date").agg(
        count("line").alias("line_count"),
        count("quarantined").alias("quarantined"),
        (
            count("line")
            - count("quarantined", *clickstream.DROP_REASONS, *kept_labels)
        ).alias("duplicate"),
        *[count(reason).alias(reason) for reason in clickstream.DROP_REASONS],
        count(*kept_labels).alias("kept"),
        count("kept_without_time").alias("kept_without_time"),
    )


def late_event_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event dates each batch affects and how many events the previous run missed."""
    shop = open_shop(spark, data_dir)
    start_offset = timedelta(hours=NIGHTLY_START.hour, minutes=NIGHTLY_START.minute)
    is_late = col("event_ts") <= shift_timestamp(
        utc_midnight("previous_night"), start_offset
    )
    return (
        with_adjacent_nights(shop.silver_web_events, shop.raw(CLICKSTREAM))
        .groupBy("ingest_date", utc_date("event_ts").alias("event_date"), "session_id")
        .agg(F.count("*").alias("events"), count_if(is_late).alias("late"))
        .groupBy("ingest_date", "event_date")
        .agg(
            datediff("ingest_date", "event_date").alias("lag_days"),
            F.sum("events").alias("event_count"),
            F.count("*").alias("session_count"),
            F.sum("late").alias("late_events"),
        )
    )
