"""Streaming jobs for clickstream data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import HOUR, floor_timestamp, shift_timestamp, utc_date
from tillhouse.lake import Lake, open_shop
from tillhouse.models import clickstream, gold
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.merge import filter_by_batch_keys, get_new_rows
from tillhouse.scratch import materialize, materialized
from tillhouse.shop import Shop
from tillhouse.sources.layouts import by_night, by_week, day_number
from tillhouse.sources.schemas import CLICKSTREAM
from tillhouse.sources.store import Draft, TableStore
from tillhouse.streaming.feed import BATCH_BYTES, Feed, record_deliveries

VISIT_GAP = timedelta(minutes=30)


def _write_unseen_keys(
    store: TableStore, df: DataFrame, keys: list[str], timestamp_col: str
) -> Draft:
    """Write the distinct ``keys`` that are not yet in the ``seen`` table, using null-safe equality.

    ``timestamp_col`` is one of the keys, so only the history for the batch's dates is shuffled.
    """
    composite_key = struct(*keys).alias("identity")
    # Safe to broadcast: one row per calendar day, regardless of batch size.
    days = broadcast(df.select(utc_date(timestamp_col).alias("day")).distinct())
    seen = store.read("seen", like=df).join(
        days, utc_date(timestamp_col) == col("day"), "semi"
    )
    new_keys = get_new_rows(
        seen.select(composite_key), df.select(composite_key).distinct(), "identity"
    )
    return store.replace("seen", new_keys.select("identity.*"))


def append_events(store: TableStore, batch: DataFrame) -> list[Draft]:
    """Append a batch's new events to ``events`` and its malformed lines to ``quarantine``.

    Events without a session go to ``sessionless``, so that later copies are still deduplicated.
    A re-ingested date replaces its own quarantine partition.
    """
    table_columns = dict.fromkeys(["events", "sessionless"], clickstream.EVENT_COLUMNS)
    destination = when(clickstream.has_session_id(), "events").otherwise("sessionless")
    with materialized(clickstream.parse_lines(batch)) as lines:
        deduplicated = clickstream.deduplicate_events(clickstream.select_events(lines))
        history = union_by_name(
            store.read(table, like=deduplicated) for table in table_columns
        )
        new_events = get_new_rows(
            filter_by_batch_keys(history, lines, "event_id"), deduplicated, "event_id"
        )
        event_drafts = store.split(new_events, destination, table_columns)
        rejects = store.replace(
            "quarantine", clickstream.select_rejects(lines), by_night()
        )
        deliveries, reingested_dates = record_deliveries(store, lines)
    quarantine = store.extend(
        rejects, stale=[day_number(day) for day in reingested_dates]
    )
    return [*map(store.extend, event_drafts), quarantine, deliveries]


def _merge_into_sessions(
    store: TableStore, new_events: DataFrame, catalog: DataFrame
) -> list[Draft]:
    events = new_events.filter(clickstream.has_session_id())
    appends = {
        "seen": new_events.select("event_id"),
        "bots": clickstream.bot_session_ids(events),
    }
    seen, bots = run_concurrently(
        store.spark, [partial(store.append, *item) for item in appends.items()]
    )
    partial_sessions = gold.to_partial_sessions(
        clickstream.drop_unknown_products(events, catalog)
    )

    def merge_sessions(stored: DataFrame) -> DataFrame:
        sessions = gold.combine_sessions(union_by_name([partial_sessions, stored]))
        return get_new_rows(store.preview(bots), sessions, "session_id")

    layout = by_week("session_start")
    stale_weeks = layout.numbers_in(
        filter_by_batch_keys(
            store.read("sessions", partial_sessions), events, "session_id"
        )
    )
    return [
        seen,
        bots,
        store.rewrite(
            "sessions", layout, stale_weeks, merge_sessions, like=partial_sessions
        ),
    ]


def update_sessions(
    catalog: DataFrame, store: TableStore, batch: DataFrame
) -> list[Draft]:
    """Merge a batch's new events into ``sessions``, and remove newly detected bot sessions."""
    deduplicated = clickstream.deduplicate_events(clickstream.parse_events(batch))
    seen = store.read("seen", like=deduplicated.select("event_id"))
    with (
        materialized(
            deduplicated.drop("order_id", "utm_source", "ingest_date")
        ) as events,
        materialized(filter_by_batch_keys(seen, events, "event_id")) as duplicate_ids,
    ):
        return _merge_into_sessions(
            store, get_new_rows(duplicate_ids, events, "event_id"), catalog
        )


def update_hourly_traffic(store: TableStore, batch: DataFrame) -> list[Draft]:
    """Add a batch to the counts in ``traffic``, bucketed by event-time hour.

    ``shares`` stores line counts per ingest date, so that a re-ingested date replaces its own.
    Events are deduplicated across all dates and counted under a null ``ingest_date``.
    """
    group_cols = ["hour_start", "event_type"]
    totals = [
        F.sum(column).alias(column)
        for column in ("line_count", "event_count", "bot_lines")
    ]
    with materialized(clickstream.parse_lines(batch)) as parsed:
        lines = (
            clickstream.select_events(parsed)
            .filter(isnotnull("event_ts"))
            .withColumn("hour_start", floor_timestamp("event_ts", HOUR))
            .withColumn("line_count", lit(1))
            .withColumn("bot_lines", clickstream.has_bot_agent().cast("int"))
        )
        deliveries, reingested_dates = record_deliveries(store, parsed)
        new_keys = _write_unseen_keys(
            store, lines, ["event_id", *group_cols], "hour_start"
        )
        new_events = store.preview(new_keys).withColumn("event_count", lit(1))
        is_reingested = col("ingest_date").isin(reingested_dates).eqNullSafe(True)
        # Both tables have only a few rows per hour, so they are rewritten in full.
        counts = union_by_name(
            [lines, new_events, store.read("shares", like=lines).filter(~is_reingested)]
        )
        shares = store.replace(
            "shares", counts.groupBy("ingest_date", *group_cols).agg(*totals)
        )
    traffic = (
        store.preview(shares).groupBy(*group_cols).agg(*totals).filter("line_count > 0")
    )
    return [
        store.replace("traffic", traffic),
        shares,
        store.extend(new_keys),
        deliveries,
    ]


def _find_affected_visits(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Return the visits that an event may extend: those in its session, on or near its date."""
    session_days = events.select("session_id", utc_date("event_ts").alias("day"))
    padded_bounds = shift_timestamp("visit_start", -VISIT_GAP), shift_timestamp(
        "visit_end", VISIT_GAP
    )
    visit_days = visits.withColumn(
        "day", explode(sequence(*map(utc_date, padded_bounds)))
    )
    # Safe to broadcast: one row per calendar day, regardless of batch size.
    candidates = visit_days.join(
        broadcast(session_days.select("day").distinct()), "day", "semi"
    )
    return candidates.join(session_days.distinct(), ["session_id", "day"], "semi")


def update_visits(store: TableStore, batch: DataFrame) -> list[Draft]:
    """Merge a batch's events into ``visits``. A late event may merge two stored visits into one."""
    keys = ["event_id", "session_id", "event_ts"]
    event_ts = col("event_ts")
    valid_events = clickstream.parse_events(batch).filter(
        event_ts.isNotNull() & clickstream.has_session_id()
    )
    is_purchase = col("event_type").eqNullSafe("purchase").alias("purchased")
    measures = [
        F.sum("event_count").alias("event_count"),
        F.max("purchased").alias("purchased"),
    ]
    with materialized(valid_events.select(*keys, is_purchase)) as events:
        new_keys = _write_unseen_keys(store, events, keys, "event_ts")
        new_events = store.preview(new_keys).withColumn("event_count", lit(1))
        # A duplicate adds nothing to the count, but it may be the only copy marked as a purchase.
        visit_events = union_by_name([new_events, events.filter("purchased")]).fillna(
            False, ["purchased"]
        )
        intervals = visit_events.withColumns(
            {"visit_start": event_ts, "visit_end": event_ts}
        )

        def merge_visits(stored: DataFrame) -> DataFrame:
            combined = union_by_name([stored, intervals])
            return merge_intervals(
                combined, "session_id", "visit_start", "visit_end", VISIT_GAP, measures
            )

        layout = by_week("visit_start")
        stale_weeks = layout.numbers_in(
            _find_affected_visits(store.read("visits", like=intervals), intervals)
        )
        return [
            store.rewrite("visits", layout, stale_weeks, merge_visits, like=intervals),
            store.extend(new_keys),
        ]


WEB_EVENTS = Feed("web_events", (CLICKSTREAM,), append_events)
HOURLY_TRAFFIC = Feed(
    "hourly_traffic", (CLICKSTREAM,), update_hourly_traffic, BATCH_BYTES
)
VISITS = Feed("visits", (CLICKSTREAM,), update_visits, BATCH_BYTES)


def sessions_feed(shop: Shop) -> Feed:
    """Build the session fact job, validating products against a snapshot of the current catalog."""
    catalog = materialize(shop.silver_products.select("product_id"))
    return Feed("web_sessions", (CLICKSTREAM,), partial(update_sessions, catalog))


def stream_web_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse, quarantine and deduplicate clickstream lines as they arrive."""
    return WEB_EVENTS.backfill(Lake(spark, root), open_shop(spark, data_dir)).read(
        "events"
    )


def stream_web_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the session fact table, removing sessions later identified as bots."""
    source = open_shop(spark, data_dir)
    return sessions_feed(source).backfill(Lake(spark, root), source).read("sessions")


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate raw traffic by event-time hour and event type."""
    return HOURLY_TRAFFIC.backfill(Lake(spark, root), open_shop(spark, data_dir)).read(
        "traffic"
    )


def stream_visits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split long-lived sessions into visits at inactivity gaps of more than 30 minutes."""
    return VISITS.backfill(Lake(spark, root), open_shop(spark, data_dir)).read("visits")
