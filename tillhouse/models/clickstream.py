"""Parse, deduplicate and clean web events from raw JSON lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.text import is_blank, normal_form
from tillhouse.functions.times import read_instant
from tillhouse.models.rules import BOT_WORDS
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import ensure_parallelism
from tillhouse.operators.joins import flag_matched_keys
from tillhouse.sources.schemas import WEB_EVENT_SCHEMA

STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
CORRUPT_RECORD_COLUMN = "_line_with_a_fault"

EVENT_COLUMNS = (*WEB_EVENT_SCHEMA.names, "ingest_date")

# Reasons for dropping a deduplicated event, in order of precedence.
DROP_REASONS = ("blank_session", "bot_session", "unknown_product")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into columns. Invalid lines get a null ``event_id`` and keep their text."""
    schema = StructType(
        [*WEB_EVENT_SCHEMA, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    # Unpack through a generator to prevent predicate pushdown below from_json, where each filter
    # would parse the line again.
    fields = inline(array(from_json("value", schema, options)))
    # from_json returns partial results on error. That is fine for a type mismatch but not for
    # malformed JSON, so revalidate the few lines flagged as corrupt.
    is_valid_json = (
        isnull(CORRUPT_RECORD_COLUMN)
        | try_parse_json(CORRUPT_RECORD_COLUMN).isNotNull()
    )
    return (
        ensure_parallelism(lines)
        .select("*", fields)
        .withColumn("event_id", when(is_valid_json, col("event_id")))
        .withColumn("value", when(isnull("event_id"), col("value")))
        .drop(CORRUPT_RECORD_COLUMN)
    )


def _normalize_event_fields(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {
            "event_type": normal_form("event_type"),
            "event_ts": read_instant(col("event_ts")),
        }
    )


def select_events(parsed: DataFrame) -> DataFrame:
    """Select typed events, including duplicates, from the output of ``parse_lines``."""
    return _normalize_event_fields(
        parsed.filter(isnotnull("event_id")).select(*EVENT_COLUMNS)
    )


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Select the raw lines that ``select_events`` excludes."""
    return parsed.filter(isnull("event_id")).select("value", "file_name", "ingest_date")


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed events."""
    return select_events(parse_lines(lines))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row with the earliest ingest date."""
    return keep_first(events, ["event_id"], ["ingest_date"])


def deduplicate_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Keep the earliest row per event and all rejected lines, using one parse and one shuffle.

    Rejected lines use a content hash as a surrogate event id.
    """
    reject = when(isnull("event_id"), struct("value", "file_name"))
    surrogate_key = sha2(to_json(struct("value", "file_name", "ingest_date")), 256)
    # Make the key non-nullable, or a later join would push down a null check and add a shuffle.
    key = coalesce("event_id", surrogate_key, lit(""))
    content = struct("ingest_date", *EVENT_COLUMNS[1:-1], reject.alias("reject"))
    output_count = when(isnull("first.reject"), 1).otherwise(col("copies")).cast("int")
    return (
        _normalize_event_fields(parsed)
        .select(key.alias("event_id"), content.alias("content"))
        .groupBy("event_id")
        .agg(F.min("content").alias("first"), count("*").alias("copies"))
        .select("event_id", inline(array_repeat("first", output_count)))
    )


def select_deduplicated_events(deduplicated: DataFrame) -> DataFrame:
    """Select events from ``deduplicate_parsed_lines`` output, matching ``deduplicate_events``."""
    return deduplicated.filter(isnull("reject")).select(*EVENT_COLUMNS)


def select_rejects_after_dedup(deduplicated: DataFrame) -> DataFrame:
    """Select rejects from ``deduplicate_parsed_lines`` output, matching ``select_rejects``."""
    return deduplicated.filter(isnotnull("reject")).select("reject.*", "ingest_date")


def has_session_id() -> Column:
    """Check whether an event has a non-blank session id."""
    return ~is_blank("session_id")


def has_bot_agent() -> Column:
    """Check whether an event's user agent contains a bot keyword. False for a null user agent."""
    user_agent = lower(coalesce("user_agent", lit("")))
    return reduce(or_, map(user_agent.contains, BOT_WORDS))


def bot_session_ids(events: DataFrame) -> DataFrame:
    """Return the ids of sessions in which any event has a bot user agent."""
    return events.filter(has_bot_agent()).select("session_id").distinct()


def flag_unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``unknown_product``, true when a non-null ``product_id`` is missing from ``catalog``."""
    # Many events have a null product_id. Salt their join key with a hash to avoid skew.
    salted = events.withColumn("_probe", coalesce("product_id", xxhash64("event_id")))
    catalog_keys = catalog.withColumnRenamed("product_id", "_probe")
    flagged = flag_matched_keys(salted, catalog_keys, "_probe", "_in_catalog")
    is_unknown = isnotnull("product_id") & ~col("_in_catalog")
    return flagged.withColumn("unknown_product", is_unknown).drop(
        "_probe", "_in_catalog"
    )


def drop_unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep events whose ``product_id`` is null or present in ``catalog``."""
    flagged = flag_unknown_products(events, catalog)
    return flagged.filter(~col("unknown_product")).drop("unknown_product")


def classify_events(
    events: DataFrame, catalog: DataFrame, bot_sessions: DataFrame
) -> DataFrame:
    """Add ``drop_reason``: the first of ``DROP_REASONS`` that applies, or null for a clean event.

    Every event in a bot session is flagged, since any left in would inflate the funnel counts.
    """
    flagged = flag_unknown_products(events, catalog).withColumn(
        "blank_session", ~has_session_id()
    )
    flagged = flag_matched_keys(flagged, bot_sessions, "session_id", "bot_session")
    reason = coalesce(*[when(col(name), name) for name in DROP_REASONS])
    return flagged.withColumn("drop_reason", reason).drop(*DROP_REASONS)


def with_drop_reason(
    events: DataFrame, catalog: DataFrame, bot_sessions: DataFrame | None = None
) -> DataFrame:
    """Apply ``classify_events`` to deduplicated events, deriving bot sessions from them by default.

    Only three columns go through the product and session joins. The few non-null reasons are joined
    back on ``event_id``, reusing the partitioning of the full rows from deduplication.
    """
    keys = events.select("event_id", "session_id", "product_id")
    classified = classify_events(
        keys, catalog, bot_session_ids(events) if bot_sessions is None else bot_sessions
    )
    reasons = classified.filter(isnotnull("drop_reason")).select(
        "event_id", "drop_reason"
    )
    return events.join(reasons, "event_id", "left")
