"""Incremental load strategies that apply unprocessed nightly batches to each Silver table.

Any number of batches is applied in one pass, with the same result as applying them sequentially.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnull, lit, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import DAY, day
from tillhouse.models import clickstream
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import filter_by_batch_keys, get_new_rows
from tillhouse.scratch import materialized
from tillhouse.shop import Shop, get_last_loaded_night
from tillhouse.sources.keyed import insert_into, upsert_into
from tillhouse.sources.layouts import by_id_range, by_night, day_number
from tillhouse.sources.schemas import RAW_TABLES, SNAPSHOT_TABLES, raw_name, silver_name
from tillhouse.sources.store import Draft, Snapshot, TableStore

KEPT_EVENTS = "silver_web_events"
DROPPED_EVENTS = "dropped_web_events"
QUARANTINE_TABLE = "web_events_quarantine"


@dataclass(frozen=True)
class Backlog:
    """The batches in ``source`` from ``first_night`` onwards, pending load into ``table``.

    Without a ``first_night``, all batches are pending. The ``current`` tables of ``silver`` have
    already loaded these same batches, so they are read instead of being recomputed.
    """

    silver: Snapshot
    table: str
    source: Shop
    first_night: date | None = None
    current: Collection[str] = ()

    @property
    def store(self) -> TableStore:
        """The table store that the next version is written to."""
        return self.silver.store

    @cached_property
    def new(self) -> Shop:
        """A ``Shop`` derived from the pending batches only."""
        return self.source.since(self.first_night) if self.first_night else self.source

    @cached_property
    def history(self) -> Shop:
        """A ``Shop`` over all batches that avoids rereading full snapshots merged into Silver."""
        return Shop(cache(self._condensed), dict.fromkeys(self.current, self.silver))

    def earlier(self, table: str) -> DataFrame:
        """Read a table's ingest date partitions that precede the backlog."""
        return self.silver.read(
            table, folders=lambda partition: partition < day_number(self.first_night)
        )

    def redone_nights(self, table: str) -> list[int]:
        """List a table's partitions that a previous run wrote for the backlog's dates."""
        partitions = self.silver.versions[table].folder_numbers()
        return [
            partition
            for partition in partitions
            if partition >= day_number(self.first_night)
        ]

    def is_quiet(self) -> bool:
        """Return whether the table has no pending rows. Raises if a batch is unreadable."""
        return self.new.raw(raw_name(self.table)).isEmpty()

    def _condensed(self, table: str) -> DataFrame:
        watermark = table in SNAPSHOT_TABLES and get_last_loaded_night(
            self.silver, silver_name(table)
        )
        if not (watermark and self.first_night and watermark < self.first_night):
            return self.source.raw(table)
        baseline = self.silver.read(silver_name(table)).withColumn(
            "ingest_date", day(watermark)
        )
        new_batches = self.source.since(watermark + DAY).raw(table)
        return new_batches.unionByName(baseline.select(*RAW_TABLES[table].names))


def rebuild(backlog: Backlog) -> list[Draft]:
    """Rebuild a table from the full history. Used when a new batch can affect any existing row."""
    return [backlog.store.replace(backlog.table, backlog.history.table(backlog.table))]


def create_keyed(backlog: Backlog) -> list[Draft]:
    """Create a table with one row per id from the pending batches only."""
    df = backlog.new.table(backlog.table)
    return [backlog.store.replace(backlog.table, df, by_id_range(df.columns[0]))]


def _apply_keyed_batch(
    merge_func: Callable[..., list[Draft]], backlog: Backlog
) -> list[Draft]:
    if backlog.table not in backlog.silver.versions:
        return create_keyed(backlog)
    if backlog.is_quiet():
        return []
    with materialized(backlog.new.table(backlog.table)) as batch:
        return merge_func(backlog.store, backlog.table, batch, batch.columns[0])


def upsert(backlog: Backlog) -> list[Draft]:
    """Upsert mutable rows, rewriting only the id ranges with inserts or updates."""
    return _apply_keyed_batch(partial(upsert_into, version="updated_at"), backlog)


def insert(backlog: Backlog) -> list[Draft]:
    """Append immutable rows with new ids, without rewriting any files."""
    return _apply_keyed_batch(insert_into, backlog)


def _write_clickstream_tables(
    store: TableStore,
    classified_events: DataFrame,
    parsed_lines: DataFrame,
    gather: bool = False,
) -> list[Draft]:
    """Write kept events, dropped events and quarantine in one pass, partitioned by ingest date."""
    rejects = clickstream.select_rejects_after_dedup(parsed_lines)
    layout = by_night()
    table_columns = {
        KEPT_EVENTS: clickstream.EVENT_COLUMNS,
        DROPPED_EVENTS: classified_events.columns,
        QUARANTINE_TABLE: rejects.columns,
    }
    destination = (
        when(isnull("event_id"), QUARANTINE_TABLE)
        .when(isnull("drop_reason"), KEPT_EVENTS)
        .otherwise(DROPPED_EVENTS)
    )
    df = union_by_name([classified_events, rejects])
    return store.split(
        layout.gathered(df) if gather else df, destination, table_columns, layout
    )


def create_events(backlog: Backlog, gather: bool = False) -> list[Draft]:
    """Create the event tables from the pending batches only.

    Set ``gather`` to avoid small files when loading many ingest dates.
    """
    parsed_lines = backlog.new.sifted_lines
    events = clickstream.select_deduplicated_events(parsed_lines)
    classified_events = clickstream.with_drop_reason(
        events, backlog.history.silver_products
    )
    return _write_clickstream_tables(
        backlog.store, classified_events, parsed_lines, gather
    )


def _add_events(
    backlog: Backlog, new_lines: DataFrame, bot_sessions: DataFrame
) -> list[Draft]:
    """Write the new lines and rewrite the existing partitions that contain reclassified events.

    A kept event is dropped when its session is identified as a bot, and a dropped event is restored
    when its product arrives. The receiving table gets an additional directory for that ingest date.
    """
    products = backlog.history.silver_products
    layout = by_night()
    existing = {
        table: backlog.earlier(table) for table in (KEPT_EVENTS, DROPPED_EVENTS)
    }
    dropped = existing[DROPPED_EVENTS].withColumnRenamed("drop_reason", "noted")
    reclassified = [
        lookup_join(existing[KEPT_EVENTS], bot_sessions, "session_id", "semi"),
        clickstream.classify_events(dropped, products, bot_sessions).filter(
            ~equal_null("drop_reason", "noted")
        ),
    ]
    partitions = run_concurrently(
        backlog.store.spark, [partial(layout.numbers_in, df) for df in reclassified]
    )
    stale_partitions = dict(zip(existing, partitions))

    stale_events = [
        backlog.silver.read(table, folders=stale_partitions[table])
        for table in stale_partitions
    ]
    events = union_by_name(
        [clickstream.select_deduplicated_events(new_lines), *stale_events]
    ).drop("drop_reason")
    classified_events = clickstream.with_drop_reason(events, products, bot_sessions)
    return [
        backlog.store.extend(
            draft,
            stale_partitions.get(draft.table, []) + backlog.redone_nights(draft.table),
        )
        for draft in _write_clickstream_tables(
            backlog.store, classified_events, new_lines
        )
    ]


def extend_events(backlog: Backlog) -> list[Draft]:
    """Incrementally load web events and their quarantine, parsing only the new lines, once each."""
    if not backlog.first_night:
        return create_events(backlog)
    dropped = backlog.earlier(DROPPED_EVENTS)
    lines = backlog.new.sifted_lines
    existing_ids = union_by_name([backlog.earlier(KEPT_EVENTS), dropped]).select(
        "event_id"
    )
    with materialized(lines) as parsed, materialized(
        filter_by_batch_keys(existing_ids, parsed, "event_id")
    ) as duplicate_ids:
        new_lines = get_new_rows(duplicate_ids, parsed, "event_id")
        bot_candidates = union_by_name(
            [clickstream.select_deduplicated_events(new_lines), dropped]
        )
        with materialized(clickstream.bot_session_ids(bot_candidates)) as bot_sessions:
            return _add_events(backlog, new_lines, bot_sessions)


def extend_quarantine(backlog: Backlog) -> list[Draft]:
    """Incrementally load only the malformed lines, leaving earlier partitions unchanged."""
    lines = backlog.new.web_events_quarantine
    draft = backlog.store.replace(QUARANTINE_TABLE, lines, by_night())
    if not backlog.first_night:
        return [draft]
    return [backlog.store.extend(draft, backlog.redone_nights(QUARANTINE_TABLE))]


def extend_log(backlog: Backlog) -> list[Draft]:
    """Add one run per pending ingest date to the data quality log."""
    entries = backlog.history.dq_log
    if backlog.first_night:
        entries = entries.filter(col("run_date") >= day(backlog.first_night))
    return [add_to_log(backlog.silver, entries)]


def add_to_log(silver: Snapshot, entries: DataFrame) -> Draft:
    """Upsert entries into the log. Earlier runs keep their rows, and a rerun replaces its own."""
    existing = silver.read("dq_log", like=entries)
    combined = union_by_name(
        [entries.withColumn("_old", lit(False)), existing.withColumn("_old", lit(True))]
    )
    latest = keep_first(combined, ["run_date", "table_name", "rule"], ["_old"])
    return silver.store.replace("dq_log", latest.drop("_old"))


UPDATE_HANDLERS: dict[str, Callable[[Backlog], list[Draft]]] = {
    KEPT_EVENTS: extend_events,
    QUARANTINE_TABLE: extend_quarantine,
    "silver_orders": upsert,
    "silver_payments": upsert,
    "silver_order_items": insert,
    "silver_customers": rebuild,
    "silver_products": rebuild,
    "silver_supplier_prices": rebuild,
    "silver_marketing_spend": rebuild,
    "dq_log": extend_log,
}

# Full rebuilds of the same tables, ignoring stored data. The quarantine is written with the events.
REBUILD_HANDLERS = {
    table: create_keyed if handler in (upsert, insert) else rebuild
    for table, handler in UPDATE_HANDLERS.items()
    if table != QUARANTINE_TABLE
} | {KEPT_EVENTS: partial(create_events, gather=True)}
