"""Streaming job runner with exactly-once micro-batch semantics."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.lake import Lake
from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.shop import Shop
from tillhouse.sources.store import Draft, TableStore

log = logging.getLogger(__name__)

DELIVERIES = 3

# Maximum bytes per micro-batch, for jobs that can process a nightly load in parts and in any order.
BATCH_BYTES = 64 << 30


class StoppedBeforeCheckpoint(RuntimeError):
    """Raised to simulate a crash after a batch is committed but before it is checkpointed."""


@dataclass(frozen=True)
class Feed:
    """A streaming job that reads Bronze tables.

    ``update`` receives the job's table store and a micro-batch whose ``source`` column names each
    row's Bronze table, and returns drafts of the changed tables. A job that breaks ties by ingest
    date leaves ``batch_bytes`` unset, so that it gets all pending nightly loads in one batch.
    """

    name: str
    sources: tuple[str, ...]
    update: Callable[[TableStore, DataFrame], Sequence[Draft]]
    batch_bytes: int | None = None

    def tables(self, lake: Lake) -> TableStore:
        """Return the store holding the tables that the job maintains."""
        return TableStore(lake.spark, lake.path("streams", self.name, "tables"))

    def start(
        self, lake: Lake, every: timedelta | None = None, crash: bool = False
    ) -> StreamingQuery:
        """Resume from the checkpoint, polling for files at the interval ``every``, or once if None.

        A batch's tables are committed atomically with its batch id. If the job fails before Spark
        checkpoints its progress, which ``crash`` simulates, the replayed batch is recognised by
        that id and skipped.
        """
        store = self.tables(lake)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            is_new = batch_id > store.notes().get("batch", -1)
            if is_new:
                store.commit(*self.update(store, batch), batch=batch_id)
            log.info(
                "%s: batch %d %s",
                self.name,
                batch_id,
                "stored" if is_new else "came again",
            )
            if crash:
                raise StoppedBeforeCheckpoint(batch_id)

        input_stream = union_by_name(
            lake.bronze.stream(table, self.batch_bytes).withColumn("source", lit(table))
            for table in self.sources
        )
        writer = input_stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", lake.path("streams", self.name, "checkpoint")
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()

    def drain(self, lake: Lake) -> None:
        """Process all files that have arrived since the checkpoint, and stop."""
        self.start(lake).awaitTermination()

    def backfill(
        self,
        lake: Lake,
        source: Shop,
        deliveries: int = DELIVERIES,
        crash_once: bool = False,
    ) -> TableStore:
        """Ingest the dates missing from Bronze, oldest first, draining the stream after each group.

        ``crash_once`` simulates a failure: the job is stopped when its last batch is committed but
        not yet checkpointed, so that the batch is replayed.
        """

        def ingest_missing(table: str, ingest_dates: list[date]) -> None:
            if missing := [
                day for day in ingest_dates if not lake.bronze.has_night(table, day)
            ]:
                df = source.delivered(table).filter(col("ingest_date").isin(missing))
                lake.bronze.write_nights(table, df)

        date_groups = _split_nights(source.nights(self.sources), deliveries)
        for ingest_dates in date_groups:
            run_concurrently(
                lake.spark,
                [
                    partial(ingest_missing, table, ingest_dates)
                    for table in self.sources
                ],
            )
            if crash_once and ingest_dates is date_groups[-1]:
                self._crash(lake)
            self.drain(lake)

        store = self.tables(lake)
        if not store.tables():
            empty_batch = union_by_name(
                source.raw(table).limit(0) for table in self.sources
            )
            metadata_cols = dict.fromkeys(["source", "delivery"], lit(""))
            store.commit(*self.update(store, empty_batch.withColumns(metadata_cols)))
        return store

    def _crash(self, lake: Lake) -> None:
        try:
            self.start(lake, crash=True).awaitTermination()
        except StreamingQueryException as error:
            if StoppedBeforeCheckpoint.__name__ not in str(error):
                raise


def record_deliveries(store: TableStore, batch: DataFrame) -> tuple[Draft, list[date]]:
    """Record the delivery (Bronze write) that each of the batch's ingest dates comes from.

    Returns the draft and the dates that previously had a different delivery. Those dates were
    re-ingested, so the batch must replace their earlier output.
    """
    deliveries = batch.select("ingest_date", "delivery").distinct()
    # Safe to collect: both have one row per ingest date.
    stored, incoming = (
        dict(df.collect()) for df in (store.read("deliveries", deliveries), deliveries)
    )
    merged = literal_frame(
        store.spark, (stored | incoming).items(), deliveries.schema
    ).coalesce(1)
    reingested_dates = [
        day
        for day, delivery in incoming.items()
        if stored.get(day, delivery) != delivery
    ]
    return store.replace("deliveries", merged), reingested_dates


def _split_nights(ingest_dates: list[date], max_groups: int) -> list[list[date]]:
    """Split the dates into at most ``max_groups`` consecutive groups of nearly equal size."""
    bounds = [len(ingest_dates) * i // max_groups for i in range(max_groups + 1)]
    return [ingest_dates[start:end] for start, end in pairwise(bounds) if start < end]
