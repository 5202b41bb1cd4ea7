"""Upserts and inserts for tables with a unique key, touching only the affected partitions."""

from pyspark.sql import DataFrame

from tillhouse.operators.merge import (
    filter_by_batch_keys,
    get_upsert_changes,
    get_new_rows,
    upsert_newer,
)
from tillhouse.sources.layouts import by_id_range
from tillhouse.sources.store import Draft, TableStore


def read_stored_versions(
    store: TableStore, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows matching the batch's keys, scanning only their id-range partitions."""
    candidates = store.read(
        table, like=batch, folders=by_id_range(key).numbers_in(batch)
    )
    return filter_by_batch_keys(candidates, batch, key)


def upsert_into(
    store: TableStore, table: str, batch: DataFrame, key: str, version: str
) -> list[Draft]:
    """Upsert the batch, rewriting only the id-range partitions that get a new or newer row.

    Returns no drafts if an existing table is unchanged. The batch is read several times.
    """
    layout = by_id_range(key)
    if table not in store.tables():
        return [store.replace(table, batch, layout)]
    existing = read_stored_versions(store, table, batch, key).select(key, version)
    stale_partitions = layout.numbers_in(
        get_upsert_changes(existing, batch, key, version)
    )
    if not stale_partitions:
        return []
    updates = batch.filter(layout.number.isin(*stale_partitions))
    return [
        store.rewrite(
            table,
            layout,
            stale_partitions,
            lambda df: upsert_newer(df, updates, key, version),
        )
    ]


def insert_into(
    store: TableStore, table: str, batch: DataFrame, key: str
) -> list[Draft]:
    """Append the batch's rows whose key is not yet stored. The batch is read several times."""
    existing = read_stored_versions(store, table, batch, key)
    return [store.append(table, get_new_rows(existing, batch, key), by_id_range(key))]
