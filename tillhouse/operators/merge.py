"""Keyed merges and change feeds. Keys are unique and non-null on both sides, so none is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, struct, when


def join_old_and_new(old: DataFrame, new: DataFrame, key: str, how: str) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` structs, null where a side lacks the key."""
    row_struct = struct(*old.columns)
    return old.select(key, row_struct.alias("old")).join(
        new.select(key, row_struct.alias("new")), key, how
    )


def _supersedes(version: str) -> Column:
    return isnull("old") | (col("new")[version] > col("old")[version])


def upsert_newer(
    target: DataFrame, batch: DataFrame, key: str, version: str
) -> DataFrame:
    """Return ``target`` with new keys inserted and rows replaced by strictly newer versions.

    If the versions are equal or either is null, the target row is kept.
    """
    latest_row = when(_supersedes(version), col("new")).otherwise(col("old"))
    return (
        join_old_and_new(target, batch, key, "full")
        .select(latest_row.alias("row"))
        .select("row.*")
    )


def get_upsert_changes(
    target: DataFrame, batch: DataFrame, key: str, version: str
) -> DataFrame:
    """Return each ``new`` row ``upsert_newer`` would write and any ``old`` row it replaces."""
    return join_old_and_new(target, batch, key, "right").filter(_supersedes(version))


def filter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is in ``batch``, which may contain duplicate keys here.

    Applying this filter first lets a large target be scanned without a shuffle, as long as the
    batch has few enough keys for Spark to broadcast them.
    """
    return target.join(batch.select(key).distinct(), key, "semi").select(
        *target.columns
    )


def get_new_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in ``target``, to append to an insert-only table."""
    return batch.join(target.select(key), key, "anti").select(*batch.columns)


def compute_change_feed(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the key, ``change_type`` and values of each changed row. Deletes carry old values."""
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    row = coalesce("new", "old")
    return (
        join_old_and_new(old, new, key, "full")
        .filter(~equal_null("old", "new"))
        .select(
            key,
            change_type.alias("change_type"),
            *[row[name].alias(name) for name in old.columns if name != key],
        )
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed to ``target``. The operation is idempotent."""
    upserts = changes.filter(col("change_type") != "delete").drop("change_type")
    return get_new_rows(changes, target, key).unionByName(upserts)
