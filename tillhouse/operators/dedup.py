"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, unix_date, unix_micros


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` and then the other columns left to right.

    Nulls sort first. Ties are broken by column values, so the result never depends on partitioning
    or task retries. Partial aggregation means each map task shuffles one row per key, regardless
    of how many duplicates it reads.
    """
    sort_keys = {
        (expr if isinstance(expr, str) else f"_term{position}"): expr
        for position, expr in enumerate(order_by)
    }
    fields = [
        expr if isinstance(expr, str) else expr.alias(name)
        for name, expr in sort_keys.items()
    ]
    fields += [
        name for name in df.columns if name not in keys and name not in sort_keys
    ]
    deduplicated = df.groupBy(*keys).agg(F.min(struct(*fields)).alias("_kept"))
    return deduplicated.select(
        *[name if name in keys else f"_kept.{name}" for name in df.columns]
    )


def date_desc(column: str) -> Column:
    """Return a sort key for descending date order."""
    return -unix_date(column)


def timestamp_desc(column: str) -> Column:
    """Return a sort key for descending timestamp order."""
    return -unix_micros(column)


def nulls_last(column: str) -> Column:
    """Return a sort key that puts nulls last."""
    return isnull(column)
