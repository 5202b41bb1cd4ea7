"""Joins that tolerate skewed keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` so that skewed keys in ``df`` are split across tasks.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. There is no broadcast hint, because the
    tables joined here grow with the data: Spark broadcasts a side only while its size is under
    the threshold, and shuffles both sides beyond it.

    Adaptive query execution then splits skewed partitions, but only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Deduplicating by
    the join key just before the join, or grouping by it afterwards, silently disables the split.
    Joining on temporary copies of the keys, which the optimizer can't equate with the originals,
    preserves the skew join optimization in both cases.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_keys = [f"_join_{key}" for key in keys]
    key_copies = [greatest(key, key).alias(name) for key, name in zip(keys, join_keys)]
    value_cols = [name for name in lookup_df.columns if name not in keys]
    joined = df.select("*", *key_copies).join(
        lookup_df.select(*key_copies, *value_cols), join_keys, how
    )
    return joined.drop(*join_keys)


def flag_matched_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``."""
    lookup_keys = lookup_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_keys, key).withColumn(flag_col, isnotnull(flag_col))
