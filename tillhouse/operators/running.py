"""Skew-tolerant window calculations that don't require all rows of a key in one task.

A plain window partitioned by session or customer sorts all rows of a skewed key on one core. Here
rows are range-partitioned by key *and* sort order, so a skewed key spans as many evenly sized
partitions as needed. Each partition runs its own window, seeded with the aggregate of earlier ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the associative aggregate ``agg_func`` of each value over the key's preceding rows."""
    # Range boundaries come from random sampling, so materialize the result before reusing it.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumns({"_key": struct(*keys) if keys else lit(0), **values})

    # Only a partition's first key can continue from an earlier partition. There is one such key per
    # shuffle partition, which bounds both the broadcast and the window over the partial aggregates.
    boundary_keys = (
        partitioned.groupBy("_slice").agg(F.min("_key").alias("_key")).select("_key")
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy("_key").orderBy("_slice").rowsBetween(*frame_bounds)
    )
    seeds = (
        partitioned.join(broadcast(boundary_keys), "_key", "semi")
        .groupBy("_slice", "_key")
        .agg(*[agg_func(name).alias(name) for name in values])
        .withColumns({name: agg_func(name).over(partition_window) for name in values})
    )

    row_window = (
        Window.partitionBy("_slice", "_key")
        .orderBy("_is_row", *order_by)
        .rowsBetween(*frame_bounds)
    )
    return (
        union_by_name([partitioned.withColumn("_is_row", lit(True)), seeds])
        .withColumns({name: agg_func(name).over(row_window) for name in values})
        .filter("_is_row")
        .select(*df.columns, *values)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the last non-null value of each expression over the key's preceding rows.

    For a value that is never null, this is equivalent to ``lag``. For a sparse value, it is an
    as-of join to the rows where it is set. ``order_by`` must be unique within each key.
    """
    sortable_values = {
        name: when(value.isNotNull(), struct(*order_by, value.alias("_value")))
        for name, value in values.items()
    }
    filled = _aggregate_preceding_rows(df, keys, order_by, F.max, sortable_values)
    return filled.withColumns({name: col(f"{name}._value") for name in values})


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running sum of each value over the key's preceding rows, or 0 on its first row."""
    summed = _aggregate_preceding_rows(df, keys, order_by, F.sum, values)
    return summed.withColumns({name: zero_if_null(name) for name in values})


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global rank as ``output_col``: 1 plus the count of rows with a higher ``value_col``."""
    counts = df.groupBy(value_col).count().withColumn("_falling", -col(value_col))
    counts = with_preceding_sum(counts, [], ["_falling"], _above=col("count"))
    return lookup_join(
        df, counts.select(value_col, (col("_above") + 1).alias(output_col)), value_col
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of non-null ``value_col`` per key from cumulative value counts."""
    counts = materialize(
        df.filter(isnotnull(value_col))
        .groupBy(struct(*keys).alias("_group"), value_col)
        .count()
    )
    group_sizes = counts.groupBy("_group").agg(F.sum("count").alias("_size"))
    cumulative_counts = with_preceding_sum(
        counts, ["_group"], [value_col], _below=col("count")
    )
    # A middle value has at most half of the group on either side of it.
    is_middle_value = col("_size").between(
        2 * col("_below"), 2 * (col("_below") + col("count"))
    )
    return (
        lookup_join(cumulative_counts, group_sizes, "_group", "inner")
        .filter(is_middle_value)
        .groupBy("_group")
        .agg(avg(value_col).alias(output_col))
        .select("_group.*", output_col)
    )
