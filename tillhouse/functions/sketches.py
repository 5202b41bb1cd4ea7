"""Fixed-size, mergeable sketches for approximate distinct counts and top-k values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import zero_if_null

# 2^14 registers: at most 16 KiB per HyperLogLog sketch, for a standard error of 0.8 percent.
HLL_PRECISION = 14

MERGE_GROUPS = 1024


def merge_group() -> Column:
    """Return a grouping key for two-stage sketch aggregation: per group, then across groups.

    Each task builds its own sketch, and a large table produces too many for one task to merge.
    """
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), HLL_PRECISION)


def distinct_estimate(sketches: Column | str) -> Column:
    """Aggregate ``distinct_sketch`` results into an approximate distinct count."""
    return zero_if_null(hll_sketch_estimate(hll_union_agg(sketches)))


def frequent_sketch(text: Column, max_items_tracked: int) -> Column:
    """Aggregate values into a top-k sketch, with count error below ``3 / max_items_tracked`` of all rows."""
    return call_function("approx_top_k_accumulate", text, lit(max_items_tracked))


def frequent_values(sketches: str, max_items_tracked: int, size: int) -> Column:
    """Aggregate ``frequent_sketch`` results into the ``size`` most frequent values, with counts."""
    merged = call_function(
        "approx_top_k_combine", col(sketches), lit(max_items_tracked)
    )
    return call_function("approx_top_k_estimate", merged, lit(size))
