"""Time interval operations that use time buckets to avoid pairwise range joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import shift_timestamp, time_bucket
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.operators.joins import lookup_join


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    measures: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    ``measures`` are aggregates that can be reapplied to their own output, such as
    ``sum('events').alias('events')``. The result has the same shape as the input, so it can be
    merged again with late-arriving intervals.

    Intervals that start in the same bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. The window therefore processes at most one row per bucket,
    however many intervals a key has.
    """
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *measures,
    ]
    buckets = intervals.groupBy(
        key, time_bucket(start_col, max_gap).alias("_cell")
    ).agg(*aggregates)

    window = Window.partitionBy(key).orderBy("_cell")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", col(start_col) > shift_timestamp(previous_max_end, max_gap)
        )
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(key, "_span")
        .agg(*aggregates)
        .drop("_span")
    )


def _time_bucket_bounds(
    events: DataFrame, keys: Sequence[str], time_col: str, duration: timedelta
) -> DataFrame:
    """Return the ``_last_here`` and ``_first_next`` event times per key and bucket (``_cell``).

    Buckets are ``duration`` wide, so an interval of that length covers the rest of one bucket and
    the start of the next. It contains an event if and only if it contains the last event of its
    own bucket or the first event of the next.
    """
    ts = col(time_col)
    bucket = time_bucket(time_col, duration)
    bucket_rows = explode_rows(
        {"_cell": bucket, "_here": ts, "_next": None},
        {"_cell": bucket - 1, "_here": None, "_next": ts},
    )
    return (
        events.select(*keys, bucket_rows)
        .groupBy(*keys, "_cell")
        .agg(F.max("_here").alias("_last_here"), F.min("_next").alias("_first_next"))
    )


def not_followed_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
) -> DataFrame:
    """Return the rows with no event of the same key in ``[time_col, time_col + duration]``."""
    ts = col(time_col)
    bounds = _time_bucket_bounds(events, keys, time_col, duration)
    is_followed = (col("_last_here") >= ts) | (
        col("_first_next") <= shift_timestamp(ts, duration)
    )
    return (
        lookup_join(
            df.withColumn("_cell", time_bucket(time_col, duration)),
            bounds,
            [*keys, "_cell"],
        )
        .filter(~coalesce(is_followed, lit(False)))
        .select(*df.columns)
    )


def count_following(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    id_col: str,
) -> DataFrame:
    """Aggregate events in ``[time_col, time_col + duration]`` per distinct key and time in ``df``.

    ``following`` counts the distinct ``id_col`` values among those events, and
    ``first_following`` is their earliest timestamp.

    A sweep line avoids joining rows to events. Each bucket is scanned in descending time order,
    and an id adds 1 to a running sum when it enters the range and subtracts 1 when it leaves. Each
    window partition holds one row per distinct timestamp from at most two buckets.
    """
    ts = col(time_col)
    bucket = time_bucket(time_col, duration).alias("_cell")
    last_in_bucket = col("_last_here")
    first_in_next = col("_first_next")
    out_of_range_ts = shift_timestamp(first_in_next, -duration - timedelta.resolution)
    exit_ts = when(first_in_next.isNotNull(), greatest(out_of_range_ts, last_in_bucket))
    deltas = explode_rows(
        {time_col: first_in_next, "_change": 1, "_found": first_in_next},
        {time_col: exit_ts, "_change": -1, "_found": None},
        {time_col: last_in_bucket, "_change": 1, "_found": None},
    )
    sweep_points = [
        _time_bucket_bounds(events, [key, id_col], time_col, duration).select(
            key, "_cell", deltas
        ),
        events.select(key, bucket, ts, ts.alias("_found")),
        df.select(key, bucket, ts, lit(True).alias("_asked")),
    ]
    descending_window = Window.partitionBy(key, "_cell").orderBy(ts.desc())
    distinct_count = zero_if_null(F.sum("_change").over(descending_window))
    first_ts = when(distinct_count > 0, F.min("_found").over(descending_window))
    return (
        union_by_name(sweep_points)
        .filter(ts.isNotNull())
        .groupBy(key, "_cell", time_col)
        .agg(
            F.sum("_change").alias("_change"),
            *[F.min(n).alias(n) for n in ("_found", "_asked")]
        )
        .withColumns({"following": distinct_count, "first_following": first_ts})
        .filter("_asked")
        .select(key, time_col, "following", "first_following")
    )
