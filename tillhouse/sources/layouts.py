"""Partition layouts for large tables, so that an update rewrites only a few partitions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    greatest,
    length,
    lit,
    trunc,
)

from tillhouse.functions.times import utc_date

# An id range covers 2,048 ids, or all ids that share their six leading bits if that is wider.
LEAST_RANGE_BITS, LEADING_BITS = 11, 6


class PartitionLayout(NamedTuple):
    """Assigns each row to the partition ``<name>=<number>``. The partition value is never null."""

    name: str
    number: Column

    def numbers_in(self, df: DataFrame) -> list[int]:
        """Return the sorted distinct partition values. Every layout has few enough to collect."""
        return sorted(value for (value,) in df.select(self.number).distinct().collect())

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by it, so that each task writes few files.

        Large partitions are split across tasks.
        """
        return df.withColumn(self.name, self.number).hint("rebalance", self.name)


def _date_to_partition_number(date_col: Column | str, pattern: str) -> Column:
    return coalesce(date_format(date_col, pattern).try_cast("bigint"), lit(0))


def day_number(day: date) -> int:
    """Return the daily partition value for a date, such as 20260906."""
    return month_number(day) * 100 + day.day


def month_number(day: date) -> int:
    """Return the monthly partition value for a date, such as 202609."""
    return day.year * 100 + day.month


def by_night() -> PartitionLayout:
    """Partition by ``ingest_date``."""
    return PartitionLayout(
        "night", _date_to_partition_number("ingest_date", "yyyyMMdd")
    )


def by_week(timestamp_col: str) -> PartitionLayout:
    """Partition by the UTC week of a timestamp, using its Monday as the partition value."""
    return PartitionLayout(
        "week",
        _date_to_partition_number(trunc(utc_date(timestamp_col), "week"), "yyyyMMdd"),
    )


def by_month(date_col: str) -> PartitionLayout:
    """Partition by the month of a date. Null dates go to partition 0."""
    return PartitionLayout("month", _date_to_partition_number(date_col, "yyyyMM"))


def by_id_range(key: str) -> PartitionLayout:
    """Partition by id range, using the range's lower bound as the partition value.

    Ranges widen as ids grow, with 32 partitions per doubling. The layout therefore needs no tuning:
    a trillion ids take about a thousand partitions, and the newest holds at most 3% of a large table.
    """
    low_bits = greatest(length(F.bin(key)) - LEADING_BITS, lit(LEAST_RANGE_BITS))
    high_bits = call_function("shiftright", col(key).cast("bigint"), low_bits)
    return PartitionLayout("ids_from", call_function("shiftleft", high_bits, low_bits))
