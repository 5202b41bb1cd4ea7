"""Helpers for batch ingest dates. There is at most one batch a day, so the date list is small."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
)

from tillhouse.operators.frames import union_by_name


def nights_of(tables: Iterable[DataFrame]) -> DataFrame:
    """Return one row per distinct ``ingest_date`` across the tables."""
    return union_by_name(df.select("ingest_date") for df in tables).distinct()


def list_ingest_dates(tables: Iterable[DataFrame]) -> list[date]:
    """Collect the distinct ingest dates across the tables, in ascending order."""
    return sorted(row.ingest_date for row in nights_of(tables).collect())


def with_adjacent_nights(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``previous_night`` and ``next_night``, the adjacent ingest dates in ``raw``, if any."""
    position = col("position")
    calendar = (
        nights_of([raw])
        .agg(sort_array(collect_list("ingest_date")).alias("nights"))
        .select("nights", posexplode("nights").alias("position", "ingest_date"))
        .select(
            "ingest_date",
            get("nights", position - 1).alias("previous_night"),
            get("nights", position + 1).alias("next_night"),
        )
    )
    return rows.join(broadcast(calendar), "ingest_date")
