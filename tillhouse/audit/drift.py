"""Detect drift between the lake and its source that high-water mark loads miss."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, isnull, lit, when

from tillhouse.lake import Lake, open_shop
from tillhouse.models.rules import NIGHTLY_START
from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.operators.merge import join_old_and_new
from tillhouse.shop import Shop
from tillhouse.sources.schemas import (
    DATABASE_TABLES,
    SNAPSHOT_TABLES,
    id_column,
    silver_name,
)


def _get_watermark_column(table: str) -> str:
    return "created_at" if table == "raw_order_items" else "updated_at"


def _build_full_extract(batches: Shop) -> Shop:
    """Build the current source state from the latest snapshots and all incremental table rows."""

    def read_raw(table: str) -> DataFrame:
        df = batches.raw(table)
        if table not in SNAPSHOT_TABLES:
            return df
        return df.filter(col("ingest_date") == df.agg(F.max("ingest_date")).scalar())

    return Shop(read_raw)


def _simulate_incremental_load(batches: Shop) -> Shop:
    """Simulate a nightly load that ingests only the rows changed since the previous run."""
    date_pairs = pairwise(batches.nights(DATABASE_TABLES))
    watermarks = [
        (run_date, datetime.combine(prev_date, NIGHTLY_START))
        for prev_date, run_date in date_pairs
    ]

    def read_raw(table: str) -> DataFrame:
        df = batches.raw(table)
        if table in SNAPSHOT_TABLES:
            return df
        # Small enough to broadcast: one watermark per ingest date.
        watermarks_df = broadcast(
            literal_frame(df.sparkSession, watermarks, "night date, mark timestamp")
        )
        is_late = col(_get_watermark_column(table)) <= col("mark")
        return df.join(
            watermarks_df, (col("ingest_date") == col("night")) & is_late, "anti"
        )

    return Shop(read_raw)


def diff_source_and_lake(source: Shop, lake: Shop) -> DataFrame:
    """Return the IDs in each database table whose Silver rows differ between source and lake."""
    diff_type = (
        when(isnull("old"), "missing").when(isnull("new"), "deleted").otherwise("stale")
    )

    def diff_table(table: str) -> DataFrame:
        silver_dfs = [shop.table(silver_name(table)) for shop in (lake, source)]
        return (
            join_old_and_new(*silver_dfs, id_column(table), "full")
            .filter(~equal_null("old", "new"))
            .select(
                lit(table).alias("table_name"),
                col(id_column(table)).alias("row_id"),
                diff_type.alias("finding"),
                col("new")[_get_watermark_column(table)].alias("source_changed_at"),
                col("old")[_get_watermark_column(table)].alias("lake_changed_at"),
            )
        )

    return union_by_name(map(diff_table, DATABASE_TABLES))


def source_lake_diff(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare a lake with a full extract to find missing, stale and source-deleted rows.

    If ``root`` is omitted, compare against a simulated nightly high-water mark load of the same
    batches to show what incremental loading misses.
    """
    batches = open_shop(spark, data_dir)
    lake = Lake(spark, root).shop() if root else _simulate_incremental_load(batches)
    return diff_source_and_lake(_build_full_extract(batches), lake)
