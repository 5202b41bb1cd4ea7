"""Batch history audits: source freshness, merge outcomes and SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    last,
    lit,
    max_by,
    nullif,
    sequence,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import day, now_truncated_to_second
from tillhouse.lake import open_shop
from tillhouse.models.rules import CITIES
from tillhouse.models.silver import deduplicate_snapshots
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.nights import nights_of, with_adjacent_nights
from tillhouse.sources.schemas import CSV_FEEDS, DATABASE_TABLES, RAW_TABLES, id_column

# Column that identifies the latest record in each merged table. Order items are unversioned.
MERGE_VERSION_COLUMNS = {
    "raw_orders": "updated_at",
    "raw_payments": "updated_at",
    "raw_order_items": None,
}
MERGE_OUTCOMES = ("inserted", "updated", "ignored")


def _get_source_arrivals(df: DataFrame, table: str) -> DataFrame:
    """Flag delivered rows and new data for a source table.

    CSV feeds are reloaded in full every night, so only a record's first arrival counts as new.
    Each such first arrival is emitted as an additional row with ``is_news`` set.
    """
    if table not in CSV_FEEDS:
        return df.withColumns({"delivered": lit(1), "is_news": lit(True)})
    first_seen_df = df.groupBy(*CSV_FEEDS[table].names).agg(
        F.min("ingest_date").alias("ingest_date")
    )
    new_records_df = first_seen_df.withColumn("is_news", lit(True))
    return union_by_name([df.withColumn("delivered", lit(1)), new_records_df])


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report current and previous batch sizes and days since new data, per source and run date.

    A missing batch does not fail the nightly run, so this report surfaces stalled feeds. Dates
    range from the first batch to ``as_of`` (default: today in UTC). A CSV feed that contains only
    previously seen rows counts as stalled.
    """
    as_of = as_of or now_truncated_to_second().date()
    read_raw = open_shop(spark, data_dir).as_of(as_of).raw
    arrival_dfs = [
        _get_source_arrivals(read_raw(table), table).select(
            lit(table).alias("table_name"), "ingest_date", "delivered", "is_news"
        )
        for table in RAW_TABLES
    ]
    date_spine_df = (
        nights_of(map(read_raw, RAW_TABLES))
        .agg(explode(sequence(F.min("ingest_date"), day(as_of))).alias("ingest_date"))
        .withColumn("table_name", explode(lit(list(RAW_TABLES))))
    )
    batch_stats_df = (
        union_by_name([*arrival_dfs, date_spine_df])
        .groupBy("table_name", col("ingest_date").alias("run_date"))
        .agg(count("delivered").alias("batch_rows"), F.max("is_news").alias("has_news"))
    )
    running_window = Window.partitionBy("table_name").orderBy("run_date")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_rows = last(nullif("batch_rows", lit(0)), ignorenulls=True).over(
        preceding_window
    )
    latest_batch = F.max(when(col("has_news"), col("run_date"))).over(running_window)
    return batch_stats_df.select(
        "table_name",
        "run_date",
        "batch_rows",
        previous_rows.alias("previous_batch_rows"),
        latest_batch.alias("latest_batch"),
        datediff("run_date", latest_batch).alias("days_stale"),
    )


def _classify_merge_outcomes(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the row count and merge outcome for each ID and ingest date."""
    key = id_column(table)
    version_col = MERGE_VERSION_COLUMNS[table]
    versions_df = raw_df.groupBy(key, "ingest_date").agg(
        count("*").alias("copies"), F.max(version_col or lit(0)).alias("version")
    )
    # After aggregation, each window partition has at most one row per ingest date.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("ingest_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_version = F.max("version").over(preceding_window)
    outcome = (
        when(isnull(key), "null_id")
        .when(stored_version.isNull(), "inserted")
        .when(col("version") > stored_version, "updated")
        .otherwise("ignored")
    )
    return versions_df.select(
        lit(table).alias("table_name"),
        "ingest_date",
        "copies",
        outcome.alias("outcome"),
    )


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merge outcomes per fact table and run date, reporting zeros for empty batches."""
    read_raw = open_shop(spark, data_dir).raw
    all_runs_df = nights_of(read_raw(table) for table in DATABASE_TABLES).withColumn(
        "table_name", explode(lit(list(MERGE_VERSION_COLUMNS)))
    )
    outcome_dfs = [
        _classify_merge_outcomes(read_raw(table), table)
        for table in MERGE_VERSION_COLUMNS
    ]
    outcome = col("outcome")
    row_count = col("copies")
    running_window = Window.partitionBy("table_name").orderBy("run_date")
    return (
        union_by_name([*outcome_dfs, all_runs_df])
        .groupBy("table_name", col("ingest_date").alias("run_date"))
        .agg(
            zero_if_null(F.sum(row_count)).alias("batch_rows"),
            zero_if_null(F.sum(when(outcome == "null_id", row_count))).alias(
                "null_id_rows"
            ),
            zero_if_null(F.sum(when(outcome != "null_id", row_count - 1))).alias(
                "superseded_rows"
            ),
            *[count_if(outcome == name).alias(name) for name in MERGE_OUTCOMES],
        )
        .withColumn("rows_after", F.sum("inserted").over(running_window))
    )


def build_validity_periods(
    versions_df: DataFrame, raw_df: DataFrame, key: str, tracked_col: str
) -> DataFrame:
    """Build SCD Type 2 periods for ``tracked_col`` over consecutive snapshots in ``raw_df``.

    ``versions_df`` has one row per key and ingest date, which bounds the window size. A period ends
    when the value changes or the key is missing from a snapshot. ``valid_to`` is the first ingest
    date after the period, or null for the current period.
    """
    key_window = Window.partitionBy(key).orderBy("ingest_date")
    was_present = lag("ingest_date").over(key_window) == col("previous_night")
    is_unchanged = col(tracked_col).eqNullSafe(lag(tracked_col).over(key_window))
    valid_to = max_by("next_night", "ingest_date")
    return (
        with_adjacent_nights(
            versions_df.select(key, "ingest_date", tracked_col), raw_df
        )
        .withColumn("_opens", ~coalesce(was_present & is_unchanged, lit(False)))
        .withColumn("_run", count_if("_opens").over(key_window))
        .groupBy(key, "_run", tracked_col)
        .agg(F.min("ingest_date").alias("valid_from"), valid_to.alias("valid_to"))
        .select(
            key,
            "valid_from",
            "valid_to",
            tracked_col,
            isnull("valid_to").alias("is_current"),
        )
    )


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's city from the nightly snapshots."""
    raw_df = open_shop(spark, data_dir).raw("raw_customers")
    versions_df = deduplicate_snapshots(raw_df, "customer_id").withColumn(
        "city", CITIES.conform("city")
    )
    return build_validity_periods(versions_df, raw_df, "customer_id", "city")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's list price from the nightly snapshots."""
    raw_df = open_shop(spark, data_dir).raw("raw_products")
    return build_validity_periods(
        deduplicate_snapshots(raw_df, "product_id"), raw_df, "product_id", "unit_price"
    )
