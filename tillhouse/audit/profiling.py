"""Data profiling of the raw layer before cleaning."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    length,
    lit,
    trim,
    when,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions import sketches
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import is_blank, normal_form
from tillhouse.functions.times import day, read_instant
from tillhouse.lake import open_shop
from tillhouse.models import rules, silver
from tillhouse.operators.frames import explode_rows, literal_frame, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import CLICKSTREAM, RAW_TABLES, TEXT

# Raw columns that must be conformed or parsed during cleaning.
PROFILED_COLUMNS = (
    *rules.CONFORMED_COLUMNS,
    ("raw_supplier_prices", "supplier_cost"),
    ("raw_supplier_prices", "effective_date"),
)

HOT_KEY_FIELDS = ("session_id", "customer_id", "product_id", "user_agent")


def _aggregate_metrics(df: DataFrame, table: str, **metrics: Column) -> DataFrame:
    entries = [
        {"table_name": table, "metric": name, "metric_value": value.cast("bigint")}
        for name, value in metrics.items()
    ]
    return df.agg(explode_rows(*entries))


def _spellings(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        col(column).alias("raw_value"),
        "ingest_date",
    )


def profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row and column counts, plus counts of four known quality issues."""
    shop = open_shop(spark, data_dir)
    read_raw = shop.raw
    source_dfs = run_concurrently(
        spark, [partial(shop.delivered, table) for table in RAW_TABLES]
    )
    metrics = {
        table: {"rows": count("*"), "columns": lit(len(df.columns))}
        for table, df in zip(RAW_TABLES, source_dfs)
    }
    is_test = col("email").endswith(rules.TEST_EMAIL_SUFFIX)
    is_placeholder = col("order_date") == day(rules.PLACEHOLDER_DATE)
    metrics["raw_customers"]["test_accounts"] = count_if(is_test)
    metrics["raw_orders"]["placeholder_dates"] = count_if(is_placeholder)

    line_counts_df = (
        read_raw("raw_order_items").groupBy(*rules.LINE_DEDUP_COLUMNS).count()
    )
    payment_counts_df = read_raw("raw_payments").groupBy("order_id").count()
    row_count = col("count")
    return union_by_name(
        [
            *[
                _aggregate_metrics(read_raw(table), table, **metrics[table])
                for table in RAW_TABLES
            ],
            _aggregate_metrics(
                line_counts_df,
                "raw_order_items",
                duplicate_lines=zero_if_null(F.sum(row_count - 1)),
            ),
            _aggregate_metrics(
                payment_counts_df,
                "raw_payments",
                retried_orders=count_if(row_count > 1),
            ),
        ]
    )


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct raw values by frequency for each column that needs cleaning."""
    read_raw = open_shop(spark, data_dir).raw
    group_cols = ["table_name", "column_name"]
    value_counts_df = (
        union_by_name(
            _spellings(read_raw(table), table, name) for table, name in PROFILED_COLUMNS
        )
        .groupBy(*group_cols, "raw_value")
        .agg(count("*").alias("row_count"))
    )
    # Rank distinct frequencies rather than values: n rows have fewer than sqrt(2n) distinct
    # frequencies, so the window stays small even for high-cardinality columns.
    frequency_window = Window.partitionBy(*group_cols).orderBy(desc("row_count"))
    rank = F.sum("count").over(frequency_window) - col("count") + 1
    ranks_df = (
        value_counts_df.groupBy(*group_cols, "row_count")
        .count()
        .select(*group_cols, "row_count", rank.alias("frequency_rank"))
    )
    return lookup_join(value_counts_df, ranks_df, [*group_cols, "row_count"])


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped values that become null when conformed, to surface new variants."""
    read_raw = open_shop(spark, data_dir).raw
    normalized = normal_form("raw_value")
    unmapped_df = union_by_name(
        _spellings(read_raw(table), table, column).filter(
            ~normalized.isin(*vocabulary.spellings)
        )
        for (table, column), vocabulary in rules.CONFORMED_COLUMNS.items()
    )
    return unmapped_df.groupBy(
        "table_name", "column_name", normalized.alias("normal_form")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("raw_value").alias("spellings"),
        F.min("ingest_date").alias("first_seen"),
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank amounts, dates and timestamps that fail to parse, per ingest date.

    These values become null and would otherwise be silently excluded from every total.
    """
    shop = open_shop(spark, data_dir)
    events_df = shop.click_lines.filter(isnotnull("event_id"))
    sources = {
        "raw_supplier_prices": (
            shop.raw("raw_supplier_prices"),
            silver.parse_price_columns(),
        ),
        "raw_marketing_spend": (
            shop.raw("raw_marketing_spend"),
            silver.parse_spend_columns(),
        ),
        CLICKSTREAM: (events_df, {"event_ts": read_instant(col("event_ts"))}),
    }

    def flag_parse_failures(
        table: str, df: DataFrame, parsed_cols: dict[str, Column]
    ) -> DataFrame:
        entries = [
            {
                "table_name": table,
                "column_name": name,
                "text": col(name),
                "lost": parsed.isNull(),
            }
            for name, parsed in parsed_cols.items()
        ]
        return df.select("ingest_date", explode_rows(*entries))

    return (
        union_by_name(
            flag_parse_failures(table, *source) for table, source in sources.items()
        )
        .filter(~is_blank("text"))
        .groupBy("table_name", "column_name", "ingest_date")
        .agg(
            count("*").alias("filled"),
            count_if("lost").alias("unreadable"),
            F.min(when(col("lost"), col("text"))).alias("example"),
        )
    )


def _summarise_columns(df: DataFrame, table: str) -> DataFrame:
    """Compute mergeable partial aggregates for each column's profile in a single scan."""

    def build_summary(name: str, is_string: bool) -> dict[str, object]:
        blank_count = count_if(trim(name) == "") if is_string else lit(None)
        max_length = F.max(length(name)) if is_string else lit(None)
        return {
            "table_name": table,
            "column_name": name,
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "blank_count": blank_count.cast("bigint"),
            "max_length": max_length.cast("int"),
            "values": sketches.distinct_sketch(name),
        }

    summaries = [build_summary(name, dtype == "string") for name, dtype in df.dtypes]
    return df.groupBy(sketches.merge_group()).agg(explode_rows(*summaries))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lightweight profile of every raw column. Only distinct counts are approximate."""
    read_raw = open_shop(spark, data_dir).raw
    # Empty tables produce no partial aggregates, so seed every column with zero counts.
    defaults_df = literal_frame(
        spark,
        [
            (table, column.name, 0, 0, 0 if column.dataType == TEXT else None)
            for table, schema in RAW_TABLES.items()
            for column in schema
        ],
        "table_name string, column_name string, row_count int, null_count int, blank_count int",
    )
    return (
        union_by_name(
            [
                *[_summarise_columns(read_raw(table), table) for table in RAW_TABLES],
                defaults_df,
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            *[
                F.sum(metric).alias(metric)
                for metric in ("row_count", "null_count", "blank_count")
            ],
            F.max("max_length").alias("max_length"),
            sketches.distinct_estimate("values").alias("distinct_estimate"),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find sessions, customers, products and user agents in at least ``share`` of raw events.

    Each task builds a sketch per field with error below ``share / 5``, and only the sketches are
    shuffled. A threshold of ``0.75 * share`` therefore includes every value with a frequency above
    ``share`` and none below ``share / 2``.
    """
    num_counters = math.ceil(15 / share)
    field_sketches = [
        {
            "field_name": field,
            "sketch": sketches.frequent_sketch(col(field).cast("string"), num_counters),
            "rows": count("*"),
        }
        for field in HOT_KEY_FIELDS
    ]
    top_values = sketches.frequent_values(
        "sketch", num_counters, size=math.ceil(2 / share)
    )
    return (
        open_shop(spark, data_dir)
        .parsed_web_events.groupBy(sketches.merge_group())
        .agg(explode_rows(*field_sketches))
        .groupBy("field_name")
        .agg(top_values.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "field_name",
            inline("top").alias("field_value", "estimated_rows"),
            "total_rows",
        )
        .filter(isnotnull("field_value"))
        .filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )
