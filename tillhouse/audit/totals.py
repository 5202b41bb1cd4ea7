"""Control totals and row counts used to validate a build."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    equal_null,
    inline,
    rank,
    sort_array,
    struct,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, zero_if_null
from tillhouse.functions.times import in_date_range
from tillhouse.lake import Lake, open_shop
from tillhouse.models.measures import funnel_counts, revenue_measures
from tillhouse.models.staging import exclude_test_customers
from tillhouse.operators.frames import (
    explode_rows,
    literal_frame,
    combine_summaries,
    union_by_name,
)
from tillhouse.shop import Shop

MANIFEST_SCHEMA = (
    f"totals array<struct<section string, item string, total {MONEY_TOTAL_TYPE}>>"
)


def checkpoint_totals(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Return one row of Silver control totals, counting orders and lines up to ``through``."""
    shop = open_shop(spark, data_dir)
    in_period = in_date_range("order_date", last_day=through)
    row_count = F.count("*")
    return combine_summaries(
        exclude_test_customers(shop.silver_customers).agg(
            row_count.alias("customer_count"),
            count_distinct("city").alias("city_count"),
        ),
        shop.silver_products.agg(
            row_count.alias("product_count"),
            count_distinct("category").alias("category_count"),
        ),
        shop.stg_orders.filter(in_period).agg(row_count.alias("order_count")),
        shop.period("fact_sales", None, through).agg(row_count.alias("line_count")),
        shop.silver_marketing_spend.agg(
            row_count.alias("marketing_rows"),
            sum_money("spend_amount").alias("marketing_spend"),
            zero_if_null(F.sum("clicks")).alias("marketing_clicks"),
        ),
        shop.current_supplier_cost.agg(
            row_count.alias("supplier_rows"),
            sum_money("supplier_cost").alias("supplier_cost_total"),
        ),
        shop.quarantine_beside_events().agg(row_count.alias("quarantined_lines")),
        shop.sessions_with().agg(
            zero_if_null(F.sum("events")).alias("clean_events"),
            row_count.alias("session_count"),
        ),
        shop.stg_payments.agg(
            row_count.alias("payment_count"),
            sum_money("amount").alias("payments_total"),
        ),
    )


def lake_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales row count, gross revenue and DQ log row count, for idempotency checks."""
    shop = open_shop(spark, data_dir)
    row_count = F.count("*")
    revenue = sum_money("gross_revenue").alias("total_gross_revenue")
    return combine_summaries(
        shop.fact_sales.agg(row_count.alias("fact_rows"), revenue),
        shop.dq_log.agg(row_count.alias("dq_log_rows")),
    )


def order_status_split(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Count non-test customers' orders up to ``through`` by latest status, ranked by count."""
    orders = open_shop(spark, data_dir).stg_orders.filter(
        in_date_range("order_date", last_day=through)
    )
    status_counts = orders.groupBy("status").agg(F.count("*").alias("order_count"))
    # An unpartitioned window is safe here: it only covers the five statuses and null.
    return status_counts.withColumn(
        "count_rank", rank().over(Window.orderBy(desc("order_count")))
    )


def _make_manifest_entry(
    section: str, item: Column | str, total: Column
) -> dict[str, object]:
    return {"section": section, "item": item, "total": total.cast(MONEY_TOTAL_TYPE)}


def build_manifest_entries(shop: Shop) -> DataFrame:
    """Build the manifest as rows of ``section``, ``item`` and ``total``."""
    row_count = F.count("*")
    revenue = revenue_measures()
    funnel = funnel_counts()
    breakdowns = {
        "stg_orders": ("orders_by_status", "status", row_count),
        "dim_customer": ("customers_by_city", "city", row_count),
        "silver_marketing_spend": (
            "spend_by_channel",
            "channel",
            F.sum("spend_amount"),
        ),
        "silver_web_events": ("events_by_type", "event_type", row_count),
    }
    summaries = {
        "dim_product": [],
        "current_supplier_cost": [],
        "fact_sales": [
            _make_manifest_entry("money", measure, total)
            for measure, total in revenue.items()
        ],
        "fact_web_sessions": [
            _make_manifest_entry("funnel", stage, count)
            for stage, count in funnel.items()
        ],
    }
    # Row counts are computed per group in the same scan as the breakdown, then summed at the end.
    entry_dfs = [
        shop.table(table)
        .groupBy(column)
        .agg(
            explode_rows(
                _make_manifest_entry("rows", table, row_count),
                _make_manifest_entry(section, col(column), total),
            )
        )
        .drop(column)
        for table, (section, column, total) in breakdowns.items()
    ]
    entry_dfs += [
        shop.table(table).agg(
            explode_rows(_make_manifest_entry("rows", table, row_count), *entries)
        )
        for table, entries in summaries.items()
    ]
    payments = shop.stg_payments.join(shop.stg_orders, "order_id", "semi")
    entry_dfs.append(
        payments.agg(
            explode_rows(_make_manifest_entry("money", "payments", F.sum("amount")))
        )
    )
    required_entries = [("rows", table) for table in breakdowns]
    entry_dfs.append(
        literal_frame(
            payments.sparkSession, required_entries, "section string, item string"
        )
    )
    return (
        union_by_name(entry_dfs)
        .groupBy("section", "item")
        .agg(sum_money("total").alias("total"))
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    manifest_df = spark.read.json(
        path, MANIFEST_SCHEMA, mode="FAILFAST", multiLine=True
    )
    return manifest_df.select(inline("totals"))


def totals_manifest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a large run's control totals to ``exports/manifest`` as a single JSON document."""
    entries = build_manifest_entries(open_shop(spark, data_dir))
    manifest_df = entries.agg(sort_array(collect_list(struct("*"))).alias("totals"))
    path = Lake(spark, root).path("exports", "manifest")
    manifest_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return _read_manifest(spark, path)


def verify_manifest(spark: SparkSession, data_dir: str, manifest: str) -> DataFrame:
    """Reconcile current totals with an earlier manifest, e.g. after a reload or migration."""
    comparison_dfs = [
        _read_manifest(spark, manifest).withColumnRenamed("total", "expected"),
        build_manifest_entries(open_shop(spark, data_dir)).withColumnRenamed(
            "total", "found"
        ),
    ]
    return (
        union_by_name(comparison_dfs)
        .groupBy("section", "item")
        .agg(F.max("expected").alias("expected"), F.max("found").alias("found"))
        .withColumn("matches", equal_null("expected", "found"))
    )
