"""Product browsing and sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, size, when

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, safe_divide
from tillhouse.lake import open_shop
from tillhouse.models.rules import is_returned
from tillhouse.operators.graph import page_rank
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.running import with_previous
from tillhouse.scratch import materialize


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute web engagement, sales, returns and margin for each product."""
    shop = open_shop(spark, data_dir)
    viewed = col("event_type") == "product_view"
    carted = col("event_type") == "add_to_cart"
    engagement = (
        shop.silver_web_events.filter(viewed | carted)
        .select("product_id", "session_id", "event_type")
        .distinct()
        .groupBy("product_id")
        .agg(
            count_if(viewed).alias("view_sessions"),
            count_if(carted).alias("cart_sessions"),
        )
    )
    sales = shop.billable_sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(when(is_returned(), col("quantity"))).alias("units_returned"),
    )
    count_columns = ["view_sessions", "cart_sessions", "units_sold", "units_returned"]
    views, carts, sold, returned = map(col, count_columns)
    return (
        shop.dim_product.join(engagement, "product_id", "left")
        .join(sales, "product_id", "left")
        .fillna(0, count_columns)
        .select(
            "product_id",
            "category",
            *count_columns,
            safe_divide(carts, views).alias("cart_rate"),
            safe_divide(returned, sold).alias("return_rate"),
            ((sold - returned) * col("unit_margin"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("net_margin"),
        )
    )


def count_browse_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive views of different products within a session.

    Returns an edge list with columns ``src``, ``dst`` and ``weight``.
    """
    views = (
        events.filter(col("event_type") == "product_view")
        .select("session_id", "event_ts", "event_id", col("product_id").alias("dst"))
        .dropna()
    )
    view_pairs = with_previous(
        views, ["session_id"], ["event_ts", "event_id"], src=col("dst")
    )
    transitions = view_pairs.filter(col("src") != col("dst"))
    return transitions.groupBy("src", "dst").agg(count("*").alias("weight"))


def product_browse_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by running PageRank on the transitions between product pages."""
    shop = open_shop(spark, data_dir)
    edges = materialize(count_browse_transitions(shop.silver_web_events))
    products = materialize(shop.silver_products.select(col("product_id").alias("node")))
    ranked = page_rank(products, edges, iterations, damping)
    for endpoint, name in {"dst": "moves_in", "src": "moves_out"}.items():
        totals = edges.groupBy(col(endpoint).alias("node")).agg(
            F.sum("weight").alias(name)
        )
        ranked = ranked.join(totals, "node", "left").fillna(0, [name])
    return ranked.select(
        col("node").alias("product_id"), "moves_in", "moves_out", "score"
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find sets of products frequently ordered together, for bundling and cross-selling."""
    order_lines = open_shop(spark, data_dir).billable_sales
    items = order_lines.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    return find_frequent_itemsets(items, min_orders, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("support").alias("order_count"),
        "lift",
    )
