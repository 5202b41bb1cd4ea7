"""Product recommendations based on consecutive purchases.

Each customer's products are ordered by first purchase, and adjacent products count as a
co-occurrence. The number of pairs is therefore linear in a customer's purchases, whereas pairing
all of them would be quadratic. A product's score for a customer is the strength of the strongest
association rule from one of the customer's purchases, plus the product's overall popularity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    row_number,
    sequence,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import day
from tillhouse.lake import Lake, open_shop
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_previous, with_preceding_sum
from tillhouse.scratch import materialize
from tillhouse.sources.store import TableStore

# Pseudo-count added to each product's co-occurrence total, so that rare products give weak rules.
SHRINKAGE = 10


def _score(strength_col: str) -> Column:
    return zero_if_null(strength_col) + col("popularity")


def _build_association_rules(purchases: DataFrame) -> DataFrame:
    """Return the rules from ``product_id`` to ``suggested``, each with its ``strength``."""
    current = col("product_id")
    previous = col("before")
    sequences = with_previous(
        purchases, ["customer_id"], ["first_line"], before=current
    )
    pair_counts = materialize(
        sequences.filter(previous.isNotNull())
        .select(
            explode_rows(
                {"product_id": previous, "suggested": current},
                {"product_id": current, "suggested": previous},
            )
        )
        .groupBy("product_id", "suggested")
        .count()
    )
    totals = pair_counts.groupBy("product_id").agg(F.sum("count").alias("links"))
    strength = col("count") / (col("links") + SHRINKAGE)
    rules = lookup_join(pair_counts, totals, "product_id", "inner")
    return rules.select("product_id", "suggested", strength.alias("strength"))


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's share of all purchases and its zero-based rank (``place``)."""
    total_purchases = purchases.agg(count("*")).scalar()
    products = purchases.groupBy("product_id").agg((-count("*")).alias("falling"))
    ranked = with_preceding_sum(products, [], ["falling", "product_id"], place=lit(1))
    popularity = (-col("falling") / total_purchases).alias("popularity")
    return materialize(ranked.select("product_id", "place", popularity))


def _get_rule_candidates(
    purchases: DataFrame, rules: DataFrame, ranked_products: DataFrame, size: int
) -> DataFrame:
    """Return candidates covering each purchase's top ``size`` rules to unpurchased products.

    Each product's rules are ranked by score and paginated. Every purchase joins the first page,
    then exponentially larger batches of pages until it has enough candidates. This avoids joining
    a popular product's entire rule list to each of its buyers.
    """
    purchase_keys = ["customer_id", "product_id"]
    page_size = 2 * size
    popularity = ranked_products.select(
        col("product_id").alias("suggested"), "popularity"
    )
    scored = lookup_join(rules, popularity, "suggested").withColumn(
        "falling", -_score("strength")
    )
    paged_rules = materialize(
        with_preceding_sum(
            scored, ["product_id"], ["falling", "suggested"], place=lit(1)
        ).select(
            "product_id",
            "suggested",
            "strength",
            floor(col("place") / page_size).alias("page"),
        )
    )
    purchased = purchases.select(
        "customer_id", col("product_id").alias("suggested"), "first_line"
    )
    pending = purchases.select(*purchase_keys, lit(size).alias("missing"))
    candidates = []
    pages = range(1)
    while not candidates or not pending.isEmpty():
        page = explode(sequence(lit(pages[0]), lit(pages[-1])))
        matched = lookup_join(
            pending.withColumn("page", page),
            paged_rules,
            ["product_id", "page"],
            "inner",
        )
        batch = materialize(
            matched.join(purchased, ["customer_id", "suggested"], "left")
        )
        candidates.append(
            batch.select(
                "customer_id", col("suggested").alias("product_id"), "strength"
            )
        )
        missing = F.max("missing") - count_if(isnull("first_line"))
        pending = (
            batch.groupBy(*purchase_keys)
            .agg(missing.alias("missing"), count("*").alias("rules"))
            .filter((col("missing") > 0) & (col("rules") == page_size * len(pages)))
            .drop("rules")
        )
        pages = range(pages.stop, 8 * pages.stop)
    return union_by_name(candidates)


def _get_popular_candidates(
    purchases: DataFrame, ranked_products: DataFrame, size: int
) -> DataFrame:
    """Return candidates covering each customer's ``size`` most popular unpurchased products.

    Such a product ranks either in the top ``size`` or within ``size`` ranks after a purchased
    product. A customer with n products never needs a rank beyond ``n + size``.
    """
    customers = purchases.groupBy("customer_id").count()
    ranked_purchases = lookup_join(
        lookup_join(purchases, ranked_products, "product_id"), customers, "customer_id"
    )
    start_ranks = union_by_name(
        [
            customers.withColumn("place", lit(-1)),
            ranked_purchases.filter(col("place") < col("count") + size),
        ]
    )
    next_ranks = explode(sequence(col("place") + 1, col("place") + size)).alias("place")
    candidate_ranks = start_ranks.select("customer_id", next_ranks)
    return lookup_join(candidate_ranks, ranked_products, "place", "inner").select(
        "customer_id", "product_id"
    )


def recommend(sales: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` highest-scoring unpurchased products for each buyer in ``sales``.

    A product without a matching rule is scored by popularity alone, so scoring only the top
    rule-based and most popular candidates gives the same result as scoring the whole catalog.
    """
    purchase_keys = ["customer_id", "product_id"]
    purchases = materialize(
        sales.groupBy(*purchase_keys).agg(F.min("order_item_id").alias("first_line"))
    )
    ranked_products = _rank_by_popularity(purchases)
    rule_candidates = _get_rule_candidates(
        purchases, _build_association_rules(purchases), ranked_products, size
    )
    unpurchased = (
        union_by_name(
            [
                rule_candidates,
                _get_popular_candidates(purchases, ranked_products, size),
                purchases,
            ]
        )
        .groupBy(*purchase_keys)
        .agg(F.max("strength").alias("affinity"), count("first_line").alias("bought"))
        .filter(col("bought") == 0)
    )
    # Spark applies the per-customer top-N limit within each task before the shuffle.
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        lookup_join(unpurchased, ranked_products, "product_id", "inner")
        .withColumn("score", _score("affinity"))
        .withColumn("list_position", row_number().over(score_window))
        .filter(col("list_position") <= size)
        .select("customer_id", "list_position", "product_id", "score")
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date,
    root: str | None = None,
    size: int = 10,
) -> DataFrame:
    """Compute and store each customer's recommendations from the sales before ``cutoff``."""
    sales = open_shop(spark, data_dir).billable_sales.filter(
        col("order_date") < day(cutoff)
    )
    store = TableStore(spark, Lake(spark, root).path("models", "recommendations"))
    return store.overwrite("lists", recommend(sales, size))
