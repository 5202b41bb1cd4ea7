"""Exact level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, overlapping baskets make it enumerate
exponentially many itemsets. This stops at ``max_size`` and uses the same method for every basket:

* Within a basket, an itemset is extended only by the last item of a frequent sibling (an itemset
  with the same prefix). Items are ordered by ascending frequency, so popular items come last.
* An extension with ``min_support`` occurrences still appears after excluding any
  ``min_support - 1`` baskets. That many of an itemset's largest baskets are therefore skipped in
  candidate generation, and are only probed for candidates from the other baskets.
* A basket's itemsets are salted (the ``lane`` column) to spread a large basket over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

# Target number of a basket's itemsets per salt bucket.
LANE_WIDTH = 256


def _find_frequent_items(
    basket_items: DataFrame, min_support: int
) -> tuple[DataFrame, int]:
    """Return the occurrences of frequent items with their basket ``size``, and the basket count."""
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    num_baskets = max(sizes.count(), 1)
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    shares = frequent_items.select("item", (col("count") / num_baskets).alias("share"))
    occurrences = lookup_join(
        lookup_join(basket_items, shares, "item", "inner"), sizes, "basket", "inner"
    )
    return occurrences.withColumn("chance", col("share")), num_baskets


def _generate_candidates(
    itemsets: DataFrame, siblings: DataFrame, prefix_cols: list[str]
) -> DataFrame:
    """Pair each itemset with every later sibling in its basket, using a salted join."""
    num_salts = ceil(col("size") / LANE_WIDTH)
    salted = itemsets.withColumn("lane", pmod(xxhash64("item"), num_salts))
    replicated = siblings.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).drop("size")
    return lookup_join(
        salted, replicated, ["basket", *prefix_cols, "lane"], "inner"
    ).filter("share < next_share OR share = next_share AND item < next_item")


def _extend_itemsets(
    occurrences: DataFrame, prefix_cols: list[str], min_support: int
) -> DataFrame:
    """Return occurrences of each itemset's extensions, guaranteed complete for frequent ones.

    An itemset consists of ``prefix_cols`` and its last ``item``. An extension adds ``next_item``.
    """
    itemset_cols = [*prefix_cols, "item"]
    siblings = occurrences.drop("chance").withColumnsRenamed(
        {"item": "next_item", "share": "next_share"}
    )
    # Spark applies the window's top-k limit within each task before the shuffle.
    size_rank = row_number().over(
        Window.partitionBy(*itemset_cols).orderBy(desc("size"), "basket")
    )
    largest_baskets = occurrences.withColumn("place", size_rank).filter(
        col("place") < min_support
    )
    other_baskets = occurrences.join(largest_baskets, ["basket", *itemset_cols], "anti")

    candidates = _generate_candidates(other_baskets, siblings, prefix_cols)
    probes = lookup_join(
        candidates.select(*itemset_cols, "next_item").distinct(),
        largest_baskets,
        itemset_cols,
        "inner",
    )
    matches = lookup_join(
        probes, siblings.drop("size"), ["basket", *prefix_cols, "next_item"], "inner"
    )
    return union_by_name([candidates, matches])


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find the itemsets of size 2 to ``max_size`` that occur in at least ``min_support`` baskets.

    ``basket_items`` has the columns ``basket`` and ``item``. The result has the sorted ``items``,
    their ``support``, and their ``lift`` over the support expected if the items were independent.
    """
    occurrences, num_baskets = _find_frequent_items(
        materialize(basket_items.distinct()), min_support
    )
    support = count("*")
    prefix_cols = []
    levels = []
    for item_col in [f"item_{position}" for position in range(1, max_size)]:
        candidates = _extend_itemsets(
            materialize(occurrences), prefix_cols, min_support
        ).select(
            "basket",
            "size",
            *prefix_cols,
            col("item").alias(item_col),
            col("next_item").alias("item"),
            col("next_share").alias("share"),
            (col("chance") * col("next_share")).alias("chance"),
        )
        prefix_cols = [*prefix_cols, item_col]
        itemset_cols = [*prefix_cols, "item"]
        frequent = materialize(
            candidates.groupBy(*itemset_cols)
            .agg(
                support.alias("support"),
                (support / num_baskets / F.max("chance")).alias("lift"),
            )
            .filter(col("support") >= min_support)
        )
        levels.append(frequent.withColumn("items", sort_array(array(*itemset_cols))))
        occurrences = lookup_join(
            candidates, frequent.select(*itemset_cols), itemset_cols, "semi"
        )
    return union_by_name(levels).select("items", "support", "lift")
