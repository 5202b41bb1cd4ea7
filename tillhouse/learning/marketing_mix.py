"""Marketing mix models that attribute daily revenue to each channel's spend.

Spark aggregates sales and spend by market and day, then fits the markets in parallel. The shop-wide
model has only one series, so it distributes the candidate curve search across tasks instead.
The model (see ``response_curves``) measures correlation, not causation: revenue is also attributed
to spend that merely follows demand.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lead,
    lit,
    percentile,
    posexplode,
    unix_date,
    when,
)

from tillhouse.functions.numbers import sum_money, zero_if_null, safe_divide
from tillhouse.lake import open_shop
from tillhouse.learning.response_curves import (
    CURVE_INDICES,
    Effect,
    ScoreFn,
    LocalCurveSearch,
    ResponseFn,
    estimate_market_effects,
)
from tillhouse.learning.series import days_until
from tillhouse.models.rules import CHANNELS
from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.sources.extracts import Extracts

# A promotion day has over three times the median daily orders of the preceding eight weeks.
SALE_FACTOR, USUAL_DAYS = 3, 56

ESTIMATES_SCHEMA = ", ".join(f"{name} double" for name in Effect._fields)
EFFECTS_SCHEMA = f"{ESTIMATES_SCHEMA}, market_id bigint, channel string"


class SparkSearch:
    """Distributed grid search over a channel's response curves, with one row per candidate."""

    def __init__(self, spark: SparkSession, respond: ResponseFn) -> None:
        self._candidates = spark.range(len(CURVE_INDICES)).toDF("curve")
        self._respond, self._chosen = respond, {}

    def response(self, curve_index: int) -> np.ndarray:
        """Compute and cache the response for the given curve."""
        if curve_index not in self._chosen:
            self._chosen[curve_index] = self._respond([curve_index])[:, 0]
        return self._chosen[curve_index]

    def best(self, score_fn: ScoreFn) -> int:
        """Compute responses and cross-products on the executors; return the best curve's index."""
        respond = self._respond

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = score_fn(respond(batch["curve"].to_numpy()))
                yield pa.record_batch(
                    [batch["curve"], scores], names=["curve", "merit"]
                )

        scored_df = self._candidates.mapInArrow(
            score_batches, "curve bigint, merit double"
        )
        return scored_df.orderBy(desc("merit"), "curve").first().curve


def fit_many_markets(series: DataFrame) -> DataFrame:
    """Fit the markets in parallel. Each market's daily series is loaded into a single task."""

    def fit_market(market_pdf: pd.DataFrame) -> pd.DataFrame:
        return estimate_market_effects(market_pdf, LocalCurveSearch)

    partitioned_df = series.repartition(
        series.sparkSession.sparkContext.defaultParallelism, "market_id"
    )
    return partitioned_df.groupBy("market_id").applyInPandas(fit_market, EFFECTS_SCHEMA)


def fit_one_market(series: DataFrame) -> DataFrame:
    """Fit a single market, running the curve search on executors and the regression on the driver.

    The driver collects only one total per day and channel, regardless of sales volume.
    """
    spark = series.sparkSession
    effects = estimate_market_effects(
        series.toArrow().to_pandas(), partial(SparkSearch, spark)
    )
    return literal_frame(spark, effects.itertuples(index=False), EFFECTS_SCHEMA)


def estimate_mix_effects(
    revenue: DataFrame,
    spend: DataFrame,
    fit_fn: Callable[[DataFrame], DataFrame] = fit_many_markets,
) -> DataFrame:
    """Return spend, attributed revenue, and average and marginal return per market and channel.

    ``revenue`` has one row per ``market_id`` and ``date_day``, with ``revenue`` and
    ``on_promotion``. ``spend`` has any number of rows per key, with ``channel`` and
    ``spend_amount``. An ``attributed_revenue`` below twice its ``standard_error`` may be noise.
    """
    daily_spend = spend.groupBy("market_id", "channel", "date_day").agg(
        sum_money("spend_amount").alias("amount")
    )
    effects = fit_fn(
        union_by_name([revenue.withColumnRenamed("revenue", "amount"), daily_spend])
        .where(isnotnull("date_day"))
        .withColumns(
            {"day": unix_date("date_day"), "amount": col("amount").cast("double")}
        )
        .select("market_id", "day", "channel", "amount", "on_promotion")
    )
    return_metrics = {
        "return_on_spend": safe_divide(col("attributed_revenue"), col("spend")),
        "marginal_return": safe_divide(col("growth"), col("spend")),
    }
    spend_totals = daily_spend.groupBy("market_id", "channel").agg(
        sum_money("amount").alias("spend")
    )
    channel_effects = spend_totals.join(effects, ["market_id", "channel"], "left")
    return channel_effects.withColumns(return_metrics).drop("growth")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue per trading day and flag promotion days based on order volume."""
    # Both windows operate on only one row per calendar day.
    date_window = Window.partitionBy("market_id").orderBy("date_day")
    daily_sales = (
        orders.groupBy(col("order_date").alias("date_day"))
        .agg(count("*").alias("orders"), sum_money("gross_revenue").alias("revenue"))
        .withColumn("market_id", lit(0))
        .withColumn("covered", days_until(lead("date_day").over(date_window)))
    )
    is_observed_day = col("position") == 0
    zero_filled_cols = {
        name: zero_if_null(when(is_observed_day, col(name)))
        for name in ("orders", "revenue")
    }
    median_orders = percentile("orders", 0.5).over(
        date_window.rowsBetween(-USUAL_DAYS, -1)
    )
    return (
        daily_sales.select("*", posexplode("covered").alias("position", "traded"))
        .withColumns({**zero_filled_cols, "date_day": col("traded")})
        .withColumn("on_promotion", col("orders") > SALE_FACTOR * (median_orders + 1))
        .select("market_id", "date_day", "revenue", "on_promotion")
    )


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's effect on the shop's daily revenue, using its full history."""
    shop = open_shop(spark, data_dir)
    all_channels = literal_frame(
        spark, [[name] for name in CHANNELS.values], "channel string"
    )
    recorded_spend = shop.stg_marketing_spend.withColumnRenamed(
        "spend_date", "date_day"
    )
    spend = union_by_name([recorded_spend, all_channels]).where(isnotnull("channel"))
    revenue = daily_revenue(shop.billable_orders)
    effects = estimate_mix_effects(
        revenue, spend.withColumn("market_id", lit(0)), fit_one_market
    )
    return effects.drop("market_id")


def market_mix_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's effect per regional market, with market-specific response curves.

    Input rows are deduplicated, and credits are netted against the day's spend.
    """
    source = Extracts(spark, data_dir)
    revenue = (
        source.read("market_revenue")
        .distinct()
        .groupBy("market_id", col("sale_date").alias("date_day"))
        .agg(
            F.sum("revenue").alias("revenue"),
            F.max("on_promotion").alias("on_promotion"),
        )
    )
    spend = (
        source.read("market_spend")
        .distinct()
        .withColumnRenamed("spend_date", "date_day")
    )
    return estimate_mix_effects(revenue, spend)
