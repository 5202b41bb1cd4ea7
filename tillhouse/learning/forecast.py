"""Forecasting daily revenue per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    dayofweek,
    explode,
    greatest,
    lead,
    lit,
    percentile,
    sequence,
    when,
)

from tillhouse.functions.numbers import sum_money, zero_if_null, safe_divide
from tillhouse.functions.times import DAY, day
from tillhouse.lake import open_shop
from tillhouse.learning.series import days_until
from tillhouse.operators.frames import union_by_name
from tillhouse.reports.sales import daily_category_revenue
from tillhouse.scratch import materialize

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 240


def _fill_date_gaps(
    daily_revenue: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Zero-fill trading and forecast dates for each category with sales before ``first_day``."""
    next_sale_date = lead("date_day").over(
        Window.partitionBy("category").orderBy("date_day")
    )
    dates_to_horizon = sequence("date_day", day(first_day + (horizon_days - 1) * DAY))
    date_spine = (
        daily_revenue.filter(col("date_day") < day(first_day))
        .withColumn(
            "days",
            when(next_sale_date.isNull(), dates_to_horizon).otherwise(
                days_until(next_sale_date)
            ),
        )
        .select("category", explode("days").alias("date_day"))
    )
    return (
        union_by_name([daily_revenue, date_spine.withColumn("wanted", lit(True))])
        .groupBy("category", "date_day")
        .agg(
            sum_money("gross_revenue").alias("actual_revenue"),
            F.max("wanted").alias("wanted"),
        )
        .filter("wanted")
    )


def forecast(daily_revenue: DataFrame, first_day: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual revenue per category for ``horizon_days`` from ``first_day``.

    The forecast is a linear trend times a day-of-week factor, scaled by the weighted median ratio
    of actual to fitted revenue. Using the median keeps rare reseller bulk orders from inflating it.
    The fit uses all history before ``first_day`` with exponentially decaying weights, so outlying
    early dates can't distort the trend. Each window partition has one row per calendar day.
    """
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", dayofweek("date_day"))
    day_offset = datediff("date_day", day(first_day))
    observed = when(day_offset < 0, col("actual_revenue").cast("double"))
    weight = ceil(F.pow(lit(2), 30 + day_offset / HALF_LIFE_DAYS))

    def weighted_mean(value: Column, window: Window = category_window) -> Column:
        non_null_weight = when(value.isNotNull(), weight)
        return safe_divide(
            F.sum(value * weight).over(window), F.sum(non_null_weight).over(window)
        )

    deseasonalised = col("levelled")
    centred_day = day_offset - col("middle")
    slope = safe_divide(
        weighted_mean(centred_day * deseasonalised),
        weighted_mean(when(deseasonalised.isNotNull(), centred_day * centred_day))
        + 1e-9,
    )
    trend = coalesce(weighted_mean(deseasonalised), lit(1.0)) + zero_if_null(
        slope * centred_day
    )
    median_ratio = percentile(safe_divide(observed, col("expected")), 0.5, weight).over(
        category_window
    )
    return (
        _fill_date_gaps(daily_revenue, first_day, horizon_days)
        .withColumn("rhythm", weighted_mean(observed, weekday_window))
        .withColumn("levelled", safe_divide(observed, col("rhythm")))
        .withColumn(
            "middle", weighted_mean(when(deseasonalised.isNotNull(), day_offset))
        )
        .withColumn("expected", greatest(col("rhythm") * trend, lit(0.0)))
        .withColumn("forecast", greatest(col("expected") * median_ratio, lit(0.0)))
        .filter(day_offset >= 0)
        .select("category", "date_day", "actual_revenue", "forecast")
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date, days: int = 28
) -> DataFrame:
    """Forecast daily gross revenue per category from ``first_day``, alongside the actuals."""
    daily_revenue = materialize(daily_category_revenue(open_shop(spark, data_dir)))
    return forecast(daily_revenue, first_day, days)
