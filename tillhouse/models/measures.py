"""Measure definitions shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.numbers import sum_money
from tillhouse.models.gold import FUNNEL_FLAGS
from tillhouse.models.rules import is_billable, is_returned


def revenue_measures() -> dict[str, Column]:
    """Return sales aggregates: ``gross`` excludes cancellations; ``net`` also excludes returns."""
    return {
        "gross": sum_money("gross_revenue", is_billable()),
        "returned": sum_money("gross_revenue", is_returned()),
        "net": sum_money("gross_revenue", is_billable() & ~is_returned()),
    }


def revenue(*names: str) -> list[Column]:
    """Return the given revenue measures (all by default), aliased as ``<name>_revenue``."""
    measures = revenue_measures()
    return [measures[name].alias(f"{name}_revenue") for name in names or measures]


def funnel_counts() -> dict[str, Column]:
    """Return aggregates over the session fact: total and per-stage counts, in funnel order."""
    stage_counts = {
        stage: count_if(col(flag) == 1) for stage, flag in FUNNEL_FLAGS.items()
    }
    return {"sessions": count("*"), **stage_counts}


def customer_type() -> Column:
    """Label a sale ``new`` on the customer's first order date and ``returning`` otherwise."""
    return when(col("order_date") == col("first_order_date"), "new").otherwise(
        "returning"
    )
