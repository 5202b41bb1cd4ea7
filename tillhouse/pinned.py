"""Date-dependent jobs pinned to the August 2026 close, the period their SQL definitions use.

The underlying jobs take dates as arguments and default to the current time or to all dates. These
wrappers return the same rows whenever they run, as required for audits and version comparisons.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit import history, reconciliation, totals
from tillhouse.functions.times import DAY
from tillhouse.learning import forecast, orders, recommendations, sessions
from tillhouse.models.rules import NIGHTLY_START
from tillhouse.plans import drills, ingest, reload, silver
from tillhouse.reports import dashboard

QUARTER_START = date(2026, 6, 1)
CLOSING_DATE = date(2026, 8, 31)
RUN_START = datetime.combine(date(2026, 9, 6), NIGHTLY_START)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze ingest for 6 September."""
    return ingest.bronze_ingest(spark, data_dir, run_start=RUN_START)


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restart drill for the 6 September ingest."""
    return drills.bronze_ingest_restart(spark, data_dir, RUN_START)


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reload as of 7 September."""
    return reload.full_reload(spark, data_dir, run_start=RUN_START + DAY)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the Silver build as of 4 September."""
    return silver.silver_build(spark, data_dir, run_date=date(2026, 9, 4))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source freshness through 6 September."""
    return history.source_freshness(spark, data_dir, RUN_START.date())


def checkpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit totals as of the closing date."""
    return totals.checkpoint_totals(spark, data_dir, CLOSING_DATE)


def order_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down orders by status through the closing date."""
    return totals.order_status_split(spark, data_dir, CLOSING_DATE)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against revenue through the closing date."""
    return reconciliation.reconcile_payments(spark, data_dir, CLOSING_DATE)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue through the closing date."""
    return dashboard.revenue_summary(spark, data_dir, CLOSING_DATE)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for Fashion from June to August."""
    return dashboard.dashboard_refresh(
        spark, data_dir, QUARTER_START, CLOSING_DATE, "Fashion"
    )


def order_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the return risk of orders from 1 May onwards."""
    return orders.order_return_model(spark, data_dir, date(2026, 5, 1))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases as of 1 June."""
    return orders.repeat_purchase_model(spark, data_dir, QUARTER_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate product recommendations as of 1 June."""
    return recommendations.product_recommendations(spark, data_dir, QUARTER_START)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the first four weeks of August."""
    return forecast.revenue_forecast(spark, data_dir, date(2026, 8, 1))


def session_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the purchase propensity of sessions from 15 August onwards."""
    return sessions.session_purchase_model(spark, data_dir, date(2026, 8, 15))


def bot_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bot scores for sessions first seen after the closing date."""
    return sessions.bot_behaviour_model(spark, data_dir, CLOSING_DATE + DAY)
