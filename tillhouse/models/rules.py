"""Business rules, accepted values and fixed dates."""

from datetime import UTC, date, time

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, translate

from tillhouse.functions.text import Vocabulary

# Canonical values and aliases for the five conformed columns.
STATUSES = Vocabulary(
    ("Placed", "Shipped", "Delivered", "Cancelled", "Returned"),
    {"canceled": "Cancelled"},
)
CITIES = Vocabulary(
    (
        "Bengaluru",
        "Mumbai",
        "Delhi",
        "Hyderabad",
        "Chennai",
        "Pune",
        "Kolkata",
        "Ahmedabad",
        "Jaipur",
        "Surat",
    ),
    {"bangalore": "Bengaluru"},
)
CATEGORIES = Vocabulary(
    ("Electronics", "Home & Kitchen", "Fashion", "Books", "Beauty", "Sports"),
    {"home and kitchen": "Home & Kitchen"},
)
PAYMENT_METHODS = Vocabulary(
    ("UPI", "Credit Card", "Debit Card", "Net Banking", "Wallet", "COD")
)
CHANNELS = Vocabulary(("Meta Ads", "Google Ads", "Email", "SEO", "Influencer"))

# Maps each (raw table, column) pair to its vocabulary.
CONFORMED_COLUMNS = {
    ("raw_customers", "city"): CITIES,
    ("raw_products", "category"): CATEGORIES,
    ("raw_orders", "status"): STATUSES,
    ("raw_payments", "method"): PAYMENT_METHODS,
    ("raw_marketing_spend", "channel"): CHANNELS,
}

# Event types that mark a session's progress, in funnel order.
FUNNEL_STAGES = ("product_view", "add_to_cart", "checkout", "purchase")

# Case-insensitive substrings that identify a bot user agent.
BOT_WORDS = ("bot", "crawler", "spider", "python-requests")

# Order lines that match on all of these columns are duplicate submissions from the storefront.
LINE_DEDUP_COLUMNS = ("order_id", "product_id", "quantity", "item_price", "created_at")

# The email domain of QA accounts, and the legacy storefront's sentinel for an unknown date.
TEST_EMAIL_SUFFIX = "@shop-test.example"
PLACEHOLDER_DATE = date(1900, 1, 1)

# The first day of the date dimension, and the start time of the nightly load.
CALENDAR_START = date(2024, 1, 1)
NIGHTLY_START = time(19, 30, tzinfo=UTC)

# Report labels for a missing value and for a subtotal.
UNKNOWN = "(unknown)"
ALL = "(all)"


def is_billable() -> Column:
    """Check whether ``status`` counts towards gross revenue: non-null and not cancelled."""
    return coalesce(col("status") != "Cancelled", lit(False))


def is_returned() -> Column:
    """Check whether ``status`` marks the order as returned."""
    return col("status").eqNullSafe("Returned")


def channel_of(utm_source: Column) -> Column:
    """Map a UTM source such as ``google_ads`` to its marketing channel, or null if unknown."""
    return CHANNELS.conform(translate(utm_source, "_", " "))
