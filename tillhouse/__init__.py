"""A commerce lakehouse on Spark: nightly Bronze, Silver and Gold layers with audits and reports."""

__version__ = "0.1.0"
