"""Gap filling for daily series whose range is derived from data that may contain outlier dates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, datediff, sequence, when

# Gaps of up to this many consecutive days without sales are zero-filled.
MAX_SALES_GAP_DAYS = 90


def days_until(next_sale_date: Column) -> Column:
    """Return the dates from ``date_day`` up to, but excluding, the next sale.

    A gap longer than ``MAX_SALES_GAP_DAYS`` is treated as a period with nothing on offer and is
    not filled. An order misdated by years therefore adds one day rather than years of zeros.
    """
    is_short_gap = datediff(next_sale_date, "date_day") <= MAX_SALES_GAP_DAYS + 1
    last_day = when(is_short_gap, date_sub(next_sale_date, 1)).otherwise(
        col("date_day")
    )
    return sequence("date_day", last_day)
