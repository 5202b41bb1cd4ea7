"""Number parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Integer and amount formats used in the supplier and marketing spreadsheets.
COUNT_PATTERN = r"-?[0-9][0-9,]*"
AMOUNT_PATTERN = r"-?[0-9][0-9,]*(\.[0-9]+)?"


def _extract_first_number(text: Column | str, pattern: str, data_type: str) -> Column:
    return replace(regexp_extract(text, pattern, 0), lit(",")).try_cast(data_type)


def amount_in(text: Column | str) -> Column:
    """Extract the first amount, to two decimal places: ``'Rs. 1,310.5'`` gives 1310.50."""
    return _extract_first_number(text, AMOUNT_PATTERN, MONEY_TYPE)


def count_in(text: Column | str) -> Column:
    """Extract the first integer: ``'1,204 clicks'`` gives 1204."""
    return _extract_first_number(text, COUNT_PATTERN, "bigint")


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return zero_if_null(F.sum(filtered_amount)).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
