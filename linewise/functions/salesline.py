"""Column expressions for space-separated sales lines.

A sales line is ``sale_date city product price``, fields split at every
single space.  Splitting follows the classic Java ``String.split`` rule the
sales files were written for: empty fields at the end are dropped, leading
and inner empty fields stay.  So a doubled space, a leading space or a city
containing a space shifts the fields, and the line then fails on its price.

A line is good when it has at least four fields and the fourth is a decimal
number: optional sign, digits with an optional fraction (or a fraction
alone) and an optional exponent, surrounded by any characters up to U+0020.
Fields after the fourth are ignored.  Dates are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price: optional sign, digits with optional fraction or a bare fraction,
# optional exponent, padded by control characters or spaces (U+0000-U+0020).
_PRICE_PATTERN = (
    "\\A[\\x00-\\x20]*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\\x00-\\x20]*\\z"
)

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_PRICE = "bad_price"

# A sale date written yyyy-MM-dd: used where a real calendar date is needed.
_ISO_DATE_PATTERN = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def fields(value: Column) -> Column:
    """The fields of a line: split at single spaces, trailing empties dropped."""
    return F.split(F.rtrim(value), " ")


def price_text(fields_col: Column) -> Column:
    """The number in the fourth field, as text; '' when it is not a number."""
    return F.regexp_extract(F.coalesce(F.get(fields_col, 3), F.lit("")), _PRICE_PATTERN, 1)


def price(number_text: Column) -> Column:
    return F.when(number_text != F.lit(""), number_text.try_cast("double"))


def bad_reason(fields_col: Column, number_text: Column) -> Column:
    """NULL for a good line, else why it does not parse."""
    return (
        F.when(F.size(fields_col) < F.lit(4), F.lit(REASON_TOO_FEW_FIELDS))
        .when(number_text == F.lit(""), F.lit(REASON_BAD_PRICE))
    )


def sale_year(sale_date: Column) -> Column:
    """Everything before the first '-' of the date (all of it when none)."""
    return F.substring_index(sale_date, "-", 1)


def calendar_date(sale_date: Column) -> Column:
    """The sale date as DATE when it is a real date written yyyy-MM-dd."""
    return F.when(
        sale_date.rlike(_ISO_DATE_PATTERN), F.try_to_date(sale_date, "yyyy-MM-dd")
    )


def exact_sum(amount: Column) -> Column:
    """Sum of DOUBLE amounts, the same however the data is partitioned.

    A floating-point sum depends on the order in which partitions are merged, so
    amounts are summed in decimal with eight places.  What a decimal can't hold
    (more places, or 1e20 and above) is summed beside it, so every amount counts.
    """
    return joined(F.sum(decimal_part(amount)), F.sum(rest_part(amount)))


def decimal_part(amount: Column) -> Column:
    """The part of an amount that is summed exactly."""
    return amount.try_cast("decimal(28,8)")


def rest_part(amount: Column) -> Column:
    """What ``decimal_part`` leaves of an amount: zero for ordinary prices."""
    return amount - F.coalesce(decimal_part(amount).cast("double"), F.lit(0.0))


def joined(decimal_total: Column, rest_total: Column) -> Column:
    """The total of amounts from the sums of both parts."""
    return F.coalesce(decimal_total.cast("double"), F.lit(0.0)) + F.coalesce(rest_total, F.lit(0.0))
