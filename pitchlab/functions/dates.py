"""Date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlab.functions import Expr, to_column


def age_on(as_of: Expr, birth_date: Expr) -> Column:
    """Return the age in whole years; a 29 February birthday falls on 1 March in non-leap years."""

    def date_key(date: Column) -> Column:
        return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)

    return F.floor(
        (date_key(to_column(as_of)) - date_key(to_column(birth_date))) / 10000
    ).cast("int")


def month_of(timestamp: Expr) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``, regardless of the session time zone."""
    return F.substring(to_column(timestamp).cast("string"), 1, len("yyyy-MM"))
