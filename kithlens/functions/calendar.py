"""Column expressions for time bucketing and YYMMDD dates. All are independent of the time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 70


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide `value` by a positive `divisor`. Exact for all 64-bit integers, including negatives."""
    if divisor < 1:
        raise ValueError(f"a period must have a positive length, not {divisor}")
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def from_yymmdd(text: Column) -> Column:
    """Parse a YYMMDD string, allowing missing leading zeros. Return null for invalid dates."""
    yymmdd = F.when(text.rlike(r"\A[0-9]{1,6}\z"), text.try_cast("int"))
    year = (yymmdd / 10_000).cast("int")
    month = (yymmdd / 100).cast("int") % 100
    day = yymmdd % 100
    century = F.when(year >= CENTURY_PIVOT, 1900).otherwise(2000)
    month_start = F.make_date(
        century + year, F.when(month.between(1, 12), month), F.lit(1)
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def to_yymmdd(date: Column) -> Column:
    """Format a date as a zero-padded YYMMDD string."""
    yymmdd = F.year(date) % 100 * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    return F.lpad(yymmdd.cast("string"), 6, "0")
