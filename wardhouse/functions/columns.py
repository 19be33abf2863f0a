"""Column expressions used across the jobs.

Every function returns a Spark ``Column`` built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation; none is a UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value: Column | str | dt.date) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.col(value)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (or date)."""
    return F.to_date(as_col(ts))


def date_key(day: Column | str) -> Column:
    """``yyyymmdd`` integer key of a day: year*10000 + month*100 + day; null stays null."""
    d = F.to_date(as_col(day))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = as_col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date (null stays null)."""
    return F.trunc(F.to_date(as_col(ts)), "month")


def completed_years(birth: Column | str, as_of: Column | str | dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    The age rises on the birthday; a 29 February birthday is reached on
    1 March in common years.  A birth after ``as_of`` gives a negative age that
    rises on the birthday too: -1 in the year before birth.
    """
    b = as_col(birth)
    a = as_col(as_of)
    md_b = F.month(b) * 100 + F.dayofmonth(b)
    md_a = F.month(a) * 100 + F.dayofmonth(a)
    return (F.year(a) - F.year(b) - F.when(md_a < md_b, 1).otherwise(0)).cast("smallint")


# Age bands of the patient dimension: lower bounds 18, 35, 50 and 65.
AGE_BANDS = [(18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64")]
OLDEST_BAND = "65+"


def age_group(age: Column | str) -> Column:
    """Band of a completed age: 0-17, 18-34, 35-49, 50-64, 65+."""
    a = as_col(age)
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(a < upper, label) if expr is None else expr.when(a < upper, label)
    return expr.otherwise(OLDEST_BAND)


def rate_4dp(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as decimal(5,4), rounded half up; null for a zero denominator."""
    n = as_col(numerator).cast("decimal(20,0)")
    d = F.nullif(as_col(denominator).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(n / d, 4).cast("decimal(5,4)")


def zero_money() -> Column:
    return F.lit(0).cast("decimal(12,2)")


def calendar_columns(day: Column | str) -> list[Column]:
    """The calendar attributes of a day, named as in the date dimension."""
    d = as_col(day)
    return [
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        (F.weekday(d) + 1).cast("smallint").alias("day_of_week"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def render_text(c: Column, data_type: str) -> Column:
    """Render a value as audit text.

    Integers in decimal, decimals with their two places, dates yyyy-MM-dd,
    timestamps yyyy-MM-dd HH:mm:ss followed by .ffffff only when the
    fraction is non-zero, booleans true/false and strings as stored.
    """
    if data_type.startswith("timestamp"):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(c, "SSSSSS")
        return F.when(c.isNull(), None).otherwise(
            F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
        )
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
