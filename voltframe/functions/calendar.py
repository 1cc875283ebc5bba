"""Calendar attributes as native column expressions of a date column.

Everything here is a pure function of the date, so the calendar never needs a
join: ``with_calendar`` adds the fifteen attributes in place, and
``calendar_table`` materialises them over a date range when a dimension table
is wanted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "year", "month", "day", "dayofweek", "dayofyear", "quarter", "weekofyear", "season",
    "is_weekend", "is_holiday", "is_workday",
    "month_sin", "month_cos", "dayofweek_sin", "dayofweek_cos",
]

SEASONS = ["autumn", "spring", "summer", "winter"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def season(month) -> Column:
    """Meteorological season of a month number: Mar-May spring, Jun-Aug summer, Sep-Nov autumn."""
    m = _c(month)
    return (F.when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .when(m.isin(9, 10, 11), "autumn")
            .when(m.isNotNull(), "winter"))


def _is_month_day(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def _observed_fixed(d: Column, month: int, day: int) -> Column:
    """A fixed-date holiday as observed: Saturday moves to Friday, Sunday to Monday."""
    wd = F.weekday(d)
    return ((_is_month_day(d, month, day) & (wd < 5))
            | ((wd == 4) & _is_month_day(F.date_add(d, 1), month, day))
            | ((wd == 0) & _is_month_day(F.date_sub(d, 1), month, day)))


def _nth_weekday(d: Column, month: int, weekday: int, first_day: int, last_day: int) -> Column:
    dom = F.dayofmonth(d)
    return (F.month(d) == month) & (F.weekday(d) == weekday) & dom.between(first_day, last_day)


def us_federal_holiday(date) -> Column:
    """1 when the date is an observed US federal holiday, else 0.

    Fixed dates (New Year, Juneteenth from 2021, Independence, Veterans,
    Christmas) are observed on the nearest weekday; floating ones are the
    third Monday of January (from 1986) and February, the last Monday of May,
    the first Monday of September, the second Monday of October and the
    fourth Thursday of November.
    """
    d = _c(date)
    y = F.year(d)
    flag = (_observed_fixed(d, 1, 1)
            | (_observed_fixed(d, 6, 19) & (d >= F.lit("2021-06-18").cast("date")))
            | _observed_fixed(d, 7, 4)
            | _observed_fixed(d, 11, 11)
            | _observed_fixed(d, 12, 25)
            | (_nth_weekday(d, 1, 0, 15, 21) & (y >= 1986))
            | _nth_weekday(d, 2, 0, 15, 21)
            | _nth_weekday(d, 5, 0, 25, 31)
            | _nth_weekday(d, 9, 0, 1, 7)
            | _nth_weekday(d, 10, 0, 8, 14)
            | _nth_weekday(d, 11, 3, 22, 28))
    return F.when(d.isNull(), None).otherwise(flag.cast("int"))


def us_day_hours(date) -> Column:
    """Hours on the local wall clock of a US zone that observes daylight saving.

    23 on the spring change, 25 on the autumn change, 24 otherwise.  Through
    2006 the clocks change on the first Sunday of April and the last Sunday of
    October; from 2007 on the second Sunday of March and the first Sunday of
    November.
    """
    d = _c(date)
    y = F.year(d)
    spring = F.when(y <= 2006, _nth_weekday(d, 4, 6, 1, 7)).otherwise(_nth_weekday(d, 3, 6, 8, 14))
    autumn = F.when(y <= 2006, _nth_weekday(d, 10, 6, 25, 31)).otherwise(_nth_weekday(d, 11, 6, 1, 7))
    return F.when(spring, 23).when(autumn, 25).when(d.isNotNull(), 24).cast("int")


def cyclical(value, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = _c(value) * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_columns(date) -> list[Column]:
    """The fifteen calendar attributes of ``date``, in table order.

    Weekday counts from Monday = 0 and the week is the ISO week.
    """
    d = _c(date)
    month = F.month(d)
    dow = F.weekday(d)
    holiday = us_federal_holiday(d)
    weekend = (dow >= 5).cast("int")
    m_sin, m_cos = cyclical(month, 12)
    w_sin, w_cos = cyclical(dow, 7)
    return [
        F.year(d).alias("year"),
        month.alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("dayofweek"),
        F.dayofyear(d).alias("dayofyear"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("weekofyear"),
        season(month).alias("season"),
        weekend.alias("is_weekend"),
        holiday.alias("is_holiday"),
        ((weekend == 0) & (holiday == 0)).cast("int").alias("is_workday"),
        m_sin.alias("month_sin"),
        m_cos.alias("month_cos"),
        w_sin.alias("dayofweek_sin"),
        w_cos.alias("dayofweek_cos"),
    ]


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Append the calendar attributes of ``date_col``."""
    return df.select("*", *calendar_columns(date_col))


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every date from ``start`` to ``end``, both included, as column ``date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))


def calendar_table(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The calendar dimension over a date range: date plus the fifteen attributes."""
    return with_calendar(date_spine(spark, start, end))
