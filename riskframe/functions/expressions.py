"""Column expressions shared by the operators.

All of them are Spark SQL built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.sources.schemas import DATE_FORMAT

# All characters with the Unicode property White_Space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def rnd(x: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value a report shows.

    The double is first fixed to 8 decimals, so a value such as 1.005 that a
    binary double holds as 1.00499999... still rounds like the printed number.
    """
    return F.round(x.cast("decimal(30,8)"), digits).cast("double")


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator, denominator)


def pct(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """A rounded percentage: ``rnd(100 * a / b, digits)``, null for b = 0."""
    return rnd(ratio_pct(numerator, denominator), digits)


def rows() -> Column:
    return F.count(F.lit(1))


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true (false and null are not counted).

    Written as ``count(when(p, 1))`` so the predicate appears once: plans that
    share a subquery then stay identical and Spark reuses its shuffle.
    """
    return F.count(F.when(predicate, F.lit(1)))


def rate(predicate: Column) -> Column:
    """Measure rate: percent of the group's rows where ``predicate`` holds; 0 on no rows."""
    return F.coalesce(ratio_pct(count_where(predicate), rows()), F.lit(0.0))


def violations(predicate: Column) -> Column:
    """Rows that break a rule; a null predicate counts as a violation."""
    return count_where(~F.coalesce(predicate, F.lit(False)))


def parse_date_strict(c: Column, name: str, fmt: str = DATE_FORMAT) -> Column:
    """Text to date; a non-null value that is not a valid date fails the job."""
    parsed = F.try_to_date(c, fmt)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"invalid {name}: "), c))).otherwise(parsed)


def parse_date_lenient(c: Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to date; text that is not a valid date becomes null."""
    return F.try_to_date(c, fmt)


def flag(c: Column) -> Column:
    """Boolean flag to 0/1, null staying null."""
    return c.cast("int")


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def month_label(d: Column) -> Column:
    """Month label such as 2024-02; null for a null date."""
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    """Quarter label such as 2024Q1; null for a null date."""
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def month_index(label: Column) -> Column:
    """Months since year 0 for a yyyy-MM label, so calendar neighbours differ by 1."""
    return (F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1)


def lookup(c: Column, mapping: Mapping[str, object]) -> Column:
    """Exact lookup of a text value; anything else, null included, gives null."""
    items = list(mapping.items())
    first_key, first_value = items[0]
    expr = F.when(c == first_key, F.lit(first_value))
    for key, value in items[1:]:
        expr = expr.when(c == key, F.lit(value))
    return expr


def in_set(c: Column, values: Iterable[str]) -> Column:
    """Exact membership; null for a null value."""
    return c.isin(list(values))


def one_if(predicate: Column) -> Column:
    """1 where the predicate holds, 0 otherwise (null included)."""
    return F.when(predicate, 1).otherwise(0)


def timestamp_ntz(value: _dt.datetime) -> Column:
    """A time-zone-free timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def band_low_good(value: Column, green_below: float = 10.0, red_above: float = 20.0) -> Column:
    """Traffic light where low is good: Green below, Yellow between (inclusive), Red above."""
    return (F.when(value < green_below, "Green")
            .when(value <= red_above, "Yellow")
            .when(value > red_above, "Red"))


def band_high_good(value: Column, green_above: float = 80.0, red_below: float = 60.0) -> Column:
    """Traffic light where high is good: Green above, Yellow between (inclusive), Red below."""
    return (F.when(value > green_above, "Green")
            .when(value >= red_below, "Yellow")
            .when(value < red_below, "Red"))
