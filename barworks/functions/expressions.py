"""Column expressions shared by the jobs.  All run inside the JVM (codegen)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped around comma-separated request items: space, tab,
# line feed, carriage return, vertical tab and form feed.
_EDGE_SPACE = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Scales first, then rounds to an integer: the same double arithmetic a SQL
    warehouse applies, so results agree bit for bit across engines.
    """
    scale = float(10**places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(numerator, denominator)


def nan_to_null(c: Column) -> Column:
    """NaN marks a missing vendor value; treat it like NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def week_start(date: Column, first_day: str = "sunday") -> Column:
    """The first day of the week holding ``date``.

    ``sunday`` follows the warehouse's bare WEEK truncation; ``monday`` gives
    ISO weeks.  dayofweek numbers Sunday 1 to Saturday 7.
    """
    if first_day == "sunday":
        return F.date_sub(date, F.dayofweek(date) - 1)
    if first_day == "monday":
        return F.date_sub(date, (F.dayofweek(date) + 5) % 7)
    raise ValueError(f"unknown first_day {first_day!r}")


def strip_edges(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def split_symbol_list(c: Column) -> Column:
    """Split a comma-separated request list into trimmed items, keeping empties."""
    return F.transform(F.split(c, ",", -1), strip_edges)


def decimal_lit(value: float | str) -> Column:
    """An exact decimal literal, so fractions like 0.2 multiply without error."""
    return F.lit(Decimal(str(value)))
