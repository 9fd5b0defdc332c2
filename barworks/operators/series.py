"""Windows over a symbol's series, computed in slices of the calendar.

A window over a whole series puts all bars of a symbol in one task.  Here a
series is cut every ``SLICE_WEEKS`` weeks, and the few rows that a window
reaches beyond a cut are carried across it.  Windows then run over symbol and
slice, so one symbol's bars spread over many tasks.

Cuts fall between dates, so bars of one date stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE_WEEKS = 13
SLICE = "series_slice"
CARRIED = "carried_across"
#: The first Sunday and Monday of 1970; cuts fall on the first day of a week.
FIRST_DAYS = {"sunday": "1970-01-04", "monday": "1970-01-05"}


def slice_of(date: Column, first_day: str = "sunday") -> Column:
    """Number of the slice that holds ``date``; no week is cut.  NULL dates have a slice of their own, NULL."""
    days = F.datediff(date, F.lit(FIRST_DAYS[first_day]).cast("date"))
    return F.floor(days / (7 * SLICE_WEEKS)).cast("int")


def series_window() -> WindowSpec:
    """A symbol's bars of one slice, oldest first; NULL dates sort first.

    A NULL symbol is a series of its own.
    """
    return Window.partitionBy("symbol", SLICE).orderBy(F.col("date").asc_nulls_first())


def _reaching(sliced: DataFrame, rows: int, forward: bool) -> DataFrame:
    """The last ``rows`` bars before each slice (``forward``), or the first ones after it.

    Only that many bars of every slice are shuffled: the limit on
    ``row_number`` is applied before the exchange too.
    """
    date, part = F.col("date"), F.col(SLICE)
    inward = date.desc_nulls_last() if forward else date.asc_nulls_first()
    onward = part.asc_nulls_first() if forward else part.desc_nulls_last()
    columns = [c for c in sliced.columns if c != SLICE]
    edge = (
        sliced.withColumn("place", F.row_number().over(Window.partitionBy("symbol", SLICE).orderBy(inward)))
        .where(F.col("place") <= rows)
        .groupBy("symbol", SLICE)
        .agg(F.sort_array(F.collect_list(F.struct("place", F.struct(*columns).alias("bar")))).alias("edge"))
    )
    # A slice may hold fewer bars than needed, but never none, so this many slices suffice.
    passed = Window.partitionBy("symbol").orderBy(onward).rowsBetween(-rows, -1)
    nearest_first = F.flatten(F.reverse(F.collect_list("edge").over(passed)))
    return (
        edge.select(SLICE, F.slice(nearest_first, 1, rows).alias("nearest"))
        .select(SLICE, F.explode("nearest").alias("near"))
        .select("near.bar.*", SLICE)
        .select(*sliced.columns)
    )


def in_slices(bars: DataFrame, before: int, after: int = 0, first_day: str = "sunday") -> DataFrame:
    """Add each bar's slice, and to each slice copies of the bars that windows reach beyond it.

    ``before`` and ``after`` say how many rows a window looks back and ahead.
    Copies are marked in ``CARRIED``; drop them with :func:`own_bars` once the
    windows over :func:`series_window` are computed.
    """
    sliced = bars.withColumn(SLICE, slice_of(F.col("date"), first_day))
    found = sliced.withColumn(CARRIED, F.lit(False))
    for rows, forward in ((before, True), (after, False)):
        if rows:
            found = found.union(_reaching(sliced, rows, forward).withColumn(CARRIED, F.lit(True)))
    return found


def own_bars(found: DataFrame) -> DataFrame:
    """Drop the copies that :func:`in_slices` made."""
    return found.where(~F.col(CARRIED)).drop(CARRIED)
