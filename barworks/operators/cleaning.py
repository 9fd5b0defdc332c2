"""A validated staging layer: bars without faults, and the others with what is wrong with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.expressions import with_nan_as_null
from barworks.schemas import PRICE_COLUMNS, STAGING_COLUMNS


def bars_with_faults(raw: DataFrame) -> DataFrame:
    """Every distinct bar with the list of its faults, ``reasons``, which is empty for a clean one.

    NaN counts as NULL.  Faults are a missing date, symbol, open or close, a
    negative price, a high below the low, and, for bars without any of these,
    another such bar with the same symbol and date.
    """
    bars = with_nan_as_null(raw.select(*STAGING_COLUMNS), PRICE_COLUMNS).distinct()
    faults = {
        "missing_values": F.expr("date IS NULL OR symbol IS NULL OR open IS NULL OR close IS NULL"),
        "negative_prices": F.coalesce(F.least(*PRICE_COLUMNS) < 0, F.lit(False)),
        "inconsistent_hl": F.coalesce(F.col("high") < F.col("low"), F.lit(False)),
    }
    found = F.array_compact(F.array(*(F.when(fault, name) for name, fault in faults.items())))
    bars = bars.withColumn("reasons", found).withColumn("sound", F.size("reasons") == 0)
    # Faulty bars need no partner; by their own hash they spread over all tasks.
    apart = F.when(~F.col("sound"), F.xxhash64(*STAGING_COLUMNS))
    partners = F.count("*").over(Window.partitionBy("symbol", "date", apart))
    repeated = F.col("sound") & (partners > 1)
    return bars.select(*STAGING_COLUMNS, F.when(repeated, F.array(F.lit("repeated_key"))).otherwise(F.col("reasons")).alias("reasons"))


def clean_bars(checked: DataFrame) -> DataFrame:
    """The bars without faults."""
    return checked.where(F.size("reasons") == 0).select(*STAGING_COLUMNS)
