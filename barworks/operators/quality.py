"""Data-quality checks and table profiles.

Every check is a single aggregate with partial (map-side) aggregation, so a
hot symbol never concentrates work in one task.  Checks warn: no row is
dropped or blocked for a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions.expressions import nan_to_null
from barworks.operators.marts import daily_metrics, staging_bars, weekly_summary

# The six key checks run after the layers are published:
# (layer, column that must never be NULL).
KEY_CHECKS = [
    ("stg_stock_data", "date"),
    ("stg_stock_data", "symbol"),
    ("daily_metrics", "date"),
    ("daily_metrics", "symbol"),
    ("weekly_summary", "week_starting"),
    ("weekly_summary", "symbol"),
]


class KeyCheckError(RuntimeError):
    """A required key column holds NULLs in a published layer."""


def validation_counts(bars: DataFrame, date_col: str = "date") -> list[Column]:
    """Aggregate columns: negative_prices, inconsistent_hl, missing_values.

    * negative_prices: rows where any present open/high/low/close is below 0.
    * inconsistent_hl: rows where high and low are both present and high < low.
    * missing_values: missing cells (NULL or NaN) over date, symbol, open and
      close; one row can add up to four.
    """
    o, h, l, c = (nan_to_null(F.col(x)) for x in ("open", "high", "low", "close"))
    cells = [
        F.col(date_col).isNull(),
        F.col("symbol").isNull(),
        o.isNull(),
        c.isNull(),
    ]
    missing = sum((cell.cast("long") for cell in cells[1:]), cells[0].cast("long"))
    return [
        F.count_if(F.least(o, h, l, c) < 0).alias("negative_prices"),
        F.count_if(h < l).alias("inconsistent_hl"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("missing_values"),
    ]


def bar_quality_counts(raw: DataFrame) -> DataFrame:
    """One row: rows_checked and the three validation counts over all bars."""
    return raw.agg(F.count(F.lit(1)).alias("rows_checked"), *validation_counts(raw))


def null_key_counts(staging: DataFrame, daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """The six key checks as rows (model, column_name, failures)."""

    def counts(df: DataFrame, model: str) -> DataFrame:
        checks = [c for m, c in KEY_CHECKS if m == model]
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checks])
        return row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(model).alias("model"),
                            F.lit(c).alias("column_name"),
                            F.col(c).alias("failures"),
                        )
                        for c in checks
                    ]
                )
            ).alias("check")
        ).select("check.*")

    return (
        counts(staging, "stg_stock_data")
        .unionByName(counts(daily, "daily_metrics"))
        .unionByName(counts(weekly, "weekly_summary"))
    )


def not_null_checks(raw: DataFrame) -> DataFrame:
    """Key-check report for the staging, daily and weekly layers built from ``raw``."""
    staging = staging_bars(raw)
    daily = daily_metrics(staging)
    weekly = weekly_summary(daily)
    return null_key_counts(staging, daily, weekly)


def enforce_key_checks(report: DataFrame) -> DataFrame:
    """Raise :class:`KeyCheckError` when any check failed; return the report rows.

    The report holds six rows, so bringing it to the driver is cheap.
    """
    rows = report.collect()
    failed = [r for r in rows if r["failures"]]
    if failed:
        detail = ", ".join(f"{r['model']}.{r['column_name']}={r['failures']}" for r in failed)
        raise KeyCheckError(f"not-null key checks failed: {detail}")
    return report


def rows_per_symbol(raw: DataFrame) -> DataFrame:
    """Row count per symbol, NULL symbol as its own group, repeats included."""
    return raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))


def distinct_symbols(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("symbol").isNotNull()).select("symbol").distinct()


def duplicate_bars(raw: DataFrame) -> DataFrame:
    """(symbol, date) keys held by more than one row."""
    return (
        raw.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def _present(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type, non-missing cells, total rows.

    One aggregate pass counts every column; the schema supplies names and types.
    """
    names = df.columns
    counted = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_present(df, n)).alias(f"__c{i}") for i, n in enumerate(names)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(n).alias("column_name"),
            F.lit(df.schema[n].dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").alias("non_missing"),
            F.col("__rows").alias("total_rows"),
        )
        for i, n in enumerate(names)
    ]
    return counted.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def bars_preview(raw: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` bars by symbol then date, NULLs first (a distributed top-n)."""
    return raw.orderBy(
        F.col("symbol").asc_nulls_first(), F.col("date").asc_nulls_first()
    ).limit(n)
