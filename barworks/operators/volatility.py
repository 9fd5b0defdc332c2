"""Forecasts of weekly volatility by one linear model that all symbols share.

Volatility comes in spells, so the coming week is predicted from the last week,
the last month, the last quarter and the whole past.  The model works on
``log(1 + volatility)``, which keeps a few wild weeks from ruling it.

A symbol has one row a week, so its whole series is small enough for one task.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weeks that the mean behind each input covers.
SPANS = {"last_week": 1, "last_month": 4, "last_quarter": 13}
INPUTS = [*SPANS, "whole_past"]


def volatility_inputs(weekly: DataFrame) -> DataFrame:
    """Each week of a symbol, and the one after its last, with what earlier weeks tell about it.

    Returns ``symbol``, ``week_starting``, ``actual``, ``previous`` (the row
    before, however long ago) and the model's inputs, which are NULL only if no
    earlier week has a volatility.  First weeks are left out.
    """
    weeks = weekly.select("symbol", "week_starting", F.col("avg_daily_volatility").alias("actual"))
    coming = weeks.groupBy("symbol").agg(F.date_add(F.max("week_starting"), 7).alias("week_starting"))
    series = Window.partitionBy("symbol").orderBy("week_starting")
    level = F.log1p(F.greatest("actual", F.lit(0.0)))
    past = F.avg("level").over(series.rowsBetween(Window.unboundedPreceding, -1))
    means = {name: F.coalesce(F.avg("level").over(series.rowsBetween(-n, -1)), past) for name, n in SPANS.items()}
    return (
        weeks.unionByName(coming, allowMissingColumns=True)
        .withColumn("level", F.when(F.col("actual").isNotNull(), level))
        .withColumns({"place": F.row_number().over(series), "previous": F.lag("actual").over(series)})
        .withColumns({**means, "whole_past": past})
        .where("place > 1")
        .drop("place")
    )


def fit_volatility(known: DataFrame) -> Column:
    """Fit the model on rows of :func:`volatility_inputs` and return its forecast as a column.

    Without rows to learn from, a symbol's last week is the forecast.
    """
    known = known.where("level IS NOT NULL AND whole_past IS NOT NULL")
    if known.isEmpty():
        level = F.coalesce("last_week", F.lit(0.0))
    else:
        rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(known)
        # The inputs overlap; a slight penalty keeps their weights steady.
        model = LinearRegression(featuresCol="inputs", labelCol="level", regParam=1e-4).fit(rows)
        usual = known.agg(F.avg("level")).first()[0]
        level = F.lit(float(model.intercept))
        for name, weight in zip(INPUTS, model.coefficients):
            level = level + F.coalesce(name, F.lit(usual)) * float(weight)
    # Rounded, as sums differ in their last digits with the order of rows.
    return F.round(F.expm1(F.greatest(level, F.lit(0.0))), 6)


def volatility_forecast(inputs: DataFrame, cutoff: Column) -> DataFrame:
    """Forecast every week from ``cutoff`` on with a model of the weeks before it.

    ``inputs`` comes from :func:`volatility_inputs` and is read several times.
    ``predicted`` is never NULL or negative; ``actual`` is NULL for weeks to come.
    """
    predicted = fit_volatility(inputs.where(F.col("week_starting") < cutoff))
    return inputs.where(F.col("week_starting") >= cutoff).select(
        "symbol", "week_starting", predicted.alias("predicted"), "actual", "previous"
    )
