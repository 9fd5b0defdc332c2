"""barworks: daily market-bar analytics on Spark.

Loads open/high/low/close/volume bars landed by market-data vendors into a
typed raw table, builds staging, daily and weekly layers, checks data quality,
prepares lag features, trains one random forest per symbol and dates its
forecasts with a trading calendar.  Every step is a DataFrame -> DataFrame
function, so jobs compose with ``DataFrame.transform`` and run in parallel.
"""

__version__ = "0.1.0"
