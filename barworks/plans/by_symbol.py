"""Results that are kept per symbol and brought up to date for changed symbols only.

A stored result consists of generations.  Each refresh compares a fingerprint of
every symbol's bars with the one its stored rows were computed from, computes
new, changed and returned symbols afresh, and writes just their rows.  An index
then tells for each symbol the generation that holds its rows; symbols without
bars drop out of it.  The index is written last, so a refresh that fails leaves
the previous result as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.expressions import with_nan_as_null
from barworks.schemas import PRICE_COLUMNS, STAGING_COLUMNS
from barworks.session import checkpoint_dir
from barworks.sources.sinks import write_version

INDEX = "symbol string, fingerprint string, generation int"


def fingerprints(bars: DataFrame) -> DataFrame:
    """One row per symbol with a fingerprint of its bars, whatever their order.

    Bars are summed up before the shuffle.  NaN and NULL count as equal; load
    stamps don't count.
    """
    bars = with_nan_as_null(bars.select(*STAGING_COLUMNS), PRICE_COLUMNS)
    # Two sums of independent hashes, as equal rows would cancel out in an exclusive or.
    sums = [F.sum(F.xxhash64(F.lit(seed), *STAGING_COLUMNS).cast("decimal(38,0)")) for seed in (1, 2)]
    return bars.groupBy("symbol").agg(F.concat_ws("/", F.count("*"), *sums).alias("fingerprint"))


def _latest_index(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The newest index and its number, 0 if there is none."""
    try:
        found = spark.read.schema(f"{INDEX}, written int").parquet(f"{path}/index")
        newest = found.agg(F.max("written")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    if newest is None:
        return 0, spark.createDataFrame([], INDEX)
    return newest, found.where((F.col("written") == newest) & F.col("fingerprint").isNotNull()).drop("written")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` in the shared checkpoint folder and read it from there, so that Spark knows its size."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_version(df, name, checkpoint_dir(spark)))


def refresh_by_symbol(path: str, bars: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the result stored under ``path`` up to date with ``bars`` and return it.

    ``compute`` makes the result from bars; a symbol's rows may depend on its
    own bars only, and carry it in ``symbol``.  What is returned equals
    ``compute(bars)``, in any order.
    """
    spark = bars.sparkSession
    # Fingerprints and series windows both read the bars, which may come from a costly merge.
    bars = _stored(bars.select(*STAGING_COLUMNS), "refreshed_bars")
    number, index = _latest_index(spark, path)
    index = index.withColumnRenamed("symbol", "stored_symbol").withColumnRenamed("fingerprint", "stored_fingerprint")
    known = F.col("symbol").eqNullSafe(F.col("stored_symbol")) & (F.col("fingerprint") == F.col("stored_fingerprint"))
    state = _stored(fingerprints(bars).join(index, known, "left").select("symbol", "fingerprint", "generation"), "symbol_state")
    unchanged = {row["generation"]: row["count"] for row in state.groupBy("generation").count().collect()}
    changed = unchanged.pop(None, 0)
    if changed or sum(unchanged.values()) != index.count():
        number += 1
        if unchanged:  # otherwise all bars are needed
            symbols = state.where("generation IS NULL").select(F.col("symbol").alias("changed_symbol"))
            bars = bars.join(symbols, F.col("symbol").eqNullSafe(F.col("changed_symbol")), "left_semi")
        compute(bars).write.mode("overwrite").parquet(f"{path}/rows/generation={number}")
        state = state.fillna(number, "generation")
        # The row without a fingerprint makes an index without symbols count, too.
        mark = spark.createDataFrame([(None, None, number)], INDEX)
        state.unionByName(mark).write.mode("overwrite").parquet(f"{path}/index/written={number}")
    empty = compute(bars.limit(0))
    if not changed and not unchanged:
        return empty
    stored = spark.read.schema(f"{empty.schema.toDDL()}, generation int").parquet(f"{path}/rows")
    stored = stored.where(F.col("generation").isin([*unchanged, number] if changed else [*unchanged]))
    if unchanged:  # otherwise the newest generation holds the rows of all symbols, and no others
        current = state.select(F.col("symbol").alias("current_symbol"), F.col("generation").alias("current_generation"))
        same = F.col("symbol").eqNullSafe(F.col("current_symbol")) & (F.col("generation") == F.col("current_generation"))
        stored = stored.join(current, same, "left_semi")
    return stored.select(*empty.columns)
