"""Reading document tables and storing intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.session import checkpoint_dir, cut_lineage


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared checkpoint folder and read it from there."""
    return cut_lineage(df)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read that.

    Spark then knows the size of the result, so it joins small ones without a
    shuffle and reads many small files in one task.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, chosen by a hash of the unique column ``key``."""
    total = df.count()
    return df if total <= rows else df.where(F.pmod(F.xxhash64(key), F.lit(total)) < rows)
