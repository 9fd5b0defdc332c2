"""Typed reads of the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` under ``base_dir`` with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
