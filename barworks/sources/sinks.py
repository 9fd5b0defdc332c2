"""Table publication: atomic replace, views and versioned folders.

A replaced table is written to a fresh version folder first and then
re-pointed in the catalog, so readers see either the old table or the new
one, never a half-written one, and a failed write leaves the old table.
Old version folders are kept; retention is left to the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _split_name(name: str) -> tuple[str | None, str]:
    if "." in name:
        db, table = name.split(".", 1)
        return db, table
    return None, name


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str) -> None:
    db, _ = _split_name(name)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder that holds the versions of table ``name``."""
    base = root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name.replace('.', '/')}"


def new_version_folder(
    spark: SparkSession, name: str, root: str | None = None, version: str | None = None
) -> str:
    """A fresh folder for the next version of table ``name``."""
    return f"{table_root(spark, name, root)}/v={version or uuid.uuid4().hex}"


def point_table(spark: SparkSession, name: str, folder: str, schema: StructType | None = None) -> None:
    """Switch catalog table ``name`` to the data in ``folder`` (one metadata change).

    A new table gets the columns of ``schema``, by default all that the files hold.
    """
    ensure_database(spark, name)
    quoted = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {quoted}")
    else:
        columns = f"({schema.toDDL()})" if schema else ""
        spark.sql(f"CREATE TABLE {quoted} {columns} USING parquet LOCATION '{folder}'")


def replace_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    version: str | None = None,
    sort_within: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the table to it.

    Returns the version folder.  The write happens before any catalog change.
    """
    spark = df.sparkSession
    folder = new_version_folder(spark, name, root, version)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("overwrite").parquet(folder)
    point_table(spark, name, folder)
    return folder


def publish_view(spark: SparkSession, name: str, sql_body: str) -> None:
    """Create or replace a catalog view (the staging layer)."""
    ensure_database(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {sql_body}")


def write_version(df: DataFrame, name: str, root: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` without switching the table to it."""
    folder = new_version_folder(df.sparkSession, name, root)
    df.write.parquet(folder)
    return folder


def switch_tables(spark: SparkSession, folders: dict[str, str], schemas: dict[str, StructType] | None = None) -> None:
    """Point several tables at new version folders, all or none of them.

    ``schemas`` names the columns of tables whose files hold others besides.

    Should one switch fail, the tables already switched go back to what they
    were before.
    """
    before: dict[str, str | None] = {}
    try:
        for name, folder in folders.items():
            exists = spark.catalog.tableExists(name)
            before[name] = table_location(spark, name) if exists else None
            point_table(spark, name, folder, (schemas or {}).get(name))
    except Exception:
        for name, folder in before.items():
            if folder is not None:
                point_table(spark, name, folder)
            elif spark.catalog.tableExists(name):
                spark.sql(f"DROP TABLE {_quote(name)}")
        raise


def table_location(spark: SparkSession, name: str) -> str:
    """The version folder that table ``name`` points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]
