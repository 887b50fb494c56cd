"""Reading input tables and writing layer tables."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.session import workspace

_CATALOG_LOCK = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_root(spark: SparkSession, namespace: str, name: str) -> str:
    return f"{workspace(spark)}/{namespace}/{name}"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}`")


def table_location(spark: SparkSession, namespace: str, name: str) -> str | None:
    """Folder of the version the catalog table currently points to."""
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{name}`").collect():
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def save_table(df: DataFrame, namespace: str, name: str, *,
               range_by: Sequence[str] = (), sort_by: Sequence[str] = (),
               partition_by: Sequence[str] = (), fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Replaces table ``namespace.name`` with ``df`` and returns the stored rows.

    Each run writes a new version folder under the table's root in the workspace, then
    points the catalog table at it. Nothing is overwritten, so a DataFrame returned by an
    earlier run keeps reading its own files; old versions stay until an operator expires
    them. ``range_by`` range-partitions the rows before writing and ``sort_by`` sorts within
    each file, which together give files ordered by key without funnelling the table
    through one task.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    out = df
    if range_by:
        out = out.repartitionByRange(*range_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    version = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    path = f"{table_root(spark, namespace, name)}/{version}"
    writer = out.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # The schema is known from the plan, so neither the catalog nor the reader infers it.
    data_cols = [f for f in out.schema.fields if f.name not in partition_by]
    part_cols = [f for f in out.schema.fields if f.name in partition_by]
    schema = StructType(data_cols + part_cols)
    with _CATALOG_LOCK:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        if partition_by:
            # Partition columns are discovered from the folders and then registered.
            spark.catalog.createTable(f"{namespace}.{name}", path=path, source=fmt)
            spark.catalog.recoverPartitions(f"{namespace}.{name}")
        else:
            spark.catalog.createTable(f"{namespace}.{name}", path=path, source=fmt, schema=schema)
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)


def show_folder(df: DataFrame, namespace: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Makes a folder that a job keeps adding to, and that ``df`` was read from, a catalog table."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    with _CATALOG_LOCK:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source=fmt, schema=df.schema)


def describe(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column name, Spark SQL type name) of each column, in order."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
