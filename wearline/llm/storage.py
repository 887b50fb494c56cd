"""Where the corpus operators keep what several of their steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wearline.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name not used before, under the checkpoint folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read again.

    Later steps then read files instead of repeating the work, and lost executors cost
    nothing. The files lie beside Spark's checkpoints and expire with them.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
