"""Upserting readings into the fact table one arrival day at a time, keyed by reading id.

A day's batch inserts the reading ids not seen on an earlier day; a known id would
replace an identical stored row, so it changes nothing. The fact table is bucketed by
reading id: a merge deals its own rows to the buckets and compares them there, and the
stored rows are never shuffled. Merges only add rows: one that is run again, or was cut
short and is repeated, finds the ids stored and adds the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wearline.plans.telemetry import FACT_COLUMNS, telemetry
from wearline.session import workspace
from wearline.sources.tables import ensure_namespace

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def fact_path(spark: SparkSession, data_dir: str) -> str:
    """Incremental fact table of one feed location."""
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace(spark)}/core/fct_telemetry_by_reading/{tag}"


def _stored_buckets(spark: SparkSession, path: str) -> int | None:
    """Number of buckets of the fact table at ``path``, which its folder states; None without one."""
    try:
        first = spark.read.parquet(path).select("buckets").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return first and first["buckets"]


def fact_table(feed: DataFrame, path: str, buckets: int | None = None) -> tuple[str, int]:
    """Catalog name and number of buckets of the fact table at ``path``, registered if it is not yet.

    A new table gets ``buckets``, or as many as the session has shuffle partitions; a stored
    one keeps its number.
    """
    spark = feed.sparkSession
    n = _stored_buckets(spark, path) or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"core.fct_telemetry_{hashlib.md5(path.encode()).hexdigest()[:12]}_{n}"
    ensure_namespace(spark, "core")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in feed.select(*FACT_COLUMNS).schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, ingest_date date) USING parquet "
              f"CLUSTERED BY (reading_id) INTO {n} BUCKETS LOCATION '{path}/buckets={n}'")
    return name, n


def new_readings(dated: DataFrame, table: str, buckets: int) -> DataFrame:
    """The readings of ``dated`` that the fact table lacks, each once, with the first day it arrived."""
    stored = dated.sparkSession.table(table).select("reading_id")
    dealt = dated.select(*FACT_COLUMNS, "ingest_date").repartition(buckets, "reading_id")
    arrival = Window.partitionBy("reading_id").orderBy("ingest_date")
    return (dealt.join(stored, "reading_id", "left_anti").withColumn("_nth", F.row_number().over(arrival))
            .where("_nth = 1").select(*FACT_COLUMNS, "ingest_date"))


def _merge(dated: DataFrame, path: str) -> int:
    table, buckets = fact_table(dated, path)
    inserted = Observation()
    new_readings(dated, table, buckets).observe(inserted, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return inserted.get["rows"]


def merge_day(spark: SparkSession, path: str, batch: DataFrame, day) -> int:
    """Merges one day's rows into the fact table at ``path``; returns the rows inserted.

    Ids already stored are skipped, so a day may arrive in several batches and a repeated
    batch changes nothing.
    """
    return _merge(batch.withColumn("ingest_date", F.lit(day).cast("date")), path)


def merge_backlog(feed: DataFrame, path: str) -> int:
    """Merges every day of ``feed`` into the stored table in one distributed write, as successive
    daily merges would; returns the rows inserted.

    Days merged before are compared again, which completes a merge that was cut short.
    """
    return _merge(feed.withColumn("ingest_date", utc_date(F.col("ingested_at"))), path)


def merge_report(feed: DataFrame) -> DataFrame:
    """Per arrival day: rows delivered, ids inserted (first seen that day), ids already present."""
    dated = feed.withColumn("ingest_date", utc_date(F.col("ingested_at")))
    delivered = dated.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("batch_rows"))
    first = dated.groupBy("reading_id").agg(F.min("ingest_date").alias("ingest_date"))
    inserted = first.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("inserted"))
    return (delivered.join(inserted, "ingest_date", "left").fillna(0, ["inserted"])
            .withColumn("already_present", F.col("batch_rows") - F.col("inserted"))
            .select("ingest_date", "batch_rows", "inserted", "already_present"))


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed into the incremental fact table day by day and reports each day."""
    feed = telemetry(spark, data_dir)
    merge_backlog(feed, fact_path(spark, data_dir))
    return merge_report(feed)
