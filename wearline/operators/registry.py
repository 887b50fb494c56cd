"""A model registry kept as a table beside saved MLlib models.

Names and versions are identifiers: compared trimmed and case-insensitively, and reported
trimmed in upper case. A (name, version) pair belongs to its entry with the lowest
``seq``; later entries for the pair are refused, never overwrite it.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import threading

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.session import checkpoint_dir

log = logging.getLogger("wearline")

REGISTRY_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("comment", T.StringType(), True),
    T.StructField("input_schema", T.StringType(), False),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType()), False),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("importances", T.MapType(T.StringType(), T.DoubleType()), True),
    T.StructField("logged_at", T.TimestampType(), False),
])


def identifier(c: Column) -> Column:
    return F.upper(F.trim(c))


def metric(name: str) -> Column:
    return F.try_element_at(F.col("metrics"), F.lit(name))


def resolve(entries: DataFrame) -> DataFrame:
    """One row per accepted (name, version): its entry, with ``refused`` later duplicates."""
    keyed = entries.withColumn("_name", identifier(F.col("name"))).withColumn(
        "_version", identifier(F.col("version")))
    cols = [c for c in entries.columns]
    first = keyed.groupBy("_name", "_version").agg(
        F.min_by(F.struct(*cols), F.col("seq")).alias("_e"),
        (F.count(F.lit(1)) - 1).alias("refused"))
    return first.select(
        *[F.col(f"_e.{c}").alias(c) for c in cols if c not in ("name", "version")],
        F.col("_name").alias("name"), F.col("_version").alias("version"), "refused")


def merged_view(entries: DataFrame) -> DataFrame:
    """The registry merge report: accepted entries with their threshold and refusals."""
    return resolve(entries).select(
        "name", "version", "entry_id", "seq", "path", "comment",
        metric("threshold").alias("threshold"), F.col("refused").cast("bigint"))


def list_models(entries: DataFrame) -> DataFrame:
    """Per model: comment of its latest accepted entry, version count, last logging time."""
    accepted = resolve(entries)
    return accepted.groupBy("name").agg(
        F.max_by("comment", "seq").alias("comment"),
        F.count_distinct("version").alias("versions"),
        F.max("logged_at").alias("last_logged_at"))


def model_versions(entries: DataFrame, name: str) -> DataFrame:
    """Accepted versions of one model with path, stored threshold and F2."""
    accepted = resolve(entries).filter(F.col("name") == identifier(F.lit(name)))
    return accepted.select("version", "entry_id", "seq", "path", metric("threshold").alias("threshold"),
                           metric("f2").alias("f2"), "logged_at")


def rank_features(entries: DataFrame) -> DataFrame:
    """Each entry's features by ascending importance (ties by name), refused entries included."""
    exploded = entries.filter(F.col("importances").isNotNull()).select(
        "entry_id", F.explode("importances").alias("feature", "importance"))
    w = Window.partitionBy("entry_id").orderBy(F.col("importance").asc(), F.col("feature").asc())
    return exploded.withColumn("rank", F.row_number().over(w).cast("int"))


class ModelRegistry:
    """Registry table at ``root``/registry and saved models under ``root``/models.

    A model is saved before its row is appended, and a repeated (name, version) is
    refused. Appends assume a single writer, as Parquet appends are not transactional.
    """

    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/registry"

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.table_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)

    def accepted(self) -> DataFrame:
        return resolve(self.entries())

    def _next_seq(self) -> int:
        row = self.entries().agg(F.max("seq").alias("m")).collect()[0]
        return int(row["m"] or 0) + 1

    def has(self, name: str, version: str) -> bool:
        e = self.entries()
        return e.filter((identifier(F.col("name")) == identifier(F.lit(name))) &
                        (identifier(F.col("version")) == identifier(F.lit(version)))).limit(1).count() > 0

    def merge(self, new_entries: DataFrame) -> DataFrame:
        """Appends the accepted new entries whose pair is not registered yet; returns them."""
        incoming = resolve(new_entries).drop("refused")
        present = self.entries().select(identifier(F.col("name")).alias("name"),
                                        identifier(F.col("version")).alias("version")).distinct()
        fresh = incoming.join(present, ["name", "version"], "left_anti").select(*REGISTRY_SCHEMA.names)
        checkpoint_dir(self.spark)
        fresh = fresh.checkpoint(eager=True)
        fresh.write.mode("append").parquet(self.table_path)
        return fresh

    def model_path(self, name: str, version: str) -> str:
        return f"{self.root}/models/{name.strip().lower()}/{version.strip()}"

    def log_model(self, model, name: str, version: str, metrics: dict[str, float],
                  tags: dict[str, str], comment: str | None, features: list[str],
                  importances: dict[str, float] | None = None,
                  input_example: DataFrame | None = None) -> bool:
        """Saves ``model`` and appends its registry row; False if the pair already exists."""
        with self._lock:
            return self._log_model(model, name, version, metrics, tags, comment, features,
                                   importances, input_example)

    def _log_model(self, model, name, version, metrics, tags, comment, features, importances,
                   input_example) -> bool:
        if self.has(name, version):
            log.warning("registry refuses %s %s: already registered", name, version)
            return False
        path = self.model_path(name, version)
        if model is not None:
            model.save(f"{path}/model")
        if input_example is not None:
            input_example.write.parquet(f"{path}/input_example")
        seq = self._next_seq()
        row = (seq, name.strip().upper(), version.strip(), seq, f"{path}/model", comment,
               json.dumps({f: "double" for f in features}),
               {k: float(v) for k, v in metrics.items() if v is not None},
               {k: str(v) for k, v in tags.items()},
               None if importances is None else {k: float(v) for k, v in importances.items()},
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.spark.createDataFrame([row], REGISTRY_SCHEMA).write.mode("append").parquet(self.table_path)
        return True

    def next_version(self, name: str) -> str:
        """``v`` and a number above those of all versions of ``name``, refused ones included; v2 if there is none."""
        mine = self.entries().where(identifier(F.col("name")) == identifier(F.lit(name)))
        number = F.regexp_extract(identifier(F.col("version")), r"^V(\d{1,9})", 1).try_cast("int")
        return f"v{max(mine.agg(F.max(number)).first()[0] or 1, 1) + 1}"

    def latest(self, name: str, versions: list[str] | None = None) -> dict | None:
        """The accepted entry of ``name`` with the highest seq (optionally among ``versions``)."""
        acc = self.accepted().filter(F.col("name") == identifier(F.lit(name)))
        if versions:
            acc = acc.filter(F.col("version").isin([v.strip().upper() for v in versions]))
        rows = acc.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0].asDict(recursive=True) if rows else None
