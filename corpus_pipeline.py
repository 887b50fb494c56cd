"""From raw documents to packed training sequences, each stage on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.llm.decontamination import drop_leaking
from wearline.llm.jobs import tokenizer_file, trusted_ids
from wearline.llm.near_duplicates import drop_near_duplicates
from wearline.llm.packing import pack_documents
from wearline.llm.quality_model import keep_graded, ratings
from wearline.llm.quality_rules import keep_good_documents
from wearline.llm.storage import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good_documents(docs, trusted_ids(read_table(spark, data_dir, "labels")))


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    # The rules leave hardly any junk to learn from, so the model is fitted to the original documents.
    return keep_graded(docs, ratings(read_table(spark, data_dir, "labels")), examples=read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents; every stage's result is a table of its own."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
