"""The corpus operators on whole tables: each job takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.chat_format import digest_conversations, format_conversations
from wearline.llm.decontamination import find_leaks
from wearline.llm.fill_in_middle import fill_in_middle, original_text
from wearline.llm.importance import resample
from wearline.llm.languages import identify_languages
from wearline.llm.near_duplicates import near_duplicates
from wearline.llm.packing import pack_documents
from wearline.llm.quality_model import grade_documents, ratings
from wearline.llm.quality_rules import judge_documents
from wearline.llm.sharding import write_shards
from wearline.llm.storage import new_folder, read_table
from wearline.llm.token_files import read_token_files, write_token_files
from wearline.llm.toxicity import score_toxicity
from wearline.llm.url_filter import judge_urls

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]
SHARDS = [f"shard-{k:03d}" for k in range(64)]


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that raters found good and harmless."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability that it is no junk, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = grade_documents(docs, ratings(read_table(spark, data_dir, "labels")))
    return graded.select("doc_id", F.col("grade.expected").alias("expected_grade"), F.col("grade.tail").alias("usable"),
                         F.col("grade.kept").alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    score = F.col("toxicity.score")
    return score_toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                               (score >= 0.5).cast("int").alias("predicted"), "toxicity.sentences")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the rules' verdict for every document."""
    return judge_documents(read_table(spark, data_dir, "documents"), trusted_ids(read_table(spark, data_dir, "labels")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url, its aliases and the url rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and digest each document."""
    folder = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to their shards, and read back which one each lies in and a checksum of its text."""
    folder = new_folder(spark, "shards")
    shard = write_shards(read_table(spark, data_dir, "documents"), SHARDS, folder)
    return spark.read.parquet(folder).select("doc_id", F.col(shard).alias("shard"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations for chat training and digest what their ids and masks hold."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return digest_conversations(format_conversations(turns, ranks), ranks)


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a twentieth is drawn to resemble the benchmark."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the documents that name theirs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
                        F.size("language.runs").alias("runs"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-middle text, with digests of that text and of what it restores to."""
    changed = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("fim.output"), F.col("fim.form")
    return changed.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                          F.sha2(output, 256).alias("output_sha256"), F.sha2(original_text(output, form), 256).alias("restored_sha256"))
