"""The corpus operators applied to stored tables, each as a function of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelink.llm.decontamination import find_benchmark_passages
from tunelink.llm.mixing import mix_sources, word_count
from tunelink.llm.near_duplicates import near_duplicate_groups
from tunelink.llm.neighbours import nearest_neighbours
from tunelink.llm.personal_data import find_personal_data
from tunelink.llm.quality import judge_documents
from tunelink.llm.repeated_passages import remove_repeated_passages
from tunelink.llm.resampling import score_documents
from tunelink.llm.sharding import shard_documents
from tunelink.llm.tokens import tokenize_documents
from tunelink.llm.url_rules import judge_urls
from tunelink.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is worth keeping, by its text and its site."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "source", "lang", "text_score", "site_share", "score", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "mix_shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of each document, with shards of nearly equal bytes."""
    return (shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return (remove_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in binary files, read back from them."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts by single words, and the tenth that is drawn by it."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, longest=1)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
