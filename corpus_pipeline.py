"""From raw documents to token files for training, in five stages.

Each stage takes the session, what the stage before it kept, and the folder of
the stored tables. All but the last return documents with the columns they came
with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelink.llm.decontamination import without_benchmark_passages
from tunelink.llm.mixing import mixed_documents
from tunelink.llm.near_duplicates import without_near_duplicates
from tunelink.llm.quality import judge_documents
from tunelink.llm.queries import tokenizer_path
from tunelink.llm.tokens import tokenize_documents
from tunelink.session import run_folder
from tunelink.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return judge_documents(docs, read_table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources have their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return tokenize_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, keeping each one's result as Parquet for the next."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
