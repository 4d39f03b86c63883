"""Prepare raw documents for language-model training, stage by stage.

Each stage reads the table the stage before it wrote.  The last one returns the training
sequences: which tokens of which document lie where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm import line_dedup, mixing, near_documents, packing, toxicity
from citylens.workspace import join_path, new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document already holds; every document stays."""
    shorter = line_dedup.dedup_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_documents.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its place in an order in which sources follow balanced weights throughout."""
    return mixing.with_mixed_place(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents in their mixed order and pack them into training sequences."""
    return packing.pack_documents(mixing.by_mixed_place(docs), packing.default_tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; their tables stay in a new folder of the shared storage."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = join_path(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
