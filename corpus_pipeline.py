"""The corpus pipeline: from raw documents to token files for training.

Poor documents go first, then near-duplicates and benchmark passages. What is
left is mixed to the sources' weights and written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import materialize, new_run_folder
from demandcast.llm import decontamination, mixing, quality, simhash, token_files
from demandcast.llm.corpus import read_corpus


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    return quality.keep_good_documents(docs, read_corpus(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of ``benchmark`` items, and drop documents that mostly consist of them."""
    return decontamination.decontaminate(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files into the cluster's shared folder; return each document's place in them."""
    folder = new_run_folder(spark, "corpus")
    token_files.write_token_files(docs, folder)
    return token_files.read_documents(spark, folder)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each works on the written result of the one before it."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
