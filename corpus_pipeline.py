"""Clean a corpus and encode it: the stages from raw documents to token ids, each stored before the next begins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.exact_duplicates import drop_exact_duplicates, new_index
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.sentencepiece_codec import MODEL_FILE, encode_texts
from quarry.llm.staging import stage
from quarry.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit; the ``labels`` table teaches the scores."""
    return drop_toxic(spark, docs, sf_dir)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, the one with the largest id."""
    return drop_exact_duplicates(docs, new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``token_ids``; the model lies in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table in folder ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
