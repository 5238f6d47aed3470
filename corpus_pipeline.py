"""Cleans a document corpus in stages and tokenizes what is left.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; its output is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwater.llm import stages
from stillwater.session import new_work_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash near-dedup", stages.drop_near_duplicates),
    ("substring dedup", stages.drop_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_passages),
    ("byte-level bpe", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the last stage's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
