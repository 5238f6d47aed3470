"""Stages that clean a document corpus; each applies one operator's decisions.

A stage takes (spark, docs, data_dir). All but tokenization return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.llm import decontamination, queries, simhash, substring_dedup, toxicity
from stillwater.llm.batches import unused_column
from stillwater.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores 0.5 or more go."""
    score = unused_column(docs, "score")
    return toxicity.add_scores(docs, queries.toxicity_model(spark, data_dir), score).where(f"{score} < 0.5").drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays: the one with the smallest id.

    Of rows that share this id, one stays; one without id stays only if none of its
    group has an id. Documents without words have no content to compare and are
    kept as one group, like any other.
    """
    ensure_checkpoint_dir(spark)
    row = unused_column(docs, "row_key")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    prints = simhash.add_fingerprints(keyed.select("doc_id", F.col(row).alias("row"), "text")).drop("text").checkpoint()
    groups = simhash.group_near_duplicates(prints, group="group")
    kept = groups.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    stay = kept.select(F.col("first.row").alias(row))
    return keyed.join(stay, row, "left_semi").dropDuplicates([row]).drop(row)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 35 words or more that start elsewhere too are cut; documents of which nothing is left go.

    Documents without such passages keep their text as it is.
    """
    repeats = unused_column(docs, "repeats")
    kept = unused_column(docs, "kept")
    found = substring_dedup.add_kept_text(substring_dedup.find_repeated_passages(docs, repeats), repeats, kept)
    removed, words = F.col(f"{kept}.n_removed"), F.col(f"{kept}.n_words")
    text = F.when(removed > 0, F.col(f"{kept}.text")).otherwise(F.col("text"))
    return found.where((removed == 0) | (removed < words)).withColumn("text", text).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of test items are cut out; documents that are mostly such passages go."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = unused_column(docs, "leaks")
    return decontamination.remove_items(decontamination.find_items(docs, items, found), found)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Per document: its byte-level BPE ids, their number and the bytes they decode to."""
    return queries.tokenized(docs)
