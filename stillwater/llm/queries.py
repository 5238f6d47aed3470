"""Text operators applied to whole tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.llm import (
    bpe,
    decontamination,
    filter_audit,
    html_text,
    lm_scoring,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    training_order,
)
from stillwater.session import ensure_checkpoint_dir, new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the words inside passages of ten words of test items, and which items they are from."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    found = decontamination.find_items(docs, _table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("leaks.items", ",")).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id that links of up to two bits lead to."""
    ensure_checkpoint_dir(spark)
    docs = simhash.add_fingerprints(_table(spark, data_dir, "documents", "doc_id", "text")).drop("text").checkpoint()
    found = simhash.group_near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: digests of its byte-level BPE ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file; the default is the environment's TOKENIZER_DIR.
    """
    return token_digests(_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_dir)


def _ranks(tokenizer_dir: str | None) -> dict[bytes, int]:
    return bpe.read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its byte-level BPE ids, their number and the bytes they decode to."""
    ranks = _ranks(tokenizer_dir)
    ids = bpe.add_token_ids(docs.select("doc_id", "text"), ranks).drop("text")
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", bpe.decoded(F.col("ids"), ranks).alias("decoded"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return tokenized(docs, tokenizer_dir).select(
        "doc_id",
        "n_tokens",
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left once all passages of 35 words that start elsewhere too are removed."""
    found = substring_dedup.find_repeated_passages(_table(spark, data_dir, "documents", "doc_id", "text"))
    kept = substring_dedup.add_kept_text(found)
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", _sha256(F.col("kept.text")).alias("kept_sha256"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text, one line for each block, without navigation, notices, adverts and comments."""
    found = html_text.add_main_text(_table(spark, data_dir, "pages", "page_id", "url", "html"), "text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def _learnable(labels: DataFrame) -> DataFrame:
    """Labels that models may learn from; the fifth of ids held out serves to measure them."""
    return labels.where(~_held_out())


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return toxicity.train_on(docs, _learnable(_table(spark, data_dir, "labels", "doc_id", "toxic")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity from 0 to 1, learned from the labels that are not held out."""
    scored = toxicity.add_scores(_table(spark, data_dir, "documents", "doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics, the base rules and the verdict of rules learned from quality labels."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    rows = quality_rules.labelled_measures(docs, _table(spark, data_dir, "labels", "doc_id", "quality"), "quality")
    keeps = quality_rules.verdict(quality_rules.learn_rejections(rows, "quality"))
    found = quality_rules.add_statistics(docs).withColumn("base_failed", quality_rules.base_failed())
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *[f"stats.{n}" for n in names], "base_failed", (~F.col("base_failed") & keeps).alias("kept"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Per document: its shard and slot after the documents, dealt by a hash of their id, are evened out.

    The shards are written to the work folder; size and checksum are those of the texts in their files.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size, checksum = (F.octet_length(body) + 8).cast("bigint"), F.crc32(body)
    docs = _table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        "text",
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("old_shard"),
    )
    dealt = sharding.reshard_files(docs, shards, "old_shard", "size", ["doc_id", "text_crc32"], new_work_dir(spark, "shards"))
    return dealt.select("row.doc_id", "row.text", "old_shard", "shard", "slot").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its loss a word under models of good documents and of all, and the difference (lower: more like good ones)."""
    good = _table(spark, data_dir, "labels", "doc_id", "quality").where("quality = 1").select("doc_id").distinct()
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    losses = lm_scoring.add_losses(docs, lm_scoring.count_pairs(docs, good)).drop("text")
    # Labels grow with the corpus, so they are merged and not broadcast, at every size.
    losses = losses.join(good.withColumn("good", F.lit(True)).hint("merge"), "doc_id", "left")
    return losses.select("doc_id", *lm_scoring.compared(F.col("good")))


def training_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, key: int = 20_260) -> DataFrame:
    """The documents' token ids in sequences of 1,024, read back from shards in the training order of ``key``."""
    docs, path = _table(spark, data_dir, "documents", "doc_id", "text"), new_work_dir(spark, "training-order")
    training_order.write_shards(training_order.token_sequences(docs, _ranks(tokenizer_dir)), path, key)
    return training_order.read_from(spark, path)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left once all strings of 200 bytes that start elsewhere too are removed."""
    found = suffix_dedup.find_repeated_strings(_table(spark, data_dir, "documents", "doc_id", "text"), keep_first=False)
    kept = suffix_dedup.add_kept_bytes(found)
    return kept.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", _sha256("kept.body").alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, order of five text filters and step: what the filter there removes, alone and after the others."""
    docs, labels = _table(spark, data_dir, "documents", "doc_id", "text", "lang"), _table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    marks = {"good_lost": labels.where("quality = 1"), "toxic_lost": labels.where("toxic = 1")}
    failures = filter_audit.text_failures(F.coalesce("text", F.lit("")))
    counts = filter_audit.failure_counts(docs, failures, F.coalesce("lang", F.lit("")), marks)
    return filter_audit.audit_orders(counts, "ABCDE", list(marks))
