"""End-to-end batch jobs: they read inputs, write outputs and return what they wrote.

Every job takes its output location as an argument. The ``(spark, data_dir)``
entry points below run a job on a folder of input tables and write under a
fresh folder of the session's shared work root (``spark.checkpoint.dir``).

Run order of a deployment: ``bootstrap_station_catalog`` (catalog from the
disk), ``load_feeds`` (backfill topics from downloaded files),
``stage_manifest`` (subscription list for the monitor), then the monitor
(``stillwater.streaming.monitor``); ``refresh_last_report`` and
``backfill_interrupt_blocks`` run on demand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.operators import arrival, context, merge
from stillwater.operators import catalog as cat
from stillwater.plans.detection import merged_file_reports, shared_file_reports
from stillwater.plans.tables import read_table
from stillwater.schema import FEED_TYPES, OBSERVATION_COLUMNS
from stillwater.session import ensure_checkpoint_dir, new_work_dir
from stillwater.sinks import blocks as block_sink
from stillwater.sinks import report_store
from stillwater.sinks.catalog_store import write_catalog, write_manifest
from stillwater.sinks.message_log import publish_observations as publish
from stillwater.sources import feed_text, files, manifest, messages


# ---------------------------------------------------------------- blocks


def store_context_blocks(merged: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Cuts a block for every interrupted report and writes them as ORC under ``root``."""
    block_sink.write_context_blocks(context.stored_block_rows(merged), root, mode)


def backfill_blocks(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Station file lines to stored context blocks over the whole history.

    Writes quarantined lines to ``<out_root>/rejected_lines`` and the blocks to
    ``<out_root>/blocks`` (replacing earlier output), then returns the stored
    blocks read back.
    """
    accepted, rejected = feed_text.parse_feed_lines(lines)
    rejected.write.mode("overwrite").parquet(f"{out_root}/rejected_lines")
    merged = merge.merge_observations(accepted.select(*OBSERVATION_COLUMNS))
    store_context_blocks(merged, f"{out_root}/blocks", "overwrite")
    return block_sink.read_context_blocks(spark, f"{out_root}/blocks")


def backfill_interrupt_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill over the folder's file lines into a fresh output folder; returns the stored blocks."""
    return backfill_blocks(spark, read_table(spark, data_dir, "feed_lines"), new_work_dir(spark, "backfill"))


def orc_context_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context blocks of the file reports stored as ORC in a fresh folder and read back."""
    root = new_work_dir(spark, "context-blocks")
    store_context_blocks(merged_file_reports(spark, data_dir), root)
    return block_sink.read_context_blocks(spark, root)


def text_block_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context blocks rendered as text, written as text files in a fresh folder; returns the rendered rows."""
    ensure_checkpoint_dir(spark)
    rows = block_sink.text_blocks(context.context_blocks(merged_file_reports(spark, data_dir))).checkpoint()
    block_sink.write_text_blocks(rows, new_work_dir(spark, "text-blocks"))
    return rows


def materialized_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file reports stored by UTC day in a fresh store and read back."""
    root = new_work_dir(spark, "reports")
    report_store.store_downloads(spark, read_table(spark, data_dir, "feed_lines"), root)
    return report_store.read_reports(spark, root)


# ---------------------------------------------------------------- topics


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the distinct file reports to a new message log, in time order per topic."""
    log = new_work_dir(spark, "message-log")
    return publish(spark, shared_file_reports(spark, data_dir), log)


@dataclass
class LoadResult:
    feeds: DataFrame
    catalog_path: str
    log_path: str


def load_feeds_job(spark: SparkSession, catalog: DataFrame, listing: DataFrame, lines: DataFrame,
                   out_root: str, log_path: str | None = None) -> LoadResult:
    """Backfill: publish every downloaded text feed to its station topic.

    1. Select TXT feeds in DOWNLOADED and mark them LOADING (catalog written).
    2. Find each feed's newest file; parse its lines (rejects quarantined).
    3. Publish the accepted lines, repeats included, in time order.
    4. Mark LOADED when a file was found, else ERROR (catalog written).
    If publishing fails, the selected feeds are written as ERROR to
    ``<out_root>/catalog_failed`` before the error is raised. A rerun on the
    written catalog selects nothing already loaded.
    """
    ensure_checkpoint_dir(spark)
    log_path = log_path or f"{out_root}/message_log"
    selected = cat.feeds_by_status(catalog, "DOWNLOADED").checkpoint()
    loading = cat.set_feed_status(catalog, selected, "LOADING")
    write_catalog(loading, f"{out_root}/catalog_loading")

    inventory = files.feed_file_inventory(listing, FEED_TYPES)
    resolved = cat.resolve_feed_files(selected, inventory).checkpoint()
    wanted = resolved.filter(F.col("path").isNotNull()).select("path", "station_id")
    file_lines = lines.join(wanted.select("path"), "path", "left_semi")
    accepted, rejected = feed_text.parse_feed_lines(file_lines)
    try:
        rejected.write.mode("overwrite").parquet(f"{out_root}/rejected_lines")
        appended = publish(spark, accepted.select(*OBSERVATION_COLUMNS), log_path)
    except Exception:
        # The load failed as a whole: record every selected feed as ERROR, then fail.
        write_catalog(cat.set_feed_status(loading, selected, "ERROR"), f"{out_root}/catalog_failed")
        raise
    counts = appended.groupBy("topic").agg(F.count(F.lit(1)).alias("published"))

    result = resolved.withColumn("topic", F.concat(F.col("station_id"), F.lit("-TXT"))).join(
        counts, "topic", "left"
    ).select(
        "station_id",
        "feed",
        "path",
        F.when(F.col("path").isNull(), F.lit(0)).otherwise(F.coalesce("published", F.lit(0))).cast("long").alias("published"),
        F.when(F.col("path").isNotNull(), F.lit("LOADED")).otherwise(F.lit("ERROR")).alias("status"),
    ).checkpoint()
    done = cat.set_feed_status(
        cat.set_feed_status(loading, result.filter(F.col("status") == "LOADED"), "LOADED"),
        result.filter(F.col("status") == "ERROR"),
        "ERROR",
    )
    write_catalog(done, f"{out_root}/catalog")
    return LoadResult(result, f"{out_root}/catalog", log_path)


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the catalog's downloaded text feeds into a fresh message log; one row per feed."""
    catalog = cat.catalog_from_fields(read_table(spark, data_dir, "station_fields"))
    out = load_feeds_job(
        spark, catalog, read_table(spark, data_dir, "feed_files"), read_table(spark, data_dir, "feed_lines"),
        new_work_dir(spark, "load-feeds"),
    )
    return out.feeds


def stage_manifest_job(spark: SparkSession, catalog: DataFrame, out_root: str) -> DataFrame:
    """Writes LOADED text feeds to the headerless CSV manifest, then marks them STAGED.

    Staging is idempotent: on the written catalog nothing is LOADED any more.
    """
    ensure_checkpoint_dir(spark)
    rows = cat.feeds_by_status(catalog, "LOADED").distinct().checkpoint()
    write_manifest(rows, f"{out_root}/manifest")
    write_catalog(cat.set_feed_status(catalog, rows, "STAGED"), f"{out_root}/catalog")
    return rows


def stage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of the catalog's loaded text feeds into a fresh manifest; returns the staged rows."""
    catalog = cat.catalog_from_fields(read_table(spark, data_dir, "station_fields"))
    return stage_manifest_job(spark, catalog, new_work_dir(spark, "stage-manifest"))


def refresh_last_report_job(spark: SparkSession, catalog: DataFrame, manifest_rows: DataFrame, log: DataFrame,
                            out_root: str) -> DataFrame:
    """Latest report of each staged topic recorded as the station's last report.

    Damaged messages go to ``<out_root>/rejected_messages``; the updated
    catalog to ``<out_root>/catalog``. Returns one row per catalog station
    with a report: station_id, event_time, seq, previous_last_report.
    """
    ensure_checkpoint_dir(spark)
    scanned = messages.scan_topic(log, manifest.route_topics(manifest_rows))
    messages.rejected_messages(scanned).write.mode("overwrite").parquet(f"{out_root}/rejected_messages")
    latest = arrival.latest_report(messages.decode_messages(scanned).select(*OBSERVATION_COLUMNS))
    rows = catalog.select("station_id", F.col("last_report").alias("previous_last_report")).join(
        latest.select("station_id", "event_time", "seq"), "station_id"
    ).select("station_id", "event_time", "seq", "previous_last_report").checkpoint()
    write_catalog(cat.update_last_report(catalog, rows), f"{out_root}/catalog")
    return rows


def refresh_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report of each staged topic recorded in a fresh copy of the catalog."""
    catalog = cat.catalog_from_fields(read_table(spark, data_dir, "station_fields"))
    return refresh_last_report_job(
        spark, catalog, read_table(spark, data_dir, "manifest"), read_table(spark, data_dir, "messages"),
        new_work_dir(spark, "refresh-last-report"),
    )


# ---------------------------------------------------------------- catalog


def bootstrap_station_catalog_job(spark: SparkSession, listing: DataFrame, catalog: DataFrame,
                                  out_root: str) -> DataFrame:
    """Reconciles the stored catalog with the stations on disk and writes the new one.

    Writes the actions (added / kept / removed) to ``<out_root>/actions`` and
    the new catalog, in store field form, to ``<out_root>/catalog``; the old
    catalog is untouched. Returns the new catalog. It is not read back from the
    field form, which has no row for an unreadable last report.
    """
    disk = cat.bootstrap_catalog(files.feed_file_inventory(listing))
    actions = cat.reconcile_catalog(catalog, disk)
    actions.write.mode("overwrite").parquet(f"{out_root}/actions")
    reconciled = spark.read.parquet(f"{out_root}/actions")
    catalog_now = reconciled.filter(F.col("action") != "removed").drop("action")
    write_catalog(catalog_now, f"{out_root}/catalog")
    return catalog_now


def bootstrap_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog set-up against the disk listing, written to a fresh folder; returns the new catalog."""
    catalog = cat.catalog_from_fields(read_table(spark, data_dir, "station_fields"))
    return bootstrap_station_catalog_job(
        spark, read_table(spark, data_dir, "feed_files"), catalog, new_work_dir(spark, "bootstrap-catalog")
    )
