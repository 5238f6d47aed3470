"""Streaming jobs run to completion over a folder of input tables.

Each function starts its query (or queries) on the folder's message log or
file lines with an ``availableNow`` trigger, writing with a checkpoint under a
fresh folder of the work root, waits for it, and returns the final view of
what the sink holds. Restarting a query on the same checkpoint resumes where
it stopped; the final views are defined so that neither trigger boundaries
nor a restart change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.functions.frames import read_or_empty
from stillwater.plans.tables import read_table
from stillwater.schema import FEED_LINE_SCHEMA, MESSAGE_SCHEMA
from stillwater.operators.catalog import catalog_from_fields
from stillwater.session import new_work_dir
from stillwater.sinks.catalog_store import write_catalog
from stillwater.sources import manifest
from stillwater.sources.messages import decode_messages
from stillwater.streaming import feeder, ingest, monitor, queries, stateful, triggers


def _stream_path(data_dir: str, table: str) -> str:
    """A table's file or its folder of part files.

    The braces make it a pattern that only this name matches: a file source
    takes a plain path for a folder.
    """
    return f"{data_dir}/{{{table}.parquet}}"


def _limit(files_per_trigger: int | None) -> dict[str, str]:
    return {} if files_per_trigger is None else {"maxFilesPerTrigger": str(files_per_trigger)}


def message_source(spark: SparkSession, data_dir: str, topics=None, files_per_trigger: int | None = None) -> DataFrame:
    """The folder's message log as a stream, limited to ``topics``.

    Part files of one table are in no order of arrival, so all that are there
    come in one trigger; give ``files_per_trigger`` for files that arrive in order.
    """
    path = _stream_path(data_dir, "messages")
    return queries.message_stream(spark, fmt="parquet", path=path, options=_limit(files_per_trigger), topics=topics)


def feed_line_source(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The folder's file lines as a stream; triggers as for :func:`message_source`."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA).options(**_limit(files_per_trigger))
    return reader.parquet(_stream_path(data_dir, "feed_lines"))


def staged_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the folder's manifest, the monitor's subscription."""
    return manifest.route_topics(read_table(spark, data_dir, "manifest"))


def _await(*running) -> None:
    """Waits for queries that stop by themselves and raises their failure."""
    for q in running:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _drain(*running, idle_batches: int = 0, timeout_s: float = 600.0) -> None:
    """Lets processing-time queries handle all available input, then stops them.

    ``idle_batches`` waits for that many further batches without input, which
    is when event-time timeouts and watermarks are applied. If they do not come
    within ``timeout_s``, the result would be incomplete and an error is raised.
    """
    import time

    for q in running:
        q.processAllAvailable()
    for q in running:
        if idle_batches:
            start = time.monotonic()
            while sum(p["numInputRows"] == 0 for p in q.recentProgress) < idle_batches:
                if time.monotonic() - start > timeout_s:
                    q.stop()
                    raise TimeoutError(f"no batch applied the timeouts within {timeout_s:g} s")
                time.sleep(0.5)
        q.stop()
        if q.exception() is not None:
            raise q.exception()


def _to_files(df: DataFrame, root: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Runs a stream into ``<root>/out`` with its checkpoint under ``root``."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", f"{root}/_checkpoint").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    _await(writer.trigger(availableNow=True).start(f"{root}/out"))


def newest_revision(df: DataFrame, keys: list[str], order: str = "revision") -> DataFrame:
    """Rows holding the greatest ``order`` value per key; identical replays collapse."""
    newest = df.groupBy(*keys).agg(F.max(order).alias(order))
    return df.join(newest, [*keys, order], "left_semi").distinct()


# ---------------------------------------------------------------- messages


def stream_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of the manifest topics, streamed from the earliest offset into a file sink."""
    root = new_work_dir(spark, "stream-topics")
    _to_files(message_source(spark, data_dir, staged_topics(spark, data_dir)), root)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/out")


def stream_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed snapshot state over the message stream; the newest revision of each station."""
    root = new_work_dir(spark, "stream-snapshots")
    decoded = queries.decoded_stream(message_source(spark, data_dir))
    _await(triggers.start_steps(decoded, triggers.snapshots, triggers.RETAINED_DDL, root, triggers.to_folders(f"{root}/out")))
    out = read_or_empty(spark, f"{root}/out", stateful.SNAPSHOT_DDL).drop("trigger")
    return newest_revision(out, ["station_id"])


def stream_interrupt_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor over the staged topics: ORC block sink with the alert query beside it."""
    paths = monitor.MonitorPaths(new_work_dir(spark, "monitor"))
    topics = staged_topics(spark, data_dir)

    def source() -> DataFrame:
        return message_source(spark, data_dir, topics)

    running = monitor.start_monitor(spark, source, paths, block_trigger=None)
    decoding, blocks, alerts, quarantine = running
    _await(decoding, blocks, quarantine)
    _drain(alerts)
    out = read_or_empty(spark, paths.blocks, stateful.BLOCK_DDL, "orc").drop("trigger")
    final = newest_revision(out, ["station_id", "event_time", "seq"])
    return final.select(
        "station_id", "event_time", "seq", "interrupted", "context_time", "context_seq", "op", "revision"
    )


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition upserts and retractions over the message stream; the newest row per transition."""
    root = new_work_dir(spark, "stream-corrections")
    reports = triggers.without_resent(queries.decoded_stream(message_source(spark, data_dir)))
    _await(triggers.start_steps(reports, triggers.transition_changes, triggers.RETAINED_DDL, root, triggers.to_folders(f"{root}/out")))
    out = read_or_empty(spark, f"{root}/out", stateful.TRANSITION_DDL).drop("trigger")
    return newest_revision(out, ["station_id", "event_time", "seq", "channel", "kind"])


def stream_active_interrupts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant-size active-set state over the message stream; the last accepted report per station."""
    root = new_work_dir(spark, "stream-active")
    decoded = queries.decoded_stream(message_source(spark, data_dir))
    _await(triggers.start_steps(decoded, triggers.active_sets, triggers.ACTIVE_DDL, root, triggers.to_folders(f"{root}/out")))
    out = read_or_empty(spark, f"{root}/out", stateful.ACTIVE_DDL)
    return newest_revision(out, ["station_id"]).select("station_id", "event_time", "seq", "active")


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired-state rows of stations idle for 6 hours of event time behind the watermark."""
    root = new_work_dir(spark, "stream-expiry")
    expired = queries.station_expiry(queries.decoded_stream(message_source(spark, data_dir)))
    writer = expired.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
    _drain(writer.trigger(processingTime="1 second").start(f"{root}/out"), idle_batches=1)
    return spark.read.schema(queries.EXPIRY_DDL).parquet(f"{root}/out")


def _alerts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Runs the alert query on its 8-second trigger and returns each station's last alert set of ``kind``."""
    paths = monitor.MonitorPaths(new_work_dir(spark, f"alerts-{kind}"))
    _drain(monitor.start_alert_query(message_source(spark, data_dir), paths))
    path = paths.interrupt_alerts if kind == "interrupted" else paths.recovery_alerts
    out = read_or_empty(spark, path, stateful.SNAPSHOT_DDL + ", alert string").drop("trigger")
    final = newest_revision(out, ["station_id"])
    return final.drop("revision")


def interrupt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis window of stations whose snapshot holds an interrupt, as last alerted."""
    return _alerts(spark, data_dir, "interrupted")


def recovery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis window of stations whose snapshot holds a recovery, as last alerted."""
    return _alerts(spark, data_dir, "recovered")


def stream_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A streaming aggregate keeping each station's most recent report."""
    root = new_work_dir(spark, "stream-latest")
    latest = queries.latest_reports(queries.decoded_stream(message_source(spark, data_dir)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/out")

    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    schema = stateful.OBSERVATION_DDL + ", batch_id bigint"
    out = spark.read.schema(schema).parquet(f"{root}/out")
    return newest_revision(out, ["station_id"], order="batch_id").drop("batch_id")


# ---------------------------------------------------------------- files


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reports from repeated downloads; rejected lines quarantined by a query beside it."""
    root = new_work_dir(spark, "stream-ingest")
    fresh = ingest.new_reports(feed_line_source(spark, data_dir))
    rejected = ingest.rejected_lines(feed_line_source(spark, data_dir))
    q1 = fresh.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint").trigger(
        availableNow=True
    ).start(f"{root}/out")
    q2 = rejected.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint_rejected").trigger(
        availableNow=True
    ).start(f"{root}/rejected")
    _await(q1, q2)
    return spark.read.schema(stateful.OBSERVATION_DDL).parquet(f"{root}/out")


def live_topic_feeder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the downloads that the message log lacks, as the live feeder appends them to the topics."""
    root = new_work_dir(spark, "feeder")
    _await(*feeder.start_feeder(lambda: feed_line_source(spark, data_dir), read_table(spark, data_dir, "messages"), root))
    fed = feeder.fed_messages(spark, root)
    catalog = catalog_from_fields(read_table(spark, data_dir, "station_fields"))
    write_catalog(feeder.fed_catalog(catalog, fed), f"{root}/catalog")
    return decode_messages(fed)


def fed_topic_source(spark: SparkSession, root: str, topics: DataFrame) -> DataFrame:
    """The messages of a feeder as a stream, limited to ``topics``."""
    log = spark.readStream.schema(feeder.TRIGGER_SCHEMA).parquet(feeder.messages_path(root)).drop("trigger")
    return log.join(topics.select("topic").distinct(), "topic", "left_semi")


def live_interrupt_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """New downloads through the station topics to the monitor; the context blocks it ends up with."""
    root = new_work_dir(spark, "live-monitor")
    nothing_sent = spark.createDataFrame([], MESSAGE_SCHEMA)
    _await(*feeder.start_feeder(lambda: feed_line_source(spark, data_dir), nothing_sent, root))
    _await(monitor.start_live_blocks(fed_topic_source(spark, root, staged_topics(spark, data_dir)), root))
    return final_live_blocks(spark, root)


def final_live_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The last state of every block that was stored and not taken back."""
    stored = monitor.read_live_blocks(spark, root).where("kind = 'block'")
    final = newest_revision(stored, ["station_id", "event_time", "seq"]).where("op = 'upsert'")
    return final.select("station_id", "event_time", "seq", "interrupted", "context_time", "context_seq")
