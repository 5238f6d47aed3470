"""The live feeder: reports of new downloads go to the station topics that lack them.

``start_feeder`` reads downloads as a stream and appends messages under
``<root>/messages``, one folder per trigger. Offsets of a topic go on from its
last one, in the order of the downloads, then of the reports. A trigger that is
run again after a failure finds the same new reports and offsets, and adds only
the messages that its folder lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from stillwater.functions.frames import materialize, read_or_empty
from stillwater.operators import catalog as cat
from stillwater.schema import MESSAGE_SCHEMA, OBSERVATION_COLUMNS
from stillwater.sinks.message_log import PUBLISH_PARTITION
from stillwater.sources import feed_text
from stillwater.sources.messages import decode_messages, encode_messages
from stillwater.streaming.ingest import rejected_lines, report_key

TRIGGER_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("trigger", T.LongType())])
_REPORT = ["station_id", "event_time", "report_key"]
_FED_SCHEMA = "topic string, offset bigint, station_id string, event_time timestamp, report_key bigint, trigger bigint"
_DOWNLOAD = ["station_id", "file_modified_at", "path"]


def messages_path(root: str) -> str:
    return f"{root}/messages"


def fed_messages(spark: SparkSession, root: str) -> DataFrame:
    """All messages that the feeder has appended."""
    return read_or_empty(spark, messages_path(root), TRIGGER_SCHEMA).drop("trigger")


def _first_lines(lines: DataFrame) -> DataFrame:
    """Each report of the lines once, as its first line has it."""
    typed = feed_text.type_observations(lines, keep=("file_modified_at", "path", "line_no", "line_id"))
    keyed = typed.withColumn("report_key", report_key())
    rest = [c for c in keyed.columns if c not in _REPORT]
    first = F.min_by(F.struct(*rest), F.struct("file_modified_at", "path", "line_no", "line_id"))
    return keyed.groupBy(*_REPORT).agg(first.alias("first")).select(*_REPORT, "first.*")


def _with_positions(reports: DataFrame) -> DataFrame:
    """``position`` from 0 in each station, by download, time and ``seq``; no task sorts a whole station."""
    counts = reports.groupBy(*_DOWNLOAD).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("station_id").orderBy("file_modified_at", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*_DOWNLOAD, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy(*_DOWNLOAD).orderBy("event_time", "seq", "report_key"))
    return reports.join(starts, _DOWNLOAD).withColumn("position", F.col("start") + inside - 1)


def start_feeder(lines_factory, log: DataFrame, root: str, processing_time: str | None = None) -> list[StreamingQuery]:
    """Starts the feeder and the query that quarantines rejected lines.

    ``lines_factory()`` builds a stream of file lines; downloads must arrive in the
    order of their modification. ``log`` holds the topics' messages so far. Without
    ``processing_time`` both queries stop after the lines that are there.
    """
    spark = log.sparkSession
    sent = materialize(decode_messages(log).select("station_id", "event_time", report_key().alias("report_key")))
    next_offsets = materialize(
        log.where(F.col("partition") == PUBLISH_PARTITION).groupBy("topic").agg((F.max("offset") + 1).alias("next"))
    )

    def feed(lines: DataFrame, trigger: int) -> None:
        fed = read_or_empty(spark, messages_path(root), _FED_SCHEMA)
        before, again = fed.where(F.col("trigger") < trigger), fed.where(F.col("trigger") == trigger)
        known = sent.unionByName(before.select(*_REPORT))
        fresh = materialize(_first_lines(lines).join(known, _REPORT, "left_anti"))
        ends = before.groupBy("topic").agg((F.max("offset") + 1).alias("next")).unionByName(next_offsets)
        ends = ends.groupBy("topic").agg(F.max("next").alias("next"))
        encoded = encode_messages(_with_positions(fresh), keep=(*_REPORT, "position"))
        rows = encoded.join(ends, "topic", "left").select(
            "key", "value", "topic", F.lit(PUBLISH_PARTITION).alias("partition"),
            (F.coalesce("next", F.lit(0)) + F.col("position")).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"), *_REPORT,
        )
        rows = rows.join(again.select("topic", "offset"), ["topic", "offset"], "left_anti")
        rows.write.mode("append").parquet(f"{messages_path(root)}/trigger={trigger}")

    feeding = lines_factory().writeStream.foreachBatch(feed).option("checkpointLocation", f"{root}/_checkpoints/feeder")
    rejecting = rejected_lines(lines_factory()).writeStream.format("parquet").option("path", f"{root}/rejected_lines")
    rejecting = rejecting.option("checkpointLocation", f"{root}/_checkpoints/rejected_lines")
    trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
    return [writer.trigger(**trigger).start() for writer in (feeding, rejecting)]


def fed_catalog(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """The catalog with text feed status LIVE for each station that has messages of the feeder."""
    fed = messages.select(F.decode("key", "UTF-8").alias("station_id"), F.lit("TXT").alias("feed")).distinct()
    known = fed.join(catalog.select("station_id"), "station_id", "left_semi")
    return cat.set_feed_status(catalog, known, "LIVE")
