"""Uniting repeated downloads and ordering each station's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.operators.history import BUCKET, DEFAULT_BUCKET_SECONDS, with_bucket_prefix
from stillwater.schema import CHANNELS, OBSERVATION_COLUMNS


def merge_observations(observations: DataFrame) -> DataFrame:
    """One row per distinct report: equal station, time and every reading.

    NULL readings group together. The kept row is the one with the smallest
    ``seq``, with its ``line_length``. Reports of a station and time whose
    readings differ (a revised report) stay separate rows.

    The aggregation is partial before its shuffle, so a report repeated in
    every download is collapsed on the map side and the shuffle carries each
    distinct report about once per input split.
    """
    keys = ["station_id", "event_time", *CHANNELS]
    # min_by keeps a fixed-width buffer, so this plans as a hash aggregate.
    grouped = observations.groupBy(*keys).agg(
        F.min_by("line_length", "seq").alias("line_length"), F.min("seq").alias("seq")
    )
    return grouped.select(*OBSERVATION_COLUMNS)


def order_observations(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each report's ``position`` (1 = oldest) and ``recency`` (1 = newest) in its station.

    Positions are the row number inside a (station, day) bucket plus the count
    of reports in the station's earlier buckets, so no task holds a whole
    station.
    """
    data = with_bucket_prefix(merged.select("station_id", "event_time", "seq"), {"n": F.count(F.lit(1))},
                              bucket_seconds=bucket_seconds)
    w = Window.partitionBy("station_id", BUCKET).orderBy("event_time", "seq")
    rn = F.row_number().over(w)
    position = (F.col("_before_n") + rn).cast("int")
    recency = (F.col("_after_n") + F.col("_in_n") - rn + 1).cast("int")
    return data.select("station_id", "event_time", "seq", position.alias("position"), recency.alias("recency"))


def revised_reports(typed_lines: DataFrame) -> DataFrame:
    """Reports whose readings changed between downloads of the same station file.

    ``typed_lines`` are accepted observations that keep ``path`` and
    ``file_modified_at``. A (station, time) qualifies when its lines carry at
    least two distinct reading sets (NULL equal to NULL).
    """
    readings = F.struct(*CHANNELS)
    grouped = typed_lines.groupBy("station_id", "event_time").agg(
        F.count_distinct(readings).cast("int").alias("versions"),
        F.count_distinct("path").cast("int").alias("files"),
        F.min("file_modified_at").alias("first_seen"),
        F.max("file_modified_at").alias("last_seen"),
    )
    return grouped.filter(F.col("versions") >= 2)
