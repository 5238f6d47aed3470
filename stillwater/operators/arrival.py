"""Operators over message arrival: out-of-order filtering and latest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.operators.history import BUCKET, DEFAULT_BUCKET_SECONDS, with_bucket_running_max
from stillwater.schema import OBSERVATION_COLUMNS

ARRIVAL_ORDER: tuple[str, ...] = ("published_at", "topic", "partition", "offset")


def drop_out_of_order(decoded: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Drops each report older than a report of its station that arrived earlier.

    Arrival order is (published_at, topic, partition, offset); equal times
    pass. A dropped report is below the running maximum when it arrives, so
    the running maximum over all earlier arrivals equals the one over the
    accepted ones. That maximum combines earlier arrival buckets (a small
    per-bucket summary) with a running maximum inside the row's own bucket.
    """
    data = with_bucket_running_max(decoded, "event_time", ["station_id"], "published_at", bucket_seconds)
    running = Window.partitionBy("station_id", BUCKET).orderBy(*ARRIVAL_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = F.greatest(F.col("_before_max"), F.max("event_time").over(running))
    data = data.withColumn("_earlier", earlier)
    keep = F.col("_earlier").isNull() | (F.col("event_time") >= F.col("_earlier"))
    return data.filter(keep).drop(BUCKET, "_before_max", "_earlier")


def latest_report(observations: DataFrame) -> DataFrame:
    """Each station's report with the greatest event_time, ties to the greatest seq.

    A per-station ``max_by`` aggregate, combined partially before the shuffle.
    """
    latest = F.max_by(F.struct(*OBSERVATION_COLUMNS), F.struct("event_time", "seq")).alias("_r")
    return observations.groupBy("station_id").agg(latest).select("_r.*")
