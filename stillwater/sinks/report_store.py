"""Distinct reports stored by UTC day, to which further downloads can be added.

An addition merges the days that it touches with their stored reports and writes
them to a folder of its own; index rows then name the newest folder of each day.
Nothing is changed in place: readers, and additions that were interrupted, leave
the stored reports as they were. One addition runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stillwater.functions.frames import materialize, read_or_empty
from stillwater.functions.time import utc_date
from stillwater.operators.merge import merge_observations
from stillwater.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stillwater.sources import feed_text

STORED_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields + [T.StructField("addition", T.StringType()), T.StructField("event_date", T.DateType())]
)
INDEX_SCHEMA = "event_date date, addition string, number bigint"


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every stored report once, with its UTC date; a filter on ``event_date`` prunes folders."""
    index = read_or_empty(spark, f"{root}/newest_days", INDEX_SCHEMA)
    newest = index.groupBy("event_date").agg(F.max_by("addition", "number").alias("addition"))
    stored = read_or_empty(spark, f"{root}/reports", STORED_SCHEMA)
    return stored.join(newest, ["event_date", "addition"], "left_semi").select("event_date", *OBSERVATION_COLUMNS)


def add_reports(spark: SparkSession, observations: DataFrame, root: str) -> str:
    """Adds observations to the store, repeats of stored ones included, and returns the addition's name."""
    fresh = materialize(merge_observations(observations))
    index = read_or_empty(spark, f"{root}/newest_days", INDEX_SCHEMA)
    number = index.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    days = fresh.select(utc_date(F.col("event_time")).alias("event_date")).distinct()
    stored = read_reports(spark, root).join(days, "event_date", "left_semi").select(*OBSERVATION_COLUMNS)
    whole = merge_observations(stored.unionByName(fresh)).withColumn("event_date", utc_date(F.col("event_time")))
    addition = f"a{uuid.uuid4().hex}"
    # Ranges give each task a few days or a part of one, so folders hold few and similar files.
    ranged = whole.repartitionByRange("event_date", "station_id", "event_time")
    ranged.write.partitionBy("event_date").parquet(f"{root}/reports/addition={addition}")
    named = days.select("event_date", F.lit(addition).alias("addition"), F.lit(number).cast("bigint").alias("number"))
    named.coalesce(1).write.mode("append").parquet(f"{root}/newest_days")
    return addition


def store_downloads(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Adds the reports of station file lines; rejected lines go to ``rejected_lines``, by addition."""
    addition = add_reports(spark, feed_text.read_observations(lines), root)
    feed_text.rejected_feed_lines(lines).write.parquet(f"{root}/rejected_lines/addition={addition}")
