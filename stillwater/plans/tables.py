"""Reading the input tables of a data folder with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stillwater.schema import FEED_LINE_SCHEMA, FILE_LISTING_SCHEMA, MANIFEST_SCHEMA, MESSAGE_SCHEMA

STATION_FIELDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("station_id", "field", "value")]
)
STATUS_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
RETIREMENTS_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("retired_at", T.TimestampType())]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_lines": FEED_LINE_SCHEMA,
    "feed_files": FILE_LISTING_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "station_fields": STATION_FIELDS_SCHEMA,
    "status_changes": STATUS_CHANGES_SCHEMA,
    "manifest": MANIFEST_SCHEMA,
    "retirements": RETIREMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` read with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
