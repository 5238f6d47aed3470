"""Column names, types and vocabularies shared by every job.

An observation is one station report: when it was taken, where it came from and
14 sensor channels. Missing readings are NULL everywhere in this library.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 sensor channels of a report, in the order they appear in a station
# text line (WDIR WSPD GST WVHT DPD APD MWD PRES ATMP WTMP DEWP VIS PTDY TIDE).
CHANNELS: tuple[str, ...] = (
    "wind_direction",
    "wind_speed",
    "gust_speed",
    "wave_height",
    "dominant_wave_period",
    "average_wave_period",
    "mean_wave_direction",
    "sea_level_pressure",
    "air_temp",
    "water_surface_temp",
    "dew_point_temp",
    "visibility",
    "pressure_tendency",
    "tide",
)

KEY_COLUMNS: tuple[str, ...] = ("station_id", "event_time", "line_length", "seq")
OBSERVATION_COLUMNS: tuple[str, ...] = KEY_COLUMNS + CHANNELS

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("line_length", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
)

# Feed formats a station directory may hold (file extensions).
FEED_TYPES: tuple[str, ...] = (
    "adcp", "adcp2", "cwind", "dart", "data_spec", "drift", "hkp", "ocean",
    "rain", "spec", "srad", "supl", "swdir", "swr1", "swr2", "txt",
)
FEED_NAMES: tuple[str, ...] = tuple(f.upper() for f in FEED_TYPES)
SUPPORTED_FEEDS: tuple[str, ...] = ("TXT",)

# Feed load statuses: the description stored in the catalog store, and the
# short code this library uses, in lifecycle order.
STATUS_DESCRIPTIONS: tuple[tuple[str, str], ...] = (
    ("downloaded", "DOWNLOADED"),
    ("kafkaLoading", "LOADING"),
    ("kafkaLoaded", "LOADED"),
    ("sparkloadstaged", "STAGED"),
    ("sparkStreaming", "STREAMING"),
    ("kafkaLiveImport", "LIVE"),
    ("error", "ERROR"),
    ("unsupported", "UNSUPPORTED"),
)
STATUS_CODES: tuple[str, ...] = tuple(code for _, code in STATUS_DESCRIPTIONS)

# Catalog store field names of a station record.
FIELD_STATION_ID = "stationId"
FIELD_FREQUENCY = "reportFrequencyMinutes"
FIELD_LAST_REPORT = "lastReport"

# Number of reports in an interrupt context block (the interrupted report and
# its predecessors); the detector snapshot keeps 3 * N - 2 reports.
BLOCK_SIZE = 16

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)

FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("feed", T.StringType())]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_kind", T.StringType()),
        T.StructField("report_frequency_minutes", T.IntegerType()),
        T.StructField("last_report", T.TimestampType()),
        T.StructField("feeds", T.ArrayType(T.StringType())),
    ]
)

SNAPSHOT_FLAG_COLUMNS: tuple[str, ...] = ("recency", "interrupted", "recovered")
