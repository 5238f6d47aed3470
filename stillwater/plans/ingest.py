"""Jobs that read station files and download listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.plans.tables import read_table
from stillwater.schema import CHANNELS, FEED_NAMES, FEED_TYPES
from stillwater.session import new_work_dir
from stillwater.sources import feed_text, files, manifest


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of every accepted line; rejected lines are written to a quarantine table first."""
    lines = read_table(spark, data_dir, "feed_lines")
    quarantine = f"{new_work_dir(spark, 'read-observations')}/rejected_lines"
    feed_text.rejected_feed_lines(lines).write.mode("errorifexists").parquet(quarantine)
    return feed_text.read_observations(lines)


def clean_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines with their cleaned text."""
    return feed_text.clean_feed_lines(read_table(spark, data_dir, "feed_lines"))


def type_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines typed as observations, keeping the source line id."""
    return feed_text.type_observations(read_table(spark, data_dir, "feed_lines"))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines that cannot become observations, with the first failing reason."""
    return feed_text.rejected_feed_lines(read_table(spark, data_dir, "feed_lines"))


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text files lying directly in a download folder, as (station, feed, path)."""
    return files.feed_file_inventory(read_table(spark, data_dir, "feed_files"))


def feed_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and stations per feed format in the download folders."""
    inv = files.feed_file_inventory(read_table(spark, data_dir, "feed_files"), FEED_TYPES)
    return inv.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("station_id").alias("stations")
    )


def feeds_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station on disk with the sorted list of its feed formats."""
    inv = files.feed_file_inventory(read_table(spark, data_dir, "feed_files"), FEED_TYPES)
    return inv.groupBy("station_id").agg(F.array_sort(F.collect_set("feed")).alias("feeds"))


def resolve_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest file for each (station, feed) named in the manifest; NULL when none."""
    from stillwater.operators.catalog import resolve_feed_files as resolve

    requests = manifest.manifest_requests(read_table(spark, data_dir, "manifest"))
    inv = files.feed_file_inventory(read_table(spark, data_dir, "feed_files"), FEED_TYPES)
    return resolve(requests, inv)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged manifest rows exactly as stored."""
    return read_table(spark, data_dir, "manifest")


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics to subscribe to; invalid manifest rows are written to a table of their own."""
    rows = read_table(spark, data_dir, "manifest")
    rejected = f"{new_work_dir(spark, 'route-topics')}/rejected_manifest_rows"
    manifest.rejected_manifest_rows(rows).write.mode("errorifexists").parquet(rejected)
    return manifest.route_topics(rows)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what some of these queries return, over views named after
# the input tables. Tests compare the Spark results with them.

_NUM_RE = r"(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"
_TIME_PARTS = ", ".join(f"TRY_CAST(tok[{i}] AS INTEGER)" for i in range(1, 6))

FEED_LINE_PARSE_SQL = f"""
cleaned_lines AS (
  SELECT line_id, path, line_no, line, file_modified_at,
         regexp_replace(replace(line, 'MM', 'NaN'), ' {{2,}}', ' ', 'g') AS cleaned
  FROM feed_lines WHERE NOT starts_with(line, '#')
),
tokenised AS (
  SELECT *, rtrim(cleaned, ' ') AS t, string_split(rtrim(cleaned, ' '), ' ') AS tok FROM cleaned_lines
),
classified AS (
  SELECT *,
    CASE WHEN t = '' THEN 'blank'
         WHEN NOT regexp_matches(t, '^([^ ]* ){{18}}') THEN 'too_few_tokens'
         WHEN NOT regexp_matches(t, '^([+-]?[0-9]+ ){{5}}')
              OR try(make_timestamp({_TIME_PARTS}, 0)) IS NULL THEN 'bad_time'
         WHEN NOT regexp_matches(t, '^([^ ]* ){{5}}({_NUM_RE} ){{13}}{_NUM_RE}( |$)') THEN 'bad_reading'
    END AS reason
  FROM tokenised
),
parsed_observations AS (
  SELECT upper(split_part(regexp_extract(path, '[^/]*$'), '.', 1)) AS station_id,
         make_timestamp({_TIME_PARTS}, 0) AS event_time,
         CAST(length(cleaned) AS INTEGER) AS line_length,
         {", ".join(f"CASE WHEN tok[{6 + i}] <> 'NaN' THEN CAST(tok[{6 + i}] AS DOUBLE) END AS {c}"
                    for i, c in enumerate(CHANNELS))},
         path, timezone('UTC', file_modified_at) AS file_modified_at, line_id
  FROM classified WHERE reason IS NULL
)"""

CLEANED_FEED_LINES_SQL = f"""
WITH {FEED_LINE_PARSE_SQL}
SELECT line_id, path, line_no, cleaned FROM cleaned_lines
"""

REJECTED_FEED_LINES_SQL = f"""
WITH {FEED_LINE_PARSE_SQL}
SELECT line_id, path, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

_FEEDS_SQL_LIST = ", ".join(f"'{name}'" for name in FEED_NAMES)


def _inventory_sql(feeds: str) -> str:
    """SQL common table expression for the inventory restricted to ``feeds``."""
    return f"""
inventory AS (
  SELECT upper(split_part(name, '.', 1)) AS station_id,
         upper(substr(name, strpos(name, '.') + 1)) AS feed,
         path, size_bytes, timezone('UTC', modified_at) AS modified_at
  FROM feed_files
  WHERE NOT is_dir AND len(string_split(path, '/')) = 3 AND strpos(name, '.') > 0
    AND upper(substr(name, strpos(name, '.') + 1)) IN ({feeds})
    AND lower(split_part(name, '.', 1)) <> 'ship_obs'
    AND length(split_part(name, '.', 1)) >= 4
)"""


TEXT_INVENTORY_SQL = _inventory_sql("'TXT'")
ALL_FEEDS_INVENTORY_SQL = _inventory_sql(_FEEDS_SQL_LIST)

FEED_FILE_INVENTORY_SQL = f"""
WITH {TEXT_INVENTORY_SQL}
SELECT station_id, feed, path, size_bytes, modified_at FROM inventory
"""

FEED_FORMAT_CENSUS_SQL = f"""
WITH {ALL_FEEDS_INVENTORY_SQL}
SELECT feed, count(*) AS files, count(DISTINCT station_id) AS stations FROM inventory GROUP BY feed
"""

FEEDS_PER_STATION_SQL = f"""
WITH {ALL_FEEDS_INVENTORY_SQL}
SELECT station_id, list_sort(list(DISTINCT feed)) AS feeds FROM inventory GROUP BY station_id
"""

MANIFEST_REQUESTS_SQL = """
requests AS (
  SELECT DISTINCT upper(trim(station_id)) AS station_id, upper(trim(feed)) AS feed FROM manifest
  WHERE station_id IS NOT NULL AND feed IS NOT NULL AND trim(station_id) <> '' AND trim(feed) <> ''
)"""

RESOLVED_FEED_FILES_SQL = f"""
WITH {ALL_FEEDS_INVENTORY_SQL}, {MANIFEST_REQUESTS_SQL},
latest AS (
  SELECT station_id, feed, arg_max(path, (modified_at, path)) AS path, max(modified_at) AS modified_at
  FROM inventory GROUP BY station_id, feed
)
SELECT r.station_id, r.feed, l.path, l.modified_at
FROM requests r LEFT JOIN latest l ON r.station_id = l.station_id AND r.feed = l.feed
"""

MANIFEST_ROWS_SQL = "SELECT station_id, feed FROM manifest"

ROUTED_TOPICS_SQL = f"""
SELECT DISTINCT upper(trim(station_id)) || '-' || upper(trim(feed)) AS topic,
       upper(trim(station_id)) AS station_id, upper(trim(feed)) AS feed
FROM manifest
WHERE station_id IS NOT NULL AND feed IS NOT NULL AND trim(station_id) <> '' AND trim(feed) <> ''
  AND upper(trim(feed)) IN ({_FEEDS_SQL_LIST})
"""
