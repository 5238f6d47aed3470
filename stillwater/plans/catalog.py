"""Catalog jobs over the catalog store dump, requests and the disk listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.operators import arrival
from stillwater.operators import catalog as cat
from stillwater.plans.tables import read_table
from stillwater.schema import FEED_NAMES, OBSERVATION_COLUMNS
from stillwater.session import new_work_dir
from stillwater.sinks.catalog_store import write_catalog
from stillwater.sources import files, manifest, messages


def stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records rebuilt from the catalog store dump."""
    return cat.catalog_from_fields(read_table(spark, data_dir, "station_fields"))


def disk_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time records for every station with a text file on disk."""
    return cat.bootstrap_catalog(files.feed_file_inventory(read_table(spark, data_dir, "feed_files")))


def catalog_from_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records rebuilt from the store's key, field and value rows."""
    return stored_catalog(spark, data_dir)


def catalog_to_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records flattened back into store rows (stationId, frequency, last report, one row per feed)."""
    return cat.catalog_to_fields(stored_catalog(spark, data_dir))


def classify_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw station id of the status requests with its canonical id, kind and validity."""
    return cat.classify_stations(read_table(spark, data_dir, "status_changes"))


def bootstrap_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first catalog from the files on disk: every station with its text feed DOWNLOADED."""
    return disk_catalog(spark, data_dir)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalogued stations with the status of their text feed."""
    return cat.read_stations(stored_catalog(spark, data_dir))


def read_selected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogued stations that the manifest names, with the status of their text feed."""
    asked = read_table(spark, data_dir, "manifest").select(F.upper(F.trim("station_id")).alias("station_id"))
    return read_stations(spark, data_dir).join(asked.filter("station_id <> ''").distinct(), "station_id", "left_semi")


def lookup_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog status of each (station, feed) named in the manifest; NULL when unknown."""
    requests = manifest.manifest_requests(read_table(spark, data_dir, "manifest"))
    return cat.lookup_feed_status(requests, stored_catalog(spark, data_dir))


def update_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed statuses after the requested changes.

    Writes the updated catalog (store field form) and the ignored changes,
    with their reasons, under a new folder; the stored catalog is untouched.
    """
    catalog = stored_catalog(spark, data_dir)
    changes = read_table(spark, data_dir, "status_changes")
    out = new_work_dir(spark, "update-feed-status")
    updated = cat.update_feed_status(catalog, changes)
    write_catalog(cat.catalog_with_feed_status(catalog, updated), f"{out}/catalog")
    cat.ignored_status_changes(changes, catalog).write.mode("errorifexists").parquet(f"{out}/ignored_changes")
    return updated


def feeds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text feeds in LOADED status, the ones the staging job writes to the manifest."""
    return cat.feeds_by_status(stored_catalog(spark, data_dir), "LOADED")


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with the disk's first-time records saved over it, other feeds' statuses kept."""
    return cat.upsert_stations(stored_catalog(spark, data_dir), disk_catalog(spark, data_dir))


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog stations labelled added, kept or removed; the new catalog (without removed) is written."""
    actions = cat.reconcile_catalog(stored_catalog(spark, data_dir), disk_catalog(spark, data_dir))
    new_catalog = actions.filter(F.col("action") != "removed").drop("action")
    write_catalog(new_catalog, f"{new_work_dir(spark, 'reconcile-catalog')}/catalog")
    return actions


def delete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of deleted and remaining stations; the catalog without them is written."""
    remaining, counts = cat.delete_stations(stored_catalog(spark, data_dir), read_table(spark, data_dir, "retirements"))
    write_catalog(remaining, f"{new_work_dir(spark, 'delete-stations')}/catalog")
    return counts


def update_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog with each station's latest reported time, written with a single last-report field."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "messages"))
    latest = arrival.latest_report(decoded.select(*OBSERVATION_COLUMNS))
    updated = cat.update_last_report(stored_catalog(spark, data_dir), latest)
    write_catalog(updated, f"{new_work_dir(spark, 'update-last-report')}/catalog")
    return updated


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the input tables.

_FEEDS = ", ".join(f"'{name}'" for name in FEED_NAMES)
# Stored status descriptions and their codes.
_STATUS_CASE = """CASE lower(trim({v}))
      WHEN 'downloaded' THEN 'DOWNLOADED' WHEN 'kafkaloading' THEN 'LOADING'
      WHEN 'kafkaloaded' THEN 'LOADED' WHEN 'sparkloadstaged' THEN 'STAGED'
      WHEN 'sparkstreaming' THEN 'STREAMING' WHEN 'kafkaliveimport' THEN 'LIVE'
      WHEN 'error' THEN 'ERROR' WHEN 'unsupported' THEN 'UNSUPPORTED' END"""

STORED_CATALOG_SQL = f"""
records AS (
  SELECT station_id AS key,
         max(CASE WHEN field = 'stationId' THEN value END) AS sid_raw,
         max(CASE WHEN field = 'reportFrequencyMinutes' THEN value END) AS freq_raw,
         max(CASE WHEN field = 'lastReport' THEN value END) AS last_raw,
         count(*) FILTER (WHERE field = 'lastReport') AS has_last
  FROM station_fields GROUP BY station_id
),
typed AS (
  SELECT key, upper(trim(sid_raw)) AS station_id,
         CASE WHEN regexp_full_match(trim(freq_raw), '[+-]?[0-9]+') THEN TRY_CAST(trim(freq_raw) AS INTEGER) END AS freq,
         CASE WHEN has_last = 0 THEN TIMESTAMP '1970-01-01 00:00:00'
              ELSE coalesce(try_strptime(trim(last_raw), '%Y-%m-%d %H:%M:%S.%f'),
                            try_strptime(trim(last_raw), '%Y-%m-%d %H:%M:%S')) END AS last_report
  FROM records
),
feed_rows AS (
  SELECT station_id AS key, upper(trim(field)) AS feed, {_STATUS_CASE.format(v="value")} AS status,
         trim(field) = upper(trim(field)) AS is_upper, field
  FROM station_fields
  WHERE upper(trim(field)) IN ({_FEEDS}) AND {_STATUS_CASE.format(v="value")} IS NOT NULL
),
feed_best AS (SELECT key, feed, arg_max(status, (is_upper, field)) AS status FROM feed_rows GROUP BY key, feed),
feed_lists AS (SELECT key, list_sort(list(feed || '=' || status)) AS feeds FROM feed_best GROUP BY key),
candidates AS (
  SELECT t.key, t.station_id, t.freq, t.last_report, coalesce(f.feeds, []::VARCHAR[]) AS feeds,
         row_number() OVER (PARTITION BY t.station_id ORDER BY (t.key = t.station_id) DESC, t.key DESC) AS rk
  FROM typed t LEFT JOIN feed_lists f USING (key)
  WHERE length(t.station_id) >= 4 AND t.freq IS NOT NULL
),
catalog AS (
  SELECT station_id,
         CASE WHEN regexp_matches(station_id, '^[0-9]{{2}}') THEN 'BUOY' ELSE 'CMAN' END AS station_kind,
         freq AS report_frequency_minutes, last_report, feeds
  FROM candidates WHERE rk = 1
),
catalog_feeds AS (
  SELECT station_id, split_part(e, '=', 1) AS feed, split_part(e, '=', 2) AS status
  FROM (SELECT station_id, unnest(feeds) AS e FROM catalog)
)"""

CATALOG_FROM_FIELDS_SQL = f"WITH {STORED_CATALOG_SQL}\nSELECT * FROM catalog"

READ_STATIONS_SQL = f"""
WITH {STORED_CATALOG_SQL}
SELECT c.station_id, c.station_kind, c.report_frequency_minutes, c.last_report, f.status AS txt_status
FROM catalog c LEFT JOIN catalog_feeds f ON f.station_id = c.station_id AND f.feed = 'TXT'
"""

FEEDS_BY_STATUS_SQL = f"""
WITH {STORED_CATALOG_SQL}
SELECT station_id, feed FROM catalog_feeds WHERE status = 'LOADED' AND feed = 'TXT'
"""

LOOKUP_FEED_STATUS_SQL = f"""
WITH {STORED_CATALOG_SQL},
requests AS (
  SELECT DISTINCT upper(trim(station_id)) AS station_id, upper(trim(feed)) AS feed FROM manifest
  WHERE station_id IS NOT NULL AND feed IS NOT NULL AND trim(station_id) <> '' AND trim(feed) <> ''
)
SELECT r.station_id, r.feed, f.status
FROM requests r LEFT JOIN catalog_feeds f ON f.station_id = r.station_id AND f.feed = r.feed
"""

CLASSIFIED_STATIONS_SQL = """
SELECT raw_id,
       CASE WHEN length(upper(trim(raw_id))) >= 4 THEN upper(trim(raw_id)) END AS station_id,
       CASE WHEN length(upper(trim(raw_id))) >= 4 THEN
            CASE WHEN regexp_matches(upper(trim(raw_id)), '^[0-9]{2}') THEN 'BUOY' ELSE 'CMAN' END END AS station_kind,
       coalesce(length(upper(trim(raw_id))) >= 4, false) AS valid
FROM (SELECT DISTINCT station_id AS raw_id FROM status_changes)
"""

_DISK_CATALOG_SQL = """
disk AS (
  SELECT DISTINCT upper(split_part(name, '.', 1)) AS station_id FROM feed_files
  WHERE NOT is_dir AND len(string_split(path, '/')) = 3 AND strpos(name, '.') > 0
    AND upper(substr(name, strpos(name, '.') + 1)) = 'TXT'
    AND lower(split_part(name, '.', 1)) <> 'ship_obs' AND length(split_part(name, '.', 1)) >= 4
),
disk_catalog AS (
  SELECT station_id, CASE WHEN regexp_matches(station_id, '^[0-9]{2}') THEN 'BUOY' ELSE 'CMAN' END AS station_kind,
         0 AS report_frequency_minutes, TIMESTAMP '1970-01-01 00:00:00' AS last_report, ['TXT=DOWNLOADED'] AS feeds
  FROM disk
)"""

BOOTSTRAP_CATALOG_SQL = f"WITH {_DISK_CATALOG_SQL}\nSELECT * FROM disk_catalog"

RECONCILED_CATALOG_SQL = f"""
WITH {STORED_CATALOG_SQL}, {_DISK_CATALOG_SQL}
SELECT coalesce(c.station_id, d.station_id) AS station_id,
       CASE WHEN c.station_id IS NOT NULL THEN c.station_kind ELSE d.station_kind END AS station_kind,
       CASE WHEN c.station_id IS NOT NULL THEN c.report_frequency_minutes ELSE d.report_frequency_minutes END
         AS report_frequency_minutes,
       CASE WHEN c.station_id IS NOT NULL THEN c.last_report ELSE d.last_report END AS last_report,
       CASE WHEN c.station_id IS NOT NULL THEN c.feeds ELSE d.feeds END AS feeds,
       CASE WHEN c.station_id IS NOT NULL AND d.station_id IS NOT NULL THEN 'kept'
            WHEN d.station_id IS NOT NULL THEN 'added' ELSE 'removed' END AS action
FROM catalog c FULL JOIN disk_catalog d ON c.station_id = d.station_id
"""

UPSERTED_STATIONS_SQL = f"""
WITH {STORED_CATALOG_SQL}, {_DISK_CATALOG_SQL}
SELECT coalesce(d.station_id, c.station_id) AS station_id,
       coalesce(d.station_kind, c.station_kind) AS station_kind,
       CASE WHEN d.station_id IS NOT NULL THEN d.report_frequency_minutes ELSE c.report_frequency_minutes END
         AS report_frequency_minutes,
       CASE WHEN d.station_id IS NOT NULL THEN d.last_report ELSE c.last_report END AS last_report,
       CASE WHEN d.station_id IS NULL THEN c.feeds WHEN c.station_id IS NULL THEN d.feeds
            ELSE list_sort(list_concat(
                   list_filter(c.feeds, lambda e: NOT list_contains(
                       list_transform(d.feeds, lambda x: split_part(x, '=', 1)), split_part(e, '=', 1))),
                   d.feeds)) END AS feeds
FROM catalog c FULL JOIN disk_catalog d ON c.station_id = d.station_id
"""

DELETED_STATIONS_SQL = f"""
WITH {STORED_CATALOG_SQL},
retired AS (SELECT DISTINCT upper(trim(station_id)) AS station_id FROM retirements)
SELECT count(*) FILTER (WHERE r.station_id IS NOT NULL) AS deleted,
       count(*) FILTER (WHERE r.station_id IS NULL) AS remaining
FROM catalog c LEFT JOIN retired r USING (station_id)
"""

UPDATED_FEED_STATUS_SQL = f"""
WITH {STORED_CATALOG_SQL},
changes AS (
  SELECT change_id, upper(trim(station_id)) AS station_id, upper(trim(feed)) AS feed,
         {_STATUS_CASE.format(v="status")} AS status, timezone('UTC', changed_at) AS changed_at
  FROM status_changes
),
applying AS (
  SELECT x.* FROM changes x JOIN catalog c USING (station_id)
  WHERE x.feed IN ({_FEEDS}) AND x.status IS NOT NULL
),
latest AS (
  SELECT station_id, feed, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS changed_at
  FROM applying GROUP BY station_id, feed
)
SELECT coalesce(l.station_id, f.station_id) AS station_id, coalesce(l.feed, f.feed) AS feed,
       coalesce(l.status, f.status) AS status, l.changed_at
FROM catalog_feeds f FULL JOIN latest l ON f.station_id = l.station_id AND f.feed = l.feed
"""
