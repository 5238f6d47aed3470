"""Detection jobs over a folder of station file lines (``feed_lines``).

Each function takes a session and the folder holding the input tables and
returns the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwater.functions.frames import materialize
from stillwater.operators import context, merge, profile, snapshot, transitions
from stillwater.plans.ingest import FEED_LINE_PARSE_SQL
from stillwater.plans.tables import read_table
from stillwater.schema import CHANNELS
from stillwater.sources import feed_text


def merged_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports of all downloaded station files."""
    return merge.merge_observations(feed_text.read_observations(read_table(spark, data_dir, "feed_lines")))


def shared_file_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct file reports, or only these ``columns`` of them, written once to the checkpoint folder.

    For jobs that read the reports in branches with different column needs
    (a per-day summary beside a window, say): Spark would otherwise parse and
    merge the raw lines once per branch.
    """
    merged = merged_file_reports(spark, data_dir)
    return materialize(merged.select(*columns) if columns else merged)


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports of all downloads, copies collapsed to the smallest seq."""
    return merged_file_reports(spark, data_dir)


def order_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's position (oldest first) and recency (newest first) in its station."""
    return merge.order_observations(shared_file_reports(spark, data_dir, "station_id", "event_time", "seq"))


def channel_interrupts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report and channel where a channel present in the previous report went missing."""
    return transitions.channel_interrupts(merged_file_reports(spark, data_dir))


def channel_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report and channel where a channel missing in the previous report came back."""
    return transitions.channel_recoveries(merged_file_reports(spark, data_dir))


def active_interrupts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every report, the channels missing now that reported earlier at the station."""
    return transitions.active_interrupts(shared_file_reports(spark, data_dir, *transitions.TRANSITION_BASE))


def channel_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interrupt paired with the channel's next recovery (open spans included)."""
    return transitions.channel_outage_spans(shared_file_reports(spark, data_dir, *transitions.TRANSITION_BASE))


def channel_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and channel: interrupts, recoveries, first and last interrupt, down at the end."""
    return transitions.channel_transition_counts(shared_file_reports(spark, data_dir, *transitions.TRANSITION_BASE))


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest 46 reports with interrupt and recovery flags on the newest 15."""
    return snapshot.station_snapshot(merged_file_reports(spark, data_dir))


def analysis_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 16 snapshot rows of each station, the rows alerts show."""
    return snapshot.analysis_window(station_snapshot(spark, data_dir))


def backlog_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows older than the analysis window."""
    return snapshot.backlog_window(station_snapshot(spark, data_dir))


def interrupted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose snapshot holds an interrupt, with the number of flagged rows."""
    return snapshot.interrupted_stations(station_snapshot(spark, data_dir))


def recovered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose snapshot holds a recovery, with the number of flagged rows."""
    return snapshot.recovered_stations(station_snapshot(spark, data_dir))


def interrupt_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """One block per interrupted report: it and up to 15 predecessors, newest first."""
    return context.interrupt_context(merged_file_reports(spark, data_dir))


def interrupt_context_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context blocks flattened to one row per block report with the full observation."""
    return context.interrupt_context_rows(merged_file_reports(spark, data_dir))


def readings_before_interrupts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether channels drop out or stray from their usual values before they go silent."""
    return context.readings_before_interrupts(shared_file_reports(spark, data_dir))


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and readings per station and channel, showing channels that never report."""
    return profile.channel_coverage(merged_file_reports(spark, data_dir))


def report_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's usual minutes between reports (lower median of the gaps)."""
    return profile.report_frequency(merged_file_reports(spark, data_dir))


def station_outage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station health from the file reports: outage counts, lost reports, channels down now."""
    return profile.station_outage_summary(transitions.channel_outage_spans(shared_file_reports(spark, data_dir, *transitions.TRANSITION_BASE)))


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in which a station sent nothing for more than three usual report intervals."""
    return profile.station_silences(shared_file_reports(spark, data_dir, "station_id", "event_time"))


def channels_silent_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of channels that went silent in the same report, which points to a shared instrument."""
    return profile.channels_silent_together(shared_file_reports(spark, data_dir))


def station_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: reports, channel interrupts and recoveries, and minutes of silence."""
    return profile.station_health_daily(shared_file_reports(spark, data_dir))


def revised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose readings changed between downloads of the same station file."""
    lines = read_table(spark, data_dir, "feed_lines")
    typed = feed_text.type_observations(lines, keep=("path", "file_modified_at"))
    return merge.revised_reports(typed)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the profiles whose result does not depend on the seq hash.

_CH = CHANNELS


def _distinct_reports_sql() -> str:
    """SQL common table expressions for the distinct parsed reports."""
    return f"""{FEED_LINE_PARSE_SQL},
distinct_reports AS (SELECT DISTINCT station_id, event_time, {", ".join(_CH)} FROM parsed_observations)"""


CHANNEL_COVERAGE_SQL = f"""
WITH {_distinct_reports_sql()},
per_station AS (
  SELECT station_id, count(*) AS reports, {", ".join(f"count({c}) AS {c}" for c in _CH)}
  FROM distinct_reports GROUP BY station_id
)
SELECT station_id, channel, reports, readings, readings = 0 AS never_reports
FROM (UNPIVOT per_station ON {", ".join(_CH)} INTO NAME channel VALUE readings)
"""

REPORT_FREQUENCY_SQL = f"""
WITH {_distinct_reports_sql()},
times AS (SELECT DISTINCT station_id, event_time FROM distinct_reports),
gaps AS (
  SELECT station_id,
         CAST(floor(epoch(event_time - lag(event_time) OVER (PARTITION BY station_id ORDER BY event_time)) / 60)
              AS BIGINT) AS gap
  FROM times
),
positive AS (
  SELECT station_id, gap,
         row_number() OVER (PARTITION BY station_id ORDER BY gap) AS k,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM gaps WHERE gap > 0
),
medians AS (SELECT station_id, any_value(n) AS gaps, max(gap) FILTER (WHERE k = CAST(ceil(n / 2.0) AS BIGINT)) AS m
            FROM positive GROUP BY station_id)
SELECT s.station_id, coalesce(m.gaps, 0) AS gaps, CAST(coalesce(m.m, 0) AS INTEGER) AS report_frequency_minutes
FROM (SELECT DISTINCT station_id FROM times) s LEFT JOIN medians m USING (station_id)
"""

REVISED_REPORTS_SQL = f"""
WITH {FEED_LINE_PARSE_SQL}
SELECT station_id, event_time,
       CAST(count(DISTINCT concat_ws(',', {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'MM')" for c in _CH)})) AS INTEGER)
         AS versions,
       CAST(count(DISTINCT path) AS INTEGER) AS files,
       min(file_modified_at) AS first_seen, max(file_modified_at) AS last_seen
FROM parsed_observations GROUP BY station_id, event_time
HAVING count(DISTINCT concat_ws(',', {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'MM')" for c in _CH)})) >= 2
"""
