"""Streams over tables of several part files, odd lines and payloads, and daily profiles. All lines are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from stillwater.functions.time import iso_utc_micros, utc_timestamp_from_text
from stillwater.operators import transitions
from stillwater.plans import catalog, streams
from stillwater.plans.tables import read_table
from stillwater.schema import CHANNELS, FEED_LINE_SCHEMA, MESSAGE_SCHEMA
from stillwater.sources import feed_text, messages

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)
READINGS = " 120 5.1 6.2 MM MM MM MM 1000.0 15.5 11.7 MM MM +0.4 2.0"


@pytest.fixture(scope="module")
def parted_dir(spark, small_dir):
    """The small tables with the log and the file lines in four part files each."""
    folder = tempfile.mkdtemp(prefix="parted-")
    for name in ("messages", "feed_lines"):
        read_table(spark, small_dir, name).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    os.symlink(f"{small_dir}/manifest.parquet", f"{folder}/manifest.parquet")
    return folder


STREAMS = [
    streams.stream_topics, streams.stream_station_snapshots, streams.stream_interrupt_context,
    streams.stream_late_corrections, streams.stream_active_interrupts, streams.stream_latest_report,
    streams.interrupt_alerts, streams.recovery_alerts, streams.stream_incremental_ingest,
]


@pytest.mark.parametrize("query", STREAMS, ids=lambda q: q.__name__)
def test_part_files_change_nothing(spark, small_dir, parted_dir, query):
    whole, parted = query(spark, small_dir), query(spark, parted_dir)
    assert whole.count() == parted.count() > 0
    assert whole.exceptAll(parted).count() == 0


def _lines(spark, rows):
    """Feed lines from (path, line, hours after the start when the file was changed)."""
    made = [(i, path, i, line, T0 + timedelta(hours=hours)) for i, (path, line, hours) in enumerate(rows)]
    return spark.createDataFrame(made, FEED_LINE_SCHEMA)


def test_line_terminators_are_bad_readings(spark):
    good = "2026 09 01 00 10" + READINGS
    ends = ["", " ", "\r", "\u0085", " ", "\n"]
    lines = _lines(spark, [("landing/a/abcd1.txt", good + end, 0) for end in ends])
    assert feed_text.read_observations(lines).count() == 2
    assert [r.reason for r in feed_text.rejected_feed_lines(lines).collect()] == ["bad_reading"] * 4


def test_text_after_the_object_is_not_json(spark):
    good = '{"station_id": "ABCD1", "event_time": "2026-09-01T00:00:00.000000Z", "seq": 1, "line_length": 80, "tide": NaN}'
    texts = [good, good + " ", good + " xx", good + good, good + "," + good, "[" + good + "]", "", "5"]
    rows = [(b"ABCD1", t.encode(), "ABCD1-TXT", 0, i, T0) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert sorted(r.offset for r in messages.decode_messages(log).collect()) == [0, 1]
    assert {r.reason for r in messages.rejected_messages(log).collect()} == {"not_json"}


def test_utc_text_in_a_daylight_saving_gap(spark):
    when = datetime(2026, 10, 4, 2, 30, 0, 120, tzinfo=timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        row = spark.createDataFrame([(when,)], "t timestamp")
        text = row.select(iso_utc_micros(row.t).alias("text"))
        assert text.first().text == "2026-10-04T02:30:00.000120Z"
        back = text.select(utc_timestamp_from_text(text.text.substr(1, 19), "yyyy-MM-dd'T'HH:mm:ss").cast("double"))
        assert back.first()[0] == int(when.timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_selected_stations(spark, small_dir):
    asked = {(r.station_id or "").strip().upper() for r in read_table(spark, small_dir, "manifest").collect()}
    want = {r for r in catalog.read_stations(spark, small_dir).collect() if r.station_id in asked}
    assert set(catalog.read_selected_stations(spark, small_dir).collect()) == want and want
