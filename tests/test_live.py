"""The live feeder, the monitor behind it and the report store. All report lines are made up."""

from __future__ import annotations

import os
import random
import statistics
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from stillwater.operators import merge
from stillwater.plans import streams
from stillwater.schema import CHANNELS, FEED_LINE_SCHEMA
from stillwater.sinks import report_store
from stillwater.sources import feed_text
from stillwater.sources.messages import decode_messages
from stillwater.streaming import feeder

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)
STATIONS = ("abcd1", "00123")


@pytest.fixture(scope="module")
def downloads():
    """Four downloads of two stations: repeats, gaps filled late, one far too late, a bad line and a revised report."""
    pick, reports = random.Random(8), {}
    for station in STATIONS:
        for i in range(90):
            when = T0 + timedelta(minutes=10 * i)
            tide = pick.choice(["MM", "1.5", "-0.0"])
            reports[station, i] = f"{when:%Y %m %d %H %M} 120 5.1 {pick.choice(['MM', '6.2'])} MM MM MM MM 1000.0 15.5 11.7 MM MM +0.4 {tide}"
    held_back = {2: 1, 20: 2, 41: 2, 44: 1, 70: 3}  # report -> first download that has it
    ends = (50, 60, 75, 90)
    files, number = [], 0
    for step, end in enumerate(ends):
        rows = []
        for station in STATIONS:
            texts = [reports[station, i] for i in reversed(range(end)) if held_back.get(i, 0) <= step]
            if step == 2:
                texts += [reports[station, 50].replace("15.5", "15.6"), "2026 09 no report"]
            for line_no, text in enumerate(texts):
                rows.append((number, f"landing/{step}/{station}.txt", line_no, text, T0 + timedelta(hours=step)))
                number += 1
        files.append(rows)
    return files


def _feed(spark, folder, root, log):
    for query in feeder.start_feeder(lambda: spark.readStream.schema(FEED_LINE_SCHEMA).parquet(folder), log, root):
        query.awaitTermination()
        assert query.exception() is None


def _messages(df):
    return sorted(map(tuple, df.drop("timestamp").collect()), key=repr)


def test_store_takes_downloads_in_any_order(spark, downloads):
    root = tempfile.mkdtemp(prefix="store-")
    for step in (2, 0, 3, 1, 2):
        report_store.store_downloads(spark, spark.createDataFrame(downloads[step], FEED_LINE_SCHEMA), root)
    lines = spark.createDataFrame(sum(downloads, []), FEED_LINE_SCHEMA)
    want = merge.merge_observations(feed_text.read_observations(lines))
    got = report_store.read_reports(spark, root)
    assert got.count() == want.count() and got.drop("event_date").exceptAll(want).count() == 0
    assert all(r.event_date == r.event_time.date() for r in got.select("event_date", "event_time").collect())
