"""Small hand-built inputs with known answers: parsing, detection edge cases and the catalog.

The station lines follow the public format of buoy text files, one of them with the readings of a
real report; ids and catalog rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stillwater.operators import catalog as cat
from stillwater.operators import merge, transitions
from stillwater.plans.tables import STATION_FIELDS_SCHEMA
from stillwater.schema import CHANNELS, FEED_LINE_SCHEMA, MANIFEST_SCHEMA
from stillwater.sources import feed_text

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)
FULL = [120.0, 5.1, 6.2, 1.5, 8.0, 6.5, 200.0, 1012.3, 15.5, 11.7, 9.9, 10.0, -1.3, 0.5]


def line(ts: datetime, readings: list) -> str:
    """A station text line: time, then readings right-aligned, MM for missing."""
    cells = ["MM" if v is None else (f"{v:+.1f}" if i == 12 else f"{v:.1f}") for i, v in enumerate(readings)]
    return ts.strftime("%Y %m %d %H %M") + "".join(f" {c:>6}" for c in cells)


def lines_df(spark, rows: list[tuple[str, str]]):
    """(path, line) pairs as feed-lines rows, numbered within each path."""
    out, counter = [], {}
    for i, (path, text) in enumerate(rows):
        counter[path] = counter.get(path, 0) + 1
        out.append((i + 1, path, counter[path], text, T0))
    return spark.createDataFrame(out, FEED_LINE_SCHEMA)


def reports(spark, series: list[list], station: str = "abcd1", minutes: int = 10):
    rows = [("landing/d1/" + station + ".txt", line(T0 + timedelta(minutes=minutes * k), r)) for k, r in enumerate(series)]
    return merge.merge_observations(feed_text.read_observations(lines_df(spark, rows)))


def without(*names):
    return [None if c in names else v for c, v in zip(CHANNELS, FULL)]


def only(*names):
    return [v if c in names else None for c, v in zip(CHANNELS, FULL)]


# ---------------------------------------------------------------- parsing


def test_reference_line_has_length_78_and_four_readings(spark):
    readings = [None] * 14
    readings[7], readings[8], readings[9], readings[12] = 1021.2, 15.5, 11.7, -1.3
    text = "2019 03 09 19 00  MM   MM   MM    MM    MM    MM  MM 1021.2  15.5  11.7   MM   MM -1.3    MM"
    obs = feed_text.read_observations(lines_df(spark, [("landing/x/xyzpdq.txt", text)])).collect()
    assert len(obs) == 1
    o = obs[0]
    assert o.station_id == "XYZPDQ" and o.line_length == 78
    assert o.event_time.replace(tzinfo=None) == datetime(2019, 3, 9, 19, 0)
    assert [o[c] for c in CHANNELS] == readings


def test_cleaning_collapses_spaces_and_is_idempotent(spark):
    df = lines_df(spark, [("landing/x/abcd1.txt", "a  b   c    MM  d "), ("landing/x/abcd1.txt", "# header")])
    cleaned = [r.cleaned for r in feed_text.clean_feed_lines(df).collect()]
    assert cleaned == ["a b c NaN d "]
    again = feed_text.clean_line(F.lit(cleaned[0]))
    assert spark.range(1).select(again.alias("x")).first().x == cleaned[0]


@pytest.mark.parametrize(
    "text,reason",
    [
        ("", "blank"),
        ("   ", "blank"),
        ("2026 09 01 00 00 1 2 3 4 5 6 7 8 9 10 11 12 13", "too_few_tokens"),
        ("2026 13 01 00 00 1 2 3 4 5 6 7 8 9 10 11 12 13 14", "bad_time"),
        ("2026 02 30 00 00 1 2 3 4 5 6 7 8 9 10 11 12 13 14", "bad_time"),
        (" 2026 09 01 00 00 1 2 3 4 5 6 7 8 9 10 11 12 13 14", "bad_time"),
        ("2026 09 01 00 00 abc 2 3 4 5 6 7 8 9 10 11 12 13 14", "bad_reading"),
        ("2026 09 01 00 00 9.9.9 2 3 4 5 6 7 8 9 10 11 12 13 14", "bad_reading"),
        ("2026 09 01 00 00 N/A 2 3 4 5 6 7 8 9 10 11 12 13 14", "bad_reading"),
        ("2026 09 01 00 00 1 2 3 4 5 6 7 8 9 10 11 12 13 14\x07", "bad_reading"),
    ],
)
def test_bad_lines_are_quarantined_with_reason(spark, text, reason):
    df = lines_df(spark, [("landing/x/abcd1.txt", text)])
    assert feed_text.read_observations(df).count() == 0
    assert [r.reason for r in feed_text.rejected_feed_lines(df).collect()] == [reason]


def test_signs_extra_tokens_and_trailing_space(spark):
    text = "2026 09 01 00 00 +1.3 -2 .5 5. MM 6 7 8 9 10 11 12 +0.4 14 extra tokens here "
    o = feed_text.read_observations(lines_df(spark, [("landing/x/Abcd1.TXT", text)])).first()
    assert o.station_id == "ABCD1"
    assert [o[c] for c in CHANNELS[:5]] == [1.3, -2.0, 0.5, 5.0, None]
    assert o.pressure_tendency == 0.4


# ---------------------------------------------------------------- detection


def test_interrupt_then_recovery(spark):
    merged = reports(spark, [FULL, without("wind_direction"), FULL])
    i = transitions.channel_interrupts(merged).collect()
    r = transitions.channel_recoveries(merged).collect()
    naive = T0.replace(tzinfo=None)
    assert [(x.event_time, x.channel) for x in i] == [(naive + timedelta(minutes=10), "wind_direction")]
    assert [(x.event_time, x.channel) for x in r] == [(naive + timedelta(minutes=20), "wind_direction")]


def test_active_sets(spark):
    merged = reports(spark, [FULL, without("wind_direction"), without("wind_speed")])
    got = [r.active for r in transitions.active_interrupts(merged).orderBy("event_time").collect()]
    assert got == [[], ["wind_direction"], ["wind_speed"]]


def test_channel_missing_twice_and_channels_dropping_together(spark):
    merged = reports(spark, [FULL, without("tide"), without("tide", "air_temp", "wave_height")])
    i = transitions.channel_interrupts(merged).orderBy("event_time", "channel").collect()
    assert [x.channel for x in i] == ["tide", "air_temp", "wave_height"]


def test_same_report_twice_is_one_row(spark):
    row = ("landing/d1/abcd1.txt", line(T0, without("tide", "visibility")))
    again = ("landing/d2/abcd1.txt", row[1])
    merged = merge.merge_observations(feed_text.read_observations(lines_df(spark, [row, again])))
    assert merged.count() == 1


# ---------------------------------------------------------------- catalog


def fields_df(spark, rows):
    return spark.createDataFrame(rows, STATION_FIELDS_SCHEMA)


def test_station_record_round_trip(spark):
    rows = [("zyzuser", "stationId", "zyzuser"), ("zyzuser", "reportFrequencyMinutes", "234"),
            ("zyzuser", "rain", "kafkaLoaded"), ("zyzuser", "ocean", "downloaded")]
    rec = cat.catalog_from_fields(fields_df(spark, rows)).first()
    assert rec.station_id == "ZYZUSER" and rec.station_kind == "CMAN"
    assert rec.report_frequency_minutes == 234 and rec.feeds == ["OCEAN=DOWNLOADED", "RAIN=LOADED"]
    assert rec.last_report.replace(tzinfo=None) == datetime(1970, 1, 1)
    back = cat.catalog_from_fields(cat.catalog_to_fields(cat.catalog_from_fields(fields_df(spark, rows))))
    assert back.first() == rec


def test_status_lookup_and_update(spark):
    rows = [("46082", "stationId", "46082"), ("46082", "reportFrequencyMinutes", "10"), ("46082", "TXT", "downloaded")]
    catalog = cat.catalog_from_fields(fields_df(spark, rows))
    requests = spark.createDataFrame([("NOPE", "TXT"), ("46082", "TXT"), ("46082", "OCEAN")], MANIFEST_SCHEMA)
    got = {(r.station_id, r.feed): r.status for r in cat.lookup_feed_status(requests, catalog).collect()}
    assert got == {("NOPE", "TXT"): None, ("46082", "TXT"): "DOWNLOADED", ("46082", "OCEAN"): None}
    changes = spark.createDataFrame(
        [(1, "nope", "txt", "kafkaLoaded", T0), (2, " 46082 ", "txt", "KAFKALOADED", T0),
         (3, "46082", "TXT", "error", T0 - timedelta(days=1))],
        "change_id bigint, station_id string, feed string, status string, changed_at timestamp",
    )
    updated = {(r.station_id, r.feed): r.status for r in cat.update_feed_status(catalog, changes).collect()}
    assert updated == {("46082", "TXT"): "LOADED"}
    reasons = {r.change_id: r.reason for r in cat.ignored_status_changes(changes, catalog).collect()}
    assert reasons == {1: "unknown_station"}


def test_station_ids_and_kinds(spark):
    raw = spark.createDataFrame([("46082",), ("bzst2",), ("01234",), ("abc",), (" Bzst2 ",)], "station_id string")
    got = {r.raw_id: (r.station_id, r.station_kind, r.valid) for r in cat.classify_stations(raw).collect()}
    assert got == {"46082": ("46082", "BUOY", True), "bzst2": ("BZST2", "CMAN", True),
                   "01234": ("01234", "BUOY", True), "abc": (None, None, False), " Bzst2 ": ("BZST2", "CMAN", True)}


def test_reconcile_keeps_statuses_and_is_stable(spark):
    stored = fields_df(spark, [("ABCDEF", "stationId", "ABCDEF"), ("ABCDEF", "reportFrequencyMinutes", "10"),
                               ("ABCDEF", "TXT", "kafkaLoaded"), ("GONE1", "stationId", "GONE1"),
                               ("GONE1", "reportFrequencyMinutes", "5")])
    disk = cat.new_station_records(spark.createDataFrame([("ABCDEF",), ("NEWONE",)], "station_id string"))
    out = {r.station_id: (r.action, r.feeds) for r in cat.reconcile_catalog(cat.catalog_from_fields(stored), disk).collect()}
    assert out == {"ABCDEF": ("kept", ["TXT=LOADED"]), "NEWONE": ("added", ["TXT=DOWNLOADED"]),
                   "GONE1": ("removed", [])}
    new_catalog = cat.reconcile_catalog(cat.catalog_from_fields(stored), disk).filter("action != 'removed'").drop("action")
    again = cat.reconcile_catalog(new_catalog, disk)
    assert {r.action for r in again.collect()} == {"kept"}
    empty = cat.reconcile_catalog(new_catalog.limit(0), disk)
    assert {r.action for r in empty.collect()} == {"added"}


def test_reading_station_text_files(spark):
    import os
    import tempfile

    root = os.path.join(tempfile.mkdtemp(prefix="landing-", dir="/tmp"), "landing")
    folder = os.path.join(root, "2026-09-01T00:15Z")
    os.makedirs(folder)
    # Made-up station file: two header lines, then newest report first.
    body = ["#YY  MM DD hh mm WDIR", "#yr  mo dy hr mn degT",
            line(T0 + timedelta(minutes=20), FULL), line(T0 + timedelta(minutes=10), without("tide")), line(T0, FULL)]
    with open(os.path.join(folder, "abcd1.txt"), "w") as f:
        f.write("\n".join(body) + "\n")
    lines = feed_text.read_feed_text_files(spark, root)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [n for n, _ in got] == [1, 2, 3, 4, 5] and got[2][1] == body[2]
    merged = merge.merge_observations(feed_text.read_observations(lines))
    assert [r.channel for r in transitions.channel_interrupts(merged).collect()] == ["tide"]


def test_revised_report_between_downloads(spark):
    from stillwater.operators import merge as merge_ops

    changed = list(FULL)
    changed[7] = 1013.9
    rows = [("landing/d1/abcd1.txt", line(T0, FULL)), ("landing/d2/abcd1.txt", line(T0, changed)),
            ("landing/d3/abcd1.txt", line(T0, FULL)), ("landing/d2/abcd1.txt", line(T0 + timedelta(minutes=10), FULL)),
            ("landing/d3/abcd1.txt", line(T0 + timedelta(minutes=10), FULL))]
    typed = feed_text.type_observations(lines_df(spark, rows), keep=("path", "file_modified_at"))
    got = merge_ops.revised_reports(typed).collect()
    assert [(r.event_time.replace(tzinfo=None), r.versions, r.files) for r in got] == [(T0.replace(tzinfo=None), 2, 3)]
    assert merge.merge_observations(feed_text.read_observations(lines_df(spark, rows))).count() == 3
