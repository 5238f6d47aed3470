"""Message decoding, quarantine, round trip and arrival-order operators."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pytest

import brute_force as bf
from stillwater.operators import arrival
from stillwater.schema import MESSAGE_SCHEMA
from stillwater.sources import messages as msg

CH = list(bf.CHANNELS)


def _classify_payload(value: bytes | None):
    """(reason, payload) following the decoding rules."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(obj.get(k) is None for k in ("station_id", "event_time", "seq")):
        return "missing_field", None
    if not isinstance(obj["station_id"], str) or not isinstance(obj["event_time"], str):
        return "bad_field", None
    if not isinstance(obj["seq"], int) or isinstance(obj["seq"], bool):
        return "bad_field", None
    try:
        ts = datetime.fromisoformat(obj["event_time"].replace("Z", "+00:00"))
    except ValueError:
        return "bad_field", None
    if ts.tzinfo is None:
        return "bad_field", None
    return None, (obj, ts.astimezone(timezone.utc))


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_damaged_payloads_get_their_reason(spark):
    # Payloads made up for the test: each shows one kind of damage.
    good = {"station_id": "ABCD1", "event_time": "2026-10-28T13:50:00.000000Z", "seq": 7, "wind_speed": 1.5}
    cases = [
        (None, "null_value"),
        (b"", "not_json"),
        *[(json.dumps(good).encode() + more, "not_json") for more in (b"] xx", b"],[1", b', {"a": 1}', b'], {"a": 1}', b",null]", b" x")],
        (json.dumps(good).encode() + b" \n", None),
        (b"\x01\x02" + json.dumps(good).encode(), "not_json"),
        (json.dumps(good).encode()[:30], "not_json"),
        (b"\xff\xfe{}", "not_json"),
        (json.dumps({**good, "station_id": None}).encode(), "missing_field"),
        (json.dumps({k: v for k, v in good.items() if k != "seq"}).encode(), "missing_field"),
        (json.dumps({**good, "seq": "7"}).encode(), "bad_field"),
        (json.dumps({**good, "seq": 7.5}).encode(), "bad_field"),
        (json.dumps({**good, "station_id": 12345}).encode(), "bad_field"),
        (json.dumps({**good, "event_time": "2026-13-28T13:50:00Z"}).encode(), "bad_field"),
        (json.dumps({**good, "event_time": "2026-10-28T13:50:00"}).encode(), "bad_field"),
        (json.dumps(good).replace('"wind_speed": 1.5', '"wind_speed": NaN').encode(), None),
        (json.dumps(good).encode(), None),
    ]
    rows = [(None, v, "ABCD1-TXT", 0, i, datetime(2026, 10, 28, tzinfo=timezone.utc)) for i, (v, _) in enumerate(cases)]
    log = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.offset: r.reason for r in msg.rejected_messages(log).collect()}
    accepted = {r.offset: r for r in msg.decode_messages(log).collect()}
    for i, (_, reason) in enumerate(cases):
        if reason is None:
            assert i in accepted and i not in got
        else:
            assert got.get(i) == reason, (i, cases[i])
    nan_row = accepted[len(cases) - 2]
    assert nan_row.wind_speed is None and nan_row.event_time.replace(tzinfo=None) == datetime(2026, 10, 28, 13, 50)


def test_fields_of_other_types_are_read_as_far_as_they_can_be(spark):
    # Payloads made up for the test.
    start = '{"station_id": "ABCD1", "event_time": "2026-10-28T13:50:00Z", "seq": 7, '
    cases = {
        '"line_length": 78, "wind_speed": 1.5}': (78, 1.5),
        '"line_length": "78", "wind_speed": "1.5"}': (78, 1.5),
        '"line_length": 78, "wind_speed": "NaN"}': (78, None),
        '"line_length": null, "wind_speed": [1.5]}': (None, None),
        '"line_length": 78, "wind_speed": 1.5, "more": ["]"]}': (78, 1.5),
        '"line_length": 99999999999, "wind_speed": 2}': (None, 2.0),
    }
    at = datetime(2026, 10, 28, tzinfo=timezone.utc)
    rows = [(None, (start + end).encode(), "ABCD1-TXT", 0, i, at) for i, end in enumerate(cases)]
    decoded = msg.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset")
    assert [(r.line_length, r.wind_speed) for r in decoded.collect()] == list(cases.values())
