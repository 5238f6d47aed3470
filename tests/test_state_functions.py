"""The per-station state functions of the streaming queries, driven directly with a stand-in state."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pandas as pd

from stillwater.schema import CHANNELS

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)


class FakeState:
    """Minimal stand-in for Spark's GroupState."""

    def __init__(self):
        self.value = None
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def frame(reports):
    """Made-up reports: (minute offset, seq, missing channel names)."""
    rows = []
    for minute, seq, missing in reports:
        row = {"station_id": "ABCD1", "event_time": pd.Timestamp(T0 + timedelta(minutes=minute)),
               "line_length": 80, "seq": seq}
        row.update({c: (None if c in missing else 1.0) for c in CHANNELS})
        rows.append(row)
    return [pd.DataFrame(rows)]


def test_idle_station_state_is_evicted_with_one_expired_row():
    from stillwater.streaming import queries

    state = FakeState()
    out = list(queries._expiry(("ABCD1",), iter(frame([(0, 1, ()), (10, 2, ())])), state, idle_ms=3_600_000))
    assert not out and state.exists and len(state.value[0]) == 2
    assert state.timeout == int(pd.Timestamp(T0 + timedelta(minutes=10)).value // 1_000_000) + 3_600_000
    state.hasTimedOut = True
    state.getCurrentWatermarkMs = lambda: 10**12
    out = pd.concat(list(queries._expiry(("ABCD1",), iter([]), state, idle_ms=3_600_000)))
    assert list(out["op"]) == ["expired"] and out["reports"].iloc[0] == 2 and not state.exists
