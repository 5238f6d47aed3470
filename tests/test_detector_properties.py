"""Properties of the per-station detector state used by the streaming queries."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import brute_force as bf
from stillwater.streaming import detector as det

N_CH = len(bf.CHANNELS)

# Like the data, seq is a function of the report's content (there: a hash of its text line).
report = st.tuples(
    st.integers(min_value=0, max_value=80),
    st.lists(st.sampled_from([None, 1.0, 2.0]), min_size=N_CH, max_size=N_CH),
).map(lambda tr: (tr[0], hash((tr[0], tuple(tr[1]))) % 1000 - 500, tr[1]))


def as_reports(rows) -> det.Reports:
    if not rows:
        return det.empty_reports()
    times = np.array([t * 600_000_000 for t, _, _ in rows], np.int64)
    seqs = np.array([s for _, s, _ in rows], np.int64)
    values = np.array([[np.nan if v is None else v for v in r] for _, _, r in rows], float)
    return det.Reports(times, seqs, [70] * len(rows), values)


def ordered(r: det.Reports):
    return [(r.key(i), tuple(np.nan_to_num(r.values[i], nan=-9))) for i in range(len(r))]


@settings(max_examples=60, deadline=None)
@given(st.lists(report, max_size=40), st.integers(min_value=0, max_value=40))
def test_merging_ignores_arrival_order(rows, cut):
    a, b = as_reports(rows[:cut]), as_reports(rows[cut:])
    one = det.combine(a, b)
    other = det.combine(b, a)
    assert ordered(one) == ordered(other)
    assert ordered(det.combine(one, one)) == ordered(one)


@settings(max_examples=60, deadline=None)
@given(st.lists(report, max_size=40))
def test_interrupts_and_recoveries_alternate(rows):
    r = det.combine(as_reports(rows), det.empty_reports())
    inter, rec = det.transition_masks(r)
    for c in range(N_CH):
        events = [("i" if inter[k, c] else "r") for k in range(len(r)) if inter[k, c] or rec[k, c]]
        assert all(x != y for x, y in zip(events, events[1:]))


@settings(max_examples=40, deadline=None)
@given(st.lists(report, max_size=80))
def test_snapshot_is_bounded_and_flags_only_the_newest(rows):
    r = det.combine(as_reports(rows), det.empty_reports())
    snap = det.snapshot_rows("X", r, 1)
    assert len(snap) == min(len(r), det.history_depth())
    if len(snap):
        old = snap[snap["recency"] >= 16]
        assert all(len(x) == 0 for x in old["interrupted"]) and all(len(x) == 0 for x in old["recovered"])


@settings(max_examples=40, deadline=None)
@given(st.lists(report, min_size=1, max_size=60))
def test_blocks_match_brute_force_without_eviction(rows):
    r = det.combine(as_reports(rows), det.empty_reports())
    got = {k: (v[1], v[2]) for k, v in det.blocks(r, evicted=False).items()}
    obs = [{"station_id": "X", "event_time": r.key(i)[0], "seq": r.key(i)[1],
            **{c: (None if np.isnan(r.values[i, j]) else r.values[i, j]) for j, c in enumerate(bf.CHANNELS)}}
           for i in range(len(r))]
    want = {(t, q): (tuple(i), tuple(zip(ct, cs))) for _, t, q, i, ct, cs in bf.context_blocks(obs)}
    assert got == want


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 3)), max_size=60), st.integers(1, 5))
def test_late_reports_come_after_enough_newer_ones(keys, depth):
    """Also where the first of them came in an earlier trigger."""
    def reports(some):
        times, seqs = (np.array([k[i] for k in some], np.int64) for i in (0, 1))
        return det.Reports(times, seqs, [None] * len(some), np.ones((len(some), det.N_CH)))

    known, came = sorted(keys[:depth]), keys[depth:]
    want, earlier = [], list(known)
    for key in came:
        want.append(sum(k > key for k in earlier) >= depth)
        earlier.append(key)
    assert det.late_on_arrival(reports(known), reports(came), depth).tolist() == want
