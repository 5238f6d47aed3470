"""Detection jobs over the station-file tables, checked against brute_force."""

from __future__ import annotations

import pytest

import brute_force as bf
from stillwater.plans import detection, ingest
from stillwater.plans.tables import read_table

CH = list(bf.CHANNELS)


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "feed_lines").toPandas()


def _brute(spark, data_dir):
    lines = _lines(spark, data_dir)
    obs, rejected = [], {}
    for r in lines.itertuples():
        o, reason = bf.parse_line(r.path, r.line)
        if o is not None:
            obs.append(o)
        elif reason is not None:
            rejected[r.line_id] = reason
    return obs, rejected, bf.merge(obs)


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    obs, rejected, merged = _brute(spark, d)
    return d, obs, rejected, merged


def _rows(df, cols):
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if hasattr(v, "year") and hasattr(v, "hour"):
                v = v.replace(tzinfo=None)
            if isinstance(v, list):
                v = tuple(x.replace(tzinfo=None) if hasattr(x, "hour") else x for x in v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def _naive(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "hour") and hasattr(v, "year"):
                v = v.replace(tzinfo=None)
            if isinstance(v, (list, tuple)):
                v = tuple(x.replace(tzinfo=None) if hasattr(x, "hour") else x for x in v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_read_and_reject_account_for_every_line(spark, case):
    d, obs, rejected, _ = case
    got = ingest.read_observations(spark, d)
    assert got.count() == len(obs)
    rej = {r.line_id: r.reason for r in ingest.rejected_feed_lines(spark, d).collect()}
    assert rej == rejected
    mine = _rows(got, ["station_id", "event_time", "line_length", "seq", *CH])
    theirs = _naive([tuple(o[c] for c in ["station_id", "event_time", "line_length", "seq", *CH]) for o in obs])
    assert mine == theirs


def test_merge(spark, case):
    d, _, _, merged = case
    got = _rows(detection.merge_observations(spark, d), ["station_id", "event_time", "line_length", "seq", *CH])
    want = _naive([tuple(o[c] for c in ["station_id", "event_time", "line_length", "seq", *CH]) for o in merged])
    assert got == want


def test_interrupts_and_recoveries(spark, case):
    d, _, _, merged = case
    t = bf.transitions(merged)
    want_i = _naive([(s, ts, q, c) for s, ts, q, i, _ in t for c in i])
    want_r = _naive([(s, ts, q, c) for s, ts, q, _, r in t for c in r])
    cols = ["station_id", "event_time", "seq", "channel"]
    assert _rows(detection.channel_interrupts(spark, d), cols) == want_i
    assert _rows(detection.channel_recoveries(spark, d), cols) == want_r


def test_interrupt_context(spark, case):
    d, _, _, merged = case
    want = _naive([(s, t, q, tuple(i), tuple(ct), tuple(cs)) for s, t, q, i, ct, cs in bf.context_blocks(merged)])
    got = _rows(detection.interrupt_context(spark, d),
                ["station_id", "event_time", "seq", "interrupted", "context_time", "context_seq"])
    assert got == want


def test_snapshot(spark, case):
    d, _, _, merged = case
    want = _naive([(s, t, q, rc, tuple(i), tuple(r)) for s, t, q, rc, i, r in bf.snapshot(merged)])
    got = _rows(detection.station_snapshot(spark, d), ["station_id", "event_time", "seq", "recency", "interrupted", "recovered"])
    assert got == want


def test_active_interrupts(spark, case):
    d, _, _, merged = case
    want = _naive([(s, t, q, tuple(a)) for s, t, q, a in bf.active(merged)])
    assert _rows(detection.active_interrupts(spark, d), ["station_id", "event_time", "seq", "active"]) == want


def test_outage_spans(spark, case):
    d, _, _, merged = case
    want = _naive(bf.outage_spans(merged))
    cols = ["station_id", "channel", "start_time", "start_seq", "end_time", "end_seq", "missing_reports", "minutes"]
    assert _rows(detection.channel_outage_spans(spark, d), cols) == want


def test_report_frequency(spark, case):
    d, _, _, merged = case
    want = _naive(bf.report_frequency(merged))
    assert _rows(detection.report_frequency(spark, d), ["station_id", "gaps", "report_frequency_minutes"]) == want


def test_order_positions(spark, case):
    d, _, _, merged = case
    want = []
    for sid, rows in bf.by_station(merged).items():
        n = len(rows)
        want += [(sid, o["event_time"], o["seq"], k + 1, n - k) for k, o in enumerate(rows)]
    got = _rows(detection.order_observations(spark, d), ["station_id", "event_time", "seq", "position", "recency"])
    assert got == _naive(want)


def test_station_outage_summary(spark, case):
    d, _, _, merged = case
    spans = bf.outage_spans(merged)
    want = {}
    for sid, c, _, _, end, _, missing, minutes in spans:
        w = want.setdefault(sid, [0, 0, 0, None, set()])
        w[0] += 1
        w[1] += end is None
        w[2] += missing
        if minutes is not None:
            w[3] = minutes if w[3] is None else max(w[3], minutes)
        if end is None:
            w[4].add(c)
    got = {r.station_id: [r.outages, r.open_outages, r.missing_reports, r.longest_outage_minutes, set(r.channels_down)]
           for r in detection.station_outage_summary(spark, d).collect()}
    assert got == want


def test_context_rows_flatten_the_blocks(spark, case):
    d, _, _, merged = case
    by_key = {(o["station_id"], o["event_time"].replace(tzinfo=None), o["seq"]): o for o in merged}
    want = []
    for s, t, q, _, ct, cs in bf.context_blocks(merged):
        for pos, (et, sq) in enumerate(zip(ct, cs)):
            o = by_key[(s, et.replace(tzinfo=None), sq)]
            want.append((s, t.replace(tzinfo=None), q, pos, et.replace(tzinfo=None), sq, o["line_length"],
                         *[o[c] for c in CH]))
    got = _rows(detection.interrupt_context_rows(spark, d),
                ["station_id", "block_time", "block_seq", "position", "event_time", "seq", "line_length", *CH])
    assert got == sorted(want, key=repr)


def test_station_silences(spark, case):
    d, _, _, merged = case
    usual = {s: f for s, _, f in bf.report_frequency(merged)}
    want = []
    for sid, rows in bf.by_station(merged).items():
        times = sorted({o["event_time"] for o in rows})
        for a, b in zip(times, times[1:]):
            m = int((b - a).total_seconds() // 60)
            if usual[sid] > 0 and m > 3 * usual[sid]:
                want.append((sid, a.replace(tzinfo=None), b.replace(tzinfo=None), m, usual[sid]))
    got = _rows(detection.station_silences(spark, d), ["station_id", "silent_from", "silent_until", "minutes", "usual_minutes"])
    assert got == sorted(want, key=repr)
    assert len(got) > 0


def test_transition_counts(spark, case):
    d, _, _, merged = case
    t = bf.transitions(merged)
    active = {(s, tm, q): a for s, tm, q, a in bf.active(merged)}
    want = []
    for sid, rows in bf.by_station(merged).items():
        last = rows[-1]
        down = set(active[(sid, last["event_time"], last["seq"])])
        for c in CH:
            its = [tm for s, tm, q, i, r in t if s == sid and c in i]
            rec = [tm for s, tm, q, i, r in t if s == sid and c in r]
            want.append((sid, c, len(its), len(rec), min(its).replace(tzinfo=None) if its else None,
                         max(its).replace(tzinfo=None) if its else None, c in down))
    cols = ["station_id", "channel", "interrupts", "recoveries", "first_interrupt", "last_interrupt", "down_at_end"]
    assert _rows(detection.channel_transition_counts(spark, d), cols) == sorted(want, key=repr)


def test_detection_at_the_middle_scale(spark, data_root):
    """Interrupts, blocks and active sets over the 0.01 tables, across many more day boundaries."""
    import os

    d = os.path.join(data_root, "sf0.01")
    _, _, merged = _brute(spark, d)
    t = bf.transitions(merged)
    assert _rows(detection.channel_interrupts(spark, d), ["station_id", "event_time", "seq", "channel"]) == _naive(
        [(s, ts, q, c) for s, ts, q, i, _ in t for c in i])
    want_blocks = _naive([(s, ts, q, tuple(i), tuple(ct), tuple(cs)) for s, ts, q, i, ct, cs in bf.context_blocks(merged)])
    assert _rows(detection.interrupt_context(spark, d),
                 ["station_id", "event_time", "seq", "interrupted", "context_time", "context_seq"]) == want_blocks
    want_active = _naive([(s, ts, q, tuple(a)) for s, ts, q, a in bf.active(merged)])
    assert _rows(detection.active_interrupts(spark, d), ["station_id", "event_time", "seq", "active"]) == want_active
