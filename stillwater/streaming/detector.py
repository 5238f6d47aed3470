"""Per-station detector state for the streaming queries.

Spark groups each trigger's messages by station and calls these functions
through ``applyInPandasWithState``; this module only handles one station's
small retained history (at most 3N-2 = 46 reports) at a time.

State layout (one row per station):

* ``times``, ``seqs``, ``lengths``: parallel arrays, event time in epoch
  microseconds, oldest first;
* ``readings``: the 14 channels of each retained report, flattened
  report-major (NULL for a missing reading);
* ``revision``: rises by one on every trigger that emits for the station;
* ``evicted_time``, ``evicted_seq``: the newest report already forgotten
  (NULL while nothing was). A report older than it arrives too late: its
  place among the forgotten reports is unknown.

The transition rules are the same as the batch ``transitions`` module; the
stream tests compare both.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from stillwater.schema import BLOCK_SIZE, CHANNELS

N_CH = len(CHANNELS)
SORTED_CHANNEL_INDEX = sorted(range(N_CH), key=lambda i: CHANNELS[i])

STATE_SCHEMA = (
    "times array<bigint>, seqs array<bigint>, lengths array<int>, readings array<double>, "
    "revision bigint, evicted_time bigint, evicted_seq bigint"
)


def history_depth(block_size: int = BLOCK_SIZE) -> int:
    return 3 * block_size - 2


@dataclass
class Reports:
    """A station's reports, sorted by (time, seq), identical reports collapsed."""

    times: np.ndarray  # int64 microseconds
    seqs: np.ndarray  # int64
    lengths: list  # int or None
    values: np.ndarray  # float64 (n, 14), NaN = missing

    def __len__(self) -> int:
        return len(self.times)

    @property
    def present(self) -> np.ndarray:
        return ~np.isnan(self.values)

    def key(self, i: int) -> tuple[int, int]:
        return int(self.times[i]), int(self.seqs[i])


def empty_reports() -> Reports:
    return Reports(np.zeros(0, np.int64), np.zeros(0, np.int64), [], np.zeros((0, N_CH)))


@dataclass
class StationState:
    reports: Reports
    revision: int = 0
    evicted: tuple[int, int] | None = None

    def too_late(self, key: tuple[int, int]) -> bool:
        return self.evicted is not None and key <= self.evicted


def from_state(state_row) -> StationState:
    times, seqs, lengths, readings, revision, ev_time, ev_seq = state_row
    n = len(times)
    values = np.array([np.nan if v is None else v for v in readings], dtype=float).reshape(n, N_CH)
    reports = Reports(np.asarray(times, np.int64), np.asarray(seqs, np.int64), list(lengths), values)
    evicted = None if ev_time is None else (int(ev_time), int(ev_seq))
    return StationState(reports, int(revision), evicted)


def to_state(st: StationState) -> tuple:
    r = st.reports
    flat = [None if np.isnan(v) else float(v) for v in r.values.reshape(-1)]
    lengths = [None if x is None or (isinstance(x, float) and np.isnan(x)) else int(x) for x in r.lengths]
    ev_time, ev_seq = st.evicted if st.evicted is not None else (None, None)
    return ([int(t) for t in r.times], [int(s) for s in r.seqs], lengths, flat, int(st.revision), ev_time, ev_seq)


def from_frames(frames: Iterator[pd.DataFrame]) -> tuple[Reports, pd.DataFrame]:
    """Input rows of one trigger as Reports (not yet deduplicated) and the raw frame."""
    pdf = pd.concat(list(frames), ignore_index=True)
    times = pd.to_datetime(pdf["event_time"], utc=True).astype("int64").to_numpy() // 1000
    values = pdf[list(CHANNELS)].astype("float64").to_numpy()
    lengths = [None if x is None or x != x else int(x) for x in pdf["line_length"].tolist()]
    return Reports(times.astype(np.int64), pdf["seq"].astype("int64").to_numpy(), lengths, values), pdf


def combine(a: Reports, b: Reports) -> Reports:
    """Union, identical reports (time and all readings, missing equal missing) kept once
    with the smallest seq, sorted by (time, seq)."""
    times = np.concatenate([a.times, b.times])
    seqs = np.concatenate([a.seqs, b.seqs])
    lengths = list(a.lengths) + list(b.lengths)
    values = np.vstack([a.values, b.values]) if len(b) else a.values
    if len(times) == 0:
        return empty_reports()
    frame = pd.DataFrame(values, columns=list(CHANNELS))
    frame["_t"] = times
    frame["_s"] = seqs
    frame["_i"] = np.arange(len(times))
    frame = frame.sort_values(["_s"], kind="stable")
    keep = ~frame.duplicated(subset=["_t", *CHANNELS], keep="first")
    frame = frame[keep].sort_values(["_t", "_s"], kind="stable")
    idx = frame["_i"].to_numpy()
    return Reports(times[idx], seqs[idx], [lengths[i] for i in idx], values[idx])


def select(r: Reports, mask: np.ndarray) -> Reports:
    idx = np.nonzero(mask)[0]
    return Reports(r.times[idx], r.seqs[idx], [r.lengths[i] for i in idx], r.values[idx])


def tail(r: Reports, keep: int) -> tuple[Reports, tuple[int, int] | None]:
    """The newest ``keep`` reports and the key of the newest one dropped (if any)."""
    if len(r) <= keep:
        return r, None
    cut = len(r) - keep
    s = slice(cut, len(r))
    return Reports(r.times[s], r.seqs[s], r.lengths[s], r.values[s]), r.key(cut - 1)


def admit(st: StationState, incoming: Reports) -> tuple[Reports, Reports]:
    """(retained + timely input, too-late input). Too late means older than a forgotten report."""
    if st.evicted is None or len(incoming) == 0:
        return combine(st.reports, incoming), empty_reports()
    late = np.array([st.too_late(incoming.key(i)) for i in range(len(incoming))], dtype=bool)
    return combine(st.reports, select(incoming, ~late)), select(incoming, late)


def late_on_arrival(retained: Reports, incoming: Reports, depth: int) -> np.ndarray:
    """Which reports, taken in order, come after ``depth`` or more newer ones."""
    times, seqs = np.append(retained.times[-depth:], incoming.times), np.append(retained.seqs[-depth:], incoming.seqs)
    order = np.lexsort((seqs, times))
    differs = (np.diff(times[order], prepend=times[order][:1]) != 0) | (np.diff(seqs[order], prepend=seqs[order][:1]) != 0)
    rank = np.empty(len(order), np.int64)  # single numbers compare faster than keys
    rank[order] = np.cumsum(differs)
    known = len(order) - len(incoming)
    newest = rank[:known].tolist()  # in order, so a heap
    late = np.zeros(len(incoming), bool)
    for i, key in enumerate(rank[known:].tolist()):
        if len(newest) < depth:
            heapq.heappush(newest, key)
        elif key < newest[0]:
            late[i] = True
        else:
            heapq.heapreplace(newest, key)
    return late


def channel_list(mask_row: np.ndarray) -> list[str]:
    return [CHANNELS[i] for i in SORTED_CHANNEL_INDEX if mask_row[i]]


def transition_masks(r: Reports) -> tuple[np.ndarray, np.ndarray]:
    """(interrupted, recovered) boolean masks per report; row 0 compares with nothing."""
    p = r.present
    inter = np.zeros_like(p)
    rec = np.zeros_like(p)
    if len(r) > 1:
        inter[1:] = ~p[1:] & p[:-1]
        rec[1:] = p[1:] & ~p[:-1]
    return inter, rec


def snapshot_rows(station: str, r: Reports, revision: int, block_size: int = BLOCK_SIZE) -> pd.DataFrame:
    """The snapshot of the newest 3N-2 reports, recency 1 = newest, flags on 1..N-1."""
    view, _ = tail(r, history_depth(block_size))
    n = len(view)
    inter, rec = transition_masks(view)
    rows = []
    for k in range(n - 1, -1, -1):
        recency = n - k
        flagged = recency <= block_size - 1 and k > 0
        row = {
            "station_id": station,
            "event_time": pd.Timestamp(int(view.times[k]) * 1000, tz="UTC"),
            "line_length": view.lengths[k],
            "seq": int(view.seqs[k]),
        }
        for i, c in enumerate(CHANNELS):
            v = view.values[k, i]
            row[c] = None if np.isnan(v) else float(v)
        row["recency"] = recency
        row["interrupted"] = channel_list(inter[k]) if flagged else []
        row["recovered"] = channel_list(rec[k]) if flagged else []
        row["revision"] = revision
        rows.append(row)
    return pd.DataFrame(rows)


UNKNOWN = ("unknown",)


def blocks(r: Reports, evicted: bool, block_size: int = BLOCK_SIZE) -> dict[tuple[int, int], tuple]:
    """Blocks keyed by report: ``("block", interrupted, context keys newest first)``.

    Once history was forgotten, a report with fewer than N-1 retained
    predecessors maps to ``UNKNOWN`` when it is, or may be, interrupted.
    Reports without an interrupt are absent.
    """
    inter, _ = transition_masks(r)
    out: dict[tuple[int, int], tuple] = {}
    asked = inter.any(axis=1)
    asked[:1] |= evicted
    keys = list(zip(r.times.tolist(), r.seqs.tolist()))
    for k in np.flatnonzero(asked).tolist():
        names = channel_list(inter[k])
        if evicted and k < block_size - 1:
            if k == 0 or names:
                out[keys[k]] = UNKNOWN
            continue
        if names:
            lo = max(0, k - block_size + 1)
            ctx = tuple(reversed(keys[lo : k + 1]))
            out[keys[k]] = ("block", tuple(names), ctx)
    return out


def micros_to_ts(us: int) -> pd.Timestamp:
    return pd.Timestamp(int(us) * 1000, tz="UTC")
