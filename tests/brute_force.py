"""Plain-Python versions of the detection rules, used as test oracles.

They follow the written rules step by step on small inputs: parse each line,
collapse identical reports, sort each station's reports and walk them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime, timezone

import xxhash

CHANNELS = (
    "wind_direction", "wind_speed", "gust_speed", "wave_height", "dominant_wave_period",
    "average_wave_period", "mean_wave_direction", "sea_level_pressure", "air_temp",
    "water_surface_temp", "dew_point_temp", "visibility", "pressure_tendency", "tide",
)
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def signed64(x: int) -> int:
    return x - (1 << 64) if x >= (1 << 63) else x


def clean(line: str) -> str:
    return re.sub(" {2,}", " ", line.replace("MM", "NaN"))


def java_split(text: str) -> list[str]:
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_line(path: str, line: str):
    """(observation dict, None) or (None, reason); header lines give (None, None)."""
    if line.startswith("#"):
        return None, None
    c = clean(line)
    if c.strip(" ") == "":
        return None, "blank"
    tokens = java_split(c)
    if len(tokens) < 19:
        return None, "too_few_tokens"
    if not all(_INT.fullmatch(t) for t in tokens[:5]):
        return None, "bad_time"
    y, mo, d, h, mi = (int(t) for t in tokens[:5])
    try:
        ts = datetime(y, mo, d, h, mi, tzinfo=timezone.utc)
    except (ValueError, OverflowError):
        return None, "bad_time"
    if not all(_NUM.fullmatch(t) for t in tokens[5:19]):
        return None, "bad_reading"
    readings = [None if t == "NaN" else float(t) for t in tokens[5:19]]
    name = path.rsplit("/", 1)[-1]
    obs = {
        "station_id": name.split(".", 1)[0].upper(),
        "event_time": ts,
        "line_length": len(c),
        "seq": signed64(xxhash.xxh64(c.encode("utf-8"), seed=42).intdigest()),
    }
    obs.update(zip(CHANNELS, readings))
    return obs, None


def merge(observations: list[dict]) -> list[dict]:
    best: dict[tuple, dict] = {}
    for o in observations:
        key = (o["station_id"], o["event_time"], *[o[c] for c in CHANNELS])
        if key not in best or o["seq"] < best[key]["seq"]:
            best[key] = o
    return list(best.values())


def by_station(merged: list[dict]) -> dict[str, list[dict]]:
    groups: dict[str, list[dict]] = defaultdict(list)
    for o in merged:
        groups[o["station_id"]].append(o)
    for rows in groups.values():
        rows.sort(key=lambda o: (o["event_time"], o["seq"]))
    return groups


def transitions(merged: list[dict]):
    """[(station, time, seq, sorted interrupted, sorted recovered)] for every report."""
    out = []
    for sid, rows in by_station(merged).items():
        prev = None
        for o in rows:
            if prev is None:
                out.append((sid, o["event_time"], o["seq"], [], []))
            else:
                i = sorted(c for c in CHANNELS if o[c] is None and prev[c] is not None)
                r = sorted(c for c in CHANNELS if o[c] is not None and prev[c] is None)
                out.append((sid, o["event_time"], o["seq"], i, r))
            prev = o
    return out


def context_blocks(merged: list[dict], size: int = 16):
    out = []
    for sid, rows in by_station(merged).items():
        for k in range(1, len(rows)):
            o, prev = rows[k], rows[k - 1]
            i = sorted(c for c in CHANNELS if o[c] is None and prev[c] is not None)
            if i:
                block = rows[max(0, k - size + 1): k + 1][::-1]
                out.append((sid, o["event_time"], o["seq"], i, [b["event_time"] for b in block], [b["seq"] for b in block]))
    return out


def snapshot(merged: list[dict], size: int = 16):
    out = []
    for sid, rows in by_station(merged).items():
        newest = rows[::-1][: 3 * size - 2]
        for idx, o in enumerate(newest):
            recency = idx + 1
            older = newest[idx + 1] if idx + 1 < len(newest) else None
            i, r = [], []
            if recency <= size - 1 and older is not None:
                i = sorted(c for c in CHANNELS if o[c] is None and older[c] is not None)
                r = sorted(c for c in CHANNELS if o[c] is not None and older[c] is None)
            out.append((sid, o["event_time"], o["seq"], recency, i, r))
    return out


def active(merged: list[dict]):
    out = []
    for sid, rows in by_station(merged).items():
        seen: set[str] = set()
        for o in rows:
            out.append((sid, o["event_time"], o["seq"], sorted(c for c in CHANNELS if o[c] is None and c in seen)))
            seen |= {c for c in CHANNELS if o[c] is not None}
    return out


def outage_spans(merged: list[dict]):
    out = []
    for sid, rows in by_station(merged).items():
        n = len(rows)
        for c in CHANNELS:
            for k in range(1, n):
                if rows[k][c] is None and rows[k - 1][c] is not None:
                    end = next((j for j in range(k + 1, n) if rows[j][c] is not None), None)
                    if end is None:
                        out.append((sid, c, rows[k]["event_time"], rows[k]["seq"], None, None, n - k, None))
                    else:
                        minutes = math.floor((rows[end]["event_time"] - rows[k]["event_time"]).total_seconds() / 60)
                        out.append((sid, c, rows[k]["event_time"], rows[k]["seq"], rows[end]["event_time"],
                                    rows[end]["seq"], end - k, minutes))
    return out


def report_frequency(merged: list[dict]):
    out = []
    for sid, rows in by_station(merged).items():
        times = sorted({o["event_time"] for o in rows})
        gaps = sorted(int((b - a).total_seconds() // 60) for a, b in zip(times, times[1:]))
        gaps = [g for g in gaps if g > 0]
        median = gaps[math.ceil(len(gaps) / 2) - 1] if gaps else 0
        out.append((sid, len(gaps), median))
    return out
