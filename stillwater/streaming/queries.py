"""Structured Streaming queries of the monitor.

Sources are a message-queue subscription (``format="kafka"``) or, offline, a
stored message log read as a stream of Parquet files. Decoding is the batch
``decode_messages``; per-station state lives in Spark's state store through
``applyInPandasWithState`` and survives restarts from the checkpoint.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stillwater.operators.arrival import latest_report
from stillwater.schema import BLOCK_SIZE, MESSAGE_SCHEMA, OBSERVATION_COLUMNS
from stillwater.session import ship_package
from stillwater.sources import messages as msg


DEFAULT_MAX_OFFSETS_PER_TRIGGER = 2_000_000


def message_stream(
    spark: SparkSession,
    *,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
    topics: DataFrame | list[str] | None = None,
) -> DataFrame:
    """Unbounded messages from the earliest offset, limited to ``topics``.

    For ``kafka``, ``topics`` must be a list of names (the subscription is
    fixed when the query starts). For a stored log, ``topics`` may also be a
    DataFrame with a ``topic`` column, applied as a stream-static semi-join.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        # Bounds each trigger, and with it what one station's state function
        # receives at once, even when the query starts on a long backlog.
        opts.setdefault("maxOffsetsPerTrigger", str(DEFAULT_MAX_OFFSETS_PER_TRIGGER))
        names = topics if isinstance(topics, list) else [r.topic for r in topics.select("topic").collect()]
        reader = spark.readStream.format("kafka").options(**opts)
        reader = reader.option("subscribe", ",".join(names)).option("startingOffsets", "earliest")
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    stream = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**opts).load(path)
    if topics is None:
        return stream
    if isinstance(topics, DataFrame):
        return stream.join(topics.select("topic").distinct(), "topic", "left_semi")
    return stream.filter(F.col("topic").isin(list(topics)))


def decoded_stream(messages: DataFrame) -> DataFrame:
    return msg.decode_messages(messages)


def _keyed(decoded: DataFrame, func, out_ddl: str, state_ddl: str, timeout=GroupStateTimeout.NoTimeout) -> DataFrame:
    ship_package(decoded.sparkSession)
    return decoded.groupBy("station_id").applyInPandasWithState(func, out_ddl, state_ddl, "append", timeout)


def latest_reports(decoded: DataFrame) -> DataFrame:
    """Streaming aggregation of each station's newest report (update output mode)."""
    return latest_report(decoded.select(*OBSERVATION_COLUMNS))


# ---------------------------------------------------------------- expiry

EXPIRY_DDL = "station_id string, last_event_time timestamp, reports bigint, op string, expired_at timestamp"


def _expiry(key, frames, state, idle_ms: int, block_size: int = BLOCK_SIZE):
    """Detector state with an event-time timeout: kept up to date on input, evicted when idle."""
    import pandas as pd

    from stillwater.streaming import detector as det

    station = key[0]
    if state.hasTimedOut:
        st = det.from_state(state.get)
        last = int(st.reports.times[-1]) if len(st.reports) else 0
        state.remove()
        yield pd.DataFrame([{
            "station_id": station,
            "last_event_time": det.micros_to_ts(last),
            "reports": len(st.reports),
            "op": "expired",
            "expired_at": pd.Timestamp(int(state.getCurrentWatermarkMs()) * 1_000_000, tz="UTC"),
        }])
        return
    incoming, _ = det.from_frames(frames)
    st = det.from_state(state.get) if state.exists else det.StationState(det.empty_reports())
    merged, _late = det.admit(st, incoming)
    kept, dropped = det.tail(merged, det.history_depth(block_size))
    evicted = st.evicted if dropped is None or (st.evicted is not None and st.evicted >= dropped) else dropped
    state.update(det.to_state(det.StationState(kept, st.revision + 1, evicted)))
    state.setTimeoutTimestamp(int(kept.times[-1]) // 1000 + idle_ms)


def spark_interval_seconds(text: str) -> float:
    value, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(value) * scale
