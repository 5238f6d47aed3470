"""Channel transitions: a channel going silent (interrupt) or coming back (recovery).

Per station and channel, in (event_time, seq) order:

==================  ============  ==========
previous report     this report   result
==================  ============  ==========
present             missing       interrupt
missing             present       recovery (even if never present before)
no previous report  either        nothing
==================  ============  ==========

Elapsed time and reading values play no part. The whole history counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.functions.channels import channel_names_where
from stillwater.operators.history import (
    BUCKET,
    CARRY,
    DEFAULT_BUCKET_SECONDS,
    bucket_window,
    with_bucket_prefix,
    with_history,
)
from stillwater.schema import CHANNELS


TRANSITION_BASE = ("station_id", "event_time", "seq", *CHANNELS)


def _prev(c: str, w) -> F.Column:
    return F.lag(c).over(w)


def report_transitions(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       with_positions: bool = False) -> DataFrame:
    """Every report (key and channels) with sorted ``interrupted`` and ``recovered`` lists.

    With ``with_positions`` it also carries ``position`` (1 = oldest) and
    ``recency`` (1 = newest) within the station, computed in the same window
    pass from per-day report counts.
    """
    # Only the columns used here, so the carried rows and the reports prune alike
    # and Spark reuses one shuffle of the merged reports for both.
    base = merged.select(*TRANSITION_BASE)
    hist = with_history(base, 1, bucket_seconds=bucket_seconds)
    w = bucket_window()
    has_prev = F.lag("event_time").over(w).isNotNull()
    interrupted = channel_names_where(lambda c: F.col(c).isNull() & _prev(c, w).isNotNull())
    recovered = channel_names_where(lambda c: F.col(c).isNotNull() & _prev(c, w).isNull() & has_prev)
    extra = []
    if with_positions:
        hist = with_bucket_prefix(hist, {"n": F.count_if(~F.col(CARRY))}, already_bucketed=True)
        own = F.sum(F.when(~F.col(CARRY), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
        extra = [
            (F.col("_before_n") + own).cast("long").alias("position"),
            (F.col("_after_n") + F.col("_in_n") - own + 1).cast("long").alias("recency"),
        ]
    return (
        hist.select(*TRANSITION_BASE, CARRY, interrupted.alias("interrupted"), recovered.alias("recovered"), *extra)
        .filter(~F.col(CARRY))
        .drop(CARRY)
    )


def channel_interrupts(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per report and channel that went silent: station_id, event_time, seq, channel."""
    t = report_transitions(merged, bucket_seconds)
    return t.filter(F.size("interrupted") > 0).select(
        "station_id", "event_time", "seq", F.explode("interrupted").alias("channel")
    )


def channel_recoveries(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per report and channel that came back: station_id, event_time, seq, channel."""
    t = report_transitions(merged, bucket_seconds)
    return t.filter(F.size("recovered") > 0).select(
        "station_id", "event_time", "seq", F.explode("recovered").alias("channel")
    )


def active_interrupts(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Channels silent at each report that were present in some earlier report.

    "Present earlier" combines per-channel reading counts of the station's
    earlier buckets with a running count inside the report's own bucket.
    """
    counts = {c: F.count(c) for c in CHANNELS}
    data = with_bucket_prefix(merged.select(*TRANSITION_BASE), counts, bucket_seconds=bucket_seconds)
    running = Window.partitionBy("station_id", BUCKET).orderBy("event_time", "seq").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def seen_before(c: str) -> F.Column:
        return (F.col(f"_before_{c}") > 0) | (F.coalesce(F.count(c).over(running), F.lit(0)) > 0)

    active = channel_names_where(lambda c: F.col(c).isNull() & seen_before(c))
    return data.select("station_id", "event_time", "seq", active.alias("active"))


def channel_outage_spans(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each interrupt paired with the channel's next recovery; open spans included.

    ``missing_reports`` counts the station's reports from the interrupt up to
    (not including) the recovery, or to the end of history when still open.
    A channel's interrupts and recoveries alternate, so the transition ranked
    right after an interrupt is its recovery. Transitions are ranked per
    (station, channel) from per-day counts plus a row number inside the day,
    and paired by an equi-join on (station, channel, rank + 1), so no task
    holds a channel's whole history.
    """
    t = report_transitions(merged, bucket_seconds, with_positions=True).filter(
        (F.size("interrupted") > 0) | (F.size("recovered") > 0)
    )
    events = t.select(
        "station_id", "event_time", "seq", "position", "recency",
        F.explode(
            F.concat(
                F.transform("interrupted", lambda c: F.struct(c.alias("channel"), F.lit("i").alias("kind"))),
                F.transform("recovered", lambda c: F.struct(c.alias("channel"), F.lit("r").alias("kind"))),
            )
        ).alias("_t"),
    ).select("station_id", "event_time", "seq", "position", "recency", "_t.channel", "_t.kind")
    keys = ("station_id", "channel")
    ranked = with_bucket_prefix(events, {"n": F.count(F.lit(1))}, keys=keys, bucket_seconds=bucket_seconds)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy("event_time", "seq")
    ranked = ranked.withColumn("_rank", F.col("_before_n") + F.row_number().over(in_bucket))
    starts = ranked.filter(F.col("kind") == "i").select(
        "station_id", "channel", F.col("event_time").alias("start_time"), F.col("seq").alias("start_seq"),
        "position", "recency", (F.col("_rank") + 1).alias("_next"),
    )
    ends = ranked.filter(F.col("kind") == "r").select(
        "station_id", "channel", F.col("_rank").alias("_next"), F.col("event_time").alias("end_time"),
        F.col("seq").alias("end_seq"), F.col("position").alias("_end_position"),
    )
    spans = starts.join(ends, ["station_id", "channel", "_next"], "left")
    closed = F.col("end_time").isNotNull()
    missing = F.when(closed, F.col("_end_position") - F.col("position")).otherwise(F.col("recency"))
    minutes = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000))
    return spans.select(
        "station_id", "channel", "start_time", "start_seq", "end_time", "end_seq",
        missing.cast("long").alias("missing_reports"), minutes.cast("long").alias("minutes"),
    )


def channel_transition_counts(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per station and channel: interrupts, recoveries, first/last interrupt, down at the end.

    Three small pieces joined on (station, channel): transition counts and
    times from the exploded transitions (a fraction of all reports), reading
    counts per channel (a hash aggregate), and which channels are missing in
    the newest report (a per-station top-1, limited before the shuffle).
    ``down_at_end``: missing in the newest report and present in some report.
    """
    events = report_transitions(merged, bucket_seconds).select(
        "station_id",
        "event_time",
        F.explode(
            F.concat(
                F.transform("interrupted", lambda c: F.struct(c.alias("channel"), F.lit(True).alias("is_interrupt"))),
                F.transform("recovered", lambda c: F.struct(c.alias("channel"), F.lit(False).alias("is_interrupt"))),
            )
        ).alias("_t"),
    ).select("station_id", "event_time", "_t.*")
    counted = events.groupBy("station_id", "channel").agg(
        F.count_if("is_interrupt").alias("interrupts"),
        F.count_if(~F.col("is_interrupt")).alias("recoveries"),
        F.min(F.when(F.col("is_interrupt"), F.col("event_time"))).alias("first_interrupt"),
        F.max(F.when(F.col("is_interrupt"), F.col("event_time"))).alias("last_interrupt"),
    )
    readings = merged.groupBy("station_id").agg(*[F.count(c).alias(c) for c in CHANNELS])
    newest_first = Window.partitionBy("station_id").orderBy(F.col("event_time").desc(), F.col("seq").desc())
    newest = (
        merged.select("station_id", "event_time", "seq", *[F.col(c).isNull().alias(f"{c}__missing") for c in CHANNELS])
        .withColumn("_rank", F.row_number().over(newest_first))
        .filter(F.col("_rank") == 1)
    )
    per_station = readings.join(newest, "station_id")
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("channel"),
                (F.col(f"{c}__missing") & (F.col(c) > 0)).alias("down_at_end"),
            )
            for c in CHANNELS
        ]
    )
    grid = per_station.select("station_id", F.explode(rows).alias("_r")).select("station_id", "_r.*")
    joined = grid.join(counted, ["station_id", "channel"], "left")
    return joined.select(
        "station_id",
        "channel",
        F.coalesce("interrupts", F.lit(0)).cast("long").alias("interrupts"),
        F.coalesce("recoveries", F.lit(0)).cast("long").alias("recoveries"),
        "first_interrupt",
        "last_interrupt",
        "down_at_end",
    )
