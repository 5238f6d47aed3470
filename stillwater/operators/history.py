"""Per-station sequence windows that do not put a whole station into one task.

Detection compares each report with its predecessors in (event_time, seq)
order. A plain ``Window.partitionBy("station_id")`` sends all of a station's
history to one task, and one station may hold a large share of all rows. Here
the window key is (station, time bucket) instead, and every bucket receives, as
extra *carry* rows, the reports that precede it from earlier buckets:

* ``with_history(df, depth)`` unions each bucket with the ``depth`` reports
  immediately before it. They are found from the ``depth`` newest reports of
  every bucket (a per-key top-k that Spark plans as a partial
  ``WindowGroupLimit`` before the shuffle) with one window over those tails,
  which hold at most ``depth`` rows per bucket. No join is needed.
* ``with_bucket_prefix(df, aggs)`` attaches aggregates of all earlier (and
  later) buckets, such as row counts for positions or per-channel reading
  counts, computed on the small per-bucket summary and joined back; adaptive
  execution broadcasts that summary when its measured size is small.

Window functions over ``Window.partitionBy(key, "_bucket")`` then see a
bounded partition per task, and carry rows are dropped at the end. For merged
reports a bucket holds at most one report per distinct report time, so its
size is bounded by the station's reporting rate, not by its share of the data.

Pass ``with_history`` only the columns the caller uses: the carried rows are
built from every column, so extra columns that the data branch prunes would
make the two branches read differently shaped inputs and Spark would compute
the input once per branch instead of sharing one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Default bucket width: one day of reports per window partition and station.
DEFAULT_BUCKET_SECONDS = 86_400

BUCKET = "_bucket"
CARRY = "_carry"


def bucket_of(ts: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def with_bucket(df: DataFrame, time_col: str = "event_time", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(time_col), bucket_seconds))


def bucket_window(keys: Sequence[str] = ("station_id",), order: Sequence[str] = ("event_time", "seq")):
    """Window over one key's bucket in ascending order, carry rows first."""
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def with_history(
    df: DataFrame,
    depth: int,
    keys: Sequence[str] = ("station_id",),
    order: Sequence[str] = ("event_time", "seq"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``df`` plus ``_bucket`` and ``_carry``, with each bucket's ``depth`` predecessors added.

    Carry rows are earlier reports repeated in a later bucket, flagged
    ``_carry = true``; a window over ``bucket_window`` sees them before the
    bucket's own rows. Drop them once the window functions are evaluated.
    """
    cols = df.columns
    data = with_bucket(df, order[0], bucket_seconds).withColumn(CARRY, F.lit(False))

    newest_first = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = data.withColumn("_rank", F.row_number().over(newest_first)).filter(F.col("_rank") <= depth)

    across = Window.partitionBy(*keys).orderBy(*order)
    prev_bucket = F.lag(BUCKET).over(across)
    starts_bucket = prev_bucket.isNull() | (prev_bucket != F.col(BUCKET))
    preceding = F.collect_list(F.struct(*cols)).over(across.rowsBetween(-depth, -1))
    carry = (
        tails.select(BUCKET, starts_bucket.alias("_starts"), preceding.alias("_preceding"))
        .filter(F.col("_starts") & (F.size("_preceding") > 0))
        .select(BUCKET, F.explode("_preceding").alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols], BUCKET, F.lit(True).alias(CARRY))
    )
    return data.unionByName(carry)


def with_bucket_prefix(
    df: DataFrame,
    aggs: dict[str, Column],
    keys: Sequence[str] = ("station_id",),
    time_col: str = "event_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    already_bucketed: bool = False,
) -> DataFrame:
    """Adds, per row, each summed aggregate over earlier and over later buckets.

    ``aggs`` maps a name to an additive aggregate (e.g. ``F.count("*")``). For
    each name the result has ``_before_<name>``, ``_in_<name>`` (the row's own
    bucket) and ``_after_<name>``.
    """
    data = df if already_bucketed else with_bucket(df, time_col, bucket_seconds)
    summary = data.groupBy(*keys, BUCKET).agg(*[a.alias(f"_in_{n}") for n, a in aggs.items()])
    order = Window.partitionBy(*keys).orderBy(BUCKET)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # A whole-partition frame is aggregated once per key, so "later" is the
    # total minus earlier and own, rather than a per-row following frame.
    whole = Window.partitionBy(*keys)
    prefix = summary.select(
        *keys,
        BUCKET,
        *[F.col(f"_in_{n}") for n in aggs],
        *[F.coalesce(F.sum(f"_in_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in aggs],
        *[F.sum(f"_in_{n}").over(whole).alias(f"_total_{n}") for n in aggs],
    )
    prefix = prefix.select(
        *keys,
        BUCKET,
        *[F.col(f"_in_{n}") for n in aggs],
        *[F.col(f"_before_{n}") for n in aggs],
        *[(F.col(f"_total_{n}") - F.col(f"_before_{n}") - F.col(f"_in_{n}")).alias(f"_after_{n}") for n in aggs],
    )
    return data.join(prefix, [*keys, BUCKET])


def with_bucket_running_max(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    time_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``_before_max``: the maximum of ``value_col`` over all earlier buckets."""
    data = with_bucket(df, time_col, bucket_seconds)
    summary = data.groupBy(*keys, BUCKET).agg(F.max(value_col).alias("_in_max"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, BUCKET, F.max("_in_max").over(before).alias("_before_max"))
    return data.join(prefix, [*keys, BUCKET])
