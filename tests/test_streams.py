"""Streaming queries against their batch definitions, over several triggers and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from stillwater.operators import arrival, merge, transitions
from stillwater.plans.streams import newest_revision
from stillwater.plans.tables import read_table
from stillwater.schema import CHANNELS, OBSERVATION_COLUMNS
from stillwater.sources import messages as msg
from stillwater.streaming import queries

PIECES = 4


def _split_log(spark, data_dir: str, pieces: int = PIECES) -> list[str]:
    """The message log cut into ``pieces`` Parquet files in arrival order (in a staging folder)."""
    log = read_table(spark, data_dir, "messages").toPandas()
    log = log.sort_values(["timestamp", "topic", "partition", "offset"], kind="stable").reset_index(drop=True)
    staging = tempfile.mkdtemp(prefix="stream-staging-", dir="/tmp")
    bounds = [round(i * len(log) / pieces) for i in range(pieces + 1)]
    paths = []
    for i in range(pieces):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        log.iloc[bounds[i]: bounds[i + 1]].to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
    return paths


def _deliver(pieces: list[str], folder: str, first: int) -> None:
    """Copies pieces into the source folder with rising modification times, as arrivals."""
    base = time.time() - 10_000
    for i, p in enumerate(pieces):
        target = os.path.join(folder, os.path.basename(p))
        shutil.copyfile(p, target)
        stamp = base + (first + i) * 10
        os.utime(target, (stamp, stamp))


def _source(spark, folder: str):
    options = {"pathGlobFilter": "*.parquet", "maxFilesPerTrigger": "1"}
    return queries.message_stream(spark, fmt="parquet", path=folder, options=options)


def _run(df, out: str, checkpoint: str) -> None:
    q = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    q.awaitTermination()
    assert q.exception() is None


def _one_file(log, number: int) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="stream-staging-", dir="/tmp"), f"part-{number:03d}.parquet")
    log.to_parquet(path, index=False, coerce_timestamps="us")
    return path


def _batch_reports(spark, data_dir):
    decoded = msg.decode_messages(read_table(spark, data_dir, "messages"))
    return merge.merge_observations(decoded.select(*OBSERVATION_COLUMNS))


def _rows(df, cols):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def split_log(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    _deliver(_split_log(spark, odd_dir), folder, 0)
    return folder


def test_latest_report_stream(spark, odd_dir, split_log):
    work = tempfile.mkdtemp(prefix="latest-", dir="/tmp")
    latest = queries.latest_reports(queries.decoded_stream(_source(spark, split_log)))

    def write(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{work}/out")

    q = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{work}/cp")
    q = q.trigger(availableNow=True).start()
    q.awaitTermination()
    final = newest_revision(spark.read.parquet(f"{work}/out").drop("trigger"), ["station_id"], order="batch_id")
    decoded = msg.decode_messages(read_table(spark, odd_dir, "messages"))
    want = arrival.latest_report(decoded.select(*OBSERVATION_COLUMNS))
    assert _rows(final, list(OBSERVATION_COLUMNS)) == _rows(want, list(OBSERVATION_COLUMNS))


def test_incremental_ingest_passes_first_line_of_each_new_report(spark, small_dir):
    import brute_force as bf
    from stillwater.plans import streams

    lines = read_table(spark, small_dir, "feed_lines").toPandas().sort_values(
        ["file_modified_at", "path", "line_no"], kind="stable"
    )
    seen, want = set(), []
    for r in lines.itertuples():
        o, _ = bf.parse_line(r.path, r.line)
        if o is None:
            continue
        key = (o["station_id"], o["event_time"], *[o[c] for c in CHANNELS])
        if key not in seen:
            seen.add(key)
            want.append((o["station_id"], o["event_time"].replace(tzinfo=None), o["line_length"], o["seq"]))
    got = [(r.station_id, r.event_time.replace(tzinfo=None), r.line_length, r.seq)
           for r in streams.stream_incremental_ingest(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _folder_with_log(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    _deliver(_split_log(spark, data_dir, pieces=2), folder, 0)
    return folder
