"""Token sequences of fixed length in a keyed random order, as shards for sequential reads.

A Feistel permutation gives every sequence its own slot without sorting random
numbers: the same key gives the same order, and any slot can be computed alone.

A shard is one flat file of records of equal length (:func:`record_type`), so the
record of any slot lies at a known place: a reader can map a file into memory with
``numpy.memmap(file, record_type())`` and go on from the slot where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.llm.batches import sliced, texts_of
from stillwater.llm.bpe import SPLIT
from stillwater.session import ship_package

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
# Shards that one task writes, one after the other.
_TASK_SHARDS = 4
# The records are shuffled in so many parts, one after the other, so that no second copy of all of them fills the disks.
_SHUFFLES = 3
# Stands for a null document id in a record.
NO_ID = -(1 << 63)
_LINE_END = "\r\n"
_ROUNDS = 4


def permuted(index: Column, size: int, key: int) -> Column:
    """The slot of ``index`` in a permutation of 0 to ``size`` - 1 that ``key`` chooses.

    The index is split into two digits of base b, b * b being the next square from
    ``size`` on. Each round adds a hash of one digit to the other. Results from
    ``size`` on are permuted again until they fall below it; they are so few that
    64 turns end this for any size, and small sizes need no more turns than there
    are such results.
    """
    base = max(1, isqrt(max(size - 1, 0)) + 1)

    def turn(x: Column) -> Column:
        high, low = F.floor(x / base).cast("bigint"), F.pmod(x, F.lit(base))
        for step in range(_ROUNDS):
            high, low = low, F.pmod(high + F.pmod(F.xxhash64(F.lit(key), F.lit(step), low), F.lit(base)), F.lit(base))
        return high * base + low

    turns = F.sequence(F.lit(1), F.lit(min(64, base * base - size + 1)))
    return F.aggregate(turns, turn(index.cast("bigint")), lambda x, _: F.when(x < size, x).otherwise(turn(x)))


def record_type(length: int = SEQUENCE_TOKENS) -> np.dtype:
    """A record: ``length`` token ids, of which the last record of an input part fills those from ``n_tokens`` on.

    ``doc_id`` and ``start`` tell the text of the first token and its place among that
    text's tokens. The other texts follow in the order in which they were read.
    """
    return np.dtype([("doc_id", ">i8"), ("start", ">i4"), ("n_tokens", ">i4"), ("tokens", "<u2", (length,)), ("line_end", "S2")])


def token_sequences(
    docs: DataFrame, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The token ids of all texts, one text after the other, cut into a ``record`` for every ``length`` of them.

    An end mark, the id after the last of the vocabulary, follows each text; an empty
    or null text is an end mark alone. More end marks fill the last record of each
    partition. Document ids must be whole numbers.
    """
    end = max(ranks.values()) + 1
    if end >= 1 << 16:
        raise ValueError("the vocabulary does not fit 16 bits")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(stream: np.ndarray, names: list[int], starts: list[int]) -> tuple[np.ndarray, int, int]:
        """Records of the whole sequences in ``stream``, and the text and place that the rest begins with."""
        count = len(stream) // length
        at = np.arange(count + 1) * length
        owner = np.searchsorted(starts, at, side="right") - 1
        records = np.zeros(count, record_type(length))
        name, start = np.array(names, np.int64)[owner], at - np.array(starts, np.int64)[owner]
        records["doc_id"], records["start"], records["n_tokens"] = name[:-1], start[:-1], length
        records["tokens"] = stream[: count * length].reshape(count, length)
        return records, int(name[-1]), int(start[-1])

    def rows(records: np.ndarray) -> pa.RecordBatch:
        # The writer adds the line end.
        bodies = [record.tobytes()[: -len(_LINE_END)] for record in records]
        return pa.RecordBatch.from_arrays([pa.array(bodies, pa.binary())], names=["record"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        rest, name, start = np.empty(0, "<u2"), NO_ID, 0
        for batch in sliced(batches, text):
            parts = [np.array([*coder.encode_ordinary(body.decode()), end], "<u2") for body in texts_of(batch[text])]
            firsts = len(rest) + np.cumsum([0, *map(len, parts)])[:-1]
            stream = np.concatenate([rest, *parts])
            records, name, start = cut(stream, [name, *batch[doc_id].fill_null(NO_ID).to_pylist()], [-start, *firsts])
            rest = stream[len(records) * length :]
            yield rows(records)
        if len(rest):
            filled = np.concatenate([rest, np.full(length - len(rest), end, "<u2")])
            records, _, _ = cut(filled, [name], [-start])
            records["n_tokens"] = len(rest)
            yield rows(records)

    return docs.select(F.col(doc_id).cast("bigint").alias(doc_id), text).mapInArrow(run, "record binary")


def write_shards(sequences: DataFrame, path: str, key: int, shard_sequences: int = SHARD_SEQUENCES) -> int:
    """Writes the records below ``path`` in the order of ``key`` and returns their number.

    Each shard is a folder with one file, and all but the last hold ``shard_sequences``
    records. The records are first stored with a number, so that tasks run again find
    the same ones; only the sizes of the parts pass through the driver. Each task then
    writes a range of shards, and a part of the tasks runs at a time. ``path`` must be new.
    """
    spark = sequences.sparkSession
    numbered = sequences.select("record", F.monotonically_increasing_id().alias("number"))
    numbered.write.option("compression", "zstd").parquet(f"{path}/numbered")
    stored = spark.read.schema(numbered.schema).parquet(f"{path}/numbered")
    part = F.shiftright("number", 33)
    sizes = dict(stored.groupBy(part.alias("part")).count().collect())
    total, before = 0, [0] * (max(sizes, default=0) + 1)
    for number in sorted(sizes):
        before[number] = total
        total += sizes[number]
    first = F.get(F.lit(before).cast("array<bigint>"), part.cast("int"))
    slot = permuted(first + F.col("number").bitwiseAND(F.lit((1 << 33) - 1)), total, key)
    placed = stored.select(F.col("record").cast("string").alias("record"), slot.alias("slot"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    placed = placed.withColumn("task", F.floor(F.col("shard") / _TASK_SHARDS).cast("int"))
    tasks = max(1, -(-total // (shard_sequences * _TASK_SHARDS)))
    step = -(-tasks // _SHUFFLES)
    for start in range(0, tasks, step):
        _write_tasks(placed, start, min(start + step, tasks), f"{path}/shards")
    return total


def _write_tasks(placed: DataFrame, start: int, end: int, path: str) -> None:
    """Writes the shards of the tasks from ``start`` to before ``end``; the shuffled copy of their records goes at once."""
    chosen = placed.where((F.col("task") >= start) & (F.col("task") < end))
    ranged = chosen.repartitionById(end - start, F.col("task") - start).sortWithinPartitions("shard", "slot")
    lines = ranged.select("record", "shard").write.mode("append").partitionBy("shard")
    conf, setting = placed.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        lines.option("lineSep", _LINE_END).option("compression", "none").text(path)
    finally:
        conf.set(setting, before)


def read_from(
    spark: SparkSession, path: str, slot: int = 0, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """The written records from ``slot`` on, with their slot, shard and place in it; shards before it are not read.

    ``tokens`` holds unsigned 16-bit little-endian ids. Rows of a shard come in order.
    """
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    if "shard" not in files.columns:  # there were no texts
        files = files.withColumn("shard", F.lit(0))
    kind = record_type(length)
    at = F.sequence(F.lit(0), (F.col("length") / kind.itemsize).cast("int") - 1)
    # As an element, the content is handed on by reference; as a column, it would be copied for every record.
    records = F.transform(
        F.array("content"), lambda content: F.transform(at, lambda i: F.substring(content, i * kind.itemsize + 1, F.lit(kind.itemsize)))
    )[0]
    rows = files.where(F.col("shard") >= slot // shard_sequences).select(
        F.col("shard").cast("bigint").alias("shard"), F.posexplode(records).alias("place", "record")
    )

    def field(name: str) -> Column:
        of, offset = kind.fields[name][:2]
        return F.substring("record", offset + 1, of.itemsize)

    def number(name: str) -> Column:
        return F.conv(F.hex(field(name)), 16, -10).cast("bigint")

    return rows.select(
        (F.col("shard") * shard_sequences + F.col("place")).alias("slot"), "shard", "place",
        F.nullif(number("doc_id"), F.lit(NO_ID)).alias("doc_id"), number("start").alias("start"), number("n_tokens").alias("n_tokens"),
        field("tokens").alias("tokens"),
    ).where(F.col("slot") >= slot)
