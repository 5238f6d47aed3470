"""Byte-level deduplication: strings of many bytes that stand in the corpus more than once.

Strings are dealt to shards by content: of the short runs of bytes inside a
string, the one with the smallest hash is its anchor, and equal strings have equal
anchors. Neighbouring strings mostly share an anchor and travel as one stretch of
text. Only anchors that occur twice or more are followed. The stretches of a shard
are laid out in corpus order and searched for earlier matches in suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import add_from_text, sliced, texts_of, unused_column
from stillwater.llm.suffix_array import shared_suffixes
from stillwater.llm.words import mixed
from stillwater.session import ensure_checkpoint_dir, ship_package

STRING_BYTES = 200
# An anchor with more places than this, in many different surroundings, has its strings
# dealt one by one, by their own content, so that no anchor outgrows a worker.
COMMON_ANCHOR = 4_000
# Text searched together, at least; it ends with its last whole shard.
INDEX_BYTES = 700_000
# Text hashed at once: small enough to stay in a processor's cache.
_SLICE_BYTES = 300_000
# Distinct stretches that a task remembers having passed on.
_REMEMBERED = 200_000

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _run_hashes(body: bytes, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes (8, 16, 32 or 64) at each position of ``body``."""
    hashes = np.ndarray(len(body) - 7, "<u8", body, 0, 1) * _FACTORS[0]
    hashes ^= hashes >> np.uint64(29)
    span, factor = 8, 1
    while span < width:
        ahead = hashes[span:]
        hashes = hashes[:-span] * _FACTORS[factor]
        hashes += ahead
        hashes ^= hashes >> np.uint64(32)
        hashes *= _FACTORS[0]
        hashes ^= hashes >> np.uint64(29)
        span, factor = span * 2, factor + 1
    return hashes


class _Stretches:
    """The strings of ``length`` bytes in several texts, as runs of neighbours that share an anchor."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.width = next((w for w in (64, 32, 16) if 3 * w <= length), 8)
        # Spare bytes at the end let every text have a hash at each position.
        self.body = b"\n".join([*texts, bytes(self.width)])
        self.text_starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
        self.hashes = _run_hashes(self.body, self.width)
        sizes = np.diff(self.text_starts) - length  # strings in each text
        owner = np.flatnonzero(sizes > 0)
        sizes = sizes[owner]
        # The hash stands above the position, so that the leftmost of equal runs is the smallest.
        best = (self.hashes >> np.uint64(31) << np.uint64(31)) | np.arange(len(self.hashes), dtype=np.uint64)
        reach, span = 1, length - self.width + 1
        while reach < span:
            step = min(reach, span - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        new = np.empty(len(best), bool)
        new[:1] = True
        np.not_equal(best[1:], best[:-1], out=new[1:])
        inside = np.zeros(len(best) + 1, np.int8)
        inside[self.text_starts[owner]] += 1
        inside[self.text_starts[owner] + sizes] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
        new[self.text_starts[owner]] = True
        self.first = np.flatnonzero(new & inside)
        self.text = np.searchsorted(self.text_starts, self.first, "right") - 1
        bounds = np.append(self.first[1:], len(best))
        self.last = np.minimum(bounds, self.text_starts[self.text + 1] - length) - 1
        self.anchor = self.hashes[(best[self.first] & np.uint64((1 << 31) - 1)).astype(np.int64)].view(np.int64)

    def contents(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each run of strings."""
        end = last + self.length - self.width  # where the last hashed bytes start
        out = mixed((last - first).astype(np.uint64))
        for k in range(2 * self.length // self.width + 1):
            out = mixed(out * _FACTORS[1] + self.hashes[np.minimum(first + k * self.width, end)])
        return out.view(np.int64)


def _anchor_rows(key: str, text: str, length: int):
    """From texts to one row for each anchor in them; ``kind`` has one of 63 bits set, chosen by the surrounding text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text, _SLICE_BYTES):
            found = _Stretches(texts_of(batch[text]), length)
            if len(found.first):
                kind = np.int64(1) << (found.contents(found.first, found.last).view(np.uint64) % np.uint64(63)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(found.text)), pa.array(found.anchor), pa.array(kind)], names=["row", "anchor", "kind"]
                )

    return run


def _stretch_rows(key: str, check: str, place: str, text: str, marked: str, length: int, with_text: bool):
    """Rows for the stretches around the anchors in ``marked``; those marked as common go string by string.

    With text, a task passes on each distinct stretch once, and at the end how many more it saw.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], tuple[int, tuple[int, int, int]]] = {}
        for batch in sliced(batches, text, _SLICE_BYTES):
            found = _Stretches(texts_of(batch[text]), length)
            if not len(found.first):
                continue
            keep, alone = np.zeros(len(found.first), bool), np.zeros(len(found.first), bool)
            bounds = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            for a, b, marks in zip(bounds[:-1], bounds[1:], batch[marked].to_pylist(), strict=True):
                keep[a:b] = np.isin(found.anchor[a:b], marks["anchors"])
                if marks["common"]:
                    alone[a:b] = np.isin(found.anchor[a:b], marks["common"])
            whole = np.flatnonzero(keep & ~alone)
            single = np.flatnonzero(keep & alone)
            sizes = found.last[single] - found.first[single] + 1
            each = np.repeat(found.first[single] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            first, last = np.append(found.first[whole], each), np.append(found.last[whole], each)
            if not len(first):
                continue
            content = found.contents(first, last)
            shard = np.append(found.anchor[whole], content[len(whole) :])
            row = np.append(found.text[whole], np.repeat(found.text[single], sizes))
            start, size = first - found.text_starts[row], last - first + 1
            taken = pa.array(row)
            places, rows = batch[place].take(taken), batch[key].take(taken)
            if not with_text:
                columns = [pa.array(shard), pa.array(content), rows, batch[check].take(taken), places, pa.array(start), pa.array(size)]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "content", "row", "check", "place", "start", "size"])
                continue
            fresh = []
            found_at = zip(places.to_pylist(), rows.to_pylist(), start.tolist(), strict=True)
            for i, (name, at) in enumerate(zip(zip(shard.tolist(), content.tolist(), strict=True), found_at, strict=True)):
                if name in seen:
                    copies, earliest = seen[name]
                    seen[name] = copies + 1, min(at, earliest)
                else:
                    seen[name] = 0, at
                    fresh.append(i)
            bodies = [found.body[first[i] : last[i] + length] for i in fresh]
            taken = pa.array(fresh, pa.int64())
            columns = [x.take(taken) for x in (pa.array(shard), pa.array(content), places, rows, pa.array(start))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(fresh), np.int64)), pa.array(bodies, pa.binary())], names=_STRETCH)
            if len(seen) > _REMEMBERED:
                yield from _seen_again(seen)
                seen.clear()
        yield from _seen_again(seen)

    return run


_STRETCH = ["shard", "content", "place", "row", "start", "copies", "stretch"]


def _seen_again(seen: dict[tuple[int, int], tuple[int, tuple[int, int, int]]]) -> Iterator[pa.RecordBatch]:
    """Rows without text for the further places of stretches that were passed on, with the earliest place."""
    more = [(*name, *at, copies) for name, (copies, at) in seen.items() if copies]
    if more:
        columns = [pa.array(x, pa.int64()) for x in zip(*more, strict=True)]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(more), pa.binary())], names=_STRETCH)


_FOUND = pa.struct([("first", pa.int64()), ("end", pa.int64())])


def _repeated_in(rows: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    """For each distinct stretch with repeated strings: its first place, and the bytes they cover there.

    All its other places repeat the first one as a whole.
    """
    columns = [rows[c].to_numpy() for c in ("shard", "content", "place", "row", "start")]
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.flatnonzero((np.diff(columns[0], prepend=~columns[0][:1]) != 0) | (np.diff(columns[1], prepend=~columns[1][:1]) != 0))
    copies = np.add.reduceat(rows["copies"].to_numpy()[order], new)
    texts_at = np.minimum.reduceat(np.where(rows["stretch"].is_valid().to_numpy()[order], np.arange(len(order)), len(order)), new)
    columns = [c[new] for c in columns]
    in_corpus = np.lexsort(columns[:1:-1])
    columns, copies = [c[in_corpus] for c in columns], copies[in_corpus]
    texts = rows["stretch"].take(pa.array(order[texts_at[in_corpus]])).to_pylist()
    ends = np.cumsum([len(x) for x in texts])
    body = np.frombuffer(b"".join(texts), np.uint8)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(body))
    at, again = shared_suffixes(body, left, length)
    covered = np.zeros(len(body), bool)
    covered[at[again] if keep_first else at] = True
    if not keep_first:
        covered |= np.repeat(copies > 1, np.diff(ends, prepend=0)) & (left >= length)
    edges = np.diff(covered.astype(np.int8), prepend=0, append=0)
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(ends, first, "right")
    first, end = first - np.append(0, ends)[owner], end - np.append(0, ends)[owner] + length - 1
    wanted = np.flatnonzero((copies > 1) | (np.bincount(owner, minlength=len(texts)) > 0))
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(np.searchsorted(owner, wanted), len(owner)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(first), pa.array(end)], fields=list(_FOUND)),
    )
    return pa.RecordBatch.from_arrays([*(pa.array(c[wanted]) for c in columns), lists], names=["shard", "content", "place0", "row0", "start0", "spans"])


def _search(length: int, index_bytes: int, keep_first: bool):
    """Searches some shards after the other; a shard's rows, which come together, are never parted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in sliced(batches, "stretch", index_bytes // 4):
            held.append(batch)
            size += batch["stretch"].nbytes
            if size >= index_bytes:
                table = pa.Table.from_batches(held)
                shards = table["shard"].to_numpy()
                whole = int(np.flatnonzero(shards == shards[-1])[0])
                if whole:
                    yield _repeated_in(table.slice(0, whole), length, keep_first)
                    held = table.slice(whole).to_batches()
                    size = sum(len(x) for b in held for x in texts_of(b["stretch"]))
        if held:
            yield _repeated_in(pa.Table.from_batches(held), length, keep_first)

    return run


def find_repeated_strings(
    docs: DataFrame,
    into: str = "repeats",
    text: str = "text",
    length: int = STRING_BYTES,
    keep_first: bool = True,
    order: str | None = None,
    common_anchor: int = COMMON_ANCHOR,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """``docs`` with ``into``: the byte ranges (``first``, ``end``) that repeated strings of ``length`` bytes cover.

    With ``keep_first`` the first place of a string in the corpus is not marked,
    only later ones; the corpus is read in the order of the whole-number column
    ``order`` (any fixed order without it, nulls last). Otherwise every place of a string that starts
    elsewhere too is marked. Strings overlap and never reach across texts; a null
    text is empty. Ranges may overlap; null means none. Rows that are equal in
    every column have one place in the order: without ``keep_first`` all their
    strings are repeated, with it such rows stay alike.
    """
    if length < 8:
        raise ValueError("strings of fewer than 8 bytes can't be told apart by anchors")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    key = unused_column(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    check = unused_column(keyed, "row_check")
    keyed = keyed.withColumn(check, F.xxhash64(F.lit(1), *docs.columns))
    place = unused_column(keyed, "row_place")
    keyed = keyed.withColumn(place, F.coalesce(F.col(order).cast("bigint"), F.lit((1 << 63) - 1)) if order else F.lit(0).cast("bigint"))
    found = unused_column(keyed, "found")

    anchors = keyed.select(key, text).mapInArrow(_anchor_rows(key, text, length), "row bigint, anchor bigint, kind bigint")
    counted = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.bit_or("kind").alias("kinds")).where("n > 1")
    varied = (F.col("n") > common_anchor) & (F.bit_count("kinds") == 63)
    lists = F.struct(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(varied, F.col("anchor"))).alias("common"))
    marked = anchors.select("row", "anchor").join(counted, "anchor").groupBy(F.col("row").alias(key)).agg(lists.alias(found)).checkpoint()

    # All columns go along, so that this shuffle of the texts also serves the last join.
    suspect = keyed.join(marked, key)
    names = (key, check, place, text, found)
    kind = "shard bigint, content bigint, place bigint, row bigint, start bigint, copies bigint, stretch binary"
    stretches = suspect.mapInArrow(_stretch_rows(*names, length, True), kind)
    dealt = stretches.repartition("shard").sortWithinPartitions("shard")
    span = "array<struct<first:bigint,end:bigint>>"
    repeated = dealt.mapInArrow(
        _search(length, index_bytes, keep_first), f"shard bigint, content bigint, place0 bigint, row0 bigint, start0 bigint, spans {span}"
    )
    places = suspect.mapInArrow(
        _stretch_rows(*names, length, False), "shard bigint, content bigint, row bigint, check bigint, place bigint, start bigint, size bigint"
    )
    is_first = (F.col("place") == F.col("place0")) & (F.col("row") == F.col("row0")) & (F.col("start") == F.col("start0"))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("first"), (F.col("size") + length - 1).alias("end")))
    spans = (
        places.join(repeated, ["shard", "content"])
        .select("row", "check", "start", F.inline(F.when(is_first, F.col("spans")).otherwise(whole)))
        .groupBy(F.col("row").alias(key))
        .agg(F.collect_set(F.struct("check", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))).alias(found))
    )
    own = F.filter(found, lambda s: s["check"] == F.col(check))
    ranges = F.transform(own, lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end")))
    return keyed.join(spans, key, "left").withColumn(into, ranges).drop(key, check, place, found)


def add_kept_bytes(docs: DataFrame, repeats: str = "repeats", into: str = "kept", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``body``, the bytes outside the ranges in ``repeats``; characters may be cut."""

    def apply(texts: list[bytes], spans: pa.Array) -> pa.Array:
        rows = []
        for body, ranges in zip(texts, spans.to_pylist(), strict=True):
            removed, n_spans, at, kept = 0, 0, 0, []
            for first, end in sorted((r["first"], r["end"]) for r in ranges or ()):
                if first > at or not n_spans:
                    kept.append(body[at:first])
                    n_spans += 1
                    at = first
                removed += max(0, end - at)
                at = max(at, end)
            kept.append(body[at:])
            rows.append({"n_bytes": len(body), "n_removed": removed, "n_spans": n_spans, "body": b"".join(kept)})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("body", pa.binary())]))

    return add_from_text(docs, lambda: apply, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,body:binary>", into, text, other=repeats)
