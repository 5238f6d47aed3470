"""Substring deduplication: passages of many words that stand in the corpus more than once.

Passages are dealt to shards by content: of the eight-word runs inside a passage,
the one with the smallest hash is its anchor, and equal passages have equal
anchors. Neighbouring passages mostly share an anchor and travel as one stretch of
text. Only anchors that occur twice or more are followed. Each shard holds a
compressed FM-index of its stretches and counts their passages by backward search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import add_from_text, prepare_workers, sliced, texts_of, unused_column
from stillwater.llm.fm_index import PassageIndex
from stillwater.llm.words import Words, range_hashes
from stillwater.session import ensure_checkpoint_dir

PASSAGE_WORDS = 35
_ANCHOR_WORDS = 8
# Words in one index, at least; it ends with its last whole anchor.
INDEX_WORDS = 400_000
# Passages of an anchor that is more common than this are dealt one by one, by their own
# content, so that no anchor outgrows a worker.
COMMON_ANCHOR = 4_000


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each passage, the first word of its anchor, and the hash of the run at each word."""
    gram = min(_ANCHOR_WORDS, length)
    at = np.arange(len(words.hashes))
    passage = np.flatnonzero(np.repeat(words.first[1:], np.diff(words.first)) - at >= length)
    if not len(passage):
        return passage, passage, np.empty(0, np.uint64)
    runs = range_hashes(words.hashes, at[: len(at) - gram + 1], at[gram - 1 :] + 1)
    # The hash stands above the position, so that the leftmost of equal runs is the smallest.
    best = (runs >> np.uint64(31) << np.uint64(31)) | np.arange(len(runs), dtype=np.uint64)
    reach, span = 1, length - gram + 1
    while reach < span:
        shift = min(reach, span - reach)
        best = np.minimum(best[:-shift], best[shift:])
        reach += shift
    return passage, (best[passage] & np.uint64((1 << 31) - 1)).astype(np.int64), runs


def _anchors_of_texts(length: int):
    """From texts to the anchors of each text and how many places each has there."""

    def apply(texts: list[bytes]) -> pa.Array:
        words = Words.of(texts)
        _, anchor, runs = _anchors(words, length)
        places = np.unique(anchor)
        text = words.text_of()[places]
        order = np.lexsort((runs[places], text))
        text, value = text[order], runs[places][order]
        first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(value, prepend=value[:1]) != 0))
        ends = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
        counts = np.diff(first, append=len(text))
        pairs = pa.StructArray.from_arrays([pa.array(value[first].view(np.int64)), pa.array(counts)], ["anchor", "places"])
        return pa.ListArray.from_arrays(pa.array(ends), pairs)

    return apply


def _stretches(key: str, text: str, marked: str, length: int, with_text: bool):
    """Rows for the stretches around the anchors in ``marked``; those marked as common go passage by passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            words = Words.of(texts_of(batch[text]))
            passage, anchor, runs = _anchors(words, length)
            if not len(passage):
                continue
            hashes = runs[anchor].view(np.int64)
            keep, alone = np.zeros(len(passage), bool), np.zeros(len(passage), bool)
            bounds = np.searchsorted(passage, words.first)
            for a, b, marks in zip(bounds[:-1], bounds[1:], batch[marked].to_pylist(), strict=True):
                keep[a:b] = np.isin(hashes[a:b], marks["anchors"])
                if marks["common"]:
                    alone[a:b] = np.isin(hashes[a:b], marks["common"])
            passage, anchor, hashes, alone = passage[keep], anchor[keep], hashes[keep], alone[keep]
            if not len(passage):
                continue
            new = alone | (np.diff(anchor, prepend=-1) != 0) | (np.diff(passage, prepend=-9) != 1)
            first = np.flatnonzero(new)
            start, end = passage[first], passage[np.append(first[1:], len(passage)) - 1] + length
            content = range_hashes(words.hashes, start, end).view(np.int64)
            row = words.text_of()[start]
            columns = [
                batch[key].take(pa.array(row)),
                pa.array(start - words.first[row]),
                pa.array(np.where(alone[first], content, hashes[first])),
                pa.array(content),
            ]
            names = ["row", "start", "shard", "content"]
            if with_text:
                bytes_at = zip(words.starts[start].tolist(), words.ends[end - 1].tolist(), strict=True)
                columns.append(pa.array([words.body[x:y] for x, y in bytes_at], pa.binary()))
                names.append("stretch")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _repeated_in(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The word ranges that repeated passages cover in each stretch, found with an index of all the stretches."""
    words = Words.of(rows["stretch"].to_pylist())
    index = PassageIndex(words.hashes, words.first, length)
    at = np.flatnonzero(index.left >= length)
    owner = words.text_of()[at]
    again = rows["copies"].to_numpy()[owner] > 1
    again[~again] = index.counts(at[~again]) > 1
    at, owner = at[again], owner[again]
    first = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    row = owner[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rows["shard"].to_numpy()[row]),
            pa.array(rows["content"].to_numpy()[row]),
            pa.array(at[first] - words.first[row]),
            pa.array(at[last] - words.first[row] + length - 1),
        ],
        names=["shard", "content", "first", "last"],
    )


def _search(length: int, index_words: int):
    """Builds and searches one index after the other; a shard's rows, which come together, are never parted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in sliced(batches, "stretch", 500_000):
            held.append(batch)
            size += sum(x.count(b" ") for x in texts_of(batch["stretch"]))
            if size >= index_words:
                table = pa.Table.from_batches(held)
                shards = table["shard"].to_numpy()
                whole = int(np.flatnonzero(shards == shards[-1])[0])
                if whole:
                    yield _repeated_in(table.slice(0, whole), length)
                    held, size = table.slice(whole).to_batches(), 0
        if held:
            yield _repeated_in(pa.Table.from_batches(held), length)

    return run


def find_repeated_passages(
    docs: DataFrame,
    into: str = "repeats",
    text: str = "text",
    length: int = PASSAGE_WORDS,
    common_anchor: int = COMMON_ANCHOR,
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """``docs`` with ``into``: the word ranges covered by passages that start elsewhere too.

    A passage is ``length`` consecutive words; elsewhere is any other place, in the
    same document or another one. The ranges (``first`` and ``last`` word) may
    overlap; null means none. Repeated rows are separate documents, so all of
    their passages are repeated.
    """
    prepare_workers(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    key = unused_column(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    found = unused_column(keyed, "found")
    kind = "array<struct<anchor:bigint,places:bigint>>"
    anchors = add_from_text(keyed.select(key, text), lambda: _anchors_of_texts(length), kind, found, text)
    anchors = anchors.select(F.col(key).alias("row"), F.inline(found))
    counted = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1")
    common = F.when(F.col("n") > common_anchor, F.col("anchor"))
    lists = F.struct(F.collect_set("anchor").alias("anchors"), F.collect_set(common).alias("common"))
    marked = anchors.join(counted, "anchor").groupBy(F.col("row").alias(key)).agg(lists.alias(found)).checkpoint()

    # All columns go along, so that this shuffle of the texts also serves the last join.
    suspect = keyed.join(marked, key)
    kind = "row bigint, start bigint, shard bigint, content bigint"
    stretches = suspect.mapInArrow(_stretches(key, text, found, length, True), f"{kind}, stretch binary")
    distinct = stretches.groupBy("shard", "content").agg(F.count("*").alias("copies"), F.first("stretch").alias("stretch"))
    dealt = distinct.repartition("shard").sortWithinPartitions("shard")
    repeated = dealt.mapInArrow(_search(length, index_words), "shard bigint, content bigint, first bigint, last bigint")
    places = suspect.mapInArrow(_stretches(key, text, found, length, False), kind)
    spans = places.join(repeated, ["shard", "content"]).select(
        "row", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")).alias("span")
    )
    spans = spans.groupBy(F.col("row").alias(key)).agg(F.collect_set("span").alias(into))
    return keyed.join(spans, key, "left").drop(key)


def add_kept_text(docs: DataFrame, repeats: str = "repeats", into: str = "kept", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, ``n_removed`` and ``text``, the words
    outside the ranges in ``repeats`` joined by one space."""

    def apply(texts: list[bytes], spans: pa.Array) -> pa.Array:
        rows = []
        for body, covered in zip(texts, spans.to_pylist(), strict=True):
            words = body.split()
            keep = np.ones(len(words), bool)
            for span in covered or ():
                keep[span["first"] : span["last"] + 1] = False
            kept = int(keep.sum())
            left = words if kept == len(words) else [words[i] for i in np.flatnonzero(keep)]
            rows.append({"n_words": len(words), "n_removed": len(words) - kept, "text": b" ".join(left).decode()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    kind = "struct<n_words:bigint,n_removed:bigint,text:string>"
    return add_from_text(docs, lambda: apply, kind, into, text, other=repeats)
