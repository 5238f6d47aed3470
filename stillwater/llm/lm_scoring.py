"""Cross-entropy difference: how much more a document looks like target text than like the corpus.

Two word-pair models, one of target documents and one of all, share one smoothing.
For every word of a document the losses under both are compared.

Every word and word pair has a count of its own, under a 64-bit hash, however many there
are. No task holds all of them: they are dealt over buckets of the hash. Texts are scored
in groups, and each group asks every bucket for the counts of the words and pairs it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType, _parse_datatype_string

from stillwater.llm.batches import sliced, texts_of, unused_column
from stillwater.llm.words import Words, mixed
from stillwater.session import ship_package

# Text for each group and for each bucket of counts, which bounds what a task holds.
PIECE_BYTES = 8 << 20
# The smoothing expects so many different words.
VOCABULARY = 1 << 20
# How many observations the next lower order weighs.
SMOOTHING = 4.0

_COUNTS_DDL = "asks int, bucket int, n int, keys binary, counts binary, words bigint, target_words bigint"
_COUNTS = pa.schema([
    ("asks", pa.int32()), ("bucket", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
    ("words", pa.int64()), ("target_words", pa.int64()),
])
_LOSSES = ["n_words", "corpus", "target", "target_without_own"]


def _keys(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Keys of each word, of the word before it (one of their own at a text's start) and of the two as a pair."""
    words = Words.of([x.lower() for x in texts])
    before = np.concatenate((np.zeros(1, np.uint64), words.hashes[:-1]))[: len(words.hashes)]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    return words, np.stack((words.hashes, mixed(before + np.uint64(1)), mixed(before * np.uint64(3) + words.hashes)))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed byte by byte, as their high bytes are alike."""
    return pa.compress(np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, kind: type) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, size).T).view(kind).reshape(size)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each different key begins in sorted ``keys``."""
    return np.flatnonzero(np.diff(keys, prepend=~keys[:1]))


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, axis=None)
    return keys[_starts(keys)]


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each of ``keys`` stands in sorted ``known``, which has them all."""
    order = np.argsort(keys, axis=None)
    keys_in_order = keys.reshape(-1)[order]
    starts = _starts(keys_in_order)
    place = np.empty(keys.size, np.int64)
    place[order] = np.repeat(np.searchsorted(known, keys_in_order[starts]), np.diff(starts, append=keys.size))
    return place.reshape(keys.shape)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sums of its columns of ``counts``."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], np.add.reduceat(counts[:, order], starts, axis=1)


def _together(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    nothing = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
    return _summed(np.concatenate([k for k, _ in [nothing, *parts]]), np.concatenate([c for _, c in [nothing, *parts]], axis=1))


def _counter(group: str, text: str, target: str | None, buckets: int):
    """From a group of texts to its keys and their counts in all of them and in target ones, a row for each bucket.

    Without ``target`` the texts are not counted.
    """

    def run(texts: pa.Table) -> pa.Table:
        parts, words = [], np.zeros(2, np.int64)
        for batch in sliced(texts.to_batches(), text):
            found, keys = _keys(texts_of(batch[text]))
            wanted = np.zeros(len(found.hashes), np.int64)
            if target is not None:
                wanted += batch[target].fill_null(False).to_numpy(zero_copy_only=False)[found.text_of()].astype(bool)
            words += len(wanted), wanted.sum()
            parts.append(_summed(keys.reshape(-1), np.stack((np.ones(keys.size, np.int64), np.tile(wanted, 3)))))
        keys, counts = _together(parts)
        bounds = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
        cuts = [*np.searchsorted(keys, bounds).tolist(), len(keys)]
        rows = []
        for bucket, (start, end) in enumerate(zip(cuts, cuts[1:])):
            row = {"asks": texts[group][0].as_py(), "bucket": bucket, "n": end - start, "words": 0, "target_words": 0}
            row["keys"] = _packed(np.diff(keys[start:end], prepend=np.uint64(0)))
            row["counts"] = None if target is None else _packed(counts[:, start:end])
            rows.append(row)
        if target is not None:  # they go along once, with the first bucket
            rows[0]["words"], rows[0]["target_words"] = words.tolist()
        return pa.Table.from_pylist(rows, _COUNTS)

    return run


def _labelled(count, target: str, key: str):
    """``count`` for texts whose targets are the ``key`` values of a second table."""

    def run(texts: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(texts):
            return _COUNTS.empty_table()
        # A group without targets comes without columns.
        ids = targets[key].combine_chunks() if len(targets) else pa.array([], texts[key].type)
        wanted = pc.is_in(texts[key], value_set=ids, skip_nulls=True)
        return count(texts.append_column(target, wanted))

    return run


def _answered(rows: pa.Table) -> pa.Table:
    """Adds up the counts of one bucket and gives every group those of its keys, in their order."""
    sizes, asks = rows["n"].to_pylist(), rows["asks"].to_pylist()
    keys = [np.cumsum(_unpacked(x.as_py(), n, np.uint64), dtype=np.uint64) for x, n in zip(rows["keys"], sizes)]
    counts = [_unpacked(x.as_py(), 2 * n, np.int64).reshape(2, n) if x.is_valid else None for x, n in zip(rows["counts"], sizes)]
    known, sums = _together([(k, c) for k, c in zip(keys, counts) if c is not None])
    known, sums = np.append(known, np.uint64(0)), np.pad(sums, ((0, 0), (0, 1)))
    words, target_words = (sum(rows[c].to_pylist()) for c in ("words", "target_words"))
    answers = []
    for group, wanted in zip(asks, keys):
        if group is not None:
            place = np.searchsorted(known[:-1], wanted)
            found = _packed(np.where(known[place] == wanted, sums[:, place], 0))
            answers.append({"asks": group, "bucket": rows["bucket"][0].as_py(), "n": len(wanted), "counts": found,
                            "words": words, "target_words": target_words})
    return pa.Table.from_pylist(answers, _COUNTS.remove(_COUNTS.get_field_index("keys")))


@dataclass
class PairModels:
    """Counts of words, preceding words and pairs in all texts of ``docs`` and in target ones.

    ``counts`` has packed rows for each of the ``buckets``; those of a bucket add up. It is
    computed when texts are scored. ``dealt_by`` are the columns that group the texts.
    """

    docs: DataFrame
    dealt_by: list[str]
    counts: DataFrame
    buckets: int


def _pieces(docs: DataFrame, text: str, size: int) -> int:
    """How many pieces of ``size`` bytes the texts make."""
    return 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // size


def _plain_columns(docs: DataFrame) -> list[str]:
    return [f.name for f in docs.schema if not isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]


def _dealt(docs: DataFrame, by: list[str], groups: int) -> tuple[DataFrame, str]:
    """``docs`` with a column that deals them over ``groups``, and its name."""
    group = unused_column(docs, "text_group")
    return docs.withColumn(group, F.pmod(F.xxhash64(*by), F.lit(groups)).cast("int")), group


def count_pairs(docs: DataFrame, target: str | DataFrame, text: str = "text") -> PairModels:
    """The models of all texts and of target texts.

    ``target`` is a boolean column of ``docs``, or a table whose only column has the ids of
    the target texts. Such ids meet the texts in their groups, which spares a join that
    shuffles the texts once more.
    """
    ship_package(docs.sparkSession)
    pieces = _pieces(docs, text, PIECE_BYTES)
    by = _plain_columns(docs) if isinstance(target, str) else target.columns
    dealt, group = _dealt(docs, by, pieces)
    texts = dealt.groupBy(group)
    if isinstance(target, str):
        return PairModels(docs, by, texts.applyInArrow(_counter(group, text, target, pieces), _COUNTS_DDL), pieces)
    [key], wanted = by, unused_column(dealt, "wanted")
    # Named anew, as Spark mixes up the columns where the ids were taken from ``docs``.
    targets, group_of_ids = _dealt(target.select(F.col(key).alias(key)), by, pieces)
    count = _labelled(_counter(group, text, wanted, pieces), wanted, key)
    return PairModels(docs, by, texts.cogroup(targets.groupBy(group_of_ids)).applyInArrow(count, _COUNTS_DDL), pieces)


def _losses(texts: list[bytes], known: np.ndarray, counts: np.ndarray, totals: list[int]) -> np.ndarray:
    """For each text its words and three mean losses a word: under the corpus model, and
    under the target model for a text that was not counted in it and for one that was.

    The words of a counted text are taken out of the counts before it is scored,
    so that target documents are not favoured for having been counted.
    """
    words, keys = _keys(texts)
    owner = words.text_of()
    place = _places(known, keys)
    _, own, times = np.unique(place + owner * len(known), return_inverse=True, return_counts=True)
    own = times[own].reshape(keys.shape)
    size = np.diff(words.first)
    out = [size.astype(float)]
    for row, counted in ((0, True), (1, False), (1, True)):
        seen = np.maximum(counts[row][place] - own * counted, 0)
        total = np.maximum(totals[row] - size[owner] * counted, 0)
        alone = (seen[0] + SMOOTHING / VOCABULARY) / (total + SMOOTHING)
        loss = -np.log((seen[2] + SMOOTHING * alone) / (seen[1] + SMOOTHING))
        out.append(np.bincount(owner, loss, len(size)) / np.maximum(size, 1))
    return np.stack(out)


def _scorer(group: str, text: str, into: str):
    """From a group of texts and the counts of its keys to the texts with their losses."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = _distinct(np.concatenate([_distinct(_keys(texts_of(batch[text]))[1]) for batch in sliced(texts.to_batches(), text)]))
        rows = answers.sort_by("bucket").select(["counts", "n"]).to_pylist()
        counts = np.concatenate([_unpacked(r["counts"], 2 * r["n"], np.int64).reshape(2, r["n"]) for r in rows], axis=1)
        totals = [sum(answers[c].to_pylist()) for c in ("words", "target_words")]
        scored = []
        for batch in sliced(texts.to_batches(), text):
            size, *losses = _losses(texts_of(batch[text]), known, counts, totals)
            made = pa.StructArray.from_arrays([pa.array(size.astype(np.int64)), *map(pa.array, losses)], _LOSSES)
            scored.append(pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, into]))
        return pa.Table.from_batches(scored).drop_columns([group])

    return run


def add_losses(docs: DataFrame, models: PairModels, into: str = "losses", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words`` and the losses a word under the corpus model,
    the target model, and the target model without the text itself, for texts counted in it.

    Texts without words have losses of 0. Rows are grouped by a hash of their id or of all
    plain columns, so equal rows are scored in one group; an id keeps copies of a text apart.
    """
    if into.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"the input already has a column {into}")
    ship_package(docs.sparkSession)
    counted = docs.sameSemantics(models.docs)
    by, groups = (models.dealt_by, models.buckets) if counted else (_plain_columns(docs), _pieces(docs, text, PIECE_BYTES))
    dealt, group = _dealt(docs, by, groups)
    rows = models.counts
    if not counted:  # other texts ask for counts without adding to them
        asking = dealt.groupBy(group).applyInArrow(_counter(group, text, None, models.buckets), _COUNTS_DDL)
        rows = rows.withColumn("asks", F.lit(None).cast("int")).unionByName(asking)
    answers = rows.groupBy("bucket").applyInArrow(_answered, _COUNTS_DDL.replace("keys binary, ", ""))
    kind = _parse_datatype_string("struct<n_words:bigint,corpus:double,target:double,target_without_own:double>")
    schema = StructType([*docs.schema.fields, StructField(into, kind)])
    return dealt.groupBy(group).cogroup(answers.groupBy("asks")).applyInArrow(_scorer(group, text, into), schema)


def compared(target: Column, losses: str = "losses") -> list[Column]:
    """``n_words``, ``target_loss``, ``corpus_loss`` and their ``difference``, where ``target`` tells
    the texts that the target model counted. The lower the difference, the more a text looks like target text."""
    near = F.when(target, F.col(f"{losses}.target_without_own")).otherwise(F.col(f"{losses}.target"))
    far = F.col(f"{losses}.corpus")
    return [F.col(f"{losses}.n_words"), near.alias("target_loss"), far.alias("corpus_loss"), (near - far).alias("difference")]
