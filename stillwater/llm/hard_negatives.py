"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The angle between two vectors lies within bounds that their angles to a third one
set. Every row keeps its angles to some reference directions; these give an
interval for each score, and only rows whose interval meets the wanted window of
scores are scored. Rows and anchors meet block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.session import ensure_checkpoint_dir, ship_package

DIRECTIONS = 16
# Rows and anchors that meet in one task.
ROW_BLOCK = 4_000
ANCHOR_BLOCK = 10_000
# Neighbouring rows that share one interval of scores for an anchor.
_TILE = 64
# Anchors compared with a block at once.
_ANCHORS_AT_ONCE = 500
# Above this length the score of two vectors might not fit into 64 bits.
_LONGEST = 2.0**31
# Angles and scores are widened by this much, far more than rounding can shift them.
_SLACK = 1e-6


def reference_directions(dims: int, count: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors that are the same for all rows."""
    drawn = np.random.default_rng(11).standard_normal((count, max(1, dims)))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int, scale: float | None = None) -> np.ndarray:
    """The lists of a column as rows, short ones filled up with zeros; with ``scale``, rounded down after scaling."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = values if scale is None else np.floor(values * scale)
    return out


def _with_angles(vector: str, dims: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = reference_directions(dims)
        step = max(1, 2_000_000 // max(1, dims))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                rows = _matrix(batch[vector], dims, scale)
                length = np.linalg.norm(rows, axis=1)
                cosines = rows @ directions.T / np.maximum(length, 1e-300)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                lists = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32), angles.ravel())
                made = pa.RecordBatch.from_arrays([*batch.columns, pa.array(length), lists], names=[*batch.schema.names, "length", "angles"])
                yield made.filter(pa.array(length < _LONGEST))

    return run


class _Block:
    """Rows of a block, those with like angles side by side in tiles."""

    def __init__(self, table: pa.Table, dims: int, scale: float):
        angles = _matrix(table["angles"], DIRECTIONS)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))
        self.ids, self.labels, self.length = (table[c].to_numpy()[order] for c in ("id", "label", "length"))
        self.vectors, angles = _matrix(table["vector"], dims, scale)[order], angles[order]
        self.starts = np.arange(0, len(order), _TILE)
        self.low, self.high = (f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum))
        self.shortest, self.longest = (f.reduceat(self.length, self.starts) for f in (np.minimum, np.maximum))

    def score_bounds(self, angles: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and tile, the lowest and the highest score that the stored angles allow."""
        least = np.zeros((len(angles), len(self.starts)))
        most = np.full_like(least, np.pi)
        for k in range(DIRECTIONS):
            own, low, high = angles[:, k, None], self.low[:, k], self.high[:, k]
            np.maximum(least, np.maximum(own - high, low - own), out=least)
            # Two angles to one direction add up to the largest angle between them, round the back beyond 180 degrees.
            around = np.where((own + low <= np.pi) & (own + high >= np.pi), np.pi, np.maximum(np.pi - abs(np.pi - own - low), np.pi - abs(np.pi - own - high)))
            np.minimum(most, around, out=most)
        highest, lowest = np.cos(np.maximum(least - _SLACK, 0)), np.cos(np.minimum(most + _SLACK, np.pi))
        short, long = length[:, None] * self.shortest, length[:, None] * self.longest
        slack = 1 + long * _SLACK
        return np.where(lowest > 0, short, long) * lowest - slack, np.where(highest > 0, long, short) * highest + slack

    def scores(self, vectors: np.ndarray, length: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole-number scores of anchors and rows, and which of them are wanted and so were computed."""
        # Floating point adds whole numbers exactly up to 2^53.
        exact = length.max(initial=0) * self.length.max(initial=0) < 2.0**52
        rows, anchors = (x if exact else x.astype(np.int64) for x in (self.vectors, vectors))
        out = np.zeros((len(anchors), len(rows)), np.int64)
        for tile, start in enumerate(self.starts):
            who = np.flatnonzero(wanted[:, tile])
            if len(who):
                out[who, start : start + _TILE] = anchors[who] @ rows[start : start + _TILE].T
        return out, np.repeat(wanted, np.diff(self.starts, append=len(rows)), axis=1)


def _best(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` fitting rows of each anchor, by falling score and then id, as anchor and row numbers."""
    if scores.shape[1] > count:
        ranked = np.where(fits, scores, np.iinfo(np.int64).min)
        edge = np.partition(ranked, -count, axis=1)[:, -count, None]
        fits = fits & (scores >= edge)
    anchor, row = np.nonzero(fits)
    order = np.lexsort((ids[row], -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[place < count], row[place < count]


def _positives(dims: int, scale: float, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """In one block of rows, each anchor's best rows of its own label."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = _Block(rows, dims, scale)
            kinds, kind = np.unique(block.labels, return_inverse=True)
            members = np.zeros((len(kinds) + 1, len(block.starts)), np.int64)
            np.add.at(members, (kind, np.arange(len(kind)) // _TILE), 1)
            for part in (anchors.slice(i, _ANCHORS_AT_ONCE) for i in range(0, anchors.num_rows, _ANCHORS_AT_ONCE)):
                ids, labels, length = (part[c].to_numpy() for c in ("id", "label", "length"))
                low, high = block.score_bounds(_matrix(part["angles"], DIRECTIONS), length)
                # Tiles that surely hold enough rows of the label, the anchor itself aside, set the score to reach.
                own = np.searchsorted(kinds, labels)
                own[~np.isin(labels, kinds)] = len(kinds)
                order = np.argsort(-low, axis=1)
                enough = np.cumsum(np.take_along_axis(members[own], order, axis=1), axis=1) > count
                reach = np.where(enough.any(axis=1), np.take_along_axis(low, order, axis=1)[np.arange(len(low)), enough.argmax(axis=1)], -np.inf)
                wanted = (high >= reach[:, None]) & (members[own] > 0)
                scores, fits = block.scores(_matrix(part["vector"], dims, scale), length, wanted)
                fits &= (labels[:, None] == block.labels) & (ids[:, None] != block.ids)
                a, r = _best(scores, fits, block.ids, count)
                found.append(pa.table({"anchor_id": ids[a], "positive_id": block.ids[r], "positive_score": scores[a, r]}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})

    return run


def _negatives(dims: int, scale: float, count: int, low_percent: int, high_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """In one block of rows, the best rows of other labels in the window below each positive of each anchor."""
    names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = _Block(rows, dims, scale)
            for part in (anchors.slice(i, _ANCHORS_AT_ONCE) for i in range(0, anchors.num_rows, _ANCHORS_AT_ONCE)):
                ids, labels, length = (part[c].to_numpy() for c in ("id", "label", "length"))
                lists = part["positives"].combine_chunks()
                owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
                positive, goal = (lists.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
                # Smallest and largest whole scores in each window, without overflow.
                floor = np.array([-(-low_percent * g // 100) for g in goal.tolist()], np.int64)
                ceiling = np.array([high_percent * g // 100 for g in goal.tolist()], np.int64)
                low, high = block.score_bounds(_matrix(part["angles"], DIRECTIONS), length)
                wanted = np.zeros(low.shape, bool)
                np.logical_or.at(wanted, owner, (high[owner] >= floor[:, None]) & (low[owner] <= ceiling[:, None]) & (floor <= ceiling)[:, None])
                scores, fits = block.scores(_matrix(part["vector"], dims, scale), length, wanted)
                fits &= labels[:, None] != block.labels
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                for k in range(int(place.max(initial=-1)) + 1):
                    window = np.flatnonzero(place == k)
                    own = scores[owner[window]]
                    inside = fits[owner[window]] & (own >= floor[window, None]) & (own <= ceiling[window, None])
                    w, r = _best(own, inside, block.ids, count)
                    at = window[w]
                    found.append(pa.table(dict(zip(names, (ids[owner[at]], positive[at], block.ids[r], goal[at], own[w, r]), strict=True))))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in names})

    return run


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    scale: float = 256.0,
    row_block: int = ROW_BLOCK,
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of its label, the best rows of other labels
    that score from ``low_percent`` to ``high_percent`` of the positive.

    The score is the inner product of the vectors, whose components are multiplied
    by ``scale`` and rounded down. Higher scores come first, ties by smaller id.
    Returns anchor_id, positive_id, rank (from 1), negative_id and both scores.
    Rows with a null id, label or component, or a component that is not finite,
    take no part, nor do vectors of a scaled length of 2^31 or more, whose scores
    may not fit. Shorter vectors count as filled up with zeros. Ids and labels are
    whole numbers; a row of the anchor's own id is never its positive.
    """
    ship_package(vectors.sparkSession)
    ensure_checkpoint_dir(vectors.sparkSession)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(False)))
    dims, total, asked = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("anchor")).first()
    dims, row_blocks, anchor_blocks = dims or 0, -(-total // row_block) or 1, -(-asked // anchor_block) or 1
    kind = dict(rows.dtypes)["vector"]
    known = rows.mapInArrow(
        _with_angles("vector", dims, scale), f"id bigint, label bigint, vector {kind}, anchor boolean, length double, angles array<double>"
    ).checkpoint()

    def spread(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def hashed(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    cells = known.drop("anchor").withColumn("row_block", hashed(row_blocks)).withColumn("anchor_block", spread(anchor_blocks))
    cells = cells.groupBy("row_block", "anchor_block")

    def meet(anchors: DataFrame, function: Callable, schema: str) -> DataFrame:
        asking = anchors.withColumn("anchor_block", hashed(anchor_blocks)).withColumn("row_block", spread(row_blocks))
        return cells.cogroup(asking.groupBy("row_block", "anchor_block")).applyInArrow(function, schema)

    def first(found: DataFrame, each: list[str], score: str, other: str, count: int) -> DataFrame:
        order = Window.partitionBy(*each).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # New names for the columns, as Spark has to tell them from those of the rows.
    anchors = known.where("anchor").select(*[F.col(c).alias(c) for c in known.columns if c != "anchor"])
    pairs = meet(anchors, _positives(dims, scale, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = first(pairs, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(
        anchors.join(best, "id"),
        _negatives(dims, scale, negatives, low_percent, high_percent),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    found = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
