"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's fingerprint has a bit set where over half of its word shingles'
XXH64 hashes have it. Fingerprints within ``radius`` bits are linked. Masks built
from a random-free linear code choose the bits of each hash table such that every
linked pair agrees on all bits of some mask, so no pair is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import add_from_text, unused_column
from stillwater.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, into: str = "fingerprint", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint as a bigint that holds the 64 bits."""

    def make():
        return lambda texts: pa.array(
            np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64)
        )

    return add_from_text(docs, make, "bigint", into, text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` given bits.

    Bit i gets the non-zero vector 1 + i mod (2^(radius+1) - 1) of radius + 1
    bits. Each non-zero vector v gives a mask of the bits whose vector has an odd
    inner product with v. The vectors of ``radius`` bits never span the space, so
    some v is orthogonal to all of them and its mask has none of these bits.
    """
    top = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % top) & v).bit_count() % 2) for v in range(1, top + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(prints: DataFrame, fingerprint: str, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``radius`` (1 or 2) bits apart.

    Only fingerprints that share a masked value with another go on. These are
    dealt to every point one bit away and to their own. Two fingerprints are at
    most two bits apart exactly if they meet at a point, and at most 65 can meet
    at one, so that no bucket is compared pair by pair, however large. Members of
    a point are linked to its smallest one, which keeps their components; for
    ``radius`` 1 only the point's own fingerprint is linked.
    """
    if radius not in (1, 2):
        raise ValueError("links are found for a radius of 1 or 2 bits")
    points = prints.select(F.col(fingerprint).alias("f")).where("f IS NOT NULL").distinct()
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    buckets = points.select("f", F.posexplode(masks).alias("t", "mask"))
    buckets = buckets.select("f", "t", F.col("f").bitwiseAND(F.col("mask")).alias("bucket"))
    shared = buckets.groupBy("t", "bucket").agg(F.min("f").alias("low"), F.max("f").alias("high")).where("low < high")
    near = buckets.join(shared, ["t", "bucket"], "left_semi").select("f").distinct()
    flips = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    dealt = near.select("f", F.explode(flips).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("point"))
    met = dealt.groupBy("point").agg(F.collect_set("f").alias("all")).where("size(all) > 1")
    hub = F.array_min("all") if radius == 2 else F.when(F.array_contains("all", F.col("point")), F.col("point"))
    pairs = met.select(hub.alias("a"), F.explode("all").alias("b")).where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(
    docs: DataFrame,
    into: str = "component_id",
    doc_id: str = "doc_id",
    fingerprint: str = "fingerprint",
    radius: int = 2,
    group: str | None = None,
) -> DataFrame:
    """``docs`` with the smallest id that links lead to from each document, itself included.

    Documents with equal fingerprints are linked. A document without id gets the
    id of its group, null if none there has one. Groups may share such an id when
    ids are missing or repeated; ``group`` names a column for a fingerprint of the
    group, which no other group has.
    """
    groups = docs.groupBy(F.col(fingerprint).alias("f")).agg(F.min(doc_id).alias("first_id"))
    groups = groups.checkpoint()
    links = linked_fingerprints(groups, "f", radius)
    found = connected_components(links)
    named = groups.join(found, groups["f"] == found["node"], "left").select(
        "f", "first_id", F.coalesce("component", "f").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias(into))
    key = unused_column(docs, "f")
    ids = named.join(least, "component").select(F.col("f").alias(key), into, *([F.col("component").alias(group)] if group else []))
    return docs.join(ids, docs[fingerprint].eqNullSafe(ids[key]), "left").drop(key)
