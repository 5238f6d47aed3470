"""How document filters interact: what each one removes at each place in each order of application.

Every document has a set of filters that it fails. The sets are counted per part of
the corpus, and all orders are then worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, too repetitive, too many capitals, markup-like symbols."""
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(hashed: DataFrame, texts: DataFrame, id: str, hash: str, text: str) -> DataFrame:
    """The (id, hash) rows of ``texts`` whose text also stands under a smaller id.

    ``hashed`` holds id and hash of the same rows without the texts: only texts
    whose hash occurs again are compared, each with the first of its copies.
    """
    again = hashed.groupBy(hash).agg(F.count("*").alias("n")).where("n > 1")
    suspects = hashed.select(id, hash).join(again, hash, "left_semi")
    alike = texts.select(id, hash, text).join(suspects, [id, hash], "left_semi")
    first = alike.groupBy(F.col(hash).alias("h"), F.col(text).alias("t")).agg(F.min(id).alias("first"))
    earlier = (F.col(hash) == F.col("h")) & (F.col(text) == F.col("t")) & (F.col(id) > F.col("first"))
    return alike.join(first, earlier, "left_semi").select(id, hash)


def failure_counts(
    docs: DataFrame,
    failures: dict[str, Column],
    part: Column,
    marks: dict[str, DataFrame],
    copies: str = "E",
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents ``n`` of each ``part`` by the filters they fail, whose letters stand in ``failed``.

    ``failures`` has a letter and a condition for each filter on a single row; filter ``copies`` fails texts that
    also stand under a smaller id. Each of ``marks`` is a table of ids, and the column of its name counts the
    documents in it. A null condition counts as passed and a null text as empty; a text without an id is no copy,
    and nothing is a copy of it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(text, F.lit(""))
    keyed = [F.col(id).alias("id"), F.xxhash64(body).alias("hash")]
    bits = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures.values())), F.lit(0))
    measured = docs.select(*keyed, part.alias("part"), bits.alias("bits")).checkpoint()
    found = later_copies(measured, docs.select(*keyed, body.alias("text")), "id", "hash", "text")
    # The ids that fail as copies join those that fail otherwise, and all bits of an id make one set.
    failing = measured.select("id", "hash", "bits").union(found.select("id", "hash", F.lit(1 << len(failures))))
    sets = failing.groupBy("id", "hash").agg(F.bit_or("bits")).toDF("set_id", "set_hash", "set")
    rows = measured.join(sets, F.col("id").eqNullSafe(F.col("set_id")) & (F.col("hash") == F.col("set_hash")))
    letters = [F.when(F.col("set").bitwiseAND(1 << bit) != 0, name).otherwise("") for bit, name in enumerate([*failures, copies])]
    rows = rows.select("id", "part", F.concat(*letters).alias("failed"))
    for name, ids in marks.items():
        rows = rows.join(ids.select(F.col(id).alias("id"), F.lit(1).alias(name)).distinct(), "id", "left")
    return rows.groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.count(name).alias(name) for name in marks])


def audit_orders(counts: DataFrame, names: str, marks: list[str]) -> DataFrame:
    """For every order of the filters ``names`` and each step in it: what is kept, removed and was removed before.

    ``counts`` comes from :func:`failure_counts`. ``redundant`` documents fail the step's filter but are gone
    already, ``unique_fails`` fail no other one. ``shapley`` is what the filter removes, summed over all orders.
    Each of ``marks`` becomes the number of removed documents with that mark.
    """
    orders = ["".join(order) for order in permutations(names)]
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("failed", own)
    caught = F.expr("translate(failed, left(filter_order, step - 1), '') <> failed")

    def total(condition: Column, of: Column) -> Column:
        return F.sum(F.when(condition, of).otherwise(0)).cast("bigint")

    n = F.col("n")
    # Of the filters that a document fails, each comes first in equally many orders.
    share = (n * len(orders) / F.length("failed")).cast("bigint")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~caught, n).alias("kept"),
        total(fails & ~caught, n).alias("removed"),
        total(fails & caught, n).alias("redundant"),
        total(F.col("failed") == own, n).alias("unique_fails"),
        *[total(fails & ~caught, F.col(mark)).alias(mark) for mark in marks],
        total(fails, share).alias("shapley"),
    )
