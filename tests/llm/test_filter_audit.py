"""The audit of filter orders against applying the filters one after the other. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from stillwater.llm.filter_audit import audit_orders, failure_counts, text_failures

KIND = "doc_id bigint, text string, lang string, hash int, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    pick = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(60):
        text = " ".join(pick.choices(words[: pick.choice([60, 400])], k=pick.choice([120, 199, 200, 260])))
        text = text.replace("w1", "W1") if pick.random() < 0.3 else text
        out.append(text + "\t#1" * (pick.random() < 0.3))
    return [*out, out[1], out[1], out[2], "", None, " ", "É" * 10 + "A", "a\x1cb $"]


def test_every_order_matches_filtering_step_by_step(spark):
    texts = _texts()
    rows = [(i, text, ("en", "de", None, "")[i % 4], 1, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[1], "en", 1, 1), (None, None, "xx", 1, 1)], KIND).repartition(3)
    good, toxic = set(range(0, 70, 3)), set(range(0, 70, 5))
    marks = {name: spark.createDataFrame([(i,) for i in [*ids, 0]], "doc_id bigint") for name, ids in (("good_lost", good), ("toxic_lost", toxic))}
    counts = failure_counts(docs, text_failures(F.coalesce("text", F.lit(""))), F.coalesce("lang", F.lit("")), marks)
    found = {(r.part, r.filter_order, r.step): r for r in audit_orders(counts, "ABCDE", list(marks)).collect()}

    failed, seen = {}, set()
    for i, text, lang in [(r[0], r[1] or "", r[2] or "") for r in rows] + [(None, texts[1], "en"), (-1, "", "xx")]:
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        fails["E"] = i is not None and i >= 0 and text in seen
        if i is not None and i >= 0:
            seen.add(text)
        failed[i, lang] = {name for name, f in fails.items() if f}
    parts = {lang for _, lang in failed}
    assert len(found) == len(parts) * 120 * 5
    for part in parts:
        own = {i: f for (i, lang), f in failed.items() if lang == part}
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = dict(own)
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left.items() if name in f]
                before = sum(name in f for f in own.values()) - len(gone)
                left = {i: f for i, f in left.items() if i not in gone}
                removed_by[name] += len(gone)
                row = found[part, order, step]
                assert (row.kept, row.removed, row.redundant) == (len(left), len(gone), before)
                assert row.unique_fails == sum(f == {name} for f in own.values())
                assert (row.good_lost, row.toxic_lost) == (len(good & set(gone)), len(toxic & set(gone)))
        assert all(r.shapley == removed_by[r.filter_order[r.step - 1]] for r in found.values() if r.part == part)


def test_no_rows(spark):
    docs = spark.createDataFrame([], KIND)
    counts = failure_counts(docs, text_failures(F.col("text")), F.col("lang"), {"lost": docs})
    assert audit_orders(counts, "ABCDE", ["lost"]).count() == 0
