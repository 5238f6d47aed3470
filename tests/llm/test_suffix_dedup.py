"""Repeated byte strings against brute force. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from stillwater.llm.suffix_dedup import add_kept_bytes, find_repeated_strings

KIND = "doc_id bigint, text string, found int, row_key string"  # the last two clash with names in the operator


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)

    def some(count: int) -> str:
        return "".join(pick.choices("abcdeé \n", k=count))

    parts = [some(60) for _ in range(6)]
    out = ["".join(pick.choice(parts)[pick.randrange(20) : pick.randrange(30, 60)] if pick.random() < 0.5 else some(pick.randrange(40)) for _ in range(pick.randrange(8))) for _ in range(80)]
    # One passage in very many surroundings, so that its strings are dealt one by one.
    out += [some(25) + parts[0] + some(25) for _ in range(500)]
    return [*out, None, "", "a" * 100, "a" * 19, "xy" * 60, out[3], out[3], "line of text ab\n" * 12]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], KIND).repartition(5)


def _kept(texts, length, keep_first):
    places = defaultdict(list)
    bodies = [(t or "").encode() for t in texts]
    for i, body in enumerate(bodies):
        for k in range(len(body) - length + 1):
            places[body[k : k + length]].append((i, k))
    covered = [bytearray(len(body)) for body in bodies]
    for found in places.values():
        if len(found) > 1:
            for i, k in found[keep_first:]:
                covered[i][k : k + length] = b"\1" * length
    out = {}
    for i, (body, marks) in enumerate(zip(bodies, covered, strict=True)):
        spans = [x for x in bytes(marks).split(b"\0") if x]
        out[i] = (len(body), sum(marks), len(spans), bytes(b for b, c in zip(body, marks, strict=True) if not c))
    return out


@pytest.mark.parametrize("length, keep_first, common, size", [(20, False, 4000, 700_000), (20, True, 20, 3_000), (9, True, 4000, 500), (40, False, 20, 900)])
def test_strings_that_start_elsewhere_go(docs, texts, length, keep_first, common, size):
    found = find_repeated_strings(docs, length=length, keep_first=keep_first, order="doc_id", common_anchor=common, index_bytes=size)
    rows = add_kept_bytes(found).collect()
    assert found.columns == [*docs.columns, "repeats"]
    assert {r.doc_id: (r.kept.n_bytes, r.kept.n_removed, r.kept.n_spans, bytes(r.kept.body)) for r in rows} == _kept(texts, length, keep_first)


def test_repeated_rows_repeat_each_other(spark):
    rows = spark.createDataFrame([(1, "0123456789" * 2, 0, "")] * 2 + [(None, None, None, None)], KIND)
    kept = add_kept_bytes(find_repeated_strings(rows, length=16, keep_first=False)).collect()
    assert sorted(r.kept.n_removed for r in kept) == [0, 20, 20]


def test_no_rows(spark):
    assert add_kept_bytes(find_repeated_strings(spark.createDataFrame([], KIND))).count() == 0


def test_short_strings_are_refused(docs):
    with pytest.raises(ValueError, match="fewer than 8"):
        find_repeated_strings(docs, length=7)
