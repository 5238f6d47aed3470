"""Quality rules: text statistics as Spark expressions and a decision list learned from labels.

The list holds conjunctions of thresholds on the statistics. Sequential covering
grows a rule on one part of the labelled rows, prunes it on the rest, removes the
rows that it covers and goes on. The result is one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
REPEAT_WORDS = 8
STATISTICS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_marks n_capitals".split()
# What rules compare, mostly relative, so that they judge short and long texts alike.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines": "cast(n_dup_lines as double)",
    "n_words": "cast(n_words as double)",
}


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among these ASCII ``characters``."""
    lost = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(lost[1:], lost[0]).cast("bigint")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that ``words`` holds twice or more, the first one included.

    The windows' hashes are sorted only if one of them repeats.
    """
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WORDS + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS)))

    def covered(placed: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(placed, at)["h"] == x["h"], F.lit(False))

        again = F.filter(placed, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(-REPEAT_WORDS).alias("last"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(REPEAT_WORDS), i - seen["last"])).alias("n")),
            lambda seen: seen["n"],
        )

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _bound(placed, covered)).otherwise(0)

    return F.when(F.size(words) >= REPEAT_WORDS, _bound(hashes, count)).otherwise(0)


def add_statistics(docs: DataFrame, into: str = "stats", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``into`` of the statistics; a null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = body
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    counted = _bound(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    found = {
        "word_chars": F.char_length(body) - _count_of(body, BLANKS),
        "n_symbols": _count_of(body, SYMBOLS),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_marks": _count_of(body, "!?"),
        "n_capitals": F.octet_length(F.regexp_replace(body, "[^A-Z]+", "")),
    }
    first = docs.withColumn(into, counted)
    found |= {name: F.col(into)[name] for name in ("n_words", "n_repeat_words")}
    return first.withColumn(into, F.struct(*[found[name].cast("bigint").alias(name) for name in STATISTICS]))


def base_failed(stats: str = "stats") -> Column:
    """Too few words, or too many of them in repeated windows."""
    words = F.col(f"{stats}.n_words")
    return (words < 20) | (100 * F.col(f"{stats}.n_repeat_words") > 30 * words)


@dataclass(frozen=True)
class Test:
    """The measure is at least the threshold (``above``) or less than it."""

    measure: str
    above: bool
    threshold: float


def measures(stats: str) -> dict[str, Column]:
    """The measures as expressions over the struct column ``stats``."""
    out = {}
    for name, formula in MEASURES.items():
        for field in STATISTICS:
            formula = formula.replace(field, f"{stats}.{field}")
        out[name] = F.expr(formula)
    return out


def _tests(rows: list[Row], thresholds: int) -> dict[Test, int]:
    """Every test with the set of rows that pass it, as the bits of a number."""
    out = {}
    everyone = (1 << len(rows)) - 1
    for name in MEASURES:
        order = sorted(range(len(rows)), key=lambda i: rows[i][name])
        values = [rows[i][name] for i in order]
        cuts = {values[k * len(values) // thresholds] for k in range(1, thresholds)}
        below, at = 0, 0
        for cut in sorted(cuts - {values[0]}):
            while values[at] < cut:
                below |= 1 << order[at]
                at += 1
            out[Test(name, True, cut)], out[Test(name, False, cut)] = everyone & ~below, below
    return out


def learn_rejections(rows: list[Row], label: str, thresholds: int = 64, least_precision: float = 0.9) -> list[tuple[Test, ...]]:
    """Rules for rows whose ``label`` is 0, in order; each is a conjunction of tests.

    Two thirds of the rows grow a rule by the test that gains most information, one
    test after the other. The rest prune it from its end. Learning ends with the
    first rule that is wrong too often on the pruning rows or finds none there.
    """
    if not rows:
        return []
    passed = _tests(rows, thresholds)
    bad = sum(1 << i for i, row in enumerate(rows) if row[label] == 0)
    prune = sum(1 << i for i in range(2, len(rows), 3))
    left = (1 << len(rows)) - 1
    rules: list[tuple[Test, ...]] = []

    def counts(covered: int) -> tuple[int, int]:
        return (covered & bad).bit_count(), (covered & ~bad).bit_count()

    while (left & bad & ~prune).bit_count() > 1:
        rule: list[Test] = []
        covered = left & ~prune
        while True:
            hits, misses = counts(covered)
            if not misses:
                break
            now, best, best_gain = log2(hits / (hits + misses)), None, 1e-9
            for test, rows_passed in passed.items():
                h, m = counts(covered & rows_passed)
                if h and (gain := h * (log2(h / (h + m)) - now)) > best_gain:
                    best, best_gain = test, gain
            if best is None:
                break
            rule.append(best)
            covered &= passed[best]

        def covered_by(tests: list[Test], among: int) -> int:
            for test in tests:
                among &= passed[test]
            return among

        def worth(tests: list[Test]) -> float:
            h, m = counts(covered_by(tests, left & prune))
            return (h - m) / (h + m) if h + m else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        hits, misses = counts(covered_by(rule, left & prune))
        if not rule or not hits or hits < least_precision * (hits + misses):
            break
        rules.append(tuple(rule))
        left &= ~covered_by(rule, left)
    return rules


def verdict(rules: list[tuple[Test, ...]], stats: str = "stats") -> Column:
    """The decision list as one expression: false for the first rule that applies, else true."""
    values = measures(stats)
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for test in rule:
            value = values[test.measure]
            holds = holds & (value >= test.threshold if test.above else value < test.threshold)
        out = out.when(holds, F.lit(False))
    return out.otherwise(F.lit(True))


def labelled_measures(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = 6000, doc_id: str = "doc_id", text: str = "text"
) -> list[Row]:
    """Measures and labels of at most ``rows`` labelled documents that pass the base rules, chosen by a hash of their id."""
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(doc_id, label)
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id, label).limit(rows)
    found = add_statistics(docs.select(doc_id, text).join(F.broadcast(chosen), doc_id), "stats", text).where(~base_failed())
    found = found.orderBy(F.xxhash64(doc_id, text), label)
    return found.select(*[value.alias(name) for name, value in measures("stats").items()], label).collect()
