"""Quality rules learned as an ordered list of threshold conditions, in DataFrame operations throughout.

Text statistics are computed with built-in functions. From labelled documents, sequential covering learns one rule after another:
a rule grows by the condition that gains most, is pruned on a third of the labels kept apart for this, and the documents it
covers are set aside before the next rule. The result is a chain of conditions that reads like hand-written rules and
runs as one Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import settle

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

#: Ratios that the rules may test, from the statistics of a document with at least one word.
FEATURES = {
    "words": "n_words",
    "letters_per_word": "word_chars / nullif(n_words, 0)",
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "marks_per_word": "n_marks / nullif(n_words, 0)",
    "capital_share": "n_capitals / nullif(word_chars, 0)",
    "repeated_lines": "n_dup_lines",
    "repeated_share": "n_repeat_words / nullif(n_words, 0)",
    "distinct_share": "n_distinct_words / nullif(n_words, 0)",
}
#: Thresholds tried for each feature, at even shares of the labelled documents.
THRESHOLDS = 24
MOST_RULES, MOST_CONDITIONS = 8, 3
#: A rule is kept if at least this share of what it covers in the labels kept apart is of low quality.
LEAST_PRECISION = 0.9


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and word, symbol and repetition counts of each whole text; zeros for a null one.

    n_repeat_words counts the words inside windows of five words that occur more than once in the text. Windows are compared by
    64-bit hashes; only texts in which some hash repeats go on to have their windows sorted.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    counted = docs.select(
        *keep,
        (F.length(whole) - _count(whole, WHITE)).cast("long").alias("word_chars"),
        _count(whole, SYMBOLS).cast("long").alias("n_symbols"),
        _count(whole, "!?").cast("long").alias("n_marks"),
        _count(whole, CAPITALS).cast("long").alias("n_capitals"),
        lines.alias("lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.when(
        F.size("hashes") >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
            lambda i: F.xxhash64(*(F.element_at("hashes", i + k) for k in range(WINDOW))),
        ),
    )
    windowed = counted.select(
        *keep, "word_chars", "n_symbols", "n_marks", "n_capitals",
        F.size("hashes").cast("long").alias("n_words"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn("placed", F.when(repeats, placed)).drop("windows")

    def is_repeated(p: Column, k: Column) -> Column:
        same_before = (k > 0) & (F.get("placed", k - 1)["w"] == p["w"])
        return same_before | F.coalesce(F.get("placed", k + 1)["w"] == p["w"], F.lit(False))

    starts = F.array_sort(F.transform(F.filter("placed", is_repeated), lambda p: p["i"]))
    started = ordered.withColumn("starts", starts).drop("placed")
    covered = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW))))
    total = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return started.withColumn("n_repeat_words", total).drop("starts")


@dataclass(frozen=True)
class Condition:
    """A feature at or below a threshold, or above it; ``step`` numbers the threshold among those of the feature."""

    feature: str
    above: bool
    threshold: float
    step: int

    def on_statistics(self) -> str:
        return f"coalesce({FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D, false)"

    def on_steps(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.step}"


Rule = tuple[Condition, ...]


def rule_text(rule: Rule) -> str:
    """The rule as a SQL condition on text statistics."""
    return " and ".join(c.on_statistics() for c in rule)


def _covers(rule: Rule) -> str:
    return " and ".join(c.on_steps() for c in rule) or "true"


def _gain(before: tuple[float, float], after: tuple[float, float]) -> float:
    """Information gained about the low-quality documents (first of each pair) that stay covered."""
    if not after[0]:
        return 0.0
    return after[0] * (math.log2(after[0] / sum(after)) - math.log2(before[0] / sum(before)))


def _histograms(rows: DataFrame) -> list[tuple[str, int, int, int]]:
    """Low- and high-quality documents by feature and by how many of its thresholds lie below the value."""
    steps = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("step")) for f in FEATURES)))
    counts = rows.select("low", "high", steps.alias("at")).groupBy("at.feature", "at.step")
    return [tuple(r) for r in counts.agg(F.sum("low"), F.sum("high")).collect()]


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, float]:
    """The condition with the highest gain over ``rows``, and the share of low quality among what it covers."""
    histogram = _histograms(rows)
    best, most, pure = None, 0.0, 0.0
    for name in thresholds:
        steps = [(s, low, high) for f, s, low, high in histogram if f == name]
        total = (sum(x[1] for x in steps), sum(x[2] for x in steps))
        if not total[0]:
            return None, 0.0
        for i, threshold in enumerate(thresholds[name]):
            above = (sum(x[1] for x in steps if x[0] > i), sum(x[2] for x in steps if x[0] > i))
            for is_above, covered in ((True, above), (False, (total[0] - above[0], total[1] - above[1]))):
                if (gain := _gain(total, covered)) > most:
                    best, most, pure = Condition(name, is_above, threshold, i), gain, covered[0] / sum(covered)
    return best, pure


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The beginning of ``rule`` that separates best on labels kept apart, and its precision there."""
    sums = [F.sum(F.when(F.expr(_covers(rule[:n])), F.expr(v))).alias(f"{k}{n}") for n in range(1, len(rule) + 1) for k, v in (("low", "low"), ("all", "low + high"))]
    counts = rows.agg(*sums).first()
    worth = [((counts[f"low{n}"] or 0) / max(counts[f"all{n}"] or 0, 1), n) for n in range(1, len(rule) + 1)]
    precision = max(p for p, _ in worth)
    return rule[: next(n for p, n in worth if p == precision)], precision


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for low quality, most telling first, from statistics with a column ``quality`` (0 or 1).

    Rows without words or label are left out. No rules come from labels of one kind only.
    """
    numbers = sorted({n for n in labelled.columns if n.startswith("n_") or n == "word_chars"})
    apart = F.pmod(F.xxhash64(*numbers), F.lit(3)) == 0
    rows = labelled.filter("n_words > 0 and quality in (0, 1)")
    rows = rows.select(*numbers, (1 - F.col("quality")).cast("int").alias("low"), apart.alias("apart"))
    shares = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    low = F.expr("low = 1")
    cuts = rows.agg(
        *(F.percentile_approx(F.expr(f"double({e})"), shares).alias(f) for f, e in FEATURES.items()),
        *(F.percentile_approx(F.when(low, F.expr(f"double({e})")), shares).alias(f"low_{f}") for f, e in FEATURES.items()),
    ).first()
    thresholds = {f: sorted({*(cuts[f] or ()), *(cuts[f"low_{f}"] or ())}) for f in FEATURES}
    steps = [sum((F.expr(f"int({e} > {t!r}D)") for t in thresholds[f]), F.lit(0)).alias(f) for f, e in FEATURES.items()]
    cells = rows.select("low", "apart", *steps).groupBy("apart", *FEATURES).agg(F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("high"))
    left = settle(cells, "quality-rules")
    rules: list[Rule] = []
    for _ in range(MOST_RULES):
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS:
            condition, pure = _best_condition(left.filter("not apart").filter(_covers(rule)), thresholds)
            if condition is None:
                break
            rule = (*rule, condition)
            if pure == 1:
                break
        if not rule:
            break
        rule, precision = _pruned(rule, left.filter("apart"))
        if precision >= LEAST_PRECISION:
            rules.append(rule)
        left = left.filter(f"not ({_covers(rule)})")
    return rules


def decide(rules: list[Rule]) -> Column:
    """The number of the first rule, from 1, that finds a document of low quality; 0 if none does."""
    chain = F.when(F.lit(False), 0)
    for i, rule in enumerate(rules, 1):
        chain = chain.when(F.expr(rule_text(rule)), i)
    return chain.otherwise(0)
