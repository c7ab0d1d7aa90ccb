"""Toxicity scores from two class-conditional Kneser-Ney models.

Both models predict the letters of a word from those before it. They are estimated from labelled documents, one from the
toxic and one from the ordinary ones, with absolute discounting. What the discounts free goes to shorter contexts, whose
Kneser-Ney counts both classes share. So a rare expression, and one that neither class uses more than the other, gets
the same probability from both, and only letters typical of one class tell them apart.

A word's evidence is the difference of its log-likelihoods under the two models, divided by its length. A document
is judged by its strongest words, by the share of words with strong evidence and by the mean of all, because a few insults in
a long text make it toxic. The weights are fitted to the labels on documents left out of the n-gram counts, where evidence
is as strong as in new texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import settle

#: Letters in the longest n-gram, the last one being predicted; "_" stands for the start and end of a word.
ORDER = 5
DISCOUNT = 0.75
#: Log-likelihood ratio of a whole word from which its evidence is strong.
STRONG = 3.5
#: Parts of the labelled documents; each is judged by counts of the others when the weights are fitted.
FOLDS = 3
#: Labelled documents that the models are fitted on at most; of more, a share is taken by a hash of the text.
MOST_FITTED = 20_000
#: Word scores that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Columns of n-gram counts: ordinary and toxic for each fold.
COUNTS = [f"{c}_{fold}" for fold in range(FOLDS) for c in ("ordinary", "toxic")]
FEATURES = ("top", "second", "share", "mean")


def grams_of(word: str) -> list[str]:
    padded = "_" * (ORDER - 1) + word + "_"
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per n-gram, in how many words of each fold's ordinary and toxic documents it occurs; a document counts each word once."""
    for batch in batches:
        words = [Counter() for _ in COUNTS]
        for text, toxic, fold in zip(batch.column(0), *(batch.column(k).to_pylist() for k in (1, 2))):
            words[2 * fold + toxic].update(set(text.as_py().lower().split()))
        grams = [Counter() for _ in COUNTS]
        for counts, of_class in zip(grams, words):
            for word, n in of_class.items():
                for gram in grams_of(word):
                    counts[gram] += n
        names = list(set().union(*grams))
        yield pa.record_batch(
            [pa.array(names, pa.string()), *(pa.array([c[g] for g in names], pa.int64()) for c in grams)], names=["gram", *COUNTS]
        )


class SharedBackoff:
    """Kneser-Ney probabilities of a letter after a context, from the n-grams of both classes together."""

    def __init__(self, grams: list[str]):
        self.followed, self.kinds, self.total = Counter(), Counter(), Counter()
        longer = set(grams)
        for _ in range(ORDER - 1):
            shorter = Counter(g[1:] for g in longer)  # in how many longer n-grams each ends
            for g, n in shorter.items():
                self.followed[g] = n
                self.kinds[g[:-1]] += 1
                self.total[g[:-1]] += n
            longer = set(shorter)
        self.uniform = 1 / (1 + len(longer))

    def probability(self, gram: str) -> float:
        p = self.uniform
        for i in reversed(range(len(gram))):
            context = gram[i:-1]
            if total := self.total[context]:
                p = max(self.followed[gram[i:]] - DISCOUNT, 0) / total + DISCOUNT * self.kinds[context] / total * p
        return p


def log_ratios(counts: list[tuple[str, int, int]]) -> dict[str, float]:
    """For n-grams and for contexts, the log probability under the toxic model minus that under the ordinary one.

    The entry of a context holds for every letter that neither class has seen after it; without one the two are equal.
    """
    shared = SharedBackoff([g for g, *_ in counts])
    seen = [{g: n for g, *c in counts if (n := c[k])} for k in (0, 1)]
    total, kinds = (defaultdict(int), defaultdict(int)), (defaultdict(int), defaultdict(int))
    for k in (0, 1):
        for g, n in seen[k].items():
            total[k][g[:-1]] += n
            kinds[k][g[:-1]] += 1

    def freed(k: int, context: str) -> float:
        return DISCOUNT * kinds[k][context] / total[k][context] if context in total[k] else 1.0

    ratios = {h: math.log(freed(1, h) / freed(0, h)) for h in {*total[0], *total[1]}}
    for g in {*seen[0], *seen[1]}:
        h, p = g[:-1], shared.probability(g[1:])
        ordinary, toxic = ((max(seen[k].get(g, 0) - DISCOUNT, 0) / total[k][h] if h in total[k] else 0) + freed(k, h) * p for k in (0, 1))
        ratios[g] = math.log(toxic / ordinary)
    return ratios


class WordEvidence(dict):
    """The length-normalised evidence of words, worked out when first asked for."""

    def __init__(self, ratios: dict[str, float]):
        super().__init__()
        self.ratios, self.strong = ratios, set()

    def __missing__(self, word: str) -> float:
        get = self.ratios.get
        total = sum(r if (r := get(g)) is not None else get(g[:-1], 0.0) for g in grams_of(word))
        if total > STRONG:
            self.strong.add(word)
        self[word] = value = total / (len(word) + 1)
        return value

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """The strongest and second strongest word evidence, 0 at least, the log of 1 plus the percentage of words with strong
        evidence, and the mean over the text; zeros without words."""
        if len(self) > REMEMBERED:
            self.clear()
            self.strong.clear()
        words = (text or "").lower().split()
        if not words:
            return 0.0, 0.0, 0.0, 0.0
        values = list(map(self.__getitem__, words))
        strongest = max(values)
        second = max((v for v in values if v < strongest), default=0.0)
        share = math.log1p(100 * sum(map(self.strong.__contains__, words)) / len(words))
        return max(strongest, 0.0), max(second, 0.0), share, sum(values) / len(values)


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.c_[features, np.ones(len(features))]
    w, penalty = np.zeros(x.shape[1]), ridge * np.diag([1e-2] * features.shape[1] + [1e-4])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) / len(x) + penalty @ w
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + penalty + 1e-9 * np.eye(len(w)), gradient)
        w -= step / max(1.0, np.abs(step).max() / 10)
    return w


class ToxicityModel:
    """Fitted on documents with columns text and toxic (0 or 1); rows with a null in either are left out."""

    def __init__(self, labelled: DataFrame, most_fitted: int = MOST_FITTED):
        spark = labelled.sparkSession
        rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text is not null and toxic in (0, 1)")
        share = most_fitted / max(most_fitted, rows.count())
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
        rows = settle(rows.withColumn("fold", F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(FOLDS)).cast("int")), "toxicity")
        columns = ", ".join(f"{c} long" for c in COUNTS)
        grams = rows.mapInArrow(_count_grams, f"gram string, {columns}").groupBy("gram").agg(*(F.sum(c).alias(c) for c in COUNTS))
        counts = [tuple(r) for r in grams.toLocalIterator()]

        def share_ratios(left_out: int | None = None) -> Broadcast:
            used = [1 + k for k in range(len(COUNTS)) if k // 2 != left_out]
            sums = ((c[0], sum(c[k] for k in used[::2]), sum(c[k] for k in used[1::2])) for c in counts)
            return spark.sparkContext.broadcast(log_ratios([c for c in sums if c[1] or c[2]]) if counts else {})

        examples = []
        for fold in range(FOLDS):
            ratios = share_ratios(fold)
            examples += rows.filter(F.col("fold") == fold).select("toxic", self._features(F.col("text"), ratios).alias("f")).collect()
            ratios.unpersist()
        self.ratios = share_ratios()
        x = np.array([tuple(e["f"]) for e in examples]).reshape(-1, len(FEATURES))
        labels = np.array([e["toxic"] for e in examples], float)
        self.weights = fit_weights(x, labels).tolist() if len(set(labels)) == 2 else [0.0] * len(FEATURES) + [-5.0]

    def _features(self, text: Column, ratios: Broadcast) -> Column:
        known = {}

        def compute(texts: pa.Array) -> pa.Array:
            evidence = known.setdefault("words", WordEvidence(ratios.value))
            found = np.array([evidence.features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
            return pa.StructArray.from_arrays([pa.array(column) for column in found.T], list(FEATURES))

        return F.arrow_udf(compute, f"struct<{','.join(f'{name}:double' for name in FEATURES)}>")(text)

    def score(self, text: Column) -> Column:
        """How likely the text is labelled toxic, from 0 to 1; a null text counts as an empty one."""
        f = self._features(text, self.ratios)
        *weights, constant = self.weights
        return 1 / (1 + F.exp(-(sum(w * f[name] for w, name in zip(weights, FEATURES)) + constant)))
