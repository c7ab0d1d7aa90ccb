"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of one to three letters, most frequent first, with word boundaries as letters.
Each language has a profile learned from all labelled texts. A document gets the language whose profile is nearest by
out-of-place distance: for each of the document's own most frequent n-grams, how far its rank is from the rank in the
language's profile, or the full profile length where the language doesn't list it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a language's profile, and in a document's.
LANGUAGE_PROFILE = 400
DOCUMENT_PROFILE = 300
UNDETERMINED = "und"
#: Texts are counted together up to this many characters.
CHARACTERS_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point, 16 bits that stand for its lower-case letter, or 0 where it is no letter."""
    codes = np.zeros(0x110000, np.uint64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            codes[i] = (ord(c.lower()[0]) & 0xFFFF) or 1
    return codes


def _count_together(texts: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_codes()[points]
    group = np.repeat(groups.astype(np.uint64) << np.uint64(48), [len(t) + 2 for t in texts])
    used = letters > 0
    used[:-1] |= letters[1:] > 0  # the blank before a word, which belongs to the word's own text
    letters, group = np.r_[letters[used], np.zeros(2, np.uint64)], group[used]
    one, two, three = letters[:-2], letters[1:-1], letters[2:]
    pair = (one << np.uint64(16)) | two
    inner = two > 0
    grams = [
        (group | one)[one > 0],
        (group | (np.uint64(1) << np.uint64(47)) | pair)[(one > 0) | inner],
        (group | (pair << np.uint64(16)) | three)[inner & ((one > 0) | (three > 0))],
    ]
    keys = np.sort(np.concatenate(grams))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of about CHARACTERS_AT_ONCE characters, cut before a character that is no letter."""
    start = 0
    while len(text) - start > CHARACTERS_AT_ONCE:
        end = start + CHARACTERS_AT_ONCE
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def count_ngrams(texts: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, n-gram and count, sorted by both, over texts that each belong to a group below 65,536.

    One long text is counted in pieces, so that memory does not grow with it.
    """
    if len(texts) != 1 or len(texts[0]) <= CHARACTERS_AT_ONCE:
        return _count_together(texts, groups)
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for piece in pieces(texts[0]):
        _, more, n = _count_together([piece], groups)
        grams, place = np.unique(np.r_[grams, more], return_inverse=True)
        counts = np.bincount(place, np.r_[counts, n], len(grams)).astype(np.int64)
    return np.full(len(grams), groups[0], np.int64), grams, counts


def has_letter(text: Column) -> Column:
    """Whether the text has a letter of any script; false for null."""
    return F.arrow_udf(lambda texts: pa.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], pa.bool_()), "boolean")(text)


def slices(texts: list[str], most: int = 1 << 15) -> Iterator[slice]:
    """Runs of neighbouring texts with about CHARACTERS_AT_ONCE characters each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > CHARACTERS_AT_ONCE or i - start >= most):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = (batch.column(k).to_pylist() for k in (0, 1))
        for part in slices(texts):
            names, groups = np.unique(np.array(languages[part], object), return_inverse=True)
            group, gram, count = count_ngrams(texts[part], groups)
            yield pa.record_batch(
                [pa.array(names[group], pa.string()), pa.array(gram.astype(np.int64)), pa.array(count)],
                names=["language", "gram", "n"],
            )


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """One row per language and profile n-gram, with its rank from 0: learned from every row with text and language.

    N-grams of equal frequency rank by their code, so the profiles don't depend on how rows are dealt out.
    """
    rows = labelled.select(F.col(language).cast("string"), text).dropna()
    counts = rows.mapInArrow(_count_by_language, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= LANGUAGE_PROFILE)  # each task keeps its own best
    return ranked.select("language", "gram", (F.col("place") - 1).alias("rank"))


class LanguageIdentifier:
    """Predicts languages with collected profiles, which hold LANGUAGE_PROFILE rows a language at most."""

    def __init__(self, profiles: DataFrame):
        rows = profiles.collect()
        self.languages = sorted({r["language"] for r in rows})
        self.grams = np.unique(np.array([r["gram"] for r in rows], np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int32)
        columns = {name: i for i, name in enumerate(self.languages)}
        for r in rows:
            self.ranks[np.searchsorted(self.grams, np.uint64(r["gram"])), columns[r["language"]]] = r["rank"]

    def distances(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its number of profile n-grams and its mean out-of-place distance to each language, from 0 to 1."""
        doc, gram, count = count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((doc << 40) - count, kind="stable")
        doc, gram = doc[order], gram[order]
        rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
        kept = rank < DOCUMENT_PROFILE
        doc, gram, rank = doc[kept], gram[kept], rank[kept]
        at = np.searchsorted(self.grams, gram)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == gram
        theirs = self.ranks[np.where(known, at, len(self.grams))]
        apart = np.where(theirs < 0, LANGUAGE_PROFILE, np.abs(theirs - rank[:, None]))
        size = np.bincount(doc, minlength=len(texts))
        total = np.stack([np.bincount(doc, apart[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        return size, total / np.maximum(size, 1)[:, None] / LANGUAGE_PROFILE

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        size, far = self.distances(texts)
        best = far.argmin(axis=1)
        return [(self.languages[b], float(1 - far[i, b])) if size[i] else (UNDETERMINED, 0.0) for i, b in enumerate(best)]

    def column(self, text: Column) -> Column:
        """A struct of the predicted language and its score: 1 minus the mean distance, 1 for the very same order.

        A null text, or one without a letter, is "und" with score 0. Of languages equally near, the first by name wins.
        """

        def identify(texts: pa.Array) -> pa.Array:
            values = [t or "" for t in texts.to_pylist()]
            found = [p for part in slices(values) for p in self.predict(values[part])]
            names, scores = zip(*found) if found else ((), ())
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

        return F.arrow_udf(identify, "struct<language:string,score:double>")(text)
