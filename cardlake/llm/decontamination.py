"""Finding passages of benchmark items in training documents with an FM-index per shard of documents.

Every run of 13 consecutive words of an item is a phrase to look for; an item with fewer words is one phrase. Each shard,
a batch of documents, gets an index of its own: the Burrows-Wheeler transform of its words, kept in a wavelet tree that counts how
often a word occurs before any position. Backward search narrows the range of matching suffixes word by word, for all phrases at once,
and every tenth suffix position is stored so that matches can be located. The words that matches cover are merged.

Before it is indexed, a shard is cut down to what could match: words that no phrase uses, and neighbours that no phrase
has side by side, end a stretch, and stretches shorter than the shortest phrase are left out. That loses no match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASE_WORDS = 13
#: Benchmark items whose phrases are searched together; more items are searched in further blocks.
ITEMS_PER_BLOCK = 20_000
#: One in so many suffix positions is stored.
SAMPLED = 10
#: Documents are indexed together up to about this many bytes.
SHARD_BYTES = 1 << 25
#: A-Z become a-z; digits, letters and everything beyond ASCII make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WaveletTree:
    """Counts of symbols before any position of a sequence of integers below ``symbols``."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (sequence >> bit) & 1
            before = np.r_[0, np.cumsum(ones)].astype(np.int32)
            self.levels.append((bit, before, len(ones) - int(before[-1])))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start, end = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start, end = (np.where(one, zeros + before[i], i - before[i]) for i in (start, end))
        return end - start

    def symbol_at(self, position: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = before[position + 1] > before[position]
            symbol |= one.astype(symbol.dtype) << bit
            position = np.where(one, zeros + before[position], position - before[position])
        return symbol


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(sequence), 1
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Backward search over a sequence of integers from 1; 0 ends it."""

    def __init__(self, sequence: np.ndarray):
        text = np.r_[sequence, 0].astype(np.int64)
        order = suffix_array(text)
        self.size, symbols = len(text), int(text.max()) + 1
        self.tree = WaveletTree(text[order - 1], symbols)
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.symbols = symbols
        self.sampled = order % SAMPLED == 0
        self.stored = order[self.sampled]
        self.before = np.r_[0, np.cumsum(self.sampled)]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; phrases are rows, filled up at the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((k < lengths) & (low < high))
            word = phrases[active, k]
            known = word < self.symbols
            high[active[~known]] = low[active[~known]]
            active, word = active[known], word[known]
            low[active], high[active] = (self.smaller[word] + self.tree.rank(word, side[active]) for side in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back through the text until a stored position."""
        at, steps, open_ = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_ := open_[~self.sampled[at[open_]]]):
            word = self.tree.symbol_at(at[open_])
            at[open_] = self.smaller[word] + self.tree.rank(word, at[open_])
            steps[open_] += 1
        return self.stored[self.before[at]] + steps


class Phrases:
    """The phrases of a block of benchmark items, with words numbered from 2; 1 stands for a break."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.items: list[str] = sorted({i for i, _ in items})
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        number = {item: i for i, item in enumerate(self.items)}
        for item, text in items:
            words = [self.words.setdefault(w, len(self.words) + 2) for w in words_of(text)]
            for i in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
                owners[tuple(words[i : i + PHRASE_WORDS])].add(number[item])
        self.owners = [np.array(sorted(o)) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.ones((len(owners), PHRASE_WORDS), np.int64)
        for row, phrase in zip(self.table, owners):
            row[: len(phrase)] = phrase
        pairs = (self.table[:, :-1] << 32) | self.table[:, 1:]
        self.pairs = np.unique(pairs[(self.table[:, 1:] > 1)])

    def candidates(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of a shard that could hold a phrase, with a break after each, and where each word came from.

        first: where the documents start, which no stretch crosses.
        """
        used = numbers > 1
        pair = np.flatnonzero(used[:-1] & used[1:])
        keys = (numbers[pair] << 32) | numbers[pair + 1]
        at = np.searchsorted(self.pairs, keys)
        joined = np.zeros(len(numbers), bool)  # to the word before
        if len(self.pairs):
            joined[pair[self.pairs[np.minimum(at, len(self.pairs) - 1)] == keys] + 1] = True
        joined[first] = False
        starts = np.flatnonzero(used & ~joined)
        ends = np.flatnonzero(used & ~np.r_[joined[1:], False]) + 1
        long_enough = ends - starts >= self.lengths.min()
        starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
        offsets = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) - np.repeat(offsets - starts, sizes)
        text = numbers[np.minimum(source, len(numbers) - 1)]
        text[offsets + sizes - 1] = 1
        return text, source

    def search(self, shard: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each document of the shard with a match: its number, the words that matches cover and the items they are from."""
        sizes = np.array([len(words) for words in shard], np.int64)
        numbers = np.fromiter((n for words in shard for n in map(self.words.get, words, repeat(1))), np.int64, sizes.sum())
        if not len(numbers) or not len(self.lengths):
            return
        first = np.cumsum(sizes) - sizes
        text, source = self.candidates(numbers, first[sizes > 0])
        if not len(text):
            return
        index = FmIndex(text)
        low, high = index.search(self.table, self.lengths)
        times = high - low
        phrase = np.repeat(np.arange(len(times)), times)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
        start = source[index.locate(rows)]
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + self.lengths[phrase], -1)
        covered = np.cumsum(change[:-1]) > 0
        document = np.searchsorted(first, start, side="right") - 1
        items = defaultdict(set)
        for d, p in np.unique(np.stack([document, phrase], axis=1), axis=0).tolist():
            items[d].update(self.items[i] for i in self.owners[p])
        for d, names in items.items():
            yield d, np.flatnonzero(covered[first[d] : first[d] + sizes[d]]), names


def benchmark_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text") -> list[Phrases]:
    """The phrases of all items in blocks of bounded size, read one after another. Items without id or words are left out."""
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).dropna().toLocalIterator()
    blocks = []
    while block := [(r[0], bytes(r[1])) for r in islice(rows, ITEMS_PER_BLOCK)]:
        blocks.append(Phrases(block))
    return blocks


MATCH = "struct<n_words:long,words:array<int>,items:array<string>>"


def _search_column(spark, phrases: Phrases, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(phrases)

    def search(texts: pa.Array) -> pa.Array:
        found = []
        shard, size = [], 0

        def index_shard() -> None:
            matches = {d: {"words": w.tolist(), "items": sorted(i)} for d, w, i in shared.value.search(shard)}
            found.extend({"n_words": len(w), "words": [], "items": []} | matches.get(d, {}) for d, w in enumerate(shard))
            shard.clear()

        for t in texts.cast(pa.binary()):
            data = t.as_buffer() if t.is_valid else b""
            shard.append(words_of(bytes(data)))
            size += len(data)
            if size > SHARD_BYTES:
                index_shard()
                size = 0
        index_shard()
        kind = pa.struct([("n_words", pa.int64()), ("words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        return pa.array(found, kind)

    return F.arrow_udf(search, MATCH)(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "matches") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, the positions of words inside matches, and the items matched.

    Null and empty texts have no words and no matches. Items with equal passages are all named.
    """
    blocks = benchmark_blocks(benchmark) or [Phrases([])]
    found = [_search_column(docs.sparkSession, b, F.col(text)) for b in blocks]
    if len(found) == 1:
        return docs.withColumn(into, found[0])
    each = docs.withColumn(into, F.array(*found))
    words, items = (F.array_sort(F.array_distinct(F.flatten(F.col(f"{into}.{k}")))) for k in ("words", "items"))
    return each.withColumn(into, F.struct(F.col(into)[0]["n_words"].alias("n_words"), words.alias("words"), items.alias("items")))


def is_contaminated(matches: Column) -> Column:
    """Whether matches cover a twentieth of the document's words or more."""
    hit = F.size(matches["words"])
    return (hit > 0) & (20 * hit >= matches["n_words"])


def removal_spans(text: str, words: list[int]) -> list[tuple[int, int]]:
    """Character ranges of the runs of neighbouring matched words, merged, for cutting them out of ``text``."""
    spans: list[tuple[int, int]] = []
    matched, last = set(words), -2
    for i, m in enumerate(WORD.finditer(text)):
        if i in matched:
            start = spans.pop()[0] if last == i - 1 else m.start()
            spans.append((start, m.end()))
            last = i
    return spans
