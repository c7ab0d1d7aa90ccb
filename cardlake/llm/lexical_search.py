"""Ranked search for words in a corpus: an inverted index in shards, searched by Block-Max MaxScore.

Documents are ranked by whole-number BM25. ``build_index`` cuts the corpus into shards, batches of documents, and stores one row for
each shard and term: the documents with that term and how often it occurs there, in compressed blocks of 128. Beside each
block stand its impacts, the pairs of frequency and document length that no other pair in the block beats. They give the
block's highest possible score without decompression, whatever the average document length turns out to be.

A search goes through a shard's documents from left to right and keeps the best it has found. Terms whose highest scores
together can't beat the worst of these are not essential: no document is looked at for them alone. A document found by an
essential term is dropped as soon as the block maxima of the other terms can't lift it high enough, and only where they
can are those blocks decompressed. The best documents of all shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.decontamination import WORD_BYTES
from cardlake.llm.tables import settle
from cardlake.llm.words import word_numbers

#: Postings in a block; terms in a shard, about; queries searched together in a shard.
BLOCK, SHARD_TERMS, QUERIES = 128, 1 << 21, 500
#: Documents looked at in the first step of a search; each further step takes twice as many.
FIRST_STEP = 512
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1
INDEX = "shard long, term binary, documents long, occurrences long, blocks binary, impacts binary, postings binary"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Numbers(dict):
    """Gives each new key the next whole number."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 up in seven bits a byte, the last byte of each below 128, and how many bytes each takes."""
    widths = np.ones(len(values), np.int64)
    for i in range(1, 5):
        widths += values >= 1 << 7 * i
    starts = np.cumsum(widths) - widths
    out = np.zeros(int(widths.sum()), np.uint8)
    for i in range(5):
        at = widths > i
        out[starts[at] + i] = ((values[at] >> 7 * i) & 127) | np.where(widths[at] > i + 1, 128, 0)
    return out, widths


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(packed < 128)
    starts = np.r_[0, ends[:-1] + 1][: len(ends)]
    values = packed[starts].astype(np.int64) & 127
    for i in range(1, int((ends - starts).max(initial=0)) + 1):
        at = ends - starts >= i
        values[at] |= (packed[starts[at] + i].astype(np.int64) & 127) << 7 * i
    return values


def _slices(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """A binary array whose elements are the bytes of ``values`` from each first to the next."""
    offsets = np.r_[firsts, len(values)] * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(firsts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))])


def _index_shard(shard: int, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, names: list[bytes]) -> pa.RecordBatch:
    """One row for each term, and one for the documents themselves, whose term is empty.

    Documents are numbered in the order of their ids. A row's blocks are triples: the last document, and where the postings and the impacts end.
    """
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    keys = np.sort(terms.astype(np.int64) << 32 | np.repeat(place, lengths))
    ids, lengths = ids[order], lengths[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    times, term, doc = np.diff(np.r_[first, len(keys)]), keys[first] >> 32, keys[first] & 0xFFFFFFFF
    lists = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
    sizes = np.diff(np.r_[lists, len(term)])
    starts_block = (np.arange(len(term)) - np.repeat(lists, sizes)) % BLOCK == 0
    blocks, block = np.flatnonzero(starts_block), np.cumsum(starts_block) - 1
    first_block = block[lists]

    gaps = np.where(starts_block, doc, doc - np.r_[0, doc[:-1]])
    packed, widths = pack_numbers(np.stack([gaps, times], axis=1).ravel())
    posting_ends = np.cumsum(widths)[1::2]

    by_length = np.lexsort((-times, lengths[doc], block))
    ranked = (block << 32 | times)[by_length]
    best = by_length[np.r_[True, ranked[1:] > np.maximum.accumulate(ranked)[:-1]]]
    impacts = np.stack([lengths[doc[best]], times[best]], axis=1)
    impact_ends = np.searchsorted(block[best], np.arange(len(blocks)), side="right")

    last = np.r_[blocks[1:], len(term)] - 1
    list_bytes, list_impacts = np.r_[0, posting_ends][lists], np.r_[0, impact_ends][first_block]
    of = np.repeat(np.arange(len(lists)), np.diff(np.r_[first_block, len(blocks)]))
    triples = np.stack([doc[last], posting_ends[last] - list_bytes[of], impact_ends - list_impacts[of]], axis=1)
    rows = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(lists), shard)), pa.array([names[t] for t in term[lists]], pa.binary()), pa.array(sizes),
        pa.array(np.add.reduceat(times, lists)), _slices(triples.ravel(), 3 * first_block).cast(pa.binary()),
        _slices(impacts.ravel(), 2 * list_impacts).cast(pa.binary()), _slices(packed, list_bytes).cast(pa.binary()),
    ], COLUMNS)
    whole = [[shard], [b""], [len(ids)], [int(lengths.sum())], [ids.tobytes()], [lengths.tobytes()], [b""]]
    return pa.Table.from_batches([rows, pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(whole, rows.schema.types)], COLUMNS)]).combine_chunks().to_batches()[0]


COLUMNS = [column.split()[0] for column in INDEX.split(", ")]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, ids, lengths, terms, held, shard = Numbers(), [], [], [], 0, 0
    for batch in _with_end(batches):
        for part, i, text in zip(*(batch.column(c) for c in range(3))) if batch is not None else [(None,) * 3]:
            if text is not None:
                words = word_numbers(text.as_buffer().to_pybytes() if text.is_valid else b"", WORD_BYTES, names, np.int32)
                if len(words):
                    partition, held = part.as_py(), held + len(words)
                    ids.append(i.as_py() if i.is_valid else NO_ID)
                    lengths.append(len(words))
                    terms.append(words)
            if held and (held >= SHARD_TERMS or text is None):
                yield _index_shard(partition << 32 | shard, np.array(ids, np.int64), np.array(lengths, np.int64), np.concatenate(terms), list(names))
                names, ids, lengths, terms, held, shard = Numbers(), [], [], [], 0, shard + 1


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The corpus as an index, stored in shared storage. Ids are whole numbers; texts without terms, null ones included, are not in it."""
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return settle(rows.mapInArrow(_index, INDEX), "lexical-index")


def contribution(times: np.ndarray, lengths: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """What a term adds to a document's score before its weight: more for more occurrences and for shorter documents."""
    return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * lengths * documents // occurrences))


class TermList:
    """The postings of one term in one shard."""

    def __init__(self, row: dict, lengths: np.ndarray, totals: tuple[int, int]):
        self.last, self.ends, impact_ends = np.frombuffer(row["blocks"], np.int64).reshape(-1, 3).T
        self.packed, self.lengths, self.totals = np.frombuffer(row["postings"], np.uint8), lengths, totals
        length, times = np.frombuffer(row["impacts"], np.int64).reshape(-1, 2).T
        self.looked_up: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.highest = np.maximum.reduceat(contribution(times, length, *totals), np.r_[0, impact_ends[:-1]])

    def decompress(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and contributions in the blocks from ``first`` up to ``end``."""
        gaps, times = unpack_numbers(self.packed[self.ends[first - 1] if first else 0 : self.ends[end - 1]]).reshape(-1, 2).T
        sums = np.cumsum(gaps)
        before = np.r_[0, sums[BLOCK - 1 :: BLOCK]][: end - first]  # each block counts from 0
        docs = sums - np.repeat(before, BLOCK)[: len(sums)]
        return docs, contribution(times, self.lengths[docs], *self.totals)

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` up to ``high``, and contributions; kept for other queries, which go through the same steps."""
        if (low, high) not in self.looked_up:
            self.looked_up[low, high] = self._between(low, high)
        return self.looked_up[low, high]

    def _between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        first, end = np.searchsorted(self.last, low), min(np.searchsorted(self.last, high) + 1, len(self.last))
        if first >= end:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = self.decompress(first, end)
        used = slice(*np.searchsorted(docs, (low, high)))
        return docs[used], scores[used]

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """The highest contribution in the block that would hold each document."""
        return np.r_[self.highest, 0][np.searchsorted(self.last, docs)]

    def of(self, docs: np.ndarray) -> np.ndarray:
        """The contribution to each of some documents, in ascending order; only their blocks are decompressed."""
        out, block = np.zeros(len(docs), np.int64), np.searchsorted(self.last, docs)
        for b in np.unique(block[block < len(self.last)]):
            held, scores = self.decompress(b, b + 1)
            at = slice(*np.searchsorted(block, (b, b + 1)))
            place = np.searchsorted(held, docs[at])
            out[at] = np.where(held[place] == docs[at], scores[place], 0)
        return out


def search_shard(lists: list[tuple[int, TermList]], documents: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of a shard for weighted terms, and their scores; equal scores by ascending number."""
    lists = sorted(lists, key=lambda pair: pair[0] * int(pair[1].highest.max()))
    reach = np.cumsum([weight * int(term.highest.max()) for weight, term in lists])
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    low, step = 0, FIRST_STEP
    while low < documents and (essential := int(np.searchsorted(reach, least, side="right"))) < len(lists):
        high = min(low + step, documents)
        sums = np.zeros(high - low, np.int64)
        for weight, term in lists[essential:]:
            docs, added = term.between(low, high)
            sums[docs - low] += weight * added
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + low
        others = lists[:essential]
        bounds = np.array([weight * term.bounds(found) for weight, term in others]).reshape(len(others), len(found))
        for n in reversed(range(len(others) + 1)):
            near = sums + bounds[:n].sum(axis=0) > least
            sums, found, bounds = sums[near], found[near], bounds[:, near]
            if n and len(found):
                sums = sums + others[n - 1][0] * others[n - 1][1].of(found)
        best, scores = np.r_[best, found], np.r_[scores, sums]
        order = np.lexsort((best, -scores))[:most]
        best, scores = best[order], scores[order]
        least = int(scores[-1]) if len(scores) == most else 0
        low, step = high, 2 * step
    return best, scores


def _search(batches: Iterator[pa.RecordBatch], totals: tuple[int, int], most: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group, shard and term, so each shard begins with its documents."""
    rows = (row for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
    for _, group in groupby(rows, key=lambda row: (row["part"], row["shard"])):
        whole = next(group)
        ids, lengths = np.frombuffer(whole["blocks"], np.int64), np.frombuffer(whole["impacts"], np.int64)
        queries: dict[int, list] = {}
        for row in group:
            term = TermList(row, lengths, totals)
            for use in row["uses"]:
                queries.setdefault(use["query"], []).append((use["weight"], term))
        for query, lists in queries.items():
            best, scores = search_shard(lists, len(ids), most)
            found = ids[best]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), pa.array(found, mask=found == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])


def terms_of(text: Column) -> Column:
    """The terms of a text, repeats included, as UTF-8."""
    return F.transform(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)), lambda t: F.encode(t, "UTF-8"))


def search(index: DataFrame, queries: DataFrame, most: int = 10, id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` best documents with a score above 0 for each query: its id, rank from 1, doc_id and score.

    Repeated rows of ``queries`` are one query; different texts with the same id are searched apart. Queries without
    terms find nothing. Equal scores are ranked by ascending doc_id, null last.
    """
    asked = queries.select(F.col(id).alias("id"), F.col(text).alias("text")).distinct()
    asked = settle(asked.withColumn("query", F.monotonically_increasing_id()), "lexical-search")
    parts = max(1, -(-asked.count() // QUERIES))
    terms = asked.select("query", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("query", "term").count()
    totals = index.filter(F.col("term") == b"").agg(F.sum("documents"), F.sum("occurrences")).first()
    documents, occurrences = (int(n or 0) for n in totals)
    frequency = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))) * F.col("count")
    uses = terms.join(frequency, "term").withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
    uses = uses.groupBy("part", "term").agg(F.collect_list(F.struct("query", weight.alias("weight"))).alias("uses"))
    whole = index.sparkSession.range(parts).select(F.col("id").alias("part"), F.lit(b"").alias("term"), F.array().cast(uses.schema["uses"].dataType).alias("uses"))
    wanted = index.join(uses.unionByName(whole), "term").repartition("part", "shard").sortWithinPartitions("part", "shard", "term")
    found = wanted.mapInArrow(lambda batches: _search(batches, (documents, occurrences), most), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(asked, "query").select(F.col("id").alias(id), "rank", "doc_id", "score")
