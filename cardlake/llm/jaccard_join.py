"""Documents with nearly the same word n-grams, joined by parity sketches.

Two documents are linked when their sets of shingles, runs of a few words, have a Jaccard similarity of at least a given
share. Then their sizes are close, and few shingles belong to one of them only: at most ``d`` for all pairs of a size band.

A parity sketch is a row of bits. Each shingle flips one of them, so shingles that two sets share cancel out, and the bits in
which two sketches differ are at most as many as the shingles that only one set has. The sketch of a band is cut into
``d + 1`` words of 64 bits. As ``d`` differences can't reach all words, linked documents have at least one word in common, and a
join on the words finds them. Going round in a circle, there is even one such word from which on the first two words
differ in one bit at most, the first three in two, and so on. The words that follow tell most other pairs apart right there.

What remains forms clusters, in which the sets themselves are compared. Equal sets are merged first, and neither step emits
all pairs of a group: each member is linked to one member of every component that it touches. Clusters too large for one
task are cut into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.tables import settle
from cardlake.llm.words import word_numbers

#: A-Z become a-z, and ASCII white space becomes blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: Each size band ends at this multiple of its start, or a little later.
BAND = 1.5
#: Words of a sketch compared after the common one; hashes of text words kept by a task; shingles in one block of a cluster.
FOLLOWING, KNOWN_WORDS, BLOCK_SHINGLES = 3, 1 << 20, 1 << 21
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordHashes(dict):
    """The 64-bit hash of each word; it forgets all words once it knows many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, MIX[0]), (29, MIX[1]), (32, MIX[2])):
        values = (values ^ (values >> np.uint64(shift))) * factor
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, size: int, words: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; fewer words make one run, none an empty set."""
    hashes = word_numbers(text or b"", WORD_BYTES, words, np.uint64)
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - size + 1)
    total = np.full(runs, min(size, len(hashes)), np.uint64)
    for i in range(min(size, len(hashes))):
        total = _mixed(total + hashes[i : i + runs])
    return np.unique(total)


def size_bands(least: int, whole: int) -> Iterator[tuple[int, int, int]]:
    """First and last size of each band, and how many shingles two linked sets may not share when the smaller one is in it.

    Sets are linked when ``whole * intersection >= least * union``. Sets smaller than the first band are linked to equal ones only.
    """
    start = -(-least // (whole - least))
    while True:
        last = int(start * max(BAND, whole / least))
        yield start, last, last * (whole - least) // least
        start = last + 1


def parity_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """The sketch of so many 64-bit words: each bit tells whether an odd number of shingles falls on it."""
    bits = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def band_sketches(shingles: np.ndarray, least: int, whole: int) -> list[tuple[int, np.ndarray]]:
    """The set's sketch for its size band, and for the band below if a smaller set there may be linked to it."""
    bands = takewhile(lambda band: band[0] <= len(shingles), size_bands(least, whole))
    return [(start, parity_sketch(shingles, apart + 1)) for start, last, apart in bands if whole * last >= least * len(shingles)]


def _sketch_texts(batches: Iterator[pa.RecordBatch], size: int, least: int, whole: int) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for text in batch.column(2):
            shingles = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else None, size, words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh128_digest(shingles.tobytes()))
            sketches.append([{"band": band, "words": found.view(np.int64)} for band, found in band_sketches(shingles, least, whole)])
        kinds = pa.list_(pa.struct({"band": pa.int64(), "words": pa.list_(pa.int64())}))
        columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n", "digest", "sketches"])


def _key_words(sets: DataFrame) -> DataFrame:
    """A row for each word of each sketch: a key made from its band, place and bits, and the words that follow it in the circle."""
    words = sets.select("id", "n", F.explode("sketches").alias("s")).select("id", "n", "s.*")
    placed = words.select("id", "n", "band", "words", F.posexplode("words").alias("place", "word"))
    after = [F.when(F.size("words") > i, F.get("words", (F.col("place") + i) % F.size("words"))).otherwise(0).alias(f"after{i}") for i in range(1, FOLLOWING + 1)]
    return placed.select(F.xxhash64("band", "place", "word").alias("key"), "id", "n", *after)


def spanning_links(size: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join ``size`` members just as all pairs that are near each other would, at most one for each merger.

    ``near(i)`` tells for each member whether it is near member i. Members of the first one's component need no search
    of their own, as every other member is compared with all.
    """
    component = np.arange(size)
    links = []
    first = near(0)
    first[0] = True
    for i in [0, *np.flatnonzero(~first)]:
        close = np.flatnonzero((first if i == 0 else near(i)) & (component != component[i]))
        joined, at = np.unique(component[close], return_index=True)
        links += [(i, j) for j in close[at]]
        component[np.isin(component, joined)] = component[i]
    return links


def _link_keys(batches: Iterator[pa.RecordBatch], least: int, whole: int) -> Iterator[pa.RecordBatch]:
    """Links among sets with the same key whose sizes and following words allow it; the rows come sorted by key."""
    held = None
    for batch in _with_end(batches):
        if batch is not None:
            table = pa.table(batch)
            held = table if held is None else pa.concat_tables([held, table])
        if held is None or not len(held):
            continue
        keys = held.column("key").to_numpy()
        whole_groups = np.searchsorted(keys, keys[-1]) if batch is not None else len(keys)  # the last group may go on
        part, held, keys = held.slice(0, whole_groups).combine_chunks(), held.slice(whole_groups), keys[:whole_groups]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        sizes = np.diff(np.r_[starts, len(keys)])
        ids, n = part.column("id").to_numpy(), part.column("n").to_numpy()
        after = [part.column(f"after{i}").to_numpy().view(np.uint64) for i in range(1, FOLLOWING + 1)]

        def may_link(a, b):
            may, apart = whole * np.minimum(n[a], n[b]) >= least * np.maximum(n[a], n[b]), 0
            for i, word in enumerate(after):
                apart = apart + np.bitwise_count(word[a] ^ word[b])
                may = may & (apart <= i + 1)
            return may

        pairs = starts[sizes == 2]
        pairs = pairs[may_link(pairs, pairs + 1)]
        links = [np.stack([pairs, pairs + 1], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            group = slice(start, start + size)
            found = spanning_links(size, lambda i: may_link(start + i, group))
            links.append(start + np.array(found, np.int64).reshape(-1, 2))
        a, b = ids[np.concatenate(links)].T
        linked = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(linked[:, 0]), pa.array(linked[:, 1])], ["a", "b"])


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def link_sets(sets: list[np.ndarray], least: int, whole: int) -> list[tuple[int, int]]:
    """Spanning links among sets of hashes by their exact similarity."""
    sizes = np.array([len(s) for s in sets])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(numbers, kind="stable")
    owners, starts = np.repeat(np.arange(len(sets)), sizes)[order], np.searchsorted(numbers[order], np.arange(len(values) + 1))
    ends = np.cumsum(sizes)

    def near(i: int) -> np.ndarray:
        shared = np.zeros(len(sets), np.int64)
        own = numbers[ends[i] - sizes[i] : ends[i]]
        for part in range(0, len(own), 1024):
            shared += np.bincount(np.concatenate([owners[starts[v] : starts[v + 1]] for v in own[part : part + 1024]]), minlength=len(sets))
        return whole * shared >= least * (sizes + sizes[i] - shared)

    return spanning_links(len(sets), near)


def _link_clusters(batches: Iterator[pa.RecordBatch], size: int, least: int, whole: int) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks of a cluster; the rows come sorted by them."""
    words = WordHashes()
    rows = (row for batch in batches for row in zip(*(batch.column(c) for c in range(4))))
    for _, group in groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
        ids, sets = [], []
        for _, _, i, text in group:
            ids.append(i.as_py())
            sets.append(shingle_set(text.as_buffer().to_pybytes(), size, words))
        links = np.array(ids, np.int64)[np.array(link_sets(sets, least, whole), np.int64).reshape(-1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


SKETCHED = "doc_id long, text_hash long, n long, digest binary, sketches array<struct<band: long, words: array<long>>>"


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members of clusters with the part of the cluster that each is compared in: all of it, or several pairs of its blocks."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod("id", "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or other <> block")
    return placed.withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, least: int = 90, whole: int = 100
) -> DataFrame:
    """Each row's doc_id, n_shingles, the size of its set, and component_id, the smallest id that links reach from it, itself included.

    Two rows are linked when ``whole * intersection >= least * union``. Ids are whole numbers. Texts without words, null ones included, have
    an empty set and are linked with nothing. Repeated rows each come back. Null ids never name a component while another id can.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    rows = settle(texts.mapInArrow(lambda batches: _sketch_texts(batches, words_per_shingle, least, whole), SKETCHED), "jaccard-join")
    one = [F.first(c).alias(c) for c in ("n", "sketches")]
    sets = rows.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "text_hash")).alias("source"), *one)
    sets = settle(sets.withColumn("id", F.monotonically_increasing_id()), "jaccard-join")

    keyed = _key_words(sets).repartition("key").sortWithinPartitions("key")
    clusters = connected_components(keyed.mapInArrow(lambda batches: _link_keys(batches, least, whole), "a long, b long"), "jaccard-join")
    members = sets.join(clusters, sets["id"] == clusters["node"]).select(F.col("component").alias("cluster"), "id", "n", "source")
    placed = _in_blocks(members)
    same_row = texts["doc_id"].eqNullSafe(placed["source.doc_id"]) & (texts["text_hash"] == placed["source.text_hash"])
    compared = texts.join(placed, same_row).select("cluster", "part", "id", "text")
    compared = compared.repartition("cluster", "part").sortWithinPartitions("cluster", "part")
    links = compared.mapInArrow(lambda batches: _link_clusters(batches, words_per_shingle, least, whole), "a long, b long")

    parts = connected_components(links, "jaccard-join")
    named = sets.join(parts, sets["id"] == parts["node"]).select("digest", "smallest", "component")
    ids = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(ids, "component").select("digest", "component_id")
    alone = sets.join(parts, sets["id"] == parts["node"], "left_anti").select("digest", F.col("smallest").alias("component_id"))
    found = rows.join(named.union(alone), "digest", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
