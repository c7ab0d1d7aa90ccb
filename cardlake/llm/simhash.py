"""Near-duplicate documents by SimHash, found with ball hashing that meets in the middle.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its word shingles. Documents whose
fingerprints differ in three bits or fewer are linked, and linked documents form a component.

To find the links without comparing all pairs, two fingerprints meet at values between them. Of any three differing bits,
at least one lies in some 16-bit block; without that block at most two remain, and then both fingerprints are within one
bit, half the distance left, of a common value. So each fingerprint emits, for each of its four blocks, the other 48 bits
and their 48 one-bit variants. Fingerprints that share a variant are candidates, and only those within three bits are
linked. Equal fingerprints are merged first, and within a group of many near copies each fingerprint is linked to one
member of its cluster, so that neither exact nor near copies multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.tables import settle

SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
VARIANTS = 1 + 64 - BLOCK_BITS
#: Variants that one task emits, about.
VARIANTS_AT_ONCE = 1 << 21
#: The variants find every pair within so many bits.
MOST_BITS = 3
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles hashed at once, and the largest group of candidates compared row by row.
AT_ONCE, SMALL_GROUP = 1 << 16, 16


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: lower-cased A-Z, words between ASCII white space, repeated shingles counted."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(words_per_shingle))))
    total, ones = 0, np.zeros(64, np.int64)
    while len(h := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, AT_ONCE), repeat(SEED)), ">u8")):
        total += len(h)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash(text: Column, words_per_shingle: int = 3) -> Column:
    """The fingerprint as a 64-bit integer (its top bit is the sign); 0 for a text without words and for null."""

    def compute(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, words_per_shingle) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(compute, "long")(text)


def _emit_variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint with its BLOCKS x VARIANTS keys: which block is left out, and 48 bits with up to one flipped."""
    n = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS * VARIANTS - 1))).alias("n")
    turned = F.expr(f"shiftleft(fp, {BLOCK_BITS} * (n div {VARIANTS})) | shiftrightunsigned(fp, 64 - {BLOCK_BITS} * (n div {VARIANTS}))")
    kept = F.col("turned").bitwiseAND((1 << 48) - 1)
    flip = F.expr(f"if(n % {VARIANTS} = 0, 0L, shiftleft(1L, n % {VARIANTS} - 1))")
    block = F.expr(f"shiftleft(cast(n div {VARIANTS} as bigint), 48)")
    return prints.select("fp", n).select("fp", "n", turned.alias("turned")).select(kept.bitwiseXOR(flip).bitwiseOR(block).alias("key"), "fp")


def _spanning_links(key: int, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one candidate group just as all links within MOST_BITS would, one a member.

    The members share 48 bits up to one flipped bit each. Those with the same remaining 16 bits differ in two bits at
    most, so they form one class, which the set of its flips describes: 65,536 classes at most, however many members.
    """
    shift = np.uint64(BLOCK_BITS * (key >> 48))
    turned = prints if not shift else (prints << shift) | (prints >> (np.uint64(64) - shift))
    shared = np.uint64((1 << 48) - 1)
    flips = (turned & shared) ^ (np.uint64(key) & shared)
    flips[flips == 0] = np.uint64(1 << 63)
    classes, first, of = np.unique(turned >> np.uint64(48), return_index=True, return_inverse=True)
    yield prints, prints[first][of]
    sets = np.zeros(len(classes), np.uint64)
    np.bitwise_or.at(sets, of, flips)
    unflipped = sets >> np.uint64(63) > 0
    left = np.arange(len(classes))
    while len(left):
        reached, left = [left[0]], left[1:]
        for i in reached:
            apart, common = np.bitwise_count(classes[i] ^ classes[left]), (sets[i] & sets[left]) > 0
            near = (apart <= 1) | ((apart == 2) & (common | unflipped[i] | unflipped[left])) | ((apart == 3) & common)
            reached.extend(left[near])
            yield np.full(near.sum(), prints[first[i]]), prints[first[left[near]]]
            left = left[~near]


def _link_candidates(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints with the same key; the rows come sorted by key."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in _with_end(batches):
        if batch is not None:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last group may go on in the next batch
        else:
            whole = len(keys)
        k, p = keys[:whole], prints[:whole]
        keys, prints = keys[whole:], prints[whole:]
        starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]][: len(k)])
        sizes = np.diff(np.r_[starts, len(k)])
        links = []
        large = (sizes > SMALL_GROUP) & (most_bits == MOST_BITS)
        for lag in range(1, int(sizes[~large].max(initial=1))):
            same = np.flatnonzero(k[lag:] == k[:-lag])
            near = same[np.bitwise_count(p[same] ^ p[same + lag]) <= most_bits]
            links.append((p[near], p[near + lag]))
        for start, size in zip(starts[large], sizes[large]):
            links += _spanning_links(int(k[start]), p[start : start + size])
        if links:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[a != b], axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fp) that connect all pairs within ``most_bits``, 3 at most."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"fingerprints are linked within 0 to {MOST_BITS} bits")
    # a few bytes hold many fingerprints, and each becomes BLOCKS x VARIANTS rows
    spread = prints.select("fp").repartition(1 + prints.count() * BLOCKS * VARIANTS // VARIANTS_AT_ONCE, "fp")
    variants = _emit_variants(spread).repartition("key").sortWithinPartitions("key")
    return variants.mapInArrow(lambda batches: _link_candidates(batches, most_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, most_bits: int = MOST_BITS
) -> DataFrame:
    """Each row's id (doc_id), fingerprint, component_id, the smallest id that links reach from it, itself included, and component.

    Ids may be null or repeat, so different components can share a component_id; component, the smallest fingerprint in it, is unique.
    One row comes back for each row of ``docs``, repeated rows and ids too. Texts without words, null ones included,
    have fingerprint 0 and are linked like any other. Null ids never name a component while another id can.
    """
    prints = settle(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), words_per_shingle).alias("fp")), "simhash")
    classes = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")
    parts = connected_components(link_fingerprints(classes, most_bits), "simhash")
    linked = classes.join(parts, classes["fp"] == parts["node"]).select("fp", "least", "component")
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(smallest, "component").select("fp", "component", "component_id")
    groups = classes.join(named, "fp", "left").select(
        "fp", F.coalesce("component_id", "least").alias("component_id"), F.coalesce("component", "fp").alias("component")
    )
    return prints.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id", "component")
