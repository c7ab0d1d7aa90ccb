"""Hard negatives for anchors among vectors, with exact integer scores by the method of the Four Russians.

An anchor's positives are the rows of its label that score highest with it. Its hard negatives for a positive are the rows of
other labels that score almost as high, from a given share of the positive's score up to all of it.

A score is the inner product of two vectors of whole numbers. The anchor's components are taken eight at a time, and the
sums of all 256 subsets of each eight are computed once. A candidate is stored as bit planes: for each binary digit of its
components, one byte for each eight of them. That byte picks its subset's sum, and the sums of one plane are doubled and
added to those of the next. So a score takes one look-up for each byte instead of eight multiplications.

Anchors and candidates meet in blocks of bounded size, so no task or broadcast holds all of either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import settle

#: Rows in a block of anchors and of candidates, and candidates scored at once.
ANCHORS, CANDIDATES, AT_ONCE = 128, 1 << 14, 1 << 11
#: Scores stay below this, so that they can be sorted together with a row's place in its block.
HIGHEST = 1 << 48
GROUP = 8


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Rows of whole numbers as planes x groups x rows of bytes; the first plane holds the signs (two's complement)."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % GROUP)))
    digits = 1 + max(int(max(values.max(initial=0), ~values.min(initial=0))).bit_length(), 1)
    planes = [np.packbits((values >> d) & 1 == 1, axis=1).T for d in reversed(range(digits))]
    return np.ascontiguousarray(np.stack(planes))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte, the sum of the components that the byte marks: groups x 256 x anchors."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    groups = anchors.T.reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), np.int64)
    for i in reversed(range(GROUP)):  # the first component has the highest bit
        sums = np.concatenate([sums, sums + groups[:, i : i + 1]], axis=1)
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """All scores, anchors x candidates. Groups that one side lacks count as zeros."""
    highest = int(np.abs(sums).max(axis=1).sum(axis=0).max(initial=0)) << len(planes)
    if highest >= HIGHEST:
        raise ValueError("vector components are too large for exact scores")
    sums = sums.astype(np.int32) if highest < 1 << 31 else sums
    scores = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for start in range(0, len(scores), AT_ONCE):
        part = scores[start : start + AT_ONCE]
        for n, plane in enumerate(planes[:, :, start : start + AT_ONCE]):
            part += part
            for table, picked in zip(sums, plane):
                part += table[picked]
            if n == 0:
                np.negative(part, out=part)
    return scores.T.astype(np.int64)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A list column without nulls as a matrix, shorter lists filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((rows, int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _pack(batches: Iterator[pa.RecordBatch], scale: int, most: int, planes: bool) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, vector, wanted) as blocks of at most ``most`` rows, sorted by label and id."""
    for batch in batches:
        for start in range(0, len(batch), most):
            part = batch.slice(start, most)
            ids, labels = (part.column(i).to_numpy() for i in (0, 1))
            scaled = np.floor(scale * _matrix(part.column(2), len(part)))
            if np.abs(scaled).max(initial=0) >= HIGHEST:
                raise ValueError("vector components are too large for exact scores")
            order = np.lexsort((ids, labels))
            values = scaled.astype(np.int64)[order]
            wanted = part.column(3).take(pa.array(order))
            stored = bit_planes(values) if planes else values
            block = [ids[order].tobytes(), labels[order].tobytes(), stored.tobytes(), list(stored.shape), wanted.to_pylist()]
            yield pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, block))], BLOCK)


INTEGERS = pa.list_(pa.int64())
BLOCK = pa.schema({"ids": pa.binary(), "labels": pa.binary(), "vectors": pa.binary(), "shape": INTEGERS, "wanted": pa.list_(INTEGERS)})


def _blocks(rows: DataFrame, scale: int, most: int, planes: bool) -> DataFrame:
    return rows.mapInArrow(lambda batches: _pack(batches, scale, most, planes), "ids binary, labels binary, vectors binary, shape array<long>, wanted array<array<long>>")


def _lowest(keys: np.ndarray, most: int) -> np.ndarray:
    return np.sort(np.partition(keys, most, axis=1)[:, :most], axis=1) if keys.shape[1] > most else np.sort(keys, axis=1)


def _meet(batches: Iterator[pa.RecordBatch], positives: int, negatives: int, band: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The best rows of a candidate block for each anchor of an anchor block.

    Where the anchors don't come with scores that are wanted, these are the rows of the same label. Where they do, they are
    rows of other labels, for each wanted score the best ones up to it. Ties go to the smaller id.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids, labels, a_ids, a_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
        planes = np.frombuffer(row["vectors"], np.uint8).reshape(row["shape"])
        sums = subset_sums(np.frombuffer(row["a_vectors"], np.int64).reshape(row["a_shape"]))
        found = []
        for label in np.unique(a_labels):
            own = np.flatnonzero(a_labels == label)
            same = labels == label
            search = row["a_wanted"][own[0]] is not None
            picked = np.flatnonzero(~same if search else same)
            picked = picked[np.argsort(ids[picked])]
            scores = inner_products(sums[:, :, own], planes[:, :, picked])
            keys = -scores * CANDIDATES + np.arange(len(picked))  # ascending: highest score first, then smallest id
            if not search:
                keys = _lowest(keys, positives + 1)
                found += [(a_ids[a], 0, ids[picked[k % CANDIDATES]], -(k // CANDIDATES)) for a, k in zip(own, keys)]
                continue
            keys.sort(axis=1)
            for a, k in zip(own, keys):
                for wanted in row["a_wanted"][a]:
                    first = np.searchsorted(k, -wanted * CANDIDATES)
                    near = k[first : first + negatives]
                    near = near[band[1] * -(near // CANDIDATES) >= band[0] * wanted]
                    found.append((a_ids[a], wanted, ids[picked[near % CANDIDATES]], -(near // CANDIDATES)))
        if found:
            sizes = [len(f[2]) for f in found]
            anchor, wanted = (np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in (0, 1))
            other, score = (np.concatenate([f[i] for f in found]) for i in (2, 3))
            kept = anchor != other
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (anchor, wanted, other, score)], ["anchor_id", "wanted", "other_id", "score"])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Callable[[Column], Column], id: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 5, scale: int = 256, band: tuple[int, int] = (80, 100),
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within the band, ranked from 1.

    ``is_anchor`` tells from an id whether its row is an anchor. Components are multiplied by ``scale`` and rounded down. A negative scores at
    least band[0] / band[1] of the positive's score and at most all of it. Rows with a null id, label or vector, or with a
    component that is null or not finite, take no part. Of rows with the same id, one does (the smallest by label and
    vector). Vectors of different lengths are compared as if filled up with zeros.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = settle(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "hard-negatives")
    cells = max(1, -(-rows.count() // CANDIDATES))
    nothing = F.lit(None).cast("array<long>").alias("wanted")
    candidates = _blocks(rows.select("id", "label", "vector", nothing).repartition(cells), scale, CANDIDATES, planes=True)
    candidates = settle(candidates.withColumn("cell", F.spark_partition_id()), "hard-negatives")
    anchors = rows.filter(is_anchor(F.col("id")))

    def best(anchor_rows: DataFrame, most: int) -> DataFrame:
        blocks = _blocks(anchor_rows.select("id", "label", "vector", "wanted").repartition(cells), scale, ANCHORS, planes=False)
        blocks = blocks.select(*[F.col(c).alias(f"a_{c}") for c in blocks.columns], F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
        met = candidates.drop("wanted").join(blocks, "cell").mapInArrow(
            lambda batches: _meet(batches, positives, negatives, band), "anchor_id long, wanted long, other_id long, score long"
        )
        ranked = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "other_id")
        return met.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most)

    near = settle(best(anchors.withColumn("wanted", nothing), positives), "hard-negatives")
    near = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    far = best(anchors.join(wanted, "id"), negatives).withColumnRenamed("wanted", "positive_score")
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
