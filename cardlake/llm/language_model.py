"""Scoring texts with a deleted-interpolation language model of word pairs.

The probability of a word mixes how often it followed the word before it (the maximum-likelihood estimate) with its smoothed
overall frequency. How much the first counts depends on how often the earlier word, the context, was seen: contexts fall
into buckets by frequency, and expectation-maximisation finds each bucket's weight on blocks of training documents whose
own counts have been deleted from the totals.

The counts grow with the corpus, so no task and no broadcast holds them all. Documents are gathered into blocks of about two
million tokens. A block asks for the total of each distinct word and pair it holds, once, however often it occurs: the keys are
dealt to shards by hash, each shard adds up the counts of all blocks and answers every block in the order it asked, and
the block scores its documents. A very frequent word thus costs one number per block.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from cardlake.llm.tables import settle

#: What is added to each word's count in the smoothed overall frequency.
ADDED = 0.1
BLOCK_TOKENS, SHARD_KEYS = 1 << 21, 1 << 21
#: The share of training texts, one in so many, on which the weights are learned.
DEVELOPMENT = 20
SCORED, TRAINING, DEVELOPING = 0, 1, 2
#: Context frequencies fall into buckets by powers of two.
BUCKETS = 40
#: Ratios of the two estimates are kept to an eighth of an octave, from 2^-40 to 2^40; the lowest step stands for zero.
STEPS, LARGEST = 8, 40
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Stands for the end of a text, and so for the context of its first word; no word holds white space.
END = b"\n"


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, the lowest byte of each first, then the next ones: small numbers take little room."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Block:
    """Documents of one role with their words numbered in order of appearance."""

    def __init__(self):
        self.ids, self.sizes, self.tokens = [], [], []
        self.numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)

    def add(self, doc_id, text: bytes) -> None:
        words = text.translate(LOWER).split()
        words.append(END)
        self.ids.append(doc_id)
        self.sizes.append(len(words))
        self.tokens.extend(map(self.numbers.__getitem__, words))

    def row(self, number: int, role: int, kind: pa.DataType) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers)).view(np.int64)
        ids = pa.ListArray.from_arrays(pa.array([0, len(self.ids)], pa.int32()), pa.array(self.ids, kind))
        packed = [pa.array([_pack(np.array(x, np.int32))]) for x in (self.sizes, self.tokens)]
        numbers = [pa.array([x]) for x in (number, role, len(self.tokens))]
        return pa.record_batch([*numbers, ids, *packed, pa.array([hashes.tobytes()])], names=BLOCK_FIELDS)


BLOCK_FIELDS = ["block", "role", "n", "ids", "sizes", "tokens", "words"]


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks numbered by partition and place in it, so that equal documents in two partitions stay apart."""
    numbers = itertools.count(TaskContext.get().partitionId() << 32)
    blocks: dict[int, _Block] = defaultdict(_Block)
    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for doc_id, text, role in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            blocks[role].add(doc_id, text.as_buffer().to_pybytes() if text.is_valid else b"")
            if len(blocks[role].tokens) >= BLOCK_TOKENS:
                yield blocks.pop(role).row(next(numbers), role, kind)
    for role, block in blocks.items():
        yield block.row(next(numbers), role, kind)


class _Counted:
    """A block's tokens with the distinct words and pairs among them, each with its key and its count in the block."""

    def __init__(self, tokens: np.ndarray, words: np.ndarray, shards: int):
        self.tokens, words = tokens, words.view(np.uint64)
        self.before = np.r_[tokens[-1:], tokens[:-1]].astype(np.int64)  # a text's first word follows the end of another text
        pairs, self.pair, times = np.unique(self.before * len(words) + tokens, return_inverse=True, return_counts=True)
        first, second = words[pairs // len(words)], words[pairs % len(words)]
        mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.n_words = len(words)
        self.keys = np.r_[words, mixed ^ (mixed >> np.uint64(32))]
        self.own = np.r_[np.bincount(tokens, minlength=len(words)), times]
        shard = (self.keys % np.uint64(shards)).astype(np.int32)
        self.order = np.argsort(shard, kind="stable")
        self.bounds = np.searchsorted(shard[self.order], np.arange(shards + 1))


def _ask(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """For each block and shard the keys that the block needs, words before pairs, with the counts it adds to training."""
    for batch in batches:
        for block, role, tokens, words in zip(*(batch.column(k) for k in ("block", "role", "tokens", "words"))):
            counted = _Counted(_unpack(tokens.as_py(), np.int32), np.frombuffer(words.as_py(), np.int64), shards)
            for shard, (start, end) in enumerate(itertools.pairwise(counted.bounds.tolist())):
                chosen = counted.order[start:end]
                own = counted.own[chosen] if role.as_py() else np.zeros(len(chosen), np.int64)
                row = (shard, block.as_py(), int(np.searchsorted(chosen, counted.n_words)), counted.keys[chosen].tobytes(), _pack(own.astype(np.int32)))
                yield pa.RecordBatch.from_pylist([dict(zip(ASKED.names, row))], ASKED)


ASKED = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("n_words", pa.int64()), ("keys", pa.binary()), ("own", pa.binary())])


def _answer(asked: pa.Table) -> pa.Table:
    """The training totals of each block's keys in one shard; the first row also has the number of distinct trained words."""
    own = [_unpack(x, np.int32) for x in asked.column("own").to_pylist()]
    distinct, at = np.unique(np.frombuffer(b"".join(asked.column("keys").to_pylist()), np.uint64), return_inverse=True)
    totals = np.bincount(at, np.concatenate(own), len(distinct)).astype(np.int64)
    ends = np.cumsum([0, *map(len, own)])
    is_word = np.zeros(len(distinct), bool)
    for start, n in zip(ends, asked.column("n_words").to_pylist()):
        is_word[at[start : start + n]] = True
    answers = pa.array([_pack(totals[at[start:end]]) for start, end in itertools.pairwise(ends)], pa.binary())
    vocabulary = [int((is_word & (totals > 0)).sum()), *[0] * (len(own) - 1)]
    return pa.table([asked.column("block"), asked.column("shard"), pa.array(vocabulary, pa.int64()), answers], names=["block", "shard", "vocabulary", "totals"])


class _Estimates:
    """Both estimates for every token of a block, from the answers of all shards."""

    def __init__(self, block: pa.Table, answers: pa.Table, shards: int, trained: int, vocabulary: int, deleted: bool):
        counted = _Counted(_unpack(block["tokens"][0].as_py(), np.int32), np.frombuffer(block["words"][0].as_py(), np.int64), shards)
        parts = {s: _unpack(t, np.int64) for s, t in zip(answers["shard"].to_pylist(), answers["totals"].to_pylist())}
        totals = np.zeros(len(counted.keys), np.int64)
        totals[counted.order] = np.concatenate([parts[s] for s in range(shards)])
        if deleted:
            totals -= counted.own
            trained -= len(counted.tokens)
        self.count = totals[counted.tokens]
        context = totals[counted.before]
        self.overall = (self.count + ADDED) / (trained + ADDED * (vocabulary + 1))
        self.following = totals[counted.n_words + counted.pair] / np.maximum(context, 1)
        self.bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0).clip(0, BUCKETS - 1)


def _total_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard the training totals of the keys that the block needs, in shared storage."""
    asked = blocks.select("block", "role", "tokens", "words").mapInArrow(
        lambda batches: _ask(batches, shards), "shard int, block long, n_words long, keys binary, own binary"
    )
    answers = asked.groupBy("shard").applyInArrow(_answer, "block long, shard int, vocabulary long, totals binary")
    return settle(answers, "language-model")


def learn_weights(ratios: np.ndarray, steps: int = 200) -> np.ndarray:
    """Each bucket's weight of the pair estimate, by expectation-maximisation.

    ratios: for each bucket, how many held-out tokens had each quantised ratio of the pair estimate to the overall one.
    """
    value = np.r_[0.0, 2.0 ** ((np.arange(1, ratios.shape[1]) - LARGEST * STEPS) / STEPS)]
    weight = np.full(len(ratios), 0.5)
    for _ in range(steps):
        share = weight[:, None] * value / (weight[:, None] * value + 1 - weight[:, None])
        weight = (ratios * share).sum(axis=1) / np.maximum(ratios.sum(axis=1), 1)
        weight = weight.clip(1e-9, 0.999)
    weight[0] = 0.0
    return weight


def score_texts(docs: DataFrame, doc_id: str, text: str, held_out: Column) -> DataFrame:
    """Each row's doc_id, n_tokens, n_known, train_tokens, base_score and score, learned from rows not ``held_out``.

    Words are lower-cased (A-Z) and split at ASCII white space, and every text, also an empty or null one, ends with a
    token for its end. base_score is the log10 probability by overall frequencies alone, score that of the mixture.
    Without training rows every word is unknown, and both scores are 0.
    """
    developing = F.pmod(F.xxhash64(text), F.lit(DEVELOPMENT)) == 0
    role = F.when(held_out, SCORED).when(developing, DEVELOPING).otherwise(TRAINING).cast("int").alias("role")
    id_type = docs.schema[doc_id].dataType
    kinds = [LongType(), LongType(), LongType(), ArrayType(id_type), *[BinaryType()] * 3]
    schema = StructType([StructField(n, t) for n, t in zip(BLOCK_FIELDS, kinds)])
    blocks = settle(docs.select(doc_id, F.col(text).cast("binary"), role).mapInArrow(_make_blocks, schema), "language-model")

    size = blocks.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("role") != SCORED, F.col("n"))).alias("trained")).first()
    shards, trained = 1 + (size["n"] or 0) // SHARD_KEYS, size["trained"] or 0
    answers = _total_counts(blocks, shards)
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0

    def ratios(block: pa.Table, replies: pa.Table) -> pa.Table:
        e = _Estimates(block, replies, shards, trained, vocabulary, deleted=True)
        with np.errstate(divide="ignore"):
            step = np.rint(np.log2(e.following / e.overall).clip(-LARGEST, LARGEST) * STEPS).astype(np.int64) + LARGEST * STEPS
        cells, n = np.unique(e.bucket * (2 * LARGEST * STEPS + 1) + step, return_counts=True)
        return pa.table([pa.array(cells), pa.array(n)], names=["cell", "n"])

    held = blocks.filter(F.col("role") == DEVELOPING)
    known = held.groupBy("block").cogroup(answers.join(held.select("block"), "block", "left_semi").groupBy("block"))
    table = np.zeros((BUCKETS, 2 * LARGEST * STEPS + 1))
    for cell in known.applyInArrow(ratios, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table.flat[cell["cell"]] = cell["n"]
    weights = learn_weights(table)

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        e = _Estimates(block, replies, shards, trained, vocabulary, deleted=False)
        mixed = weights[e.bucket] * e.following + (1 - weights[e.bucket]) * e.overall
        ids, sizes = block.column("ids").chunk(0).values, _unpack(block["sizes"][0].as_py(), np.int32)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((e.count > 0).astype(np.int64), np.log10(e.overall), np.log10(mixed))]
        total = pa.array(np.full(len(sizes), trained))
        return pa.table([ids, pa.array(sizes.astype(np.int64)), pa.array(sums[0]), total, *map(pa.array, sums[1:])], names=SCORES)

    fields = [id_type, LongType(), LongType(), LongType(), DoubleType(), DoubleType()]
    schema = StructType([StructField(n, t) for n, t in zip(SCORES, fields)])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


SCORES = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
