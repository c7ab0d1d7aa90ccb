"""Removing repeated rows of a large table with one shuffle, in pieces that fit in memory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of stored, compressed input for each piece. A piece is held in memory while its repeats are looked for.
PIECE_BYTES = 16 << 20
#: Estimates above this stand for a size that Spark doesn't know, as that of rows made in the program.
UNKNOWN_BYTES = 1 << 56


def pieces(df: DataFrame, piece_bytes: int = PIECE_BYTES) -> int:
    """How many pieces to cut ``df`` into, by Spark's estimate of its size, so that more rows make more pieces, not larger ones."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    size = int(str(size))
    return 1 if size > UNKNOWN_BYTES else max(1, -(-size // piece_bytes))


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition, and more partitions than the session's setting if it needs them."""
    usual, needed = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), pieces(df)
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


def distinct_rows(df: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows of ``df``, left in partitions by ``keys``, so that a join or grouping by these needs no second shuffle.

    Equal rows have equal keys, so they meet whatever columns are given. All rows of a key go to one task: take an
    id, or the keys of the join that follows.
    """
    return gather(df, *keys).distinct()


def row_key(columns: Iterable[str]) -> Column:
    """A 64-bit hash of a row's ``columns``. With the id it tells equal rows from others, without the columns that nobody needs.

    Hashing skips NULLs, so where they stand is hashed too: a value in another column makes another row.
    """
    values = [F.col(c) for c in columns]
    return F.xxhash64(*values, *[v.isNull() for v in values]).alias("row_key")
