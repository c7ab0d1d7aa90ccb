"""Exactly-once sinks for micro-batches.

Spark replays a micro-batch after a failure with the same batch id, so every
sink here makes its write a pure function of (batch id, batch rows):

* ``upsert_keyed`` keeps a keyed table as the changed rows of each batch, and
  readers take the latest row of each key. Every ``MERGE_EVERY`` batches the
  latest rows are written together to a new folder, from which readers then
  start. No write ever touches what an earlier batch stored, and readers pass
  over folders that a stopped write left unfinished.
* ``write_batch_partition`` stores a batch's rows under ``batch_id=<id>``; a
  replay replaces that partition instead of appending twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources import files

BATCH_COLUMN = "batch_id"
CHANGES, MERGED = "changes", "merged"
#: Readers go through the changes of so many batches at most, besides one merged table.
MERGE_EVERY = 20


def upsert_keyed(batch: DataFrame, root: str, keys: Sequence[str], batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Replace the rows of ``batch``'s keys in the keyed table at ``root``.

    The batch must hold at most one row per key (an update-mode aggregate
    does). Keys compare null-safely.
    """
    write_batch_partition(batch, os.path.join(root, CHANGES), batch_id)
    if (batch_id + 1) % merge_every == 0:
        latest = read_keyed(batch.sparkSession, root, keys, merged_before=batch_id)
        write_batch_partition(latest, os.path.join(root, MERGED), batch_id)


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str], merged_before: int | None = None) -> DataFrame:
    """The latest row of each key. ``merged_before`` leaves out merged tables from that batch on."""
    merged = [b for b in _finished(spark, root, MERGED) if merged_before is None or b < merged_before]
    start = max(merged, default=-1)
    changes = [b for b in _finished(spark, root, CHANGES) if b > start]
    parts = [(MERGED, start)] * bool(merged) + [(CHANGES, b) for b in changes]
    if not parts:
        raise FileNotFoundError(f"no finished batch under {root}")
    by_folder = {kind: [_folder(root, kind, b) for k, b in parts if k == kind] for kind, _ in parts}
    rows = None
    for kind, paths in by_folder.items():
        part = spark.read.option("basePath", os.path.join(root, kind)).parquet(*paths)
        rows = part if rows is None else rows.unionByName(part)
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), BATCH_COLUMN).alias("latest"))
    return latest.select("latest.*")


def _folder(root: str, kind: str, batch_id: int) -> str:
    return os.path.join(root, kind, f"{BATCH_COLUMN}={batch_id}")


def _finished(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Ids of the batches whose write was completed."""
    ids = map(int, files.list_partition_values(spark, os.path.join(root, kind), BATCH_COLUMN))
    return sorted(b for b in ids if files.is_complete(spark, _folder(root, kind, b)))


def write_batch_partition(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store a micro-batch's rows as partition ``batch_id`` (replaced on replay)."""
    files.write_partition_folder(batch, root, BATCH_COLUMN, batch_id)


def read_batches(spark, root: str) -> DataFrame:
    return spark.read.parquet(root).drop(BATCH_COLUMN)
