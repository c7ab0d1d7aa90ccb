"""A stored version history per entity, one full history per merge date.

The history table lives at ``root`` partitioned by ``as_of``: the partition of
a date holds every version known after merging that date's snapshot. A merge
reads the newest partition before its date and writes its own date's
partition with dynamic overwrite, so re-running a merge recomputes the same
partition from the same base and changes nothing, and earlier histories stay
available for audit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.snapshots import merge_history, start_history
from cardlake.sources import files

VERSION_COLUMN = "as_of"


def start(snapshot: DataFrame, valid_from: _dt.date) -> DataFrame:
    return start_history(snapshot, valid_from)


def store(history: DataFrame, root: str, as_of: _dt.date) -> None:
    files.write_date_partition(history, root, as_of, VERSION_COLUMN)


def load(spark: SparkSession, root: str, as_of: _dt.date) -> DataFrame:
    return files.read_date_partition(spark, root, as_of, VERSION_COLUMN)


def merge_into(spark: SparkSession, root: str, snapshot: DataFrame, as_of: _dt.date, key: str = "id") -> None:
    """Merge ``snapshot`` (taken on ``as_of``) into the newest stored history before that date."""
    earlier = [d for d in files.list_date_partitions(spark, root) if d < as_of]
    if not earlier:
        store(start(snapshot, as_of), root, as_of)
        return
    base = load(spark, root, max(earlier))
    store(merge_history(base, snapshot, as_of, key), root, as_of)
