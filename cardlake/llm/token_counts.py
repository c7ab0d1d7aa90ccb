"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Nothing is recounted when documents come, go or are counted anew. Each batch of changes is summed to one row per group and
written once under its own name; the totals are the sum of all committed batches. A change that inserts a document adds its
tokens, one that deletes it takes them away, and a revised count adds the difference.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents_added", "documents_removed", "tokens_added", "tokens_removed"]
SCHEMA = ", ".join([*(f"{c} string" for c in GROUP), *(f"{c} long" for c in SUMS)])


def changes(rows: DataFrame, tokenizer: str, before: Column | None = None, after: Column | None = None) -> DataFrame:
    """Changes to the totals from rows with source and lang.

    before, after: the document's token count until now and from now on. Null, or no column, means that there was or
    will be no such document, so ``after`` alone inserts, ``before`` alone deletes and both together revise.
    """
    before, after = (F.lit(None).cast("long") if c is None else c.cast("long") for c in (before, after))
    group = [F.col(c).cast("string").alias(c) for c in GROUP[:2]]
    return rows.select(*group, F.lit(tokenizer).alias("tokenizer"), before.alias("before"), after.alias("after"))


class TokenTotals:
    """The committed batches under the folder ``root``, which is in shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, text: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _is_committed(self, folder: str) -> bool:
        files, mark = self._path(f"{folder}/_SUCCESS")
        return files.exists(mark)

    def commit(self, batch: str, changed: DataFrame) -> bool:
        """Add a batch of changes once. A batch of that name that was committed before stays, and False comes back.

        A batch that was interrupted while it was written counts for nothing until it is committed again.
        """
        folder = f"{self.root}/batch-{quote(batch, safe='')}"
        if self._is_committed(folder):
            return False
        inserts, deletes = F.expr("before is null and after is not null"), F.expr("before is not null and after is null")
        difference = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
        sums = [
            F.count_if(inserts), F.count_if(deletes),
            F.sum(F.greatest(difference, F.lit(0))), F.sum(F.greatest(-difference, F.lit(0))),
        ]
        summed = changed.groupBy(*GROUP).agg(*(s.cast("long").alias(c) for s, c in zip(sums, SUMS)))
        summed.write.mode("overwrite").parquet(folder)
        return True

    def totals(self) -> DataFrame:
        """For each group, its documents and tokens now, and how many were added and removed; null keys form groups too."""
        files, root = self._path(self.root)
        names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        folders = [f"{self.root}/{n}" for n in sorted(names) if n.startswith("batch-") and self._is_committed(f"{self.root}/{n}")]
        batches = self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)
        summed = batches.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))
        now = [(F.col(f"{k}_added") - F.col(f"{k}_removed")).alias(k) for k in ("documents", "tokens")]
        return summed.select(*GROUP, *now, *SUMS)
