"""Approximate aggregates with bounded memory per group.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), which
stay tiny for small groups and cap at ``2**lg_k`` registers for large ones.
Percentiles use Spark's quantile sketch (``percentile_approx``), whose rank
error is at most ``n / accuracy``. Both aggregate partially on the map side,
so a hot merchant or month costs one sketch per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.categories import mcc_category
from cardlake.functions.parsing import parse_amount, parse_event_time
from cardlake.operators.reports import month_key

# Sketch sizes: relative standard error is about 1.04 / sqrt(2**lg_k).
CARD_SKETCH_LG_K = 14      # about 0.8%
USER_SKETCH_LG_K = 16      # about 0.4%
PERCENTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_cards_per_merchant(txns_raw: DataFrame, lg_k: int = CARD_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-NULL cards per merchant (0 when none)."""
    sketches = txns_raw.groupBy("merchant_id").agg(F.hll_sketch_agg("card_id", lg_k).alias("s"))
    return sketches.select("merchant_id", F.hll_sketch_estimate("s").cast("bigint").alias("distinct_cards"))


def approx_monthly_active_users(txns_raw: DataFrame, lg_k: int = USER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per ``yyyy-MM`` month over all transactions."""
    day = F.to_date(parse_event_time("date"))
    rows = txns_raw.select(month_key(day).alias("month_year"), "client_id").filter(
        F.col("month_year").isNotNull() & F.col("client_id").isNotNull()
    )
    sketches = rows.groupBy("month_year").agg(F.hll_sketch_agg("client_id", lg_k).alias("s"))
    return sketches.select("month_year", F.hll_sketch_estimate("s").cast("bigint").alias("active_users"))


def approx_amount_percentiles_by_category(
    txns_raw: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per merchant category group."""
    rows = txns_raw.select(mcc_category("mcc").alias("category"), parse_amount("amount").alias("amount")).filter(
        F.col("amount").isNotNull()
    )
    q = rows.groupBy("category").agg(F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_merchants(txns_raw: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with their share of rows.

    Counts per merchant are one partial aggregate; the grand total is a single
    number computed first and applied as a literal, so nothing is gathered.
    """
    total = txns_raw.count()
    per_merchant = txns_raw.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    shares = per_merchant.select("merchant_id", (F.col("n") / F.lit(max(total, 1))).alias("share"))
    return shares.filter(F.col("share") >= share)
