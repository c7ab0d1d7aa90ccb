"""Merchants as seen through their transactions: a lookup table and possible places of card theft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.categories import mcc_category
from cardlake.functions.parsing import parse_flag
from cardlake.operators.repeats import distinct_rows, row_key


def _place(name: str) -> Column:
    """A place name upper-cased and without surrounding white space; NULL when nothing is left."""
    text = F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    return F.when(text != "", text).alias(name)


def merchant_directory(txns_raw: DataFrame) -> DataFrame:
    """One row per merchant: the city, state and category code that its distinct transaction rows name most often.

    Each column is decided on its own, and among equally frequent values the smallest wins. A merchant without any
    value in a column, such as the state of an online merchant, has NULL there.
    """
    named = txns_raw.filter(F.col("merchant_id").isNotNull())
    needed = named.select("id", row_key(named.columns), "merchant_id", _place("merchant_city"), _place("merchant_state"), "mcc")
    usual = distinct_rows(needed, "id").groupBy("merchant_id").agg(
        *[F.mode(c, deterministic=True).alias(c) for c in ("merchant_city", "merchant_state", "mcc")],
        F.count(F.lit(1)).alias("transactions"),
    )
    return usual.select(
        "merchant_id", "merchant_city", "merchant_state", "mcc", mcc_category("mcc").alias("category"), "transactions"
    )


def common_purchase_points(cards_raw: DataFrame, txns_raw: DataFrame) -> DataFrame:
    """Per merchant, the share of its cards seen on the dark web, and how far that exceeds the share among all cards used.

    A card counts once per merchant; cards whose flag is unknown don't count. ``lift`` is NULL when no card is exposed.
    """
    flags = cards_raw.select(F.col("id").alias("card"), parse_flag("card_on_dark_web").alias("exposed"))
    flags = flags.filter(F.col("exposed").isNotNull())
    uses = txns_raw.filter(F.col("merchant_id").isNotNull()).select("merchant_id", "card_id").distinct()
    used = flags.join(uses, F.col("card") == F.col("card_id"), "left_semi")
    overall = used.agg(F.avg(F.col("exposed").cast("int"))).scalar()
    counts = uses.join(flags, F.col("card_id") == F.col("card")).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("exposed").alias("exposed_cards")
    )
    shares = counts.withColumn("exposed_share", F.col("exposed_cards") / F.col("cards"))
    return shares.withColumn("lift", F.try_divide(F.col("exposed_share"), overall))
