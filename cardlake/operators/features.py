"""Features of cards by month, for models that must not see the future."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.parsing import money_decimal, parse_amount, parse_event_time, round_money
from cardlake.operators.snapshots import card_versions
from cardlake.rules import AS_WRITTEN, Rules


def _month_number(day: Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))


def card_monthly_features(txns_raw: DataFrame, history: DataFrame, as_of: _dt.date, rules: Rules = AS_WRITTEN) -> DataFrame:
    """One row per card and month with what was known when the month began, and the month's own spend as the target.

    Months run from the one after a card's first transaction to the last that ended before ``as_of``; later transactions
    are left out. Identical transaction rows count once. ``history`` holds card versions with the day from which each is
    valid; limit and flag are those valid on the month's first day.

    Transactions are first summed by card and month, so a busy card is one row a month from there on.
    """
    day = F.to_date(parse_event_time("date"))
    rows = txns_raw.distinct().select("card_id", day.alias("day"), parse_amount("amount", rules.keep_amount_sign).alias("amount"))
    rows = rows.filter(F.col("card_id").isNotNull() & (F.col("day") < F.lit(as_of.replace(day=1))))
    active = rows.groupBy("card_id", _month_number(F.col("day")).alias("active")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(money_decimal("amount")), F.lit(0)).alias("total")
    )

    # Each active month also stands for the empty ones up to the next.
    in_order = Window.partitionBy("card_id").orderBy("active")
    end = as_of.year * 12 + as_of.month - 1
    spans = active.withColumns({"before": F.lag("active").over(in_order), "next": F.lead("active", 1, end).over(in_order)})
    months = spans.withColumn("number", F.explode(F.sequence("active", F.col("next") - 1)))
    own = F.col("number") == F.col("active")
    months = months.select(
        "card_id", "number",
        F.when(own, F.col("n")).otherwise(0).alias("n"),
        F.when(own, F.col("total")).otherwise(0).alias("total"),
        (F.col("number") - F.when(own, F.col("before")).otherwise(F.col("active"))).alias("months_since_last"),
    )

    def earlier(column: str, count: int) -> Column:
        past = Window.partitionBy("card_id").orderBy("number").rangeBetween(-count, -1)
        return F.coalesce(F.sum(column).over(past), F.lit(0))

    features = months.select(
        "card_id",
        _first_day("number").alias("month"),
        earlier("n", 1).alias("transactions_1m"),
        round_money(earlier("total", 1)).alias("amount_1m"),
        earlier("n", 12).alias("transactions_12m"),
        round_money(earlier("total", 12)).alias("amount_12m"),
        "months_since_last",
        round_money(F.col("total")).alias("target_amount"),
    ).filter(F.col("months_since_last").isNotNull())  # a card's first month has no past

    versions = card_versions(history, rules).select("id", "valid_from", "valid_to", "credit_limit", "card_on_dark_web")
    valid = (F.col("month") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("month") < F.col("valid_to")))
    known = features.join(versions, (F.col("card_id") == F.col("id")) & valid, "left")
    return known.select(
        "card_id", "month", "transactions_1m", "amount_1m", "transactions_12m", "amount_12m", "months_since_last",
        "credit_limit", "card_on_dark_web", "target_amount",
    )
