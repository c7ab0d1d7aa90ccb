"""Approximate aggregates against their exact values, and the learned scores' quality."""

import math

from pyspark.sql import functions as F

from cardlake import catalog
from cardlake.functions.categories import mcc_category
from cardlake.functions.parsing import parse_amount, parse_event_time
from cardlake.operators import reports
from cardlake.sources.tables import read_table

from sample_tables import SMALL


def test_distinct_cards_within_five_percent(spark):
    txns = read_table(spark, SMALL, "transaction_data")
    exact = txns.groupBy("merchant_id").agg(F.countDistinct("card_id").alias("exact"))
    got = catalog.approx_distinct_cards_per_merchant(spark, SMALL).join(exact, "merchant_id", "full_outer")
    bad = got.filter(F.abs(F.col("distinct_cards") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0 and got.filter(F.col("distinct_cards").isNull()).count() == 0


def test_monthly_active_users_within_two_percent(spark):
    txns = read_table(spark, SMALL, "transaction_data")
    day = F.to_date(parse_event_time("date"))
    exact = txns.filter(day.isNotNull() & F.col("client_id").isNotNull()).groupBy(
        reports.month_key(day).alias("month_year")).agg(F.countDistinct("client_id").alias("exact"))
    got = catalog.approx_monthly_active_users(spark, SMALL).join(exact, "month_year", "full_outer")
    assert got.filter(F.abs(F.col("active_users") - F.col("exact")) > 0.02 * F.col("exact")).count() == 0
    assert got.filter(F.col("active_users").isNull() | F.col("exact").isNull()).count() == 0


def test_percentiles_within_rank_tolerance(spark):
    txns = read_table(spark, SMALL, "transaction_data")
    amounts = txns.select(mcc_category("mcc").alias("c"), parse_amount("amount").alias("a")).filter("a IS NOT NULL")
    by_cat = {}
    for r in amounts.collect():
        by_cat.setdefault(r["c"], []).append(r["a"])
    for row in catalog.approx_amount_percentiles_by_category(spark, SMALL).collect():
        vals = sorted(by_cat[row["category"]])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            ok_rank = ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
            ok_rel = abs(v - vals[exact_rank - 1]) <= 0.05 * abs(vals[exact_rank - 1])
            assert ok_rank or ok_rel, (row["category"], col)


def test_heavy_hitters(spark):
    txns = read_table(spark, SMALL, "transaction_data")
    n = txns.count()
    exact = {r[0]: r[1] / n for r in txns.groupBy("merchant_id").count().collect()}
    got = {r[0]: r[1] for r in catalog.heavy_hitter_merchants(spark, SMALL).collect()}
    assert all(m in got for m, s in exact.items() if s >= 0.01)
    assert all(exact[m] >= 0.009 and abs(s - exact[m]) <= 0.001 for m, s in got.items())


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exposure_model_ranks_held_out_cards(spark):
    scores = catalog.dark_web_exposure_model(spark, SMALL)
    labels = catalog.clean_cards(spark, SMALL).select("card_id", "card_on_dark_web")
    held = scores.join(labels, "card_id").filter(F.col("card_id") % 5 == 0).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in held)
    assert _auc([(r["score"], r["card_on_dark_web"]) for r in held]) >= 0.62
    expected = read_table(spark, SMALL, "card_data").count() - catalog.clean_cards(spark, SMALL).filter(
        F.col("card_on_dark_web").isNull()).count()
    assert scores.count() == expected


def test_segments_cover_every_user_once(spark):
    seg = catalog.user_spend_segments(spark, SMALL)
    users = catalog._wide(spark, SMALL).select("user_id").distinct().count()
    assert seg.count() == users and seg.select("user_id").distinct().count() == users
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_forecast_has_next_quarter_per_category(spark):
    fc = catalog.category_revenue_forecast(spark, SMALL)
    cats = catalog._wide(spark, SMALL).select("category").distinct().count()
    assert fc.count() == 3 * cats
    assert fc.filter(F.col("forecast_revenue") < 0).count() == 0


def test_anomaly_scores_one_per_wide_row(spark):
    scores = catalog.transaction_anomaly_scores(spark, SMALL)
    assert scores.count() == catalog._wide(spark, SMALL).count()
    assert scores.filter((F.col("anomaly_score") < 0) | (F.col("anomaly_score") > 1)).count() == 0


def test_segments_read_the_transactions_once(spark):
    plan = catalog.user_spend_segments(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "transaction_data" not in plan


def test_exposure_scores_read_the_transactions_once(spark):
    plan = catalog.dark_web_exposure_model(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "transaction_data" not in plan


def test_anomaly_scores_read_one_stored_table(spark):
    plan = catalog.transaction_anomaly_scores(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "anomaly_inputs" in plan and "transaction_data" not in plan
