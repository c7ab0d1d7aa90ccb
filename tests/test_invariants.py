"""Relations that must hold between queries, and sort orders the multiset comparisons ignore."""

from pyspark.sql import functions as F

from cardlake import catalog
from cardlake.operators import joins, reports
from cardlake.sources.tables import read_tables

from sample_tables import SMALL


def test_card_join_keeps_each_distinct_transaction_once(spark):
    users, cards, txns = read_tables(spark, SMALL, "user_data", "card_data", "transaction_data")
    wide = catalog._wide(spark, SMALL)
    distinct = txns.distinct()
    assert wide.count() <= distinct.count()
    # Rows kept plus rows whose user or card does not match add up to the distinct rows.
    ucards = cards.select(F.col("id").alias("cid"), F.col("client_id").alias("owner"))
    uids = users.select(F.col("id").alias("uid"))
    matched = distinct.join(ucards, (F.col("card_id") == F.col("cid")) & (F.col("client_id") == F.col("owner"))) \
        .join(uids, F.col("client_id") == F.col("uid"))
    assert wide.count() == matched.count()


def test_user_join_rows_equal_cards_times_transactions(spark):
    by_user = catalog.daily_wide_table(spark, SMALL)
    inflation = catalog.user_join_inflation(spark, SMALL)
    assert by_user.count() == inflation.agg(F.sum("user_join_rows")).first()[0]
    wide = catalog._wide(spark, SMALL)
    assert wide.count() == inflation.agg(F.sum("card_join_rows")).first()[0] + wide.join(
        inflation.select("user_id"), "user_id", "left_anti").count()


def test_daily_counts_add_up_to_monthly(spark):
    daily = catalog.daily_transaction_count(spark, SMALL)
    monthly = catalog.monthly_active_users(spark, SMALL)
    per_month = daily.filter(F.col("transaction_date").isNotNull()).groupBy(
        reports.month_key("transaction_date").alias("month_year")).agg(F.sum("Count_id").alias("n"))
    joined = per_month.join(monthly, "month_year")
    assert joined.filter(F.col("n") != F.col("transactions")).count() == 0
    assert joined.count() == monthly.count()


def test_orders(spark):
    months = [r[0] for r in catalog.monthly_transaction_count(spark, SMALL).collect()]
    assert [m for m in months if m is not None] == sorted([m for m in months if m is not None], reverse=True)
    days = [r[0] for r in catalog.daily_transaction_count(spark, SMALL).collect() if r[0] is not None]
    assert days == sorted(days, reverse=True)
    merchants = [r[0] for r in catalog.merchant_yearly_revenue(spark, SMALL).collect()]
    assert merchants == sorted(merchants)
    top = [r[1] for r in catalog.top_merchants_by_revenue(spark, SMALL).collect()]
    assert len(top) == 20 and top == sorted(top, reverse=True)


def test_top_spender_breaks_ties_on_lower_user(spark):
    made_up = spark.createDataFrame(
        [(7, 2015, 10.0), (3, 2015, 10.0), (5, 2015, 2.0), (9, 2016, None), (4, 2016, None)],
        "user_id bigint, year int, amount double")
    got = sorted(tuple(r) for r in reports.top_spender_per_year(made_up).collect())
    assert got == [(3, 2015, 10.0, 1), (4, 2016, None, 1)]


def test_compat_join_multiplies_by_cards(spark):
    users = spark.createDataFrame([(1, 40, 65, 1980, 1, "Male", "x", 1.0, 1.0, "$1", "$1", "$1", 700, 3)],
                                  "id bigint, current_age int, retirement_age int, birth_year int, birth_month int,"
                                  " gender string, address string, latitude double, longitude double,"
                                  " per_capita_income string, yearly_income string, total_debt string,"
                                  " credit_score int, num_credit_cards int")
    cards = spark.createDataFrame(
        [(c, 1, "Visa", "Debit", 1000000000000000 + c, "01/2022", 1, "YES", 1, "$100", "01/2010", 2015, "No")
         for c in (10, 11, 12)],
        "id bigint, client_id bigint, card_brand string, card_type string, card_number bigint, expires string,"
        " cvv int, has_chip string, num_cards_issued int, credit_limit string, acct_open_date string,"
        " year_pin_last_changed int, card_on_dark_web string")
    txns = spark.createDataFrame(
        [(100 + i, "2015-01-01 10:00:00", 1, 10, "$10.00", "Swipe Transaction", 5, "A", "CA", 501.0, 5411, None)
         for i in range(2)],
        "id bigint, date string, client_id bigint, card_id bigint, amount string, use_chip string,"
        " merchant_id bigint, merchant_city string, merchant_state string, zip double, mcc int, errors string")
    by_user = joins.wide_table_by_user(users, cards, txns)
    by_card = joins.wide_table_by_card(users, cards, txns)
    assert by_user.count() == 6 and by_user.agg(F.sum("amount")).first()[0] == 60.0
    assert by_card.count() == 2 and by_card.agg(F.sum("amount")).first()[0] == 20.0


def test_corrected_rules_keep_refund_signs(spark):
    corrected = catalog.corrected_wide_table(spark, SMALL)
    as_written = catalog._wide(spark, SMALL)
    assert corrected.count() == as_written.count()
    raw_minus = as_written.filter(F.col("Transaction_id").isNotNull()).join(
        spark.read.parquet(f"{SMALL}/transaction_data.parquet").filter(F.col("amount").contains("-"))
        .select(F.col("id").alias("Transaction_id")).distinct(), "Transaction_id", "left_semi")
    negative = corrected.filter(F.col("amount") < 0).select("Transaction_id").distinct()
    assert negative.count() == raw_minus.select("Transaction_id").distinct().count() > 0
    signed = {(r[0], r[1]): r[2] for r in catalog.signed_category_revenue(spark, SMALL).collect()}
    unsigned = {(r[0], r[1]): r[2] for r in catalog.category_yearly_revenue(spark, SMALL).collect()}
    assert all(signed[k] is None or unsigned[k] is None or signed[k] <= unsigned[k] for k in signed)
