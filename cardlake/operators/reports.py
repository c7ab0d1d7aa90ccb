"""Reports over the cleaned tables and the wide table.

Each report is one declarative aggregation. Spark aggregates partially on the
map side before the shuffle, so a hot key (the busiest merchant or user) sends
one partial row per input partition, not its raw rows. Money is summed as an
exact decimal and rounded half away from zero at the end, so totals do not
depend on how rows are partitioned. Sorting, where a report is ordered, is the
last step.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import categories as cat
from cardlake.functions.parsing import avg_money, money_decimal, parse_amount, round_money, sum_money
from cardlake.operators.clean import clean_transactions
from cardlake.rules import AS_WRITTEN, Rules

# All-time spend above which a user counts as a high spender.
HIGH_SPENDER_THRESHOLD = 10377865.02
# The report window of the daily counts and the month of the openings report.
DAILY_COUNT_WINDOW = (_dt.date(2019, 10, 12), _dt.date(2019, 10, 25))
OPENINGS_MONTH = "2019-10"


def month_key(day: Column | str) -> Column:
    """``yyyy-MM`` of a date, built from its fields so no time zone applies."""
    d = F.col(day) if isinstance(day, str) else day
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


# ---------------------------------------------------------------- spend by user


def user_yearly_spend(wide: DataFrame) -> DataFrame:
    """Total spend per user and year (named as in the BI table, though it is a sum)."""
    return wide.groupBy("user_id", "year").agg(sum_money("amount").alias("Highest_transaction_amount"))


def top_spender_per_year(wide: DataFrame) -> DataFrame:
    """The user with the highest yearly total in each year; ties go to the lower user_id, and NULL totals come last."""
    return top_spenders_per_year(wide, 1)


def top_spenders_per_year(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest total in each year, by year and rank; ties go to the lower user_id.

    Spark keeps the best ``k`` of each year in every task before it brings a year together.
    """
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("Highest_transaction_amount"), "user_id")
    ranked = user_yearly_spend(wide).withColumn("Rank", F.row_number().over(order))
    return ranked.filter(F.col("Rank") <= k).orderBy("year", "Rank")


def high_spenders(wide: DataFrame, threshold: float = HIGH_SPENDER_THRESHOLD) -> DataFrame:
    """Users whose rounded all-time spend is strictly above ``threshold``, largest first."""
    totals = wide.groupBy("user_id").agg(sum_money("amount").alias("Highest_transaction"))
    return totals.filter(F.col("Highest_transaction") > threshold).orderBy(F.desc("Highest_transaction"))


def user_activity_span(wide: DataFrame) -> DataFrame:
    """First and last transaction day, distinct active days and row count per user."""
    return wide.groupBy("user_id").agg(
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.countDistinct("transaction_date").alias("active_days"),
        F.count(F.lit(1)).alias("transactions"),
    )


def user_monthly_category_spend(wide: DataFrame) -> DataFrame:
    """Rows and spend per user, month and merchant category group."""
    return (
        wide.filter(F.col("transaction_date").isNotNull())
        .withColumn("month_start", F.trunc("transaction_date", "month"))
        .groupBy("user_id", "month_start", "category")
        .agg(F.count(F.lit(1)).alias("transactions"), sum_money("amount").alias("total_amount"))
    )


def user_retention_cohorts(wide: DataFrame) -> DataFrame:
    """Users by the month of their first transaction, and how many of them are active in each later month.

    Rows without a date don't count. Everything after the first aggregate works on one row per user and month.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    active = wide.filter(F.col("transaction_date").isNotNull()).select("user_id", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month")
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.select(cohort, "month").groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # All users of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_month", "months_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


# ---------------------------------------------------------------- counts over time


def monthly_transaction_count(wide: DataFrame) -> DataFrame:
    """Rows per month of the raw date text (its first seven characters), newest first."""
    return (
        wide.groupBy(F.substring("date", 1, 7).alias("month_year"))
        .agg(F.count(F.lit(1)).alias("Count_id"))
        .orderBy(F.desc("month_year"))
    )


def daily_transaction_count(wide: DataFrame) -> DataFrame:
    """Rows per calendar day, newest first; days without rows have no row."""
    return (
        wide.groupBy("transaction_date")
        .agg(F.count(F.lit(1)).alias("Count_id"))
        .orderBy(F.desc("transaction_date"))
    )


def daily_count_between(wide: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Daily counts for days from ``start`` to ``end`` inclusive.

    The date filter is applied before the aggregate so it prunes rows early.
    """
    kept = wide.filter(F.col("transaction_date").between(F.lit(start), F.lit(end)))
    return daily_transaction_count(kept)


def monthly_active_users(wide: DataFrame) -> DataFrame:
    """Distinct active users and cards, and rows, per ``yyyy-MM`` month."""
    return (
        wide.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_key("transaction_date").alias("month_year"))
        .agg(
            F.countDistinct("user_id").alias("active_users"),
            F.countDistinct("card_id").alias("active_cards"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def hourly_activity_profile(wide: DataFrame) -> DataFrame:
    """Rows and mean amount per hour of day (0-23, NULL when the time is unknown)."""
    return wide.groupBy(F.substring("hour_of_day", 1, 2).try_cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), avg_money("amount").alias("avg_amount")
    )


def transaction_range_buckets(wide: DataFrame) -> DataFrame:
    """Rows per labelled date bucket, NULL for days outside every bucket."""
    return wide.groupBy(cat.date_range_bucket("transaction_date").alias("Range_bucket")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )


# ---------------------------------------------------------------- revenue


def merchant_yearly_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per merchant and year, ordered by merchant."""
    return (
        wide.groupBy("merchant_id", "year")
        .agg(sum_money("amount").alias("Total_revenue"))
        .orderBy("merchant_id")
    )


def category_yearly_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per merchant category group and year, ordered by year."""
    return (
        wide.groupBy("category", "year")
        .agg(sum_money("amount").alias("Total_revenue"))
        .orderBy("year")
    )


def state_revenue(wide: DataFrame, region_col: str = "merchant_state") -> DataFrame:
    """Sales and rows per region; the region defaults to the cleaned merchant state."""
    return wide.groupBy(region_col).agg(
        sum_money("amount").alias("total_revenue"), F.count(F.lit(1)).alias("transaction_count")
    )


def top_merchants_by_revenue(wide: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the highest all-time revenue, largest first.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-n, so only
    ``n`` rows per partition reach the final task.
    """
    totals = wide.groupBy("merchant_id").agg(sum_money("amount").alias("Total_revenue"))
    return totals.orderBy(F.desc_nulls_last("Total_revenue"), "merchant_id").limit(n)


def category_share_by_year(wide: DataFrame) -> DataFrame:
    """Each category group's revenue and share of its year's revenue.

    The per-year total is a window over the already aggregated (year, category)
    rows, which number a few per year.
    """
    sums = (
        wide.filter(F.col("year").isNotNull() & F.col("amount").isNotNull())
        .groupBy("year", "category")
        .agg(F.sum(money_decimal("amount")).alias("s"))
    )
    year_total = F.sum("s").over(Window.partitionBy("year"))
    return sums.select(
        "year",
        "category",
        round_money(F.col("s")).alias("revenue"),
        F.round(F.try_divide(F.col("s").cast("double"), F.when(year_total != 0, year_total.cast("double"))), 4)
        .alias("revenue_share"),
    )


def channel_mix_by_year(wide: DataFrame) -> DataFrame:
    """Rows, spend and share of the year's rows per payment channel and year."""
    counts = wide.groupBy("year", cat.channel("use_card", "use_online").alias("channel")).agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("amount").alias("total_amount")
    )
    year_rows = F.sum("transactions").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.round(F.col("transactions") / year_rows, 4))


def merchant_state_channel_mix(wide: DataFrame) -> DataFrame:
    """Rows and spend per merchant state and payment channel; online merchants are one group of their own."""
    online = F.upper(F.trim(F.regexp_replace("merchant_city", r"^\s+|\s+$", ""))) == "ONLINE"
    state = F.when(online, "ONLINE").otherwise(F.col("merchant_state")).alias("merchant_state")
    return wide.groupBy(state, cat.channel("use_card", "use_online").alias("channel")).agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("amount").alias("total_amount")
    )


def card_brand_revenue_by_year(wide: DataFrame) -> DataFrame:
    """Rows and spend per card brand group and year."""
    return wide.groupBy("card_brand_category", "year").agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("amount").alias("total_amount")
    )


def credit_band_spend(wide: DataFrame) -> DataFrame:
    """Distinct users, rows and spend per credit band and year."""
    return wide.groupBy("credit_score_indicator", "year").agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("transactions"),
        sum_money("amount").alias("total_amount"),
    )


def age_band_spend(wide: DataFrame) -> DataFrame:
    """Distinct users, rows and spend per age band and category group."""
    return wide.groupBy(cat.age_band("current_new_age").alias("age_band"), "category").agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("transactions"),
        sum_money("amount").alias("total_amount"),
    )


def report_mart(wide: DataFrame) -> DataFrame:
    """Rows and revenue by user, merchant, category, month and day, each per year, as one table.

    Every report reads only its own columns of ``wide``, which is meant to be a stored table.
    """
    members = {
        "user": F.col("user_id").cast("string"),
        "merchant": F.col("merchant_id").cast("string"),
        "category": F.col("category"),
        "month": month_key("transaction_date"),
        "day": F.col("transaction_date").cast("string"),
    }
    reports = [
        wide.groupBy(member.alias("member"), "year")
        .agg(F.count(F.lit(1)).alias("Count_id"), sum_money("amount").alias("Total_revenue"))
        .select(F.lit(name).alias("report"), "member", "year", "Count_id", "Total_revenue")
        for name, member in members.items()
    ]
    return reduce(DataFrame.unionByName, reports)


CUBE = ("year", "category", "card_brand_category", "merchant_state")


#: Parts into which users are dealt for the cube, for each shuffle partition: their rows are repeated for every subset there.
USER_PARTS = 4


def revenue_cube(wide: DataFrame, dimensions: Sequence[str] = CUBE) -> DataFrame:
    """Transactions, distinct users and revenue for every combination of the dimensions and of each subset of them.

    ``grouped_by`` names the subset, so that a subtotal differs from a NULL value. Rows are first brought to one for each
    user and full combination, and only those are repeated for the subsets. All rows of a user are in one partition, where they
    are brought to one for each subset's combination; so users are counted without sending each of them to every subtotal.
    """
    base = wide.groupBy("user_id", *dimensions).agg(F.count(F.lit(1)).alias("n"), F.sum(money_decimal("amount")).alias("revenue"))
    parts = USER_PARTS * int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subsets = F.explode(F.sequence(F.lit(0), F.lit((1 << len(dimensions)) - 1))).alias("subset")
    repeated = base.repartition(parts, "user_id").select("*", subsets)
    within = {name: F.col("subset").bitwiseAND(1 << i) != 0 for i, name in enumerate(dimensions)}
    kept = [F.when(within[name], F.col(name)).alias(name) for name in dimensions]
    by_user = repeated.select("user_id", "subset", *kept, "n", "revenue").groupBy("user_id", "subset", *dimensions).agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue")
    )
    cube = by_user.groupBy("subset", *dimensions).agg(
        F.sum("n").alias("transactions"), F.count("user_id").alias("users"), F.round(F.sum("revenue"), 2).cast("double").alias("Total_revenue")
    )
    names = [F.when(within[name], F.lit(name)) for name in dimensions]
    return cube.select(F.array_compact(F.array(*names)).alias("grouped_by"), *dimensions, "transactions", "users", "Total_revenue")


# ---------------------------------------------------------------- cards


def avg_credit_limit(cards: DataFrame) -> DataFrame:
    """Mean credit limit per raw card type and brand, to 2 places."""
    return cards.groupBy("card_type", "card_brand").agg(avg_money("credit_limit").alias("Average"))


def account_openings(cards: DataFrame, month: str = OPENINGS_MONTH) -> DataFrame:
    """Cards whose account opened in ``month`` (``yyyy-MM``); at most one row.

    The month is turned into a date range first, so the filter is a plain
    comparison on the date column ahead of the aggregate.
    """
    first = _dt.date.fromisoformat(month + "-01")
    nxt = _dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    opened = cards.filter((F.col("acct_open_date") >= F.lit(first)) & (F.col("acct_open_date") < F.lit(nxt)))
    return opened.groupBy(month_key("acct_open_date").alias("month_year")).agg(
        F.count(F.lit(1)).alias("total_acc_open")
    )


def dark_web_card_activity(wide: DataFrame) -> DataFrame:
    """Per user, activity on cards flagged as seen on the dark web."""
    return (
        wide.filter(F.col("card_on_dark_web"))
        .groupBy("user_id")
        .agg(
            F.countDistinct("card_id").alias("flagged_cards"),
            F.count(F.lit(1)).alias("transactions"),
            sum_money("amount").alias("total_amount"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )


def credit_limit_utilization(wide: DataFrame) -> DataFrame:
    """Monthly spend per card against its credit limit, flagging months over the limit."""
    kept = wide.filter(
        F.col("transaction_date").isNotNull() & F.col("amount").isNotNull() & (F.col("credit_limit") > 0)
    )
    sums = kept.groupBy("card_id", F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.sum(money_decimal("amount")).alias("s"), F.max("credit_limit").alias("credit_limit")
    )
    return sums.select(
        "card_id",
        "month_start",
        round_money(F.col("s")).alias("spend"),
        "credit_limit",
        F.round(F.col("s").cast("double") / F.col("credit_limit"), 4).alias("utilization"),
        (F.col("s") > money_decimal("credit_limit")).alias("over_limit"),
    )


def expired_card_use(wide: DataFrame) -> DataFrame:
    """Transactions dated on or after the first day of the month following the card's expiry."""
    kept = wide.filter(
        F.col("expires").isNotNull()
        & F.col("transaction_date").isNotNull()
        & (F.col("transaction_date") >= F.add_months("expires", 1))
    )
    return kept.select("Transaction_id", "card_id", "expires", "transaction_date", "amount")


def transactions_before_account_open(wide: DataFrame) -> DataFrame:
    """Per card, transactions dated before its account opened, and the earliest of them."""
    kept = wide.filter(
        F.col("acct_open_date").isNotNull()
        & F.col("transaction_date").isNotNull()
        & (F.col("transaction_date") < F.col("acct_open_date"))
    )
    return kept.groupBy("card_id", "acct_open_date").agg(
        F.count(F.lit(1)).alias("early_transactions"), F.min("transaction_date").alias("first_transaction_date")
    )


# ---------------------------------------------------------------- users


def debt_to_income_bands(users: DataFrame) -> DataFrame:
    """Users and mean credit score per debt-to-income band."""
    return users.groupBy(cat.debt_to_income_band("dept_to_income_ration").alias("band")).agg(
        F.count(F.lit(1)).alias("users"), F.round(F.avg("credit_score"), 1).alias("avg_credit_score")
    )


def years_until_retirement(users: DataFrame) -> DataFrame:
    """Years left until the planned retirement age, negative once past it."""
    return users.select(
        "user_id",
        "current_new_age",
        (F.col("retirement_age") - F.col("current_new_age")).alias("years_until_retirement"),
    )


# ---------------------------------------------------------------- raw transactions


def merchant_error_rates(transactions_raw: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Share of each merchant's distinct transaction rows that carry an error."""
    errors = cat.normalize_errors("errors", rules)
    rows = transactions_raw.distinct().select("merchant_id", errors.alias("errors"))
    counts = rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("errors") != "No Error").alias("error_transactions"),
        F.count_if(F.col("errors") == "Transaction Declined").alias("declined"),
    )
    return counts.withColumn("error_rate", F.round(F.col("error_transactions") / F.col("transactions"), 4))


def refund_summary_by_merchant(transactions_raw: DataFrame) -> DataFrame:
    """Sales and refunds per merchant; a refund is a raw amount holding a minus sign."""
    rows = transactions_raw.distinct().select(
        "merchant_id",
        parse_amount("amount").alias("value"),
        F.col("amount").contains("-").alias("refund"),
    ).filter(F.col("value").isNotNull())
    sums = rows.groupBy("merchant_id").agg(
        F.count_if(~F.col("refund")).alias("sale_count"),
        F.coalesce(F.round(F.sum(F.when(~F.col("refund"), money_decimal("value"))), 2), F.lit(0)).alias("st"),
        F.count_if(F.col("refund")).alias("refund_count"),
        F.coalesce(F.round(F.sum(F.when(F.col("refund"), money_decimal("value"))), 2), F.lit(0)).alias("rt"),
    )
    return sums.select(
        "merchant_id",
        "sale_count",
        F.col("st").cast("double").alias("sale_total"),
        "refund_count",
        F.col("rt").cast("double").alias("refund_total"),
        (F.col("st") - F.col("rt")).cast("double").alias("net_total"),
    )


def error_reason_counts(transactions_raw: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Rows per standardised error reason and year, repeats included."""
    t = clean_transactions(transactions_raw, rules)
    return t.groupBy("errors", "year").agg(F.count(F.lit(1)).alias("transactions"))
