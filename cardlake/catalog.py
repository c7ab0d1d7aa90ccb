"""Named queries: each a function of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<table>.parquet``. Each
query reads the whole tables it needs, runs the library's operators and
returns the result lazily. Queries that store output (warehouse folders,
snapshots, history tables, stream sinks) write under the session's work root
(see :mod:`cardlake.session`) and return what they read back.

The day of the batch is fixed by the data: day D is 2019-11-01, the next
snapshot is D+1.
"""

from __future__ import annotations

import datetime as _dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.command import main as run_command
from cardlake.operators import approx, clean, features, imputation, inflation, joins, lateness, merchants, models, quality, repeats, reports
from cardlake.operators import snapshots
from cardlake.plans import buckets, daily, erasure, history, star_schema, store, updates
from cardlake.rules import AS_WRITTEN, CORRECTED
from cardlake.schemas import RAW_SCHEMAS, TRANSACTION_COLUMNS
from cardlake.session import run_folder
from cardlake.sources import csv_lines, files, jdbc, ranges
from cardlake.sources.tables import read_table, read_tables, table_path

RUN_DATE = _dt.date(2019, 11, 1)
NEXT_DATE = _dt.date(2019, 11, 2)
SOURCE_TABLES = ("user_data", "card_data", "transaction_data")
# The session setting that holds the secret of pseudonymous keys.
SECRET_KEY = "cardlake.pseudonym.secret"


def _wide(spark: SparkSession, source_dir: str) -> DataFrame:
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    return joins.wide_table_by_card(users, cards, txns, AS_WRITTEN.at(RUN_DATE))


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_users(read_table(spark, source_dir, "user_data"), AS_WRITTEN.at(RUN_DATE))


def _cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_cards(read_table(spark, source_dir, "card_data"), AS_WRITTEN.at(RUN_DATE))


# ---------------------------------------------------------------- cleaning and joins


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned user snapshot."""
    return _users(spark, source_dir)


def clean_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned card snapshot."""
    return _cards(spark, source_dir)


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned transaction snapshot, repeats kept."""
    return clean.clean_transactions(read_table(spark, source_dir, "transaction_data"), AS_WRITTEN.at(RUN_DATE))


def user_card_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean users joined to their clean cards."""
    return joins.join_users_cards(_users(spark, source_dir), _cards(spark, source_dir))


# ---------------------------------------------------------------- reports on the wide table


def user_yearly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend per user and year."""
    return reports.user_yearly_spend(_wide(spark, source_dir))


def top_spender_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user with the highest total spend in each year."""
    return reports.top_spender_per_year(_wide(spark, source_dir))


def top_spenders_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten users with the highest total spend in each year, in order."""
    return reports.top_spenders_per_year(_wide(spark, source_dir))


def monthly_transaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction count per month of the raw date, newest first."""
    return reports.monthly_transaction_count(_wide(spark, source_dir))


def daily_transaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction count per calendar day, newest first."""
    return reports.daily_transaction_count(_wide(spark, source_dir))


def daily_count_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts over the report window."""
    start, end = reports.DAILY_COUNT_WINDOW
    return reports.daily_count_between(_wide(spark, source_dir), start, end)


def merchant_yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per merchant and year."""
    return reports.merchant_yearly_revenue(_wide(spark, source_dir))


def category_yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per merchant category group and year."""
    return reports.category_yearly_revenue(_wide(spark, source_dir))


def high_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose all-time spend exceeds the report threshold."""
    return reports.high_spenders(_wide(spark, source_dir))


def state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by merchant state."""
    return reports.state_revenue(_wide(spark, source_dir))


def top_merchants_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 merchants with the highest all-time revenue."""
    return reports.top_merchants_by_revenue(_wide(spark, source_dir), 20)


def credit_band_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending by credit band and year."""
    return reports.credit_band_spend(_wide(spark, source_dir))


def channel_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, spend and share per payment channel and year."""
    return reports.channel_mix_by_year(_wide(spark, source_dir))


def merchant_state_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and spend per merchant state and payment channel."""
    return reports.merchant_state_channel_mix(_wide(spark, source_dir))


def hourly_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and mean amount by hour of day."""
    return reports.hourly_activity_profile(_wide(spark, source_dir))


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category group's share of yearly revenue."""
    return reports.category_share_by_year(_wide(spark, source_dir))


def user_monthly_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per user, month and category group."""
    return reports.user_monthly_category_spend(_wide(spark, source_dir))


def dark_web_card_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, activity on cards seen on the dark web."""
    return reports.dark_web_card_activity(_wide(spark, source_dir))


def credit_limit_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend per card against its limit."""
    return reports.credit_limit_utilization(_wide(spark, source_dir))


def age_band_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending by age band and category group."""
    return reports.age_band_spend(_wide(spark, source_dir))


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users and cards per month."""
    return reports.monthly_active_users(_wide(spark, source_dir))


def card_brand_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and spend per card brand group and year."""
    return reports.card_brand_revenue_by_year(_wide(spark, source_dir))


def user_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last transaction day, active days and rows per user."""
    return reports.user_activity_span(_wide(spark, source_dir))


def transaction_range_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in the three labelled date buckets."""
    return reports.transaction_range_buckets(_wide(spark, source_dir))


def expired_card_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions made after the card's expiry month."""
    return reports.expired_card_use(_wide(spark, source_dir))


def transactions_before_account_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per card, transactions dated before the account opened."""
    return reports.transactions_before_account_open(_wide(spark, source_dir))


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users who started in a month are still active in each later one."""
    return reports.user_retention_cohorts(_wide(spark, source_dir))


# ---------------------------------------------------------------- reports on single tables


def avg_credit_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean credit limit per raw card type and brand."""
    return reports.avg_credit_limit(_cards(spark, source_dir))


def account_openings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card accounts opened in the report month."""
    return reports.account_openings(_cards(spark, source_dir), reports.OPENINGS_MONTH)


def debt_to_income_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and mean credit score per debt-to-income band."""
    return reports.debt_to_income_bands(_users(spark, source_dir))


def years_until_retirement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years each user has left until retirement."""
    return reports.years_until_retirement(_users(spark, source_dir))


def merchant_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each merchant's transactions carrying an error."""
    return reports.merchant_error_rates(read_table(spark, source_dir, "transaction_data"))


def refund_summary_by_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and refunds per merchant."""
    return reports.refund_summary_by_merchant(read_table(spark, source_dir, "transaction_data"))


def error_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per standardised error reason and year."""
    return reports.error_reason_counts(read_table(spark, source_dir, "transaction_data"))


def merchant_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """City, home state and category of each merchant."""
    return merchants.merchant_directory(read_table(spark, source_dir, "transaction_data"))


def common_purchase_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants where cards seen on the dark web were used unusually often."""
    cards, txns = read_tables(spark, source_dir, "card_data", "transaction_data")
    return merchants.common_purchase_points(cards, txns)


# ---------------------------------------------------------------- quality and profiles


def coordinate_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing coordinates before and after the latitude rule."""
    return quality.coordinate_null_counts(read_table(spark, source_dir, "user_data"), AS_WRITTEN.at(RUN_DATE))


def users_missing_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose cleaned latitude or longitude is missing."""
    return quality.users_missing_coordinates(_users(spark, source_dir))


def card_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card number labelled by its digit count."""
    return quality.card_number_check(read_table(spark, source_dir, "card_data"))


def amex_card_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card number labelled by the digit count its brand uses."""
    return quality.amex_card_number_check(read_table(spark, source_dir, "card_data"))


def card_length_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards per card-number length."""
    return quality.card_length_counts(read_table(spark, source_dir, "card_data"))


def non_sixteen_digit_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards whose number is not 16 digits long."""
    return quality.non_sixteen_digit_cards(read_table(spark, source_dir, "card_data"))


def distinct_mcc_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct merchant category codes, NULL counted as a value."""
    return quality.distinct_count(read_table(spark, source_dir, "transaction_data"), "mcc", "distinct_mcc")


def age_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded age against the age derived from the birth month."""
    return quality.age_consistency(read_table(spark, source_dir, "user_data"), AS_WRITTEN.at(RUN_DATE))


def join_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose join keys find no partner."""
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    return quality.join_key_audit(users, cards, txns)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of the card-level wide table."""
    return quality.column_null_profile(_wide(spark, source_dir))


def user_coordinate_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid or missing coordinates replaced by the median of the valid ones."""
    return imputation.repair_coordinates(read_table(spark, source_dir, "user_data"))


def transaction_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transaction rows with the number of versions of each id."""
    return quality.transaction_versions(read_table(spark, source_dir, "transaction_data"))


def transaction_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction rows that cannot enter the warehouse, with the first failing reason.

    The rows are written to the quarantine table of a fresh run folder, and the
    passing rows to its clean-transactions table; the quarantine is read back.
    """
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    checked = quality.quarantine_reasons(users, cards, txns)
    root = run_folder(spark, "transaction_quarantine")
    passed, failed = quality.split_quarantine(checked)
    files.write_date_partition(failed, os.path.join(root, "quarantine"), RUN_DATE)
    files.write_date_partition(passed, os.path.join(root, "accepted"), RUN_DATE)
    return files.read_date_partition(spark, os.path.join(root, "quarantine"), RUN_DATE)


def user_join_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the user-only join multiplies each user's transactions by their cards."""
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    return inflation.user_join_inflation(users, cards, txns, AS_WRITTEN.at(RUN_DATE))


# ---------------------------------------------------------------- snapshots and history


def card_version_at_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction with the card version valid on its date."""
    txns, history = read_tables(spark, source_dir, "transaction_data", "card_data_history")
    return snapshots.card_version_at_transaction(txns, history, AS_WRITTEN.at(RUN_DATE))


def card_monthly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card's activity, limit and exposure as known at the start of each month, with the month's spend as target."""
    txns, versions = read_tables(spark, source_dir, "transaction_data", "card_data_history")
    return features.card_monthly_features(txns, versions, RUN_DATE)


def user_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users inserted, deleted or changed between day D and D+1."""
    old, new = read_tables(spark, source_dir, "user_data", "user_data_next")
    return snapshots.snapshot_diff(old, new, "id", "user_id")


def card_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards inserted, deleted or changed between day D and D+1."""
    old, new = read_tables(spark, source_dir, "card_data", "card_data_next")
    return snapshots.snapshot_diff(old, new, "id", "card_id")


def _history(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    old, new = read_tables(spark, source_dir, table, f"{table}_next")
    root = os.path.join(run_folder(spark, f"{table}_history"), "history")
    history.store(history.start(old, RUN_DATE), root, RUN_DATE)
    history.merge_into(spark, root, new, NEXT_DATE)
    return history.load(spark, root, NEXT_DATE)


def user_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of every user after merging the D+1 snapshot."""
    return _history(spark, source_dir, "user_data")


def card_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of every card after merging the D+1 snapshot."""
    return _history(spark, source_dir, "card_data")


def newly_exposed_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards newly flagged on the dark web, with their last 30 days of activity."""
    old, new, txns = read_tables(spark, source_dir, "card_data", "card_data_next", "transaction_data")
    flagged = snapshots.newly_flagged(old, new)
    start = _dt.datetime.combine(RUN_DATE - _dt.timedelta(days=30), _dt.time())
    end = _dt.datetime.combine(RUN_DATE, _dt.time())
    return snapshots.recent_activity(flagged, txns, start, end)


def transaction_resend_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids sent again in the next day's batch: identical resends or changed versions."""
    day, batch = read_tables(spark, source_dir, "transaction_data", "transaction_data_new")
    return snapshots.resend_check(day, batch, TRANSACTION_COLUMNS)


def restated_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months and categories whose reported revenue changes with the next day's batch."""
    day, batch = read_tables(spark, source_dir, "transaction_data", "transaction_data_new")
    return snapshots.restated_monthly_revenue(day, batch)


def incremental_transaction_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored transactions after upserting the next day's batch by id."""
    stored, batch = read_tables(spark, source_dir, "transaction_data", "transaction_data_new")
    root = os.path.join(run_folder(spark, "transaction_store"), "store")
    store.initial_load(stored, root)
    store.apply_batch(spark, root, batch)
    return store.load(spark, root)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the next-day batch timed before the batch date, by event date."""
    batch = read_table(spark, source_dir, "transaction_data_new")
    return lateness.late_arrivals(batch, RUN_DATE)


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_cards_per_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant."""
    return approx.approx_distinct_cards_per_merchant(read_table(spark, source_dir, "transaction_data"))


def approx_amount_percentiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated amount percentiles per category group."""
    return approx.approx_amount_percentiles_by_category(read_table(spark, source_dir, "transaction_data"))


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per month."""
    return approx.approx_monthly_active_users(read_table(spark, source_dir, "transaction_data"))


def heavy_hitter_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants holding at least 1% of all transactions."""
    return approx.heavy_hitter_merchants(read_table(spark, source_dir, "transaction_data"))


# ---------------------------------------------------------------- models


def user_spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users clustered into spending segments."""
    return models.user_spend_segments(_wide(spark, source_dir))


def dark_web_exposure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled card's estimated chance of being seen on the dark web."""
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    return models.dark_web_exposure_scores(users, cards, txns, AS_WRITTEN.at(RUN_DATE))


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next quarter's monthly revenue per category group."""
    return models.category_revenue_forecast(_wide(spark, source_dir))


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each transaction is for its card and user."""
    inputs = _wide(spark, source_dir).select(*models.ANOMALY_INPUTS)
    return models.transaction_anomaly_scores(files.store_once(inputs, run_folder(spark, "anomaly_inputs")))


# ---------------------------------------------------------------- ingest, warehouse and delivery


def _sources(spark: SparkSession, source_dir: str, names=SOURCE_TABLES):
    return [(n, (lambda n=n: read_table(spark, source_dir, n))) for n in names]


def snapshot_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the three source tables into the run date's snapshot folders; rows per table."""
    lake = os.path.join(run_folder(spark, "lake"), "lake")
    return jdbc.ingest_tables(spark, _sources(spark, source_dir), lake, RUN_DATE)


def partitioned_source_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction table read as two id ranges, exactly its rows."""
    return ranges.read_parquet_by_ranges(
        spark, table_path(source_dir, "transaction_data"), "id", 2, RAW_SCHEMAS["transaction_data"]
    )


def daily_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job as written: snapshots in, user-only join, five Parquet files out."""
    run = run_folder(spark, "daily_wide_table")
    lake, warehouse = os.path.join(run, "lake"), os.path.join(run, "warehouse")
    jdbc.ingest_tables(spark, _sources(spark, source_dir), lake, RUN_DATE)
    return daily.run_daily(spark, lake, warehouse, RUN_DATE, AS_WRITTEN, by="user", n_files=daily.BI_FILES)


def wide_table_by_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected daily wide table, written to the run date's warehouse partition."""
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    warehouse = os.path.join(run_folder(spark, "wide_table_by_card"), "warehouse")
    wide = daily.build_wide(users, cards, txns, RUN_DATE, AS_WRITTEN, by="card")
    daily.write_wide(wide, warehouse, RUN_DATE, by="card")
    return daily.read_wide(spark, warehouse, RUN_DATE, by="card")


def daily_batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole day by its command: snapshots, warehouse table and extract; rows of each."""
    run = run_folder(spark, "daily_batch_run")
    return run_command([source_dir, os.path.join(run, "lake"), os.path.join(run, "warehouse"), RUN_DATE.isoformat()], spark)


def warehouse_daily_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first day's stored warehouse table after the next day's changes to users, cards and transactions."""
    root = os.path.join(run_folder(spark, "warehouse_daily_update"), "wide_by_card")
    users, cards, stored = read_tables(spark, source_dir, *SOURCE_TABLES)
    users_next, cards_next, batch = read_tables(spark, source_dir, "user_data_next", "card_data_next", "transaction_data_new")
    updates.start_table(root, RUN_DATE, users, cards, stored)
    updates.apply_day(root, NEXT_DATE, (users, cards), (users_next, cards_next), stored, batch)
    return updates.read_table(spark, root)


def past_day_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first day's warehouse table, rebuilt a day later by the command from the snapshots stored on that day."""
    run = run_folder(spark, "past_day_rebuild")
    lake, warehouse = os.path.join(run, "lake"), os.path.join(run, "warehouse")
    jdbc.ingest_tables(spark, _sources(spark, source_dir), lake, RUN_DATE)
    return run_command([source_dir, lake, warehouse, NEXT_DATE.isoformat(), "--days-back", "1"], spark)


def warehouse_report_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five reports answered from the warehouse table, which is stored once."""
    return reports.report_mart(wide_table_by_card(spark, source_dir))


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, transactions and users with all subtotals by year, category, card brand and state."""
    return reports.revenue_cube(_wide(spark, source_dir))


def snapshot_profile_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column of the next day's delivery profiled against the day before."""
    pairs = [("user_data", "user_data_next"), ("card_data", "card_data_next"), ("transaction_data", "transaction_data_new")]
    return quality.profile_changes({before: read_tables(spark, source_dir, before, after) for before, after in pairs})


def bucketed_report_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same five reports from cards and transactions stored in common buckets, which join without a shuffle."""
    root = run_folder(spark, "bucketed_report_mart")
    database = f"mart_{os.path.basename(root)}"
    tables = read_tables(spark, source_dir, *SOURCE_TABLES)
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), repeats.pieces(tables[-1]))
    buckets.store_buckets(*tables, root, database, n_buckets, AS_WRITTEN.at(RUN_DATE))
    return reports.report_mart(buckets.wide_from_buckets(spark, database))


def bi_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day's warehouse stored as facts and dimensions: rows of each table, and facts without a dimension row."""
    root = run_folder(spark, "bi_star_schema")
    star_schema.store_star(*read_tables(spark, source_dir, *SOURCE_TABLES), root, RUN_DATE)
    return star_schema.check_star(spark, root, RUN_DATE)


def departed_user_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users missing from the next day's snapshot erased from all that the daily job stored; rows of each table."""
    run = run_folder(spark, "departed_user_erasure")
    lake, warehouse = os.path.join(run, "lake"), os.path.join(run, "warehouse")
    daily.run_day(spark, _sources(spark, source_dir, (*SOURCE_TABLES, "card_data_history")), lake, warehouse, RUN_DATE)
    users, users_next, cards = read_tables(spark, source_dir, "user_data", "user_data_next", "card_data")
    gone = erasure.departed_users(users, users_next)
    return erasure.erase_users(spark, lake, warehouse, gone, erasure.cards_of(gone, cards))


def pseudonymous_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse rows for analysts, written without ids or personal details.

    The secret of the keys comes from the session setting ``cardlake.pseudonym.secret``; without it, each run makes
    its own, and keys of different runs don't match.
    """
    secret = spark.conf.get(SECRET_KEY, None) or secrets.token_hex(32)
    path = os.path.join(run_folder(spark, "pseudonymous_extract"), "extract")
    files.write_date_partition(clean.pseudonymize(_wide(spark, source_dir), secret), path, RUN_DATE)
    return files.read_date_partition(spark, path, RUN_DATE)


def warehouse_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two consecutive run dates built into date partitions; totals per date."""
    run = run_folder(spark, "warehouse_backfill")
    lake, warehouse = os.path.join(run, "lake"), os.path.join(run, "warehouse")
    jdbc.ingest_tables(spark, _sources(spark, source_dir), lake, RUN_DATE)
    next_day = [
        ("user_data", lambda: read_table(spark, source_dir, "user_data_next")),
        ("card_data", lambda: read_table(spark, source_dir, "card_data_next")),
        ("transaction_data", lambda: read_table(spark, source_dir, "transaction_data_new")),
    ]
    jdbc.ingest_tables(spark, next_day, lake, NEXT_DATE)
    daily.run_daily(spark, lake, warehouse, RUN_DATE, AS_WRITTEN)
    daily.run_daily(spark, lake, warehouse, NEXT_DATE, AS_WRITTEN, transaction_days=(0, 1))
    totals = daily.date_totals(spark, warehouse)
    return totals.select(F.col("run_date").cast("date").alias("run_date"), "wide_rows", "amount_total")


def warehouse_partitioned_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card-level wide table stored by transaction year and month; rows per partition."""
    path = os.path.join(run_folder(spark, "warehouse_by_month"), "wide_by_month")
    files.write_partitioned(_wide(spark, source_dir), path, ["year", "month"])
    stored = spark.read.parquet(path)
    return stored.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))


def report_single_file_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly category revenue report written as one headed CSV file and read back."""
    report = reports.category_yearly_revenue(_wide(spark, source_dir))
    folder = os.path.join(run_folder(spark, "report_export"), "category_yearly_revenue")
    path = files.write_single_file(report, folder, "csv")
    return files.read_csv(spark, path, report.schema)


def publish_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day's warehouse rows delivered as CSV, ORC and a reporting table, with counts."""
    wide = wide_table_by_card(spark, source_dir)
    dest = os.path.join(run_folder(spark, "publish"), "extracts")
    return daily.publish_extract(spark, wide, dest, RUN_DATE)


def csv_transaction_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid records of the landed CSV transaction files; bad lines go to a quarantine table."""
    lines = read_table(spark, source_dir, "transaction_csv")
    parsed = csv_lines.parse_lines(lines)
    root = run_folder(spark, "csv_transaction_load")
    files.write_date_partition(csv_lines.quarantined_lines(parsed), os.path.join(root, "quarantine"), RUN_DATE)
    files.write_date_partition(csv_lines.valid_records(parsed), os.path.join(root, "transactions"), RUN_DATE)
    return files.read_date_partition(spark, os.path.join(root, "transactions"), RUN_DATE)


# ---------------------------------------------------------------- the corrected rule set


def _corrected_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    users, cards, txns = read_tables(spark, source_dir, "user_data", "card_data", "transaction_data")
    return joins.wide_table_by_card(users, cards, txns, CORRECTED.at(RUN_DATE))


def corrected_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card-level wide table under the corrected rules, ready for BI.

    Refunds keep their sign, money with thousands separators and one-digit
    months parse, error matching ignores case, ZIP codes are padded and both
    coordinates are range-checked; the hour is an integer (the clock text is
    kept as ``time_of_day``), card numbers are cut to their last four digits
    and the CVV is dropped.
    """
    return clean.mask_card_details(clean.integer_hour(_corrected_wide(spark, source_dir)))


def signed_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per category group with refunds subtracted (amounts keep their sign)."""
    return reports.category_yearly_revenue(_corrected_wide(spark, source_dir))
