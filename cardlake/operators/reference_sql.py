"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

The cleaning stages live in ``clean_users.sql``, ``clean_cards.sql`` and
``clean_transactions.sql`` beside this module; the constants below state the
joins and reports over them. ``reference_sql(name)`` composes a complete
statement over the raw tables, registered as views under their own names.
Money sums are taken over exact decimals, as the Spark queries do.
"""

from __future__ import annotations

import os

from cardlake.operators.clean import CLEAN_USER_COLUMNS
from cardlake.operators.joins import USER_CARD_CARD_COLUMNS, WIDE_BY_CARD_COLUMNS, WIDE_TRANSACTION_COLUMNS
from cardlake.schemas import RAW_SCHEMAS

_HERE = os.path.dirname(__file__)


def _sql_file(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))


def _q(c: str) -> str:
    return f'"{c}"'


MONEY = "CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE)"


def _clean_transactions(source: str) -> str:
    return _sql_file("clean_transactions").replace("{transactions}", source)


def _wide_by_card(transactions: str) -> str:
    users = ", ".join(f"u.{_q(c)}" for c in CLEAN_USER_COLUMNS)
    cards = ", ".join(f"c.{_q(c)}" for c in USER_CARD_CARD_COLUMNS)
    txns = ", ".join(f"t.{_q(c)}" for c in WIDE_TRANSACTION_COLUMNS)
    return (
        f"SELECT {users}, {cards}, {txns} FROM ({_clean_transactions(transactions)}) t "
        f"JOIN ({_sql_file('clean_cards')}) c ON t.card_id = c.card_id "
        f"JOIN ({_sql_file('clean_users')}) u ON u.user_id = c.client_id AND t.client_id = u.user_id"
    )


def _wide_by_user() -> str:
    users = ", ".join(f"u.{_q(c)}" for c in CLEAN_USER_COLUMNS)
    cards = ", ".join(f"c.{_q(c)}" for c in USER_CARD_CARD_COLUMNS if c != "card_id")
    txns = ", ".join(f"t.{_q(c)}" for c in WIDE_TRANSACTION_COLUMNS)
    return (
        f"SELECT {users}, {cards}, {txns} FROM ({_sql_file('clean_users')}) u "
        f"JOIN ({_sql_file('clean_cards')}) c ON u.user_id = c.client_id "
        f"JOIN ({_clean_transactions('transaction_data')}) t ON t.client_id = u.user_id"
    )


WIDE_BY_CARD = _wide_by_card("(SELECT DISTINCT * FROM transaction_data)")

# Reports over the card-level wide table, which the composed statement names ``wide``.
ON_WIDE = {
    "past_day_rebuild": "SELECT * FROM wide",
    "revenue_cube": f"""
        SELECT list_filter([CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                            CASE WHEN grouping(card_brand_category) = 0 THEN 'card_brand_category' END,
                            CASE WHEN grouping(merchant_state) = 0 THEN 'merchant_state' END], lambda x: x IS NOT NULL) AS grouped_by,
               year, category, card_brand_category, merchant_state, count(*) AS transactions, count(DISTINCT user_id) AS users,
               {MONEY} AS Total_revenue
        FROM wide GROUP BY CUBE (year, category, card_brand_category, merchant_state)""",
    "user_yearly_spend": f"SELECT user_id, year, {MONEY} AS Highest_transaction_amount FROM wide GROUP BY 1, 2",
    "top_spender_per_year": f"""
        SELECT user_id, year, Highest_transaction_amount, CAST(1 AS INTEGER) AS "Rank" FROM (
            SELECT *, row_number() OVER (PARTITION BY year ORDER BY Highest_transaction_amount DESC NULLS LAST,
                                         user_id) AS rn
            FROM (SELECT user_id, year, {MONEY} AS Highest_transaction_amount FROM wide GROUP BY 1, 2) s
        ) r WHERE rn = 1""",
    "top_spenders_per_year": f"""
        SELECT user_id, year, total AS Highest_transaction_amount, CAST(place AS INTEGER) AS Rank FROM (
            SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST, user_id) AS place
            FROM (SELECT user_id, year, {MONEY} AS total FROM wide GROUP BY 1, 2) s) r WHERE place <= 10""",
    "merchant_state_channel_mix": f"""
        SELECT CASE WHEN upper(trim(merchant_city)) = 'ONLINE' THEN 'ONLINE' ELSE merchant_state END AS merchant_state,
            CASE WHEN use_card THEN 'swipe' WHEN use_online THEN 'online' ELSE 'other' END AS channel,
            count(*) AS transactions, {MONEY} AS total_amount FROM wide GROUP BY 1, 2""",
    "monthly_transaction_count": "SELECT substr(date, 1, 7) AS month_year, count(*) AS Count_id FROM wide GROUP BY 1",
    "daily_transaction_count": "SELECT transaction_date, count(*) AS Count_id FROM wide GROUP BY 1",
    "daily_count_between": """SELECT transaction_date, count(*) AS Count_id FROM wide
        WHERE transaction_date BETWEEN DATE '2019-10-12' AND DATE '2019-10-25' GROUP BY 1""",
    "merchant_yearly_revenue": f"SELECT merchant_id, year, {MONEY} AS Total_revenue FROM wide GROUP BY 1, 2",
    "category_yearly_revenue": f"SELECT category, year, {MONEY} AS Total_revenue FROM wide GROUP BY 1, 2",
    "report_single_file_export": f"SELECT category, year, {MONEY} AS Total_revenue FROM wide GROUP BY 1, 2",
    "high_spenders": f"""SELECT * FROM (SELECT user_id, {MONEY} AS Highest_transaction FROM wide GROUP BY 1) s
        WHERE Highest_transaction > 10377865.02""",
    "top_merchants_by_revenue": f"""SELECT merchant_id, {MONEY} AS Total_revenue FROM wide GROUP BY 1
        ORDER BY Total_revenue DESC NULLS LAST, merchant_id LIMIT 20""",
    "state_revenue": f"""SELECT merchant_state, {MONEY} AS total_revenue, count(*) AS transaction_count
        FROM wide GROUP BY 1""",
    "credit_band_spend": f"""SELECT credit_score_indicator, year, count(DISTINCT user_id) AS users,
        count(*) AS transactions, {MONEY} AS total_amount FROM wide GROUP BY 1, 2""",
    "channel_mix_by_year": f"""
        SELECT year, channel, transactions, total_amount,
               CAST(round(CAST(CAST(transactions / sum(transactions) OVER (PARTITION BY year) AS VARCHAR)
                    AS DECIMAL(38, 18)), 4) AS DOUBLE) AS share
        FROM (SELECT year, CASE WHEN use_card THEN 'swipe' WHEN use_online THEN 'online' ELSE 'other' END AS channel,
                     count(*) AS transactions, {MONEY} AS total_amount FROM wide GROUP BY 1, 2) s""",
    "card_brand_revenue_by_year": f"""SELECT card_brand_category, year, count(*) AS transactions,
        {MONEY} AS total_amount FROM wide GROUP BY 1, 2""",
    "age_band_spend": f"""
        SELECT CASE WHEN current_new_age IS NULL THEN NULL WHEN current_new_age < 18 THEN '<18'
                    WHEN current_new_age < 30 THEN '18-29' WHEN current_new_age < 40 THEN '30-39'
                    WHEN current_new_age < 50 THEN '40-49' WHEN current_new_age < 60 THEN '50-59'
                    WHEN current_new_age < 70 THEN '60-69' ELSE '70+' END AS age_band,
               category, count(DISTINCT user_id) AS users, count(*) AS transactions, {MONEY} AS total_amount
        FROM wide GROUP BY 1, 2""",
    "monthly_active_users": """SELECT strftime(transaction_date, '%Y-%m') AS month_year,
        count(DISTINCT user_id) AS active_users, count(DISTINCT card_id) AS active_cards, count(*) AS transactions
        FROM wide WHERE transaction_date IS NOT NULL GROUP BY 1""",
    "user_activity_span": """SELECT user_id, min(transaction_date) AS first_transaction_date,
        max(transaction_date) AS last_transaction_date, count(DISTINCT transaction_date) AS active_days,
        count(*) AS transactions FROM wide GROUP BY 1""",
    "user_monthly_category_spend": f"""SELECT user_id, date_trunc('month', transaction_date)::DATE AS month_start,
        category, count(*) AS transactions, {MONEY} AS total_amount
        FROM wide WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3""",
    "dark_web_card_activity": f"""SELECT user_id, count(DISTINCT card_id) AS flagged_cards, count(*) AS transactions,
        {MONEY} AS total_amount, max(transaction_date) AS last_transaction_date
        FROM wide WHERE card_on_dark_web GROUP BY 1""",
    "transaction_range_buckets": """
        SELECT CASE WHEN transaction_date > DATE '2010-01-01' AND transaction_date < DATE '2010-12-31'
                    THEN '>2010-01-01 to <2010-12-31'
                    WHEN transaction_date > DATE '2011-01-01' AND transaction_date < DATE '2011-12-31'
                    THEN '>2011-01-01 to <2011-12-31'
                    WHEN transaction_date = DATE '2012-01-01' THEN '==2012-01-01' END AS Range_bucket,
               count(*) AS transaction_count FROM wide GROUP BY 1""",
    "expired_card_use": """SELECT "Transaction_id", card_id, expires, transaction_date, amount FROM wide
        WHERE expires IS NOT NULL AND transaction_date IS NOT NULL
          AND transaction_date >= expires + INTERVAL 1 MONTH""",
    "transactions_before_account_open": """SELECT card_id, acct_open_date, count(*) AS early_transactions,
        min(transaction_date) AS first_transaction_date FROM wide
        WHERE acct_open_date IS NOT NULL AND transaction_date IS NOT NULL AND transaction_date < acct_open_date
        GROUP BY 1, 2""",
    "warehouse_partitioned_by_month": "SELECT year, month, count(*) AS rows FROM wide GROUP BY 1, 2",
    "hourly_activity_profile": """SELECT CAST(substr(hour_of_day, 1, 2) AS INTEGER) AS hour, count(*) AS transactions,
        CAST(round(sum(CAST(amount AS DECIMAL(38, 6))) / count(amount), 2) AS DOUBLE) AS avg_amount
        FROM wide GROUP BY 1""",
    "category_share_by_year": """
        SELECT year, category, CAST(round(s, 2) AS DOUBLE) AS revenue,
               CAST(round(CAST(CAST(CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY year) AS DOUBLE), 0)
                    AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS revenue_share
        FROM (SELECT year, category, sum(CAST(amount AS DECIMAL(38, 6))) AS s FROM wide
              WHERE year IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2) x""",
    "credit_limit_utilization": """
        SELECT card_id, month_start, CAST(round(s, 2) AS DOUBLE) AS spend, credit_limit,
               CAST(round(CAST(CAST(CAST(s AS DOUBLE) / credit_limit AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE)
               AS utilization,
               s > CAST(credit_limit AS DECIMAL(38, 6)) AS over_limit
        FROM (SELECT card_id, date_trunc('month', transaction_date)::DATE AS month_start,
                     sum(CAST(amount AS DECIMAL(38, 6))) AS s, max(credit_limit) AS credit_limit
              FROM wide WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND credit_limit > 0
              GROUP BY 1, 2) x""",
    "user_retention_cohorts": """
        SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later, cohort_users,
               count(*) AS active_users, count(*) / cohort_users AS retention
        FROM (SELECT DISTINCT user_id, date_trunc('month', transaction_date)::DATE AS m FROM wide
              WHERE transaction_date IS NOT NULL) a
        JOIN (SELECT user_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
              FROM (SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month FROM wide
                    WHERE transaction_date IS NOT NULL GROUP BY 1) f) c USING (user_id) GROUP BY 1, 2, 3""",
    "warehouse_report_mart": " UNION ALL ".join(
        f"SELECT '{report}' AS report, {member} AS member, year, count(*) AS Count_id, {MONEY} AS Total_revenue "
        "FROM wide GROUP BY 2, 3"
        for report, member in (
            ("user", "CAST(user_id AS VARCHAR)"), ("merchant", "CAST(merchant_id AS VARCHAR)"), ("category", "category"),
            ("month", "strftime(transaction_date, '%Y-%m')"), ("day", "strftime(transaction_date, '%Y-%m-%d')"),
        )
    ),
    "wide_table_by_card": "SELECT * FROM wide",
    "warehouse_rerun": "SELECT * FROM wide",
    "column_null_profile": " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS null_count, count(*) AS rows FROM wide"
        for c in WIDE_BY_CARD_COLUMNS
    ),
}

ON_CLEAN_USERS = {
    "clean_users": "SELECT * FROM cu",
    "users_missing_coordinates": "SELECT user_id, latitude, longitude FROM cu WHERE latitude IS NULL OR longitude IS NULL",
    "years_until_retirement": """SELECT user_id, current_new_age,
        retirement_age - current_new_age AS years_until_retirement FROM cu""",
    "debt_to_income_bands": """
        SELECT CASE WHEN dept_to_income_ration IS NULL THEN NULL WHEN dept_to_income_ration < 0.5 THEN '<0.5'
                    WHEN dept_to_income_ration < 1 THEN '0.5-1' WHEN dept_to_income_ration < 2 THEN '1-2'
                    ELSE '2+' END AS band,
               count(*) AS users, round(avg(credit_score), 1) AS avg_credit_score FROM cu GROUP BY 1""",
}

ON_CLEAN_CARDS = {
    "clean_cards": "SELECT * FROM cc",
    "avg_credit_limit": """SELECT card_type, card_brand,
        CAST(round(sum(CAST(credit_limit AS DECIMAL(38, 6))) / count(credit_limit), 2) AS DOUBLE) AS Average
        FROM cc GROUP BY 1, 2""",
    "account_openings_by_month": """SELECT strftime(acct_open_date, '%Y-%m') AS month_year, count(*) AS total_acc_open
        FROM cc WHERE strftime(acct_open_date, '%Y-%m') = '2019-10' GROUP BY 1""",
}

ON_CLEAN_TRANSACTIONS = {
    "clean_transactions": "SELECT * FROM ct",
    "error_reason_counts": "SELECT errors, year, count(*) AS transactions FROM ct GROUP BY 1, 2",
    "streaming_daily_counts": "SELECT transaction_date, count(*) AS Count_id FROM ct GROUP BY 1",
    "streaming_merchant_daily_revenue": f"""SELECT merchant_id, transaction_date, count(*) AS transactions,
        {MONEY} AS revenue FROM ct GROUP BY 1, 2""",
}

ON_RAW = {
    "card_number_check": """SELECT id AS card_id, card_number, CAST(length(CAST(abs(card_number) AS VARCHAR)) AS INTEGER)
        AS length, CASE WHEN length(CAST(abs(card_number) AS VARCHAR)) = 16 THEN 'valid' ELSE 'invalid' END
        AS length_validation FROM card_data""",
    "card_length_counts": """SELECT CAST(length(CAST(abs(card_number) AS VARCHAR)) AS INTEGER) AS length,
        CASE WHEN length(CAST(abs(card_number) AS VARCHAR)) = 16 THEN 'valid' ELSE 'invalid' END AS length_validation,
        count(*) AS cards FROM card_data GROUP BY 1, 2""",
    "non_sixteen_digit_cards": """SELECT id AS card_id, card_brand, card_number,
        CAST(length(CAST(abs(card_number) AS VARCHAR)) AS INTEGER) AS length FROM card_data
        WHERE card_number IS NOT NULL AND length(CAST(abs(card_number) AS VARCHAR)) <> 16""",
    "distinct_mcc_count": "SELECT count(*) AS distinct_mcc FROM (SELECT DISTINCT mcc FROM transaction_data) d",
    "coordinate_null_counts": """SELECT count(*) AS users, count(*) FILTER (WHERE latitude IS NULL) AS lat_null_raw,
        count(*) FILTER (WHERE longitude IS NULL) AS lon_null_raw,
        count(*) FILTER (WHERE NOT coalesce(latitude > -90 AND latitude < 90, FALSE)) AS lat_null_clean,
        count(*) FILTER (WHERE longitude IS NULL) AS lon_null_clean FROM user_data""",
    "join_key_audit": """
        SELECT 'txn_unknown_user' AS check_name, count(*) AS rows FROM transaction_data t
            WHERE NOT EXISTS (SELECT 1 FROM user_data u WHERE u.id = t.client_id)
        UNION ALL SELECT 'txn_unknown_card', count(*) FROM transaction_data t
            WHERE NOT EXISTS (SELECT 1 FROM card_data c WHERE c.id = t.card_id)
        UNION ALL SELECT 'txn_card_other_user', count(*) FROM transaction_data t JOIN card_data c ON c.id = t.card_id
            WHERE c.client_id IS DISTINCT FROM t.client_id OR t.client_id IS NULL
        UNION ALL SELECT 'card_unknown_user', count(*) FROM card_data c
            WHERE NOT EXISTS (SELECT 1 FROM user_data u WHERE u.id = c.client_id)
        UNION ALL SELECT 'user_without_card', count(*) FROM user_data u
            WHERE NOT EXISTS (SELECT 1 FROM card_data c WHERE c.client_id = u.id)""",
    "user_coordinate_repair": """
        WITH m AS (
            SELECT median(latitude) FILTER (WHERE latitude BETWEEN -90 AND 90) AS lat_m,
                   median(longitude) FILTER (WHERE longitude BETWEEN -180 AND 180) AS lon_m FROM user_data)
        SELECT id AS user_id,
               CASE WHEN latitude BETWEEN -90 AND 90 THEN latitude ELSE lat_m END AS latitude,
               CASE WHEN longitude BETWEEN -180 AND 180 THEN longitude ELSE lon_m END AS longitude,
               NOT coalesce(latitude BETWEEN -90 AND 90, FALSE) AS lat_imputed,
               NOT coalesce(longitude BETWEEN -180 AND 180, FALSE) AS lon_imputed
        FROM user_data, m""",
    "transaction_dedup": """SELECT *, count(*) OVER (PARTITION BY id) AS versions
        FROM (SELECT DISTINCT * FROM transaction_data) d""",
    "partitioned_source_read": "SELECT * FROM transaction_data",
    "merchant_error_rates": """
        SELECT merchant_id, count(*) AS transactions, count(*) FILTER (WHERE e <> 'No Error') AS error_transactions,
               count(*) FILTER (WHERE e = 'Transaction Declined') AS declined,
               CAST(round(CAST(count(*) FILTER (WHERE e <> 'No Error') AS DECIMAL(38, 10)) / count(*), 4) AS DOUBLE)
               AS error_rate
        FROM (SELECT merchant_id, CASE WHEN errors IS NULL THEN 'No Error'
                    WHEN errors IN ('NULL', 'N/A', 'NA', 'null') THEN 'No Error'
                    WHEN errors LIKE '%timeout%' THEN 'Timeout Error'
                    WHEN errors LIKE '%decline%' THEN 'Transaction Declined'
                    WHEN errors LIKE '%invalid%' THEN 'Invalid Entry' ELSE errors END AS e
              FROM (SELECT DISTINCT * FROM transaction_data) d) x GROUP BY 1""",
    "refund_summary_by_merchant": """
        SELECT merchant_id, count(*) FILTER (WHERE NOT refund) AS sale_count,
               CAST(coalesce(round(sum(v) FILTER (WHERE NOT refund), 2), 0) AS DOUBLE) AS sale_total,
               count(*) FILTER (WHERE refund) AS refund_count,
               CAST(coalesce(round(sum(v) FILTER (WHERE refund), 2), 0) AS DOUBLE) AS refund_total,
               CAST(coalesce(round(sum(v) FILTER (WHERE NOT refund), 2), 0)
                    - coalesce(round(sum(v) FILTER (WHERE refund), 2), 0) AS DOUBLE) AS net_total
        FROM (SELECT merchant_id, contains(amount, '-') AS refund,
                     CAST(CASE WHEN regexp_full_match(regexp_replace(amount, '[$,-]', '', 'g'),
                                                      '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
                          THEN TRY_CAST(trim(regexp_replace(amount, '[$,-]', '', 'g')) AS DOUBLE) END
                          AS DECIMAL(38, 6)) AS v
              FROM (SELECT DISTINCT * FROM transaction_data) d) x
        WHERE v IS NOT NULL GROUP BY 1""",
    "transaction_resend_check": """
        WITH d AS (SELECT DISTINCT * FROM transaction_data), b AS (SELECT DISTINCT * FROM transaction_data_new),
        dv AS (SELECT id, count(*) AS day_versions FROM d GROUP BY 1),
        bv AS (SELECT id, count(*) AS batch_versions FROM b GROUP BY 1),
        un AS (SELECT id, count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM d) x GROUP BY 1)
        SELECT dv.id, day_versions, batch_versions, CASE WHEN un.n IS NULL THEN 'identical' ELSE 'changed' END AS status
        FROM dv JOIN bv ON dv.id = bv.id LEFT JOIN un ON un.id = dv.id""",
}


AMOUNT = """CASE WHEN regexp_full_match(regexp_replace(amount, '[$,-]', '', 'g'), '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
    THEN TRY_CAST(trim(regexp_replace(amount, '[$,-]', '', 'g')) AS DOUBLE) END"""
DARK_WEB_FLAG = "lower(trim(c.card_on_dark_web)) IN ('t', 'true', 'y', 'yes', '1')"

# Streaming queries: their final tables, once every row has arrived.
ON_EVENT_TIMES = {
    "streaming_late_rows": """
        SELECT id, ts AS event_time, CAST(date_diff('second', ts, pm) AS BIGINT) AS lateness_seconds FROM (
            SELECT id, ts, max(ts) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
            FROM et WHERE ts IS NOT NULL) x
        WHERE ts < pm - INTERVAL 24 HOUR""",
    "streaming_card_bursts": """
        SELECT card_id, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(DISTINCT id) AS transactions
        FROM et WHERE ts IS NOT NULL AND card_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 3""",
    "streaming_user_running_totals": f"""
        SELECT client_id, count(*) AS transactions,
               CAST(round(sum(CAST({AMOUNT} AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_amount,
               max(ts) AS last_event_time
        FROM (SELECT DISTINCT * FROM et) d WHERE client_id IS NOT NULL GROUP BY 1""",
    "streaming_dark_web_alerts": f"""
        SELECT t.id AS "Transaction_id", t.card_id, t.client_id, CAST(t.ts AS DATE) AS transaction_date,
               {AMOUNT.replace("amount", "t.amount")} AS amount
        FROM et t JOIN card_data c ON c.id = t.card_id WHERE {DARK_WEB_FLAG}""",
}


ON_EVENT_TIMES["newly_exposed_cards"] = f"""
    , n AS (SELECT id, client_id, {DARK_WEB_FLAG.replace("c.", "")} AS f FROM card_data_next),
         o AS (SELECT id, {DARK_WEB_FLAG.replace("c.", "")} AS f FROM card_data),
         x AS (SELECT n.id AS card_id, n.client_id FROM n LEFT JOIN o ON o.id = n.id
               WHERE n.f AND NOT coalesce(o.f, FALSE)),
         r AS (SELECT card_id, count(*) AS k FROM et
               WHERE ts >= TIMESTAMP '2019-10-02 00:00:00' AND ts < TIMESTAMP '2019-11-01 00:00:00' GROUP BY 1)
    SELECT x.card_id, x.client_id, coalesce(r.k, 0) AS recent_transactions FROM x LEFT JOIN r ON r.card_id = x.card_id"""
ON_EVENT_TIMES["late_arrival_report"] = """
    SELECT CAST(ts AS DATE) AS event_date, count(*) AS late_rows, count(DISTINCT id) AS distinct_ids
    FROM et WHERE ts < TIMESTAMP '2019-11-01 00:00:00' GROUP BY 1"""
ON_EVENT_TIMES["transaction_quarantine"] = f"""
    SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc,
           errors, reason FROM (
        SELECT t.*, CASE WHEN t.ts IS NULL THEN 'bad_date'
                         WHEN ({AMOUNT.replace("amount", "t.amount")}) IS NULL THEN 'bad_amount'
                         WHEN NOT EXISTS (SELECT 1 FROM user_data u WHERE u.id = t.client_id) THEN 'unknown_user'
                         WHEN c.id IS NULL THEN 'unknown_card'
                         WHEN c.client_id IS DISTINCT FROM t.client_id OR t.client_id IS NULL
                         THEN 'card_owner_mismatch' END AS reason
        FROM et t LEFT JOIN card_data c ON c.id = t.card_id) q
    WHERE reason IS NOT NULL"""

USER_COLUMNS = ("id", "current_age", "retirement_age", "birth_year", "birth_month", "gender", "address", "latitude",
                "longitude", "per_capita_income", "yearly_income", "total_debt", "credit_score", "num_credit_cards")
CARD_COLUMNS = ("id", "client_id", "card_brand", "card_type", "card_number", "expires", "cvv", "has_chip",
                "num_cards_issued", "credit_limit", "acct_open_date", "year_pin_last_changed", "card_on_dark_web")


def _diff(old: str, new: str, columns, key_alias: str) -> str:
    cols = sorted(c for c in columns if c != "id")
    checks = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in cols)
    return f"""
        SELECT coalesce(o.id, n.id) AS {key_alias},
               CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
               CASE WHEN o.id IS NULL OR n.id IS NULL THEN []::VARCHAR[]
                    ELSE list_sort(list_filter([{checks}], lambda x: x IS NOT NULL)) END AS changed_columns
        FROM {old} o FULL JOIN {new} n ON o.id = n.id
        WHERE o.id IS NULL OR n.id IS NULL OR len(list_filter([{checks}], lambda x: x IS NOT NULL)) > 0"""


def _history(old: str, new: str, columns) -> str:
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in columns)
    o_cols = ", ".join(f"o.{c}" for c in columns)
    n_cols = ", ".join(f"n.{c}" for c in columns)
    d0, d1 = "DATE '2019-11-01'", "DATE '2019-11-02'"
    return f"""
        SELECT {o_cols}, {d0} AS valid_from,
               CASE WHEN n.id IS NOT NULL AND {same} THEN NULL ELSE {d1} END AS valid_to,
               n.id IS NOT NULL AND {same} AS is_current
        FROM {old} o LEFT JOIN {new} n ON o.id = n.id
        UNION ALL
        SELECT {n_cols}, {d1}, NULL, TRUE FROM {new} n LEFT JOIN {old} o ON o.id = n.id
        WHERE o.id IS NULL OR NOT ({same})"""


ON_RAW["user_snapshot_diff"] = _diff("user_data", "user_data_next", USER_COLUMNS, "user_id")
ON_RAW["card_snapshot_diff"] = _diff("card_data", "card_data_next", CARD_COLUMNS, "card_id")
ON_RAW["user_history_versions"] = _history("user_data", "user_data_next", USER_COLUMNS)
ON_RAW["card_history_versions"] = _history("card_data", "card_data_next", CARD_COLUMNS)
ON_RAW["user_join_inflation"] = f"""
    WITH uc AS (SELECT user_id, count(*) AS cards FROM ({_sql_file('clean_users')}) u
                JOIN card_data c ON c.client_id = u.user_id GROUP BY 1),
         tx AS (SELECT client_id, count(*) AS n FROM transaction_data GROUP BY 1),
         w AS (SELECT user_id, count(*) AS k FROM ({WIDE_BY_CARD}) wide GROUP BY 1)
    SELECT uc.user_id, uc.cards, uc.cards * tx.n AS user_join_rows, coalesce(w.k, 0) AS card_join_rows
    FROM uc JOIN tx ON tx.client_id = uc.user_id LEFT JOIN w ON w.user_id = uc.user_id"""


def _next_day_wide() -> str:
    """The card-level wide table of the next run date: next snapshots, both days' distinct transactions."""
    both = "(SELECT * FROM transaction_data UNION SELECT * FROM transaction_data_new)"
    return (_wide_by_card(both)
            .replace("FROM user_data\n", "FROM user_data_next\n").replace("FROM card_data\n", "FROM card_data_next\n"))


ON_RAW["warehouse_backfill"] = f"""
    SELECT DATE '2019-11-01' AS run_date, count(*) AS wide_rows, {MONEY} AS amount_total FROM ({WIDE_BY_CARD}) a
    UNION ALL
    SELECT DATE '2019-11-02', count(*), {MONEY} FROM ({_next_day_wide()}) b"""
ON_RAW["snapshot_ingest"] = """
    SELECT 'user_data' AS table_name, DATE '2019-11-01' AS snapshot_date, count(*) AS row_count FROM user_data
    UNION ALL SELECT 'card_data', DATE '2019-11-01', count(*) FROM card_data
    UNION ALL SELECT 'transaction_data', DATE '2019-11-01', count(*) FROM transaction_data"""
ON_RAW["publish_extract"] = f"""
    SELECT d.destination, n.k AS row_count, TRUE AS matches
    FROM (SELECT count(*) AS k FROM ({WIDE_BY_CARD}) w) n,
         (SELECT unnest(['csv', 'orc', 'database']) AS destination) d"""


ON_RAW["signed_category_revenue"] = f"""
    WITH et AS ({_sql_file('event_times').replace('{transactions}', '(SELECT DISTINCT * FROM transaction_data)')})
    SELECT category, year, CAST(round(sum(CAST(signed AS DECIMAL(38, 6))), 2) AS DOUBLE) AS Total_revenue FROM (
        SELECT CASE WHEN t.mcc BETWEEN 5400 AND 5499 THEN 'Retail' WHEN t.mcc BETWEEN 5812 AND 5814 THEN 'Food'
                    WHEN t.mcc BETWEEN 3000 AND 3299 THEN 'Travel' WHEN t.mcc BETWEEN 4814 AND 4899 THEN 'Telecom'
                    ELSE 'Other' END AS category,
               CAST(year(t.ts) AS INTEGER) AS year,
               CASE WHEN contains(t.amount, '-') THEN -({AMOUNT.replace("amount", "t.amount")})
                    ELSE {AMOUNT.replace("amount", "t.amount")} END AS signed
        FROM et t JOIN card_data c ON t.card_id = c.id
        JOIN user_data u ON u.id = c.client_id AND t.client_id = u.id) x
    GROUP BY 1, 2"""


ON_RAW["daily_batch_run"] = f"""
    SELECT DATE '2019-11-01' AS run_date, 'user_data' AS result, count(*) AS row_count FROM user_data
    UNION ALL SELECT DATE '2019-11-01', 'card_data', count(*) FROM card_data
    UNION ALL SELECT DATE '2019-11-01', 'transaction_data', count(*) FROM transaction_data
    UNION ALL SELECT DATE '2019-11-01', unnest(['warehouse', 'extract']), k FROM (SELECT count(*) AS k FROM ({WIDE_BY_CARD}) w) n"""
ON_RAW["common_purchase_points"] = f"""
    WITH used AS (SELECT DISTINCT t.merchant_id, c.id, {DARK_WEB_FLAG} AS exposed FROM transaction_data t
                  JOIN card_data c ON c.id = t.card_id WHERE t.merchant_id IS NOT NULL
                  AND lower(trim(c.card_on_dark_web)) IN ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0'))
    SELECT merchant_id, count(*) AS cards, count(*) FILTER (WHERE exposed) AS exposed_cards,
           count(*) FILTER (WHERE exposed) / count(*) AS exposed_share,
           count(*) FILTER (WHERE exposed) / count(*)
               / nullif((SELECT avg(CAST(exposed AS INTEGER)) FROM (SELECT DISTINCT id, exposed FROM used) d), 0) AS lift
    FROM used GROUP BY 1"""
ON_RAW["restated_monthly_revenue"] = f"""
    WITH b AS ({_clean_transactions('(SELECT DISTINCT * FROM transaction_data)')}),
         n AS ({_clean_transactions('(SELECT DISTINCT * FROM transaction_data_new)')}),
         a AS (SELECT * FROM b WHERE "Transaction_id" NOT IN (SELECT id FROM transaction_data_new) UNION ALL SELECT * FROM n),
         o AS (SELECT year, month, category, count(*) AS k, coalesce({MONEY}, 0) AS r FROM b GROUP BY 1, 2, 3),
         w AS (SELECT year, month, category, count(*) AS k, coalesce({MONEY}, 0) AS r FROM a GROUP BY 1, 2, 3)
    SELECT coalesce(o.year, w.year) AS year, coalesce(o.month, w.month) AS month, coalesce(o.category, w.category) AS category,
           coalesce(o.k, 0) AS transactions_before, coalesce(w.k, 0) AS transactions_after,
           coalesce(o.r, 0) AS revenue_before, coalesce(w.r, 0) AS revenue_after,
           round(coalesce(w.r, 0) - coalesce(o.r, 0), 2) AS revenue_change
    FROM o FULL JOIN w ON o.year IS NOT DISTINCT FROM w.year AND o.month IS NOT DISTINCT FROM w.month
        AND o.category IS NOT DISTINCT FROM w.category
    WHERE o.k IS DISTINCT FROM w.k OR o.r IS DISTINCT FROM w.r"""


def _usual(column: str, value: str) -> str:
    """The most frequent value per merchant, the smallest among equally frequent ones."""
    return f"""(SELECT merchant_id, arg_min(v, place) AS {column} FROM (
        SELECT merchant_id, v, row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, v) AS place
        FROM (SELECT merchant_id, {value} AS v FROM d) x WHERE v IS NOT NULL GROUP BY 1, 2) y GROUP BY 1)"""


ON_RAW["merchant_directory"] = f"""
    WITH d AS (SELECT DISTINCT * FROM transaction_data)
    SELECT m.merchant_id, merchant_city, merchant_state, mcc,
           CASE WHEN mcc BETWEEN 5400 AND 5499 THEN 'Retail' WHEN mcc BETWEEN 5812 AND 5814 THEN 'Food'
                WHEN mcc BETWEEN 3000 AND 3299 THEN 'Travel' WHEN mcc BETWEEN 4814 AND 4899 THEN 'Telecom'
                ELSE 'Other' END AS category, transactions
    FROM (SELECT merchant_id, count(*) AS transactions FROM d WHERE merchant_id IS NOT NULL GROUP BY 1) m
    LEFT JOIN {_usual('merchant_city', "nullif(upper(replace(trim(merchant_city), 'ß', 'SS')), '')")} c ON c.merchant_id = m.merchant_id
    LEFT JOIN {_usual('merchant_state', "nullif(upper(trim(merchant_state)), '')")} s ON s.merchant_id = m.merchant_id
    LEFT JOIN {_usual('mcc', 'mcc')} k ON k.merchant_id = m.merchant_id"""


_LIMIT = "regexp_replace(credit_limit, '[$]', '', 'g')"
ON_RAW["card_monthly_features"] = f"""
    WITH t AS (
        SELECT card_id, transaction_date AS day, CAST(amount AS DECIMAL(38, 6)) AS amount
        FROM ({_clean_transactions('(SELECT DISTINCT * FROM transaction_data)')}) c
        WHERE card_id IS NOT NULL AND transaction_date <= DATE '2019-10-31'),
    m AS (
        SELECT card_id, CAST(unnest(generate_series(date_trunc('month', min(day)) + INTERVAL 1 MONTH, TIMESTAMP '2019-10-01',
                                                    INTERVAL 1 MONTH)) AS DATE) AS month
        FROM t GROUP BY card_id),
    f AS (
        SELECT card_id, month, count(*) FILTER (day < month AND day >= month - INTERVAL 1 MONTH) AS n1,
               sum(amount) FILTER (day < month AND day >= month - INTERVAL 1 MONTH) AS a1,
               count(*) FILTER (day < month AND day >= month - INTERVAL 12 MONTH) AS n12,
               sum(amount) FILTER (day < month AND day >= month - INTERVAL 12 MONTH) AS a12,
               datediff('month', max(day) FILTER (day < month), month) AS since,
               sum(amount) FILTER (day >= month AND day < month + INTERVAL 1 MONTH) AS own
        FROM m JOIN t USING (card_id) GROUP BY 1, 2),
    v AS (
        SELECT id, valid_from, lower(trim(card_on_dark_web)) AS flag,
               CASE WHEN regexp_full_match({_LIMIT}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') THEN TRY_CAST(trim({_LIMIT}) AS DOUBLE) END AS credit_limit
        FROM card_data_history)
    SELECT card_id, month, n1, CAST(round(coalesce(a1, 0), 2) AS DOUBLE), n12, CAST(round(coalesce(a12, 0), 2) AS DOUBLE), since, credit_limit,
           CASE WHEN flag IN ('t', 'true', 'y', 'yes', '1') THEN TRUE WHEN flag IN ('f', 'false', 'n', 'no', '0') THEN FALSE END,
           CAST(round(coalesce(own, 0), 2) AS DOUBLE)
    FROM f ASOF LEFT JOIN v ON f.card_id = v.id AND f.month >= v.valid_from"""

ON_WIDE["bi_star_schema"] = """
    SELECT 'fact_transaction' AS table_name, count(*) AS row_count, NULL AS unmatched_facts FROM wide
    UNION ALL SELECT 'dim_user', count(*), 0 FROM user_data
    UNION ALL SELECT 'dim_card', count(*), 0 FROM card_data
    UNION ALL SELECT 'dim_merchant', count(DISTINCT merchant_id) + 1, 0 FROM transaction_data
    UNION ALL SELECT 'dim_date', coalesce(datediff('day', min(transaction_date), max(transaction_date)) + 1, 0) + 1, 0 FROM wide"""


def _erased(name: str, table: str, user: str, card: str = "NULL") -> str:
    return f"""SELECT '{name}' AS stored_table, count(*) AS rows_before, count_if(theirs) AS rows_erased, count(*) - count_if(theirs) AS rows_after
        FROM (SELECT coalesce({user} IN (SELECT id FROM gone), FALSE) OR coalesce({card} IN (SELECT id FROM gone_cards), FALSE) AS theirs FROM {table}) x"""


ON_RAW["departed_user_erasure"] = f"""
    WITH wide AS ({WIDE_BY_CARD}),
    gone AS (SELECT id FROM user_data WHERE id NOT IN (SELECT id FROM user_data_next)),
    gone_cards AS (SELECT id FROM card_data WHERE client_id IN (SELECT id FROM gone))
    """ + " UNION ALL ".join([
    _erased("user_data", "user_data", "id"), _erased("card_data", "card_data", "client_id", "id"),
    _erased("transaction_data", "transaction_data", "client_id", "card_id"),
    _erased("card_data_history", "card_data_history", "client_id", "id"),
    _erased("warehouse", "wide", "user_id", "card_id"), _erased("extract", "wide", "user_id", "card_id"),
])


def _profile_change(before: str, after: str, column: str) -> str:
    def one(what: str, table: str) -> str:
        return f"(SELECT {what} FROM {table})"

    unseen = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {before} WHERE {column} IS NOT NULL)"
    counts = [one(f"{what}", t) for what in ("count(*)", f"count(*) - count({column})", f"count(DISTINCT {column})") for t in (before, after)]
    counts += [one(what, f"{after} WHERE {unseen}") for what in (f"count(DISTINCT {column})", "count(*)")]
    return f"SELECT '{before}' AS table_name, '{column}' AS column_name, {', '.join(counts)}"


ON_RAW["snapshot_profile_change"] = " UNION ALL ".join(
    _profile_change(before, after, field.name)
    for before, after in (("user_data", "user_data_next"), ("card_data", "card_data_next"), ("transaction_data", "transaction_data_new"))
    for field in RAW_SCHEMAS[before].fields
)


def _ct(source: str) -> str:
    return f"ct AS ({_clean_transactions(source)})"


def reference_sql(name: str) -> str | None:
    """A complete DuckDB statement for query ``name``, or None when none is stated."""
    if name in ON_WIDE:
        return f"WITH wide AS ({WIDE_BY_CARD}) {ON_WIDE[name]}"
    if name in ON_CLEAN_USERS:
        return f"WITH cu AS ({_sql_file('clean_users')}) {ON_CLEAN_USERS[name]}"
    if name in ON_CLEAN_CARDS:
        return f"WITH cc AS ({_sql_file('clean_cards')}) {ON_CLEAN_CARDS[name]}"
    if name in ON_CLEAN_TRANSACTIONS:
        return f"WITH {_ct('transaction_data')} {ON_CLEAN_TRANSACTIONS[name]}"
    if name in ON_EVENT_TIMES:
        source = "transaction_data_new" if name == "late_arrival_report" else "transaction_data"
        return f"WITH et AS ({_sql_file('event_times').replace('{transactions}', source)}) " + ON_EVENT_TIMES[name]
    if name == "daily_wide_table":
        return _wide_by_user()
    if name == "user_card_join":
        users = ", ".join(f"u.{_q(c)}" for c in CLEAN_USER_COLUMNS)
        cards = ", ".join(f"c.{_q(c)}" for c in USER_CARD_CARD_COLUMNS)
        return (f"SELECT {users}, {cards} FROM ({_sql_file('clean_users')}) u "
                f"JOIN ({_sql_file('clean_cards')}) c ON u.user_id = c.client_id")
    if name == "streaming_warehouse_append":
        both = "(SELECT * FROM transaction_data UNION SELECT * FROM transaction_data_new)"
        return _wide_by_card(both)
    return ON_RAW.get(name)


def reference_names() -> list[str]:
    names = list(ON_WIDE) + list(ON_CLEAN_USERS) + list(ON_CLEAN_CARDS) + list(ON_CLEAN_TRANSACTIONS)
    names += ["daily_wide_table", "user_card_join", "streaming_warehouse_append"]
    names += list(ON_RAW) + list(ON_EVENT_TIMES)
    return names
