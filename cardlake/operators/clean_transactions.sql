-- Cleaned transactions (repeats kept) over the raw table transaction_data.
-- Upper-casing follows Unicode's full mapping, in which the sharp s becomes SS.
SELECT
    CAST(id AS BIGINT) AS "Transaction_id", date, CAST(client_id AS BIGINT) AS client_id,
    CAST(card_id AS BIGINT) AS card_id,
    CASE WHEN regexp_full_match(regexp_replace(amount, '[$,-]', '', 'g'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(trim(regexp_replace(amount, '[$,-]', '', 'g')) AS DOUBLE) END AS amount,
    use_chip, CAST(merchant_id AS BIGINT) AS merchant_id,
    upper(replace(merchant_city, 'ß', 'SS')) AS merchant_city, upper(replace(merchant_state, 'ß', 'SS')) AS merchant_state,
    CASE WHEN NOT isnan(zip) THEN CAST(CAST(trunc(zip) AS BIGINT) AS VARCHAR) END AS zip,
    mcc,
    CASE WHEN errors IS NULL THEN 'No Error'
         WHEN errors IN ('NULL', 'N/A', 'NA', 'null') THEN 'No Error'
         WHEN errors LIKE '%timeout%' THEN 'Timeout Error'
         WHEN errors LIKE '%decline%' THEN 'Transaction Declined'
         WHEN errors LIKE '%invalid%' THEN 'Invalid Entry'
         ELSE errors END AS errors,
    coalesce(use_chip = 'Swipe Transaction', FALSE) AS use_card,
    coalesce(use_chip = 'Online Transaction', FALSE) AS use_online,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
    strftime(ts, '%H:%M:%S') AS hour_of_day,
    CAST(ts AS DATE) AS transaction_date,
    CASE WHEN mcc BETWEEN 5400 AND 5499 THEN 'Retail' WHEN mcc BETWEEN 5812 AND 5814 THEN 'Food'
         WHEN mcc BETWEEN 3000 AND 3299 THEN 'Travel' WHEN mcc BETWEEN 4814 AND 4899 THEN 'Telecom'
         ELSE 'Other' END AS category
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
             AND CAST(substr(date, 12, 2) AS INTEGER) <= 23
             AND CAST(substr(date, 15, 2) AS INTEGER) <= 59
             AND CAST(substr(date, 18, 2) AS INTEGER) <= 59
             THEN TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM {transactions}
) t
