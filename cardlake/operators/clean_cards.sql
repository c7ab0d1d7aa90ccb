-- Cleaned cards, as of 2019-11-01, over the raw table card_data.
SELECT
    CAST(id AS BIGINT) AS card_id, CAST(client_id AS BIGINT) AS client_id, card_brand, card_type, card_number,
    exp_d AS expires, cvv,
    CASE WHEN lower(trim(has_chip)) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE
         WHEN lower(trim(has_chip)) IN ('f', 'false', 'n', 'no', '0') THEN FALSE END AS has_chip,
    num_cards_issued,
    CASE WHEN regexp_full_match(regexp_replace(credit_limit, '[$]', '', 'g'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(trim(regexp_replace(credit_limit, '[$]', '', 'g')) AS DOUBLE) END AS credit_limit,
    open_d AS acct_open_date,
    pin_d AS year_pin_last_changed,
    CASE WHEN lower(trim(card_on_dark_web)) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE
         WHEN lower(trim(card_on_dark_web)) IN ('f', 'false', 'n', 'no', '0') THEN FALSE END AS card_on_dark_web,
    DATE '2019-11-01' AS "current_date",
    CAST(trunc(((2019 - year(open_d)) * 12 + (11 - month(open_d))) / 12.0) AS INTEGER) AS account_age,
    CAST(trunc(((2019 - year(pin_d)) * 12 + (11 - month(pin_d))) / 12.0) AS INTEGER) AS years_since_pin_change,
    CASE WHEN card_type = 'Credit' THEN 'Credit Card' WHEN card_type LIKE 'Debit%' THEN 'Debit Card'
         ELSE 'Other' END AS card_type_category,
    CASE WHEN card_brand IN ('Visa', 'Mastercard', 'Discover', 'Amex') THEN card_brand
         ELSE 'Other Brand' END AS card_brand_category
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(replace(expires, '/', '-'), '(0[1-9]|1[0-2])-\d{4}')
             AND CAST(substr(replace(expires, '/', '-'), 4, 4) AS INTEGER) >= 1
             THEN make_date(CAST(substr(replace(expires, '/', '-'), 4, 4) AS INTEGER),
                            CAST(substr(replace(expires, '/', '-'), 1, 2) AS INTEGER), 1) END AS exp_d,
        CASE WHEN regexp_full_match(replace(acct_open_date, '/', '-'), '(0[1-9]|1[0-2])-\d{4}')
             AND CAST(substr(replace(acct_open_date, '/', '-'), 4, 4) AS INTEGER) >= 1
             THEN make_date(CAST(substr(replace(acct_open_date, '/', '-'), 4, 4) AS INTEGER),
                            CAST(substr(replace(acct_open_date, '/', '-'), 1, 2) AS INTEGER), 1) END AS open_d,
        CASE WHEN year_pin_last_changed BETWEEN 1000 AND 9999
             THEN make_date(year_pin_last_changed, 1, 1) END AS pin_d
    FROM card_data
) c
