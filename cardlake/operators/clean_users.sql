-- Cleaned users, as of 2019-11-01, over the raw table user_data.
SELECT
    CAST(id AS BIGINT) AS user_id,
    retirement_age, birth_year, birth_month,
    CASE WHEN gender = 'Male' THEN 'M' WHEN gender = 'Female' THEN 'F' END AS gender,
    address,
    CASE WHEN latitude > -90 AND latitude < 90 THEN latitude END AS latitude,
    longitude,
    CASE WHEN regexp_full_match(regexp_replace(per_capita_income, '[$]', '', 'g'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(trim(regexp_replace(per_capita_income, '[$]', '', 'g')) AS DOUBLE) END AS per_capita_income,
    inc AS yearly_income,
    debt AS total_debt,
    credit_score, num_credit_cards,
    born AS birth_date,
    DATE '2019-11-01' AS "current_date",
    CAST(trunc(((2019 - year(born)) * 12 + (11 - month(born))) / 12.0) AS INTEGER) AS current_new_age,
    CASE WHEN inc IS NOT NULL AND inc <> 0 AND debt IS NOT NULL
         THEN CAST(round(CAST(CAST(debt / inc AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS dept_to_income_ration,
    CASE WHEN credit_score BETWEEN 670 AND 739 THEN 'Fair'
         WHEN credit_score >= 740 AND credit_score < 8000 THEN 'Good'
         WHEN credit_score > 800 THEN 'Excellent'
         ELSE 'Poor' END AS credit_score_indicator
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(regexp_replace(yearly_income, '[$]', '', 'g'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
             THEN TRY_CAST(trim(regexp_replace(yearly_income, '[$]', '', 'g')) AS DOUBLE) END AS inc,
        CASE WHEN regexp_full_match(regexp_replace(total_debt, '[$]', '', 'g'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
             THEN TRY_CAST(trim(regexp_replace(total_debt, '[$]', '', 'g')) AS DOUBLE) END AS debt,
        CASE WHEN birth_month BETWEEN 1 AND 12 AND birth_year BETWEEN 1 AND 9999
             THEN make_date(birth_year, birth_month, 1) END AS born
    FROM user_data
) u
