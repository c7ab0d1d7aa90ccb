-- Raw transaction rows with their parsed event time ts (NULL when the text is not a valid time).
SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         AND CAST(substr(date, 12, 2) AS INTEGER) <= 23
         AND CAST(substr(date, 15, 2) AS INTEGER) <= 59
         AND CAST(substr(date, 18, 2) AS INTEGER) <= 59
         THEN TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP) END AS ts
FROM {transactions}
