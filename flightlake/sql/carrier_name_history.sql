WITH rows AS (
    SELECT upper(trim(carrier, ' ')) AS carrier, upper(trim(carrier_name, ' ')) AS carrier_name, year, month
    FROM arrival_stats
    WHERE carrier IS NOT NULL AND carrier_name IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
),
counted AS (
    SELECT carrier, year, month, carrier_name, count(*) AS n FROM rows GROUP BY ALL
),
monthly AS (
    SELECT carrier, year, month, carrier_name FROM (
        SELECT *, row_number() OVER (PARTITION BY carrier, year, month ORDER BY n DESC, carrier_name) AS pick
        FROM counted)
    WHERE pick = 1
),
starts AS (
    SELECT *, make_date(year, month, 1) AS valid_from FROM (
        SELECT *, lag(carrier_name) OVER (PARTITION BY carrier ORDER BY year, month) AS prev FROM monthly)
    WHERE prev IS NULL OR prev <> carrier_name
)
SELECT carrier, carrier_name, valid_from,
    lead(valid_from) OVER (PARTITION BY carrier ORDER BY valid_from) AS valid_to,
    lead(valid_from) OVER (PARTITION BY carrier ORDER BY valid_from) IS NULL AS is_current
FROM starts
