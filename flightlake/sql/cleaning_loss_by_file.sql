WITH copies AS (
    SELECT *, count(*) AS n FROM arrival_stats GROUP BY ALL
),
judged AS (
    SELECT *,
        TRY_CAST(trunc(arr_flights) AS INTEGER) IS NULL AS missing,
        TRY_CAST(trunc(arr_flights) AS INTEGER) < 0 AS negative
    FROM copies
)
SELECT source_file, min(received_at) AS first_received_at,
    CAST(sum(n) AS BIGINT) AS rows_in,
    CAST(sum(n - 1) AS BIGINT) AS duplicates,
    count(*) FILTER (WHERE missing) AS missing_flights,
    count(*) FILTER (WHERE NOT missing AND negative) AS negative_flights,
    count(*) FILTER (WHERE NOT missing AND NOT negative AND (arr_delay IS NULL OR arr_delay < 0)) AS bad_delay,
    count(*) FILTER (WHERE NOT missing AND NOT negative AND arr_delay >= 0) AS rows_kept
FROM judged
GROUP BY source_file
