WITH sums AS (
    SELECT carrier, year, sum(carrier_delay) AS c1, sum(weather_delay) AS c2, sum(nas_delay) AS c3,
        sum(security_delay) AS c4, sum(late_aircraft_delay) AS c5
    FROM facts GROUP BY carrier, year
),
long AS (
    SELECT carrier, year, 'carrier' AS cause, c1 AS minutes FROM sums
    UNION ALL SELECT carrier, year, 'weather', c2 FROM sums
    UNION ALL SELECT carrier, year, 'nas', c3 FROM sums
    UNION ALL SELECT carrier, year, 'security', c4 FROM sums
    UNION ALL SELECT carrier, year, 'late_aircraft', c5 FROM sums
)
SELECT carrier, year, cause, minutes,
    minutes / NULLIF(sum(coalesce(minutes, 0)) OVER (PARTITION BY carrier, year), 0) AS share
FROM long
