WITH sums AS (
    SELECT carrier, sum(carrier_delay) AS c1, sum(weather_delay) AS c2, sum(nas_delay) AS c3,
        sum(security_delay) AS c4, sum(late_aircraft_delay) AS c5
    FROM facts GROUP BY carrier
),
long AS (
    SELECT carrier, 'carrier' AS cause, c1 AS minutes FROM sums
    UNION ALL SELECT carrier, 'weather', c2 FROM sums
    UNION ALL SELECT carrier, 'nas', c3 FROM sums
    UNION ALL SELECT carrier, 'security', c4 FROM sums
    UNION ALL SELECT carrier, 'late_aircraft', c5 FROM sums
)
SELECT carrier, cause, minutes,
    minutes / NULLIF(sum(coalesce(minutes, 0)) OVER (PARTITION BY carrier), 0) AS share
FROM long
