WITH sums AS (
    SELECT airport, coalesce(sum(carrier_delay), 0) AS c1, coalesce(sum(weather_delay), 0) AS c2,
        coalesce(sum(nas_delay), 0) AS c3, coalesce(sum(security_delay), 0) AS c4,
        coalesce(sum(late_aircraft_delay), 0) AS c5
    FROM facts GROUP BY airport
),
best AS (SELECT *, greatest(c1, c2, c3, c4, c5) AS top, c1 + c2 + c3 + c4 + c5 AS total FROM sums)
SELECT airport,
    CASE WHEN top > 0 THEN
        CASE WHEN c1 = top THEN 'carrier' WHEN c2 = top THEN 'weather' WHEN c3 = top THEN 'nas'
             WHEN c4 = top THEN 'security' ELSE 'late_aircraft' END END AS dominant_cause,
    CASE WHEN top > 0 THEN top / total END AS dominant_share,
    total AS total_minutes
FROM best
