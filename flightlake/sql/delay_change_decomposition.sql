WITH pairs AS (
    SELECT year, carrier, airport, sum(arr_flights) AS n, sum(coalesce(TRY_CAST(trunc(arr_del15) AS INTEGER), 0)) AS d
    FROM silver WHERE carrier IS NOT NULL AND airport IS NOT NULL AND year IS NOT NULL AND arr_flights <> 0
    GROUP BY year, carrier, airport
),
years AS (SELECT year, sum(n) AS n, sum(d) AS d FROM pairs GROUP BY year),
steps AS (
    SELECT y.year, 100.0 * y.d / y.n AS p, 100.0 * z.d / z.n AS p0, y.n AS n, z.n AS n0
    FROM years y JOIN years z ON z.year = y.year - 1
),
members AS (
    SELECT DISTINCT s.year, p.carrier, p.airport FROM steps s JOIN pairs p ON p.year IN (s.year, s.year - 1)
),
compared AS (
    SELECT m.year, coalesce(a.n / s.n, 0) AS s, coalesce(b.n / s.n0, 0) AS s0,
        coalesce(100.0 * a.d / a.n, 100.0 * b.d / b.n) AS r, coalesce(100.0 * b.d / b.n, 100.0 * a.d / a.n) AS r0
    FROM members m JOIN steps s ON s.year = m.year
    LEFT JOIN pairs a ON a.year = m.year AND a.carrier = m.carrier AND a.airport = m.airport
    LEFT JOIN pairs b ON b.year = m.year - 1 AND b.carrier = m.carrier AND b.airport = m.airport
)
SELECT s.year, s.p AS delay_percentage, s.p0 AS prev_percentage, s.p - s.p0 AS change,
    sum((c.s + c.s0) / 2 * (c.r - c.r0)) AS rate_effect, sum((c.r + c.r0) / 2 * (c.s - c.s0)) AS mix_effect
FROM steps s JOIN compared c ON c.year = s.year
GROUP BY s.year, s.p, s.p0
