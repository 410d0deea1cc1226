SELECT column_name, CAST(rank AS INTEGER) AS rank, value FROM (
    SELECT 'carrier' AS column_name, value, row_number() OVER (ORDER BY value NULLS FIRST) AS rank
    FROM (SELECT DISTINCT carrier AS value FROM arrival_stats)
    UNION ALL
    SELECT 'airport', value, row_number() OVER (ORDER BY value NULLS FIRST)
    FROM (SELECT DISTINCT airport AS value FROM arrival_stats)
)
WHERE rank <= 10
