WITH per AS (
    SELECT airport, CAST(sum(arr_flights) AS BIGINT) AS flights, CAST(sum(arr_del15) AS BIGINT) AS delayed,
        sum(arr_del15) / sum(arr_flights) AS raw_rate
    FROM facts GROUP BY airport HAVING sum(arr_flights) > 0
),
overall AS (SELECT sum(delayed) / sum(flights) AS m FROM per),
spread AS (
    SELECT m, sum(flights * (raw_rate - m) * (raw_rate - m)) / sum(flights) AS v
    FROM per, overall GROUP BY m
),
prior AS (SELECT m, v, CASE WHEN v > 0 THEN m * (1 - m) / v - 1 END AS s FROM spread)
SELECT airport, flights, delayed, raw_rate,
    CASE WHEN v = 0 THEN m WHEN s > 0 THEN (delayed + s * m) / (flights + s) ELSE raw_rate END AS shrunk_rate
FROM per, prior
