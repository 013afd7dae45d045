WITH {current_figures},
levels AS (
    SELECT number, series, median(CAST(abs(amount) AS DECIMAL(28, 7))) AS level
    FROM figures GROUP BY number, series HAVING count(*) >= 5
)
SELECT number, series, year, value, CAST(level AS DOUBLE) AS typical,
    CASE WHEN abs(amount) > level THEN 'high' ELSE 'low' END AS direction
FROM figures JOIN levels USING (number, series)
WHERE level > 0 AND (abs(amount) > 100 * level OR (amount <> 0 AND 100 * abs(amount) < level))
