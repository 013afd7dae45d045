WITH {current_figures},
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY number ORDER BY period DESC) AS age FROM monthly
),
spans AS (
    SELECT number, min(period) AS old_period, max(period) AS new_period
    FROM ranked WHERE age <= 2 GROUP BY number HAVING max(age) = 2
)
SELECT number, year, series, old_period, new_period,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'revised' END AS change,
    o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM ranked WHERE age = 2) o
FULL JOIN (SELECT * FROM ranked WHERE age = 1) n USING (number, year, series)
JOIN spans USING (number)
WHERE o.age IS NULL OR n.age IS NULL OR o.value IS DISTINCT FROM n.value
