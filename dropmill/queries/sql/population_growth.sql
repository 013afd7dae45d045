WITH {current_figures},
steps AS (
    SELECT number, series, year, value,
        lag(year) OVER by_year AS prev_year, lag(value) OVER by_year AS prev_value
    FROM figures WINDOW by_year AS (PARTITION BY number, series ORDER BY year)
)
SELECT *,
    CASE WHEN value > 0 AND prev_value > 0
        THEN pow(value / prev_value, 1 / (year - prev_year)) - 1 END AS yearly_rate
FROM steps WHERE prev_year IS NOT NULL
