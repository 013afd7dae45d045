WITH {current_figures},
versions AS (
    SELECT * FROM monthly
    WINDOW in_time AS (PARTITION BY number, year, series ORDER BY period)
    QUALIFY row_number() OVER in_time = 1 OR value IS DISTINCT FROM lag(value) OVER in_time
)
SELECT number, year, series, CAST(row_number() OVER in_time AS INTEGER) AS version_no, value,
    period AS valid_from, lead(period) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY number, year, series ORDER BY period)
