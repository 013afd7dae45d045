WITH {current_figures}
SELECT period, number, year, series, count(DISTINCT amount) AS n_values,
    count(DISTINCT load_id) AS n_loads,
    CAST(min(amount) AS DOUBLE) AS min_value, CAST(max(amount) AS DOUBLE) AS max_value,
    CAST(last(amount ORDER BY received_at, load_id, line_no) AS DOUBLE) AS newest_value
FROM keyed WHERE amount IS NOT NULL
GROUP BY period, number, year, series HAVING count(DISTINCT amount) > 1
