WITH {current_figures}
SELECT number, series, CAST(count(*) AS INTEGER) AS n_years, max(year) AS last_year,
    avg(value) + regr_slope(value, year) * (max(year) - avg(year)) AS fitted_last,
    avg(value) + regr_slope(value, year) * (max(year) + 1 - avg(year)) AS forecast
FROM figures GROUP BY number, series HAVING count(*) >= 3
