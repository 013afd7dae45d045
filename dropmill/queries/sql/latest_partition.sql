WITH months AS (
    SELECT *, regexp_extract(period, '[0-9]{4}-[0-9]{2}') AS month FROM population_rows
)
SELECT load_id, line_no, period, number, year, series, value, footnotes, source
FROM months
WHERE month = (SELECT max(month) FROM months WHERE month[6:7] BETWEEN '01' AND '12')
