WITH {current_figures}
SELECT number, year,
    max(value) FILTER (series = 'Residents at mid-year') AS residents,
    max(value) FILTER (series = 'Residents, female') AS females,
    max(value) FILTER (series = 'Residents, male') AS males,
    max(value) FILTER (series = 'Households') AS households,
    max(value) FILTER (series = 'Residents per km²') AS per_km2
FROM figures GROUP BY number, year
HAVING coalesce(residents, females, males, households, per_km2) IS NOT NULL
