parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS year_number,
        CAST(nullif(regexp_extract(replace(value, ',', ''),
            '^[\x00-\x20]*(-?[0-9]{1,15}(?:\.[0-9]{1,6})?)[\x00-\x20]*$', 1), '')
            AS DECIMAL(21, 6)) AS amount
    FROM population_rows
),
keyed AS (
    SELECT * FROM parsed WHERE number IS NOT NULL AND year IS NOT NULL AND series IS NOT NULL
),
monthly AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY number, year, series, period
        ORDER BY received_at DESC, load_id DESC, line_no DESC) = 1
),
newest AS (
    SELECT *, min(period) OVER (PARTITION BY number, year, series) AS first_period FROM monthly
    QUALIFY row_number() OVER (PARTITION BY number, year, series ORDER BY period DESC) = 1
),
figures AS (
    SELECT number, series, year_number AS year, amount, CAST(amount AS DOUBLE) AS value
    FROM newest WHERE year_number IS NOT NULL AND amount IS NOT NULL
)
