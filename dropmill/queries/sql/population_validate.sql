WITH {current_figures},
judged AS (
    SELECT DISTINCT load_id, line_no, year_number, amount,
        CASE
            WHEN regexp_full_match(lower(number), '[\x00-\x20]*number[\x00-\x20]*') THEN 'header_row'
            WHEN NOT regexp_matches(coalesce(number, ''), '[^\x00-\x20]')
                OR NOT regexp_matches(coalesce(year, ''), '[^\x00-\x20]')
                OR NOT regexp_matches(coalesce(series, ''), '[^\x00-\x20]') THEN 'missing_key'
            WHEN year_number IS NULL THEN 'bad_year'
            WHEN NOT regexp_matches(coalesce(value, ''), '[^\x00-\x20]') THEN 'missing_value'
            WHEN amount IS NULL THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT load_id, line_no, status,
    CASE WHEN status = 'ok' THEN year_number END AS year_number,
    CASE WHEN status = 'ok' THEN CAST(amount AS DOUBLE) END AS value_number
FROM judged
