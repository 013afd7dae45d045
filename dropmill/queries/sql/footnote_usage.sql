WITH pieces AS (
    SELECT load_id, line_no, period, number, unnest(string_split(footnotes, ';')) AS piece
    FROM population_rows
),
notes AS (
    SELECT DISTINCT load_id, line_no, period, number,
        regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS note
    FROM pieces
)
SELECT note, count(*) AS n_rows, count(DISTINCT number) AS n_areas,
    min(period) AS first_period, max(period) AS last_period
FROM notes WHERE note <> '' GROUP BY note
