WITH periods AS (
    SELECT path, nullif(regexp_extract(path, '[0-9]{4}-[0-9]{2}'), '') AS period,
        CASE WHEN contains(path, '/') THEN
            nullif(regexp_extract(split_part(path, '/', 1), '[0-9]{4}-[0-9]{2}'), '')
        END AS dir_period,
        nullif(regexp_extract(string_split(path, '/')[-1], '[0-9]{4}-[0-9]{2}'), '') AS name_period
    FROM landing_files
)
SELECT path, period, try_cast(period || '-01' AS DATE) AS month, dir_period, name_period,
    coalesce(dir_period <> name_period, false) AS misfiled
FROM periods WHERE period IS NOT NULL
