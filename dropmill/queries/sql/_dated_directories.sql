named AS (
    SELECT *, nullif(regexp_extract(dir_name, '[0-9]{4}-[0-9]{2}'), '') AS period
    FROM landing_dirs
),
dated AS (
    SELECT * FROM named WHERE period[6:7] BETWEEN '01' AND '12'
),
latest AS (
    SELECT dir_name FROM dated ORDER BY period DESC, dir_name DESC LIMIT 1
),
archives AS (
    SELECT f.*, d.dir_name, d.period
    FROM landing_files f JOIN dated d ON split_part(f.path, '/', 1) = d.dir_name
    WHERE len(string_split(f.path, '/')) = 2 AND ends_with(f.path, '.zip')
)
