WITH {dated_directories}
SELECT f.path, f.size_bytes, d.period,
    CASE
        WHEN NOT contains(f.path, '/') THEN 'in_root'
        WHEN d.dir_name IS NULL THEN 'undated'
        WHEN len(string_split(f.path, '/')) > 2 THEN 'in_subfolder'
        WHEN NOT ends_with(f.path, '.zip') THEN 'not_zip'
        WHEN d.dir_name IN (SELECT dir_name FROM latest) THEN 'selected'
        ELSE 'older'
    END AS verdict
FROM landing_files f LEFT JOIN dated d ON starts_with(f.path, d.dir_name || '/')
