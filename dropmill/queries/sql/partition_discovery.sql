WITH {dated_directories}
SELECT n.dir_name, n.period, try_cast(n.period || '-01' AS DATE) AS month,
    count(f.path) AS n_files, CAST(coalesce(sum(f.size_bytes), 0) AS BIGINT) AS total_bytes,
    n.dir_name IN (SELECT dir_name FROM latest) AS is_latest
FROM named n LEFT JOIN landing_files f ON starts_with(f.path, n.dir_name || '/')
WHERE n.period IS NOT NULL
GROUP BY n.dir_name, n.period
