WITH {dated_directories}
SELECT a.path AS archive_path, a.period, a.uploader, d.dir_name AS overtaken_by,
    (epoch_us(a.modified_at) - epoch_us(d.created_at)) // 1000000 AS late_seconds
FROM archives a JOIN dated d
    ON (d.period > a.period OR (d.period = a.period AND d.dir_name > a.dir_name))
    AND d.created_at <= a.modified_at
QUALIFY row_number() OVER (PARTITION BY a.path ORDER BY d.created_at, d.dir_name DESC) = 1
