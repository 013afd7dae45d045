WITH {dated_directories}
SELECT CAST(modified_at AS DATE) AS day, period, count(*) AS n_archives,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(size_bytes) AS max_bytes,
    CAST(greatest(day - last_day(CAST(period || '-01' AS DATE)), 0) AS INTEGER) AS days_late
FROM archives GROUP BY day, period
