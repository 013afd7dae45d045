WITH marked AS (
    SELECT *, coalesce(modified_at > lag(modified_at) OVER (
        PARTITION BY uploader ORDER BY modified_at) + INTERVAL 30 MINUTE, true) AS starts
    FROM landing_files WHERE uploader IS NOT NULL
),
numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY uploader ORDER BY modified_at) AS burst
    FROM marked
)
SELECT uploader, min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS n_files,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY uploader, burst
