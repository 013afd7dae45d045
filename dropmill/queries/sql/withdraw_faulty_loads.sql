WITH ranked AS (
    SELECT number, year, series, load_id, period, value, coalesce(faulty, false) AS withdrawn,
        row_number() OVER (
            PARTITION BY number, year, series ORDER BY period DESC, received_at DESC, load_id DESC, line_no DESC
        ) AS age
    FROM reviewed_rows LEFT JOIN load_reviews USING (load_id)
    WHERE number IS NOT NULL AND year IS NOT NULL AND series IS NOT NULL
), remaining AS (
    SELECT * FROM ranked WHERE NOT withdrawn QUALIFY age = min(age) OVER (PARTITION BY number, year, series)
)
SELECT number, year, series,
    CASE WHEN NOT stored.withdrawn THEN 'kept' WHEN remaining.age IS NULL THEN 'deleted' ELSE 'restored' END AS action,
    stored.load_id AS old_load_id, remaining.load_id, remaining.period, remaining.value
FROM ranked AS stored LEFT JOIN remaining USING (number, year, series)
WHERE stored.age = 1
