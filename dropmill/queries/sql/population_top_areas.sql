WITH {current_figures}
SELECT series, year,
    CAST(row_number() OVER (PARTITION BY series, year ORDER BY amount DESC, number) AS INTEGER) AS place,
    number, value, value / CAST(sum(amount) OVER (PARTITION BY series, year) AS DOUBLE) AS share
FROM figures WHERE number <> '0000001' AND amount > 0
QUALIFY place <= 10
