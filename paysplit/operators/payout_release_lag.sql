-- Whole days from procedure to release per line insurer and month; the median is the lower middle value.
WITH r AS (
    SELECT l.insurer_id, CAST(date_trunc('month', p.performed_at) AS DATE) AS month,
           CAST(floor((epoch_us(p.released_at) - epoch_us(p.performed_at)) / 86400000000.0) AS INTEGER) AS lag
    FROM payouts p JOIN procedure_lines l ON l.line_id = p.line_id
    WHERE p.released_at IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY insurer_id, month ORDER BY lag) AS pos,
           count(*) OVER (PARTITION BY insurer_id, month) AS n
    FROM r
)
SELECT insurer_id, month, count(*) AS payouts, min(lag) AS min_lag, max(lag) AS max_lag,
       avg(lag) AS mean_lag, max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN lag END) AS median_lag
FROM ranked GROUP BY insurer_id, month
