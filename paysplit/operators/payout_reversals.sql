-- Largest released reversal (status E) of the same batch, line, participant and performer.
WITH rel AS (
    SELECT *, coalesce(physician_id, CAST(partic_seq AS VARCHAR)) AS performer
    FROM payouts WHERE released_at IS NOT NULL
), r AS (
    SELECT p.payout_id,
           (SELECT max(e.released_value) FROM rel e
             WHERE e.status = 'E' AND e.batch_id = p.batch_id AND e.line_id = p.line_id
               AND e.partic_seq = p.partic_seq AND e.performer = p.performer) AS reversal_value
    FROM rel p
)
SELECT payout_id, reversal_value, CASE WHEN reversal_value IS NOT NULL THEN 'S' ELSE 'N' END AS is_reversed
FROM r
