-- Principal performers of lines with an existing account and encounter, times released principal payouts,
-- times the invoices of each payout's batch.
WITH rel AS (SELECT * FROM payouts WHERE released_at IS NOT NULL),
inv AS (SELECT batch_id, unnest(invoices) AS i FROM payout_batches),
lines AS (
    SELECT l.* FROM procedure_lines l
    JOIN accounts a ON a.account_id = l.account_id
    JOIN encounters e ON e.encounter_id = l.encounter_id
)
SELECT l.line_id, 0 AS partic_seq, p.payout_id, i.i.invoice_seq AS invoice_seq,
       coalesce(p.physician_id, l.executor_id) AS executor_id, p.physician_id AS payout_physician_id,
       CAST(0 AS DECIMAL(15,2)) AS participant_value, p.released_value
FROM lines l
LEFT JOIN rel p ON p.line_id = l.line_id AND p.partic_seq IS NULL
LEFT JOIN inv i ON i.batch_id = p.batch_id
WHERE l.executor_id IS NOT NULL
