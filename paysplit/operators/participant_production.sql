-- Named participants of lines with an existing account and encounter, times their own released payouts,
-- times the invoices of each payout's batch.
WITH rel AS (SELECT * FROM payouts WHERE released_at IS NOT NULL),
inv AS (SELECT batch_id, unnest(invoices) AS i FROM payout_batches),
parts AS (
    SELECT l.line_id, unnest(l.participants) AS pt FROM procedure_lines l
    JOIN accounts a ON a.account_id = l.account_id
    JOIN encounters e ON e.encounter_id = l.encounter_id
)
SELECT x.line_id, x.pt.partic_seq AS partic_seq, p.payout_id, i.i.invoice_seq AS invoice_seq,
       x.pt.person_id AS executor_id, x.pt.role AS role, x.pt.specialty_id AS specialty_id,
       coalesce(x.pt.participant_value, 0) AS participant_value, CAST(0 AS DECIMAL(15,2)) AS physician_value
FROM parts x
LEFT JOIN rel p ON p.line_id = x.line_id AND p.partic_seq = x.pt.partic_seq
LEFT JOIN inv i ON i.batch_id = p.batch_id
WHERE x.pt.person_id IS NOT NULL
