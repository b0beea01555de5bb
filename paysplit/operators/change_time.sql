-- Latest change, truncated to the minute, of each principal and participant production row.
WITH rel AS (SELECT * FROM payouts WHERE released_at IS NOT NULL),
inv AS (SELECT batch_id, unnest(invoices) AS i FROM payout_batches),
lines AS (
    SELECT l.*, a.updated_at AS account_updated_at FROM procedure_lines l
    JOIN accounts a ON a.account_id = l.account_id
    JOIN encounters e ON e.encounter_id = l.encounter_id
), perf AS (
    SELECT line_id, 0 AS partic_seq, TRUE AS principal, CAST(NULL AS TIMESTAMP) AS partic_updated_at
    FROM lines WHERE executor_id IS NOT NULL
    UNION ALL
    SELECT line_id, pt.partic_seq, FALSE, pt.updated_at
    FROM (SELECT line_id, unnest(participants) AS pt FROM lines) WHERE pt.person_id IS NOT NULL
), rows AS (
    SELECT f.line_id, f.partic_seq, p.payout_id, i.i.invoice_seq AS invoice_seq, l.performed_at,
           l.updated_at AS line_updated_at, l.account_updated_at, p.updated_at AS payout_updated_at,
           i.i.updated_at AS invoice_updated_at, f.partic_updated_at
    FROM perf f JOIN lines l ON l.line_id = f.line_id
    LEFT JOIN rel p ON p.line_id = f.line_id
         AND ((f.principal AND p.partic_seq IS NULL) OR (NOT f.principal AND p.partic_seq = f.partic_seq))
    LEFT JOIN inv i ON i.batch_id = p.batch_id
)
SELECT line_id, partic_seq, payout_id, invoice_seq,
       greatest(date_trunc('minute', coalesce(line_updated_at, TIMESTAMP '1989-01-01')),
                date_trunc('minute', coalesce(account_updated_at, TIMESTAMP '1989-01-01')),
                date_trunc('minute', coalesce(payout_updated_at, TIMESTAMP '1989-01-01')),
                date_trunc('minute', coalesce(invoice_updated_at, TIMESTAMP '1989-01-01')),
                date_trunc('minute', coalesce(partic_updated_at, TIMESTAMP '1989-01-01'))) AS change_time,
       CAST(year(performed_at) AS INTEGER) AS performed_year
FROM rows
