-- Eligible production rows performed from 2025 on whose change time lies in the default window
-- (2024-01-01 to 2026-12-31 23:59:59); a missing reversal reads as 0.
WITH rel AS (
    SELECT p.*,
           (SELECT max(e.released_value) FROM payouts e
             WHERE e.released_at IS NOT NULL AND e.status = 'E' AND e.batch_id = p.batch_id
               AND e.line_id = p.line_id AND e.partic_seq = p.partic_seq
               AND coalesce(e.physician_id, CAST(e.partic_seq AS VARCHAR))
                   = coalesce(p.physician_id, CAST(p.partic_seq AS VARCHAR))) AS reversal_value
    FROM payouts p WHERE p.released_at IS NOT NULL
), inv AS (SELECT batch_id, unnest(invoices) AS i FROM payout_batches),
lines AS (
    SELECT l.*, a.insurer_id AS account_insurer_id, a.establishment_id, a.cancelled,
           a.updated_at AS account_updated_at
    FROM procedure_lines l
    JOIN accounts a ON a.account_id = l.account_id
    JOIN encounters e ON e.encounter_id = l.encounter_id
), perf AS (
    SELECT line_id, 0 AS partic_seq, TRUE AS principal, executor_id AS person_id, specialty_id,
           CAST(0 AS DECIMAL(15,2)) AS participant_value, CAST(NULL AS TIMESTAMP) AS partic_updated_at
    FROM lines WHERE executor_id IS NOT NULL
    UNION ALL
    SELECT line_id, pt.partic_seq, FALSE, pt.person_id, pt.specialty_id, coalesce(pt.participant_value, 0),
           pt.updated_at
    FROM (SELECT line_id, unnest(participants) AS pt FROM lines) WHERE pt.person_id IS NOT NULL
), rows AS (
    SELECT f.line_id, f.partic_seq, p.payout_id, i.i.invoice_seq AS invoice_seq,
           CASE WHEN f.principal THEN coalesce(p.physician_id, f.person_id) ELSE f.person_id END AS executor_id,
           l.proc_code, l.proc_origin, l.performed_at, l.account_id, l.encounter_id,
           l.account_insurer_id AS insurer_id, l.establishment_id, f.specialty_id, l.sector_id,
           try_cast(nullif(regexp_replace(l.fee_code_raw, '[^0-9]', '', 'g'), '') AS BIGINT) AS fee_code,
           l.quantity, l.proc_value, f.participant_value, p.released_value, p.batch_id, p.reversal_value,
           CASE WHEN p.payout_id IS NULL THEN 'N' WHEN p.reversal_value IS NOT NULL THEN 'S' ELSE 'N' END
               AS is_reversed,
           l.proc_type_id, l.cancelled, p.status,
           greatest(date_trunc('minute', coalesce(l.updated_at, TIMESTAMP '1989-01-01')),
                    date_trunc('minute', coalesce(l.account_updated_at, TIMESTAMP '1989-01-01')),
                    date_trunc('minute', coalesce(p.updated_at, TIMESTAMP '1989-01-01')),
                    date_trunc('minute', coalesce(i.i.updated_at, TIMESTAMP '1989-01-01')),
                    date_trunc('minute', coalesce(f.partic_updated_at, TIMESTAMP '1989-01-01'))) AS change_time
    FROM perf f JOIN lines l ON l.line_id = f.line_id
    LEFT JOIN rel p ON p.line_id = f.line_id
         AND ((f.principal AND p.partic_seq IS NULL) OR (NOT f.principal AND p.partic_seq = f.partic_seq))
    LEFT JOIN inv i ON i.batch_id = p.batch_id
)
SELECT line_id, partic_seq, payout_id, invoice_seq, executor_id, performed_at, change_time, released_value,
       coalesce(reversal_value, 0) AS reversal_value, is_reversed
FROM rows
WHERE fee_code IS NOT NULL AND fee_code NOT IN (72, 73, 74)
  AND (proc_type_id IS NULL OR proc_type_id <> 85)
  AND sector_id IS NOT NULL AND sector_id <> 30
  AND specialty_id IS NOT NULL AND specialty_id NOT IN (101, 102, 108)
  AND proc_code <> 10104020
  AND cancelled IS NULL
  AND (status IS NULL OR status <> 'E')
  AND year(performed_at) >= 2025
  AND change_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
