-- Denied over billed amounts of insurer denials per account insurer and month of return.
WITH standing AS (
    SELECT DISTINCT r.return_id FROM return_denials r
    WHERE r.return_status = 'F' AND r.reverses_return_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM return_denials x WHERE x.reverses_return_id = r.return_id)
), cand AS (
    SELECT d.* FROM return_denials d JOIN standing s ON s.return_id = d.return_id
    WHERE d.proc_code IS NOT NULL AND d.denied_value > 0
), latest AS (
    SELECT c.* FROM cand c
    WHERE c.returned_at = (SELECT max(x.returned_at) FROM cand x
                           WHERE x.line_id = c.line_id AND x.returned_at >= TIMESTAMP '2024-01-01 00:00:00')
      AND c.returned_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
), reasons AS (SELECT DISTINCT code, label FROM reference_codes WHERE domain = 'denial_reason'), denials AS (
SELECT 1 AS origin_id, 'CONVENIO' AS origin, l.line_id, coalesce(l.account_id, 0) AS account_id,
       coalesce(l.partic_seq, 0) AS partic_seq, 'S' AS is_denial, l.billed_value, l.denied_value,
       CASE WHEN l.billed_value IS NULL OR l.denied_value IS NULL THEN NULL
            WHEN l.billed_value < l.denied_value THEN 'Inconsistente'
            WHEN l.billed_value = l.denied_value THEN 'Glosa Total'
            ELSE 'Glosa Parcial' END AS adjustment_kind,
       l.returned_at AS ref_time, 'E' AS audit_kind, 'Glosa Administrativa' AS audit_kind_label,
       CAST(NULL AS VARCHAR) AS item_kind,
       substring((SELECT r.label FROM reasons r WHERE r.code = l.reason_code), 1, 255) AS reason
FROM latest l
)
SELECT a.insurer_id, CAST(date_trunc('month', d.ref_time) AS DATE) AS month, count(*) AS rows,
       CAST(sum(d.billed_value) AS DECIMAL(25,2)) AS billed, CAST(sum(d.denied_value) AS DECIMAL(25,2)) AS denied,
       CASE WHEN sum(d.billed_value) <> 0 THEN CAST(sum(d.denied_value) AS DOUBLE) / CAST(sum(d.billed_value) AS DOUBLE)
       END AS rate
FROM denials d LEFT JOIN accounts a ON a.account_id = d.account_id
GROUP BY 1, 2
