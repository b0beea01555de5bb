-- Insurer, external audit and payout denials of the default window, tagged by origin, repeats kept.
WITH ins_standing AS (
    SELECT DISTINCT r.return_id FROM return_denials r
    WHERE r.return_status = 'F' AND r.reverses_return_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM return_denials x WHERE x.reverses_return_id = r.return_id)
), ins_cand AS (
    SELECT d.* FROM return_denials d JOIN ins_standing s ON s.return_id = d.return_id
    WHERE d.proc_code IS NOT NULL AND d.denied_value > 0
), ins_latest AS (
    SELECT c.* FROM ins_cand c
    WHERE c.returned_at = (SELECT max(x.returned_at) FROM ins_cand x
                           WHERE x.line_id = c.line_id AND x.returned_at >= TIMESTAMP '2024-01-01 00:00:00')
      AND c.returned_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
), ins_reasons AS (SELECT DISTINCT code, label FROM reference_codes WHERE domain = 'denial_reason'),
aud_latest AS (
    SELECT a.* FROM audit_findings a
    WHERE a.audit_id = (SELECT max(x.audit_id) FROM audit_findings x WHERE x.line_id = a.line_id)
), aud_reasons AS (SELECT DISTINCT code, label FROM reference_codes WHERE domain = 'audit_reason'),
pay_items AS (SELECT batch_id, unnest(items) AS it FROM payout_batches),
pay_top_item AS (
    SELECT i.batch_id, i.it.item_seq AS item_seq, i.it.type_id AS type_id FROM pay_items i
    WHERE i.it.item_seq = (SELECT max(j.it.item_seq) FROM pay_items j WHERE j.batch_id = i.batch_id)
), pay_latest AS (
    SELECT p.line_id, p.account_id, p.performed_at, t.type_id
    FROM payouts p JOIN pay_top_item t ON t.batch_id = p.batch_id
    WHERE p.batch_id = (SELECT max(q.batch_id) FROM payouts q WHERE q.line_id = p.line_id)
), pay_types AS (SELECT DISTINCT code, label FROM reference_codes WHERE domain = 'batch_item_type')
SELECT 1 AS origin_id, 'CONVENIO' AS origin, l.line_id, coalesce(l.account_id, 0) AS account_id,
       coalesce(l.partic_seq, 0) AS partic_seq, 'S' AS is_denial, l.billed_value, l.denied_value,
       CASE WHEN l.billed_value IS NULL OR l.denied_value IS NULL THEN NULL
            WHEN l.billed_value < l.denied_value THEN 'Inconsistente'
            WHEN l.billed_value = l.denied_value THEN 'Glosa Total'
            ELSE 'Glosa Parcial' END AS adjustment_kind,
       l.returned_at AS ref_time, 'E' AS audit_kind, 'Glosa Administrativa' AS audit_kind_label,
       CAST(NULL AS VARCHAR) AS item_kind,
       substring((SELECT r.label FROM ins_reasons r WHERE r.code = l.reason_code), 1, 255) AS reason
FROM ins_latest l
UNION ALL
SELECT 2 AS origin_id, 'AUDITORIA' AS origin, l.line_id, CAST(NULL AS BIGINT) AS account_id, 0 AS partic_seq,
       'S' AS is_denial, l.billed_value,
       CAST(CASE WHEN l.adjusted_value IS NULL OR l.billed_value IS NULL THEN NULL
                 WHEN l.adjusted_value = 0 THEN CASE WHEN l.billed_value < 0 THEN 0 ELSE l.billed_value END
                 WHEN l.adjusted_value > l.billed_value THEN NULL
                 WHEN l.adjusted_value = l.billed_value THEN 0
                 ELSE l.billed_value - l.adjusted_value END AS DECIMAL(15,2)) AS denied_value,
       CASE WHEN l.adjusted_value IS NULL OR l.billed_value IS NULL THEN NULL
            WHEN l.adjusted_value = 0 THEN 'Glosa Total'
            WHEN l.adjusted_value > l.billed_value THEN 'Ajuste de Conta'
            WHEN l.adjusted_value = l.billed_value THEN 'Inconsistente'
            ELSE 'Glosa Parcial' END AS adjustment_kind,
       l.audited_at AS ref_time, 'E' AS audit_kind, 'Externa' AS audit_kind_label, l.item_kind,
       substring(r.label, 1, 255) AS reason
FROM aud_latest l JOIN aud_reasons r ON r.code = CAST(l.reason_id AS VARCHAR)
WHERE l.audit_kind = 'E' AND l.item_kind IN ('V', 'X') AND l.reason_id IS NOT NULL
  AND l.audited_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
UNION ALL
SELECT 3 AS origin_id, 'REPASSE' AS origin, l.line_id, l.account_id, 0 AS partic_seq, 'S' AS is_denial,
       CAST(NULL AS DECIMAL(15,2)) AS billed_value, CAST(NULL AS DECIMAL(15,2)) AS denied_value,
       CAST(NULL AS VARCHAR) AS adjustment_kind, l.performed_at AS ref_time, 'I' AS audit_kind,
       'Interna' AS audit_kind_label, CAST(NULL AS VARCHAR) AS item_kind,
       substring((SELECT t.label FROM pay_types t WHERE t.code = CAST(l.type_id AS VARCHAR)), 1, 255) AS reason
FROM pay_latest l
WHERE l.type_id IS NOT NULL AND l.type_id NOT IN (15, 16, 31)
  AND l.performed_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
