-- Internal denials: the type of the highest item of a line's highest batch, in the default window.
WITH items AS (SELECT batch_id, unnest(items) AS it FROM payout_batches),
top_item AS (
    SELECT i.batch_id, i.it.item_seq AS item_seq, i.it.type_id AS type_id FROM items i
    WHERE i.it.item_seq = (SELECT max(j.it.item_seq) FROM items j WHERE j.batch_id = i.batch_id)
), latest AS (
    SELECT p.line_id, p.account_id, p.performed_at, t.type_id
    FROM payouts p JOIN top_item t ON t.batch_id = p.batch_id
    WHERE p.batch_id = (SELECT max(q.batch_id) FROM payouts q WHERE q.line_id = p.line_id)
), types AS (SELECT DISTINCT code, label FROM reference_codes WHERE domain = 'batch_item_type')
SELECT 3 AS origin_id, 'REPASSE' AS origin, l.line_id, l.account_id, 0 AS partic_seq, 'S' AS is_denial,
       CAST(NULL AS DECIMAL(15,2)) AS billed_value, CAST(NULL AS DECIMAL(15,2)) AS denied_value,
       CAST(NULL AS VARCHAR) AS adjustment_kind, l.performed_at AS ref_time, 'I' AS audit_kind,
       'Interna' AS audit_kind_label, CAST(NULL AS VARCHAR) AS item_kind,
       substring((SELECT t.label FROM types t WHERE t.code = CAST(l.type_id AS VARCHAR)), 1, 255) AS reason
FROM latest l
WHERE l.type_id IS NOT NULL AND l.type_id NOT IN (15, 16, 31)
  AND l.performed_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
