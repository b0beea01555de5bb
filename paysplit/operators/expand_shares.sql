-- Matched rows times the shares of their rule active on 2026-01-01; none gives one row.
WITH rows AS (
    SELECT l.line_id, 0 AS partic_seq, l.proc_code, l.proc_origin, l.internal_proc_id, l.role, a.insurer_id,
           a.establishment_id, l.executor_id, e.encounter_type, l.performed_at
    FROM procedure_lines l
    LEFT JOIN accounts a ON a.account_id = l.account_id
    LEFT JOIN encounters e ON e.encounter_id = l.encounter_id
    UNION ALL
    SELECT x.line_id, x.pt.partic_seq, x.proc_code, x.proc_origin, x.internal_proc_id, x.pt.role, a.insurer_id,
           a.establishment_id, x.pt.person_id, e.encounter_type, x.performed_at
    FROM (SELECT *, unnest(participants) AS pt FROM procedure_lines) x
    LEFT JOIN accounts a ON a.account_id = x.account_id
    LEFT JOIN encounters e ON e.encounter_id = x.encounter_id
), hits AS (
    SELECT r.line_id, r.partic_seq, c.rule_id, c.criterion_id,
           row_number() OVER (
               PARTITION BY r.line_id, r.partic_seq
               ORDER BY (CASE WHEN c.proc_code IS NOT NULL OR c.proc_origin IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.internal_proc_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.role IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.insurer_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.establishment_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.executor_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.encounter_type IS NOT NULL THEN 1 ELSE 0 END) DESC,
                        c.criterion_id ASC) AS pick
    FROM rows r JOIN payout_criteria c
      ON (c.proc_code IS NULL OR c.proc_code = r.proc_code)
     AND (c.proc_origin IS NULL OR c.proc_origin = r.proc_origin)
     AND (c.internal_proc_id IS NULL OR c.internal_proc_id = r.internal_proc_id)
     AND (c.role IS NULL OR c.role = r.role)
     AND (c.insurer_id IS NULL OR c.insurer_id = r.insurer_id)
     AND (c.establishment_id IS NULL OR c.establishment_id = r.establishment_id)
     AND (c.executor_id IS NULL OR c.executor_id = r.executor_id)
     AND (c.encounter_type IS NULL OR c.encounter_type = r.encounter_type)
     AND (c.valid_from IS NULL OR c.valid_from <= r.performed_at)
     AND (c.valid_to IS NULL OR c.valid_to >= r.performed_at)
), matched AS (
    SELECT r.line_id, r.partic_seq, r.proc_code, r.executor_id, h.rule_id, h.criterion_id
    FROM rows r LEFT JOIN hits h
      ON h.line_id = r.line_id AND h.partic_seq IS NOT DISTINCT FROM r.partic_seq AND h.pick = 1
)
, active AS (
    SELECT DISTINCT * FROM rule_shares WHERE ends_at IS NULL OR ends_at >= TIMESTAMP '2026-01-01 00:00:00'
)
SELECT m.line_id, m.partic_seq, m.rule_id, s.item_seq, s.share_pct, s.beneficiary
FROM matched m LEFT JOIN active s ON s.rule_id = m.rule_id
