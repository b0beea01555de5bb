-- Forecast rows whose line is in the denial ledger of the default window.
WITH rel AS (SELECT * FROM payouts WHERE released_at IS NOT NULL),
inv AS (SELECT batch_id, unnest(invoices) AS i FROM payout_batches),
lines AS (
    SELECT l.*, a.insurer_id AS acc_insurer_id, a.establishment_id AS acc_establishment_id, a.cancelled,
           e.encounter_type, e.patient_name
    FROM procedure_lines l
    JOIN accounts a ON a.account_id = l.account_id
    JOIN encounters e ON e.encounter_id = l.encounter_id
), perf AS (
    SELECT line_id, 0 AS partic_seq, TRUE AS principal, executor_id AS person_id, role AS perf_role,
           specialty_id AS perf_specialty_id, CAST(0 AS DECIMAL(15,2)) AS participant_value,
           physician_value AS perf_physician_value
    FROM lines WHERE executor_id IS NOT NULL
    UNION ALL
    SELECT line_id, pt.partic_seq, FALSE, pt.person_id, pt.role, pt.specialty_id,
           coalesce(pt.participant_value, 0), CAST(0 AS DECIMAL(15,2))
    FROM (SELECT line_id, unnest(participants) AS pt FROM lines) WHERE pt.person_id IS NOT NULL
), prod AS (
    SELECT f.*, l.*, p.payout_id, p.status AS payout_status, i.i.invoice_seq AS invoice_seq,
           CASE WHEN f.principal THEN coalesce(p.physician_id, f.person_id) ELSE f.person_id END AS final_executor,
           try_cast(nullif(regexp_replace(l.fee_code_raw, '[^0-9]', '', 'g'), '') AS BIGINT) AS fee_code
    FROM perf f JOIN lines l ON l.line_id = f.line_id
    LEFT JOIN rel p ON p.line_id = f.line_id
         AND ((f.principal AND p.partic_seq IS NULL) OR (NOT f.principal AND p.partic_seq = f.partic_seq))
    LEFT JOIN inv i ON i.batch_id = p.batch_id
), parsed AS (
    SELECT CASE WHEN starts_with(ltrim(payload), '[') THEN CAST(payload AS JSON)
                ELSE json_extract(CAST(payload AS JSON), '$.data') END AS entries
    FROM roster_feed WHERE json_valid(payload)
), positions AS (
    SELECT entries, unnest(range(CAST(json_array_length(entries) AS BIGINT))) AS position
    FROM parsed WHERE json_type(entries) = 'ARRAY'
), roster AS (
    SELECT DISTINCT person_id FROM people
    WHERE is_physician = 'S' AND tax_id IN (
        SELECT nullif(json_extract_string(entries, '$[' || position || '].cpf'), '') FROM positions)
), extract AS (
    SELECT * FROM prod
    WHERE fee_code IS NOT NULL AND fee_code NOT IN (72, 73, 74)
      AND (proc_type_id IS NULL OR proc_type_id <> 85)
      AND perf_specialty_id IS NOT NULL AND perf_specialty_id NOT IN (101, 102, 108)
      AND sector_id IS NOT NULL AND sector_id <> 30
      AND proc_code <> 10104020 AND cancelled IS NULL
      AND (payout_status IS NULL OR payout_status <> 'E')
      AND performed_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
      AND final_executor IN (SELECT person_id FROM roster)
), keys AS (
    SELECT DISTINCT line_id, partic_seq, proc_code, proc_origin, internal_proc_id, perf_role, acc_insurer_id,
           acc_establishment_id, person_id, encounter_type, performed_at
    FROM extract
), hits AS (
    SELECT k.line_id, k.partic_seq, c.rule_id, c.criterion_id,
           row_number() OVER (
               PARTITION BY k.line_id, k.partic_seq
               ORDER BY (CASE WHEN c.proc_code IS NOT NULL OR c.proc_origin IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.internal_proc_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.role IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.insurer_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.establishment_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.executor_id IS NOT NULL THEN 1 ELSE 0 END
                         + CASE WHEN c.encounter_type IS NOT NULL THEN 1 ELSE 0 END) DESC,
                        c.criterion_id ASC) AS pick
    FROM keys k JOIN payout_criteria c
      ON (c.proc_code IS NULL OR c.proc_code = k.proc_code)
     AND (c.proc_origin IS NULL OR c.proc_origin = k.proc_origin)
     AND (c.internal_proc_id IS NULL OR c.internal_proc_id = k.internal_proc_id)
     AND (c.role IS NULL OR c.role = k.perf_role)
     AND (c.insurer_id IS NULL OR c.insurer_id = k.acc_insurer_id)
     AND (c.establishment_id IS NULL OR c.establishment_id = k.acc_establishment_id)
     AND (c.executor_id IS NULL OR c.executor_id = k.person_id)
     AND (c.encounter_type IS NULL OR c.encounter_type = k.encounter_type)
     AND (c.valid_from IS NULL OR c.valid_from <= k.performed_at)
     AND (c.valid_to IS NULL OR c.valid_to >= k.performed_at)
), package_criteria AS (
    SELECT * FROM payout_criteria WHERE package_kind IN ('I', 'P')
), matched AS (
    SELECT x.*, h.rule_id, h.criterion_id,
           CASE WHEN x.role IS NOT NULL AND x.insurer_id IS NOT NULL AND EXISTS (
               SELECT 1 FROM package_criteria pc WHERE pc.package_kind = 'I'
                 AND (pc.internal_proc_id = x.internal_proc_id
                      OR (pc.proc_code = x.proc_code AND pc.proc_origin = x.proc_origin))
                 AND (pc.role IS NULL OR pc.role = x.role) AND (pc.insurer_id IS NULL OR pc.insurer_id = x.insurer_id))
           THEN 1 END AS marker_item,
           CASE WHEN x.role IS NOT NULL AND x.insurer_id IS NOT NULL AND EXISTS (
               SELECT 1 FROM package_criteria pc WHERE pc.package_kind = 'P'
                 AND (pc.internal_proc_id = x.internal_proc_id
                      OR (pc.proc_code = x.proc_code AND pc.proc_origin = x.proc_origin))
                 AND (pc.role IS NULL OR pc.role = x.role) AND (pc.insurer_id IS NULL OR pc.insurer_id = x.insurer_id))
           THEN 1 END AS marker_package
    FROM extract x
    LEFT JOIN hits h ON h.line_id = x.line_id AND h.partic_seq IS NOT DISTINCT FROM x.partic_seq AND h.pick = 1
), payable AS (
    SELECT * FROM matched
    WHERE CASE WHEN package_id IS NULL THEN 'N'
               WHEN package_id <> line_id AND marker_item = 1 THEN 'N'
               WHEN package_id = line_id AND marker_package = 1 THEN 'N'
               ELSE 'S' END = 'N'
), active AS (
    SELECT DISTINCT * FROM rule_shares WHERE ends_at IS NULL OR ends_at >= TIMESTAMP '2026-01-01 00:00:00'
), priced AS (
    SELECT y.*, c.calc_mode, coalesce(c.rate_procedure, 0) AS rate_procedure,
           trunc(coalesce(c.rate_physician, 0)) AS rate_physician, c.rate_anaesthetist, c.rate_materials,
           c.rate_assistants, c.rate_operating_cost, c.fixed_value,
           trunc((SELECT max(v.unit_value) FROM (SELECT unnest(c.special_values) AS v)
                  WHERE v.proc_code = y.proc_code)) AS unit,
           s.item_seq, s.share_pct, s.share_pct * 0.01 AS s, s.beneficiary, s.person_id AS share_person_id,
           CASE WHEN y.participant_value > 0 THEN y.participant_value ELSE y.perf_physician_value END AS phys_value
    FROM payable y
    LEFT JOIN payout_criteria c ON c.criterion_id = y.criterion_id
    LEFT JOIN active s ON s.rule_id = y.rule_id
), amounts AS (
    SELECT *,
           CAST(round_even(CASE
               WHEN calc_mode IS NULL THEN 0
               WHEN calc_mode = 'P' AND rate_procedure <> 0 THEN proc_value * rate_procedure * 0.01 * s
               WHEN calc_mode = 'P' THEN (phys_value * rate_physician * 0.01
                                          + anaesthetist_value * rate_anaesthetist * 0.01
                                          + materials_value * rate_materials * 0.01
                                          + assistants_value * rate_assistants * 0.01
                                          + operating_cost_value * rate_operating_cost * 0.01) * s
               WHEN calc_mode = 'V' THEN fixed_value * quantity * s
               WHEN calc_mode = 'K' THEN proc_value * rate_procedure * 0.01 * s
               WHEN calc_mode = 'U' THEN -(fixed_value * quantity)
               WHEN calc_mode = 'R' THEN unit * quantity * s
           END, 2) AS DECIMAL(15,2)) AS forecast_amount,
           CASE WHEN item_seq IS NULL OR beneficiary IS NULL OR beneficiary = 'E' THEN final_executor
                ELSE coalesce(share_person_id, final_executor) END AS beneficiary_id,
           list_filter(regexp_split_to_array(patient_name, '[\s\p{Z}\x{0B}\x{85}]+'),
                       lambda t: t <> '' AND t NOT IN ('da', 'de', 'do', 'dos')) AS tokens
    FROM priced
    WHERE calc_mode IS NULL OR calc_mode IN ('P', 'V', 'K', 'U', 'R')
), forecast AS (
SELECT a.line_id, a.partic_seq, a.payout_id, a.invoice_seq, a.item_seq, a.rule_id, a.criterion_id, a.calc_mode,
       a.final_executor AS executor_id, a.beneficiary_id, coalesce(b.full_name, x.full_name) AS beneficiary_name,
       CASE WHEN length(b.tax_id) >= 11 THEN b.tax_id ELSE lpad(b.tax_id, 11, '0') END AS beneficiary_tax_id,
       CASE WHEN a.patient_name IS NULL THEN NULL
            WHEN len(a.tokens) < 3 THEN array_to_string(list_transform(a.tokens, lambda t: substring(t, 1, 1) || '.'), ' ')
            ELSE a.tokens[1] || ' ' || substring(a.tokens[2], 1, 1) || '. ' || substring(a.tokens[3], 1, 1) || '.'
       END AS patient_name_masked,
       a.performed_at, a.quantity, a.share_pct, a.forecast_amount
FROM amounts a
LEFT JOIN people b ON b.person_id = a.beneficiary_id
LEFT JOIN people x ON x.person_id = a.final_executor
), ins_standing AS (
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
), pay_types AS (SELECT DISTINCT code, label FROM reference_codes WHERE domain = 'batch_item_type'), ledger AS (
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
), per_line AS (
    SELECT line_id, list_sort(list_distinct(list(origin))) AS origins,
           CAST(sum(denied_value) AS DECIMAL(25,2)) AS denied_total
    FROM ledger GROUP BY line_id
)
SELECT f.line_id, f.partic_seq, f.payout_id, f.invoice_seq, f.item_seq, p.origins, p.denied_total
FROM forecast f JOIN per_line p ON p.line_id = f.line_id
