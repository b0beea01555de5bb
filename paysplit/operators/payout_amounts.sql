-- Each line's recorded criterion priced for every share of its rule active on 2026-01-01.
WITH c AS (
    SELECT criterion_id, rule_id, calc_mode, coalesce(rate_procedure, 0) AS rate_procedure,
           coalesce(rate_physician, 0) AS rate_physician, rate_anaesthetist, rate_materials, rate_assistants,
           rate_operating_cost, fixed_value, special_values
    FROM payout_criteria
), active AS (
    SELECT DISTINCT * FROM rule_shares WHERE ends_at IS NULL OR ends_at >= TIMESTAMP '2026-01-01 00:00:00'
), rows AS (
    SELECT l.line_id, l.recorded_criterion_id AS criterion_id, c.calc_mode, s.item_seq, s.share_pct * 0.01 AS s,
           l.quantity AS q, l.proc_value, l.physician_value, l.anaesthetist_value, l.materials_value,
           l.assistants_value, l.operating_cost_value, c.rate_procedure, trunc(c.rate_physician) AS rate_physician,
           c.rate_anaesthetist, c.rate_materials, c.rate_assistants, c.rate_operating_cost, c.fixed_value,
           trunc((SELECT max(v.unit_value) FROM (SELECT unnest(c.special_values) AS v)
                  WHERE v.proc_code = l.proc_code)) AS unit
    FROM procedure_lines l
    LEFT JOIN c ON c.criterion_id = l.recorded_criterion_id
    LEFT JOIN active s ON s.rule_id = c.rule_id
    WHERE l.recorded_criterion_id IS NOT NULL
)
SELECT line_id, criterion_id, item_seq, calc_mode,
       CAST(round_even(CASE
           WHEN calc_mode IS NULL THEN 0
           WHEN calc_mode = 'P' AND rate_procedure <> 0 THEN proc_value * rate_procedure * 0.01 * s
           WHEN calc_mode = 'P' THEN (physician_value * rate_physician * 0.01 + anaesthetist_value * rate_anaesthetist * 0.01
                                      + materials_value * rate_materials * 0.01 + assistants_value * rate_assistants * 0.01
                                      + operating_cost_value * rate_operating_cost * 0.01) * s
           WHEN calc_mode = 'V' THEN fixed_value * q * s
           WHEN calc_mode = 'K' THEN proc_value * rate_procedure * 0.01 * s
           WHEN calc_mode = 'U' THEN -(fixed_value * q)
           WHEN calc_mode = 'R' THEN unit * q * s
       END, 2) AS DECIMAL(15,2)) AS amount
FROM rows
WHERE calc_mode IS NULL OR calc_mode IN ('P', 'V', 'K', 'U', 'R')
