-- Numeric fee code of each line and its label.
WITH codes AS (SELECT DISTINCT domain, code, label FROM reference_codes),
f AS (
    SELECT line_id, try_cast(nullif(regexp_replace(fee_code_raw, '[^0-9]', '', 'g'), '') AS BIGINT) AS fee_code
    FROM procedure_lines
)
SELECT f.line_id, f.fee_code,
       (SELECT label FROM codes c WHERE c.domain = 'fee_code' AND c.code = CAST(f.fee_code AS VARCHAR)) AS fee_label
FROM f
