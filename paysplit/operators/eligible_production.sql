-- Procedure lines passing the payout exclusion rules, with their numeric fee code.
WITH l AS (
    SELECT l.*, a.cancelled,
           try_cast(nullif(regexp_replace(l.fee_code_raw, '[^0-9]', '', 'g'), '') AS BIGINT) AS fee_code
    FROM procedure_lines l JOIN accounts a ON a.account_id = l.account_id
)
SELECT line_id, fee_code
FROM l
WHERE fee_code IS NOT NULL AND fee_code NOT IN (72, 73, 74)
  AND (proc_type_id IS NULL OR proc_type_id <> 85)
  AND sector_id IS NOT NULL AND sector_id <> 30
  AND specialty_id IS NOT NULL AND specialty_id NOT IN (101, 102, 108)
  AND proc_code <> 10104020
  AND cancelled IS NULL
