-- Sector, insurer and establishment names and days to due date of each line.
WITH codes AS (SELECT DISTINCT domain, code, label, number FROM reference_codes)
SELECT l.line_id,
       (SELECT c.label FROM codes c WHERE c.domain = 'sector' AND c.code = CAST(l.sector_id AS VARCHAR)) AS sector_name,
       (SELECT c.label FROM codes c WHERE c.domain = 'insurer' AND c.code = CAST(a.insurer_id AS VARCHAR)) AS insurer_name,
       (SELECT c.label FROM codes c WHERE c.domain = 'establishment'
          AND c.code = CAST(a.establishment_id AS VARCHAR)) AS establishment_name,
       (SELECT c.number FROM codes c WHERE c.domain = 'insurer_due_days'
          AND c.code = CAST(a.insurer_id AS VARCHAR) || ':' || CAST(a.establishment_id AS VARCHAR)) AS due_days
FROM procedure_lines l LEFT JOIN accounts a ON a.account_id = l.account_id
