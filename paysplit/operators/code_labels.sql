-- Role, procedure type, specialty and exclusion reason labels of each line.
WITH codes AS (SELECT DISTINCT domain, code, label FROM reference_codes)
SELECT l.line_id,
       (SELECT label FROM codes c WHERE c.domain = 'role' AND c.code = l.role) AS role_label,
       (SELECT label FROM codes c WHERE c.domain = 'procedure_type'
          AND c.code = CAST(l.proc_type_id AS VARCHAR)) AS procedure_type_label,
       (SELECT label FROM codes c WHERE c.domain = 'specialty'
          AND c.code = CAST(l.specialty_id AS VARCHAR)) AS specialty_label,
       (SELECT label FROM codes c WHERE c.domain = 'exclusion_reason'
          AND c.code = CAST(l.exclusion_reason_id AS VARCHAR)) AS exclusion_label
FROM procedure_lines l
