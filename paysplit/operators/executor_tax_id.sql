-- Each line's executor tax id as stored.
SELECT l.line_id, l.executor_id, p.tax_id
FROM procedure_lines l LEFT JOIN people p ON p.person_id = l.executor_id
WHERE l.executor_id IS NOT NULL
