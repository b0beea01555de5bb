-- Executor, reporting physician and patient names of each line.
SELECT l.line_id, e.full_name AS executor_name, r.full_name AS report_physician_name, n.patient_name
FROM procedure_lines l
LEFT JOIN people e ON e.person_id = l.executor_id
LEFT JOIN people r ON r.person_id = l.report_physician_id
LEFT JOIN encounters n ON n.encounter_id = l.encounter_id
