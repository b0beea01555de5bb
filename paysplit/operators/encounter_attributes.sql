-- Accommodation, return-visit flag and check-up stage (NULL as 0) of each line.
SELECT l.line_id, e.accommodation, e.return_visit, coalesce(l.checkup_stage, 0) AS checkup_stage
FROM procedure_lines l LEFT JOIN encounters e ON e.encounter_id = l.encounter_id
