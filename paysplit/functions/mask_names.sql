-- Patient names masked to a first name and initials; particles da, de, do and dos dropped (case-sensitive).
WITH t AS (
    SELECT encounter_id, patient_name,
           list_filter(regexp_split_to_array(patient_name, '[\s\p{Z}\x{0B}\x{85}]+'),
                       lambda x: x <> '' AND x NOT IN ('da', 'de', 'do', 'dos')) AS tokens
    FROM encounters
)
SELECT encounter_id,
       CASE WHEN patient_name IS NULL THEN NULL
            WHEN len(tokens) < 3 THEN array_to_string(list_transform(tokens, lambda x: substring(x, 1, 1) || '.'), ' ')
            ELSE tokens[1] || ' ' || substring(tokens[2], 1, 1) || '. ' || substring(tokens[3], 1, 1) || '.'
       END AS patient_name_masked
FROM t
