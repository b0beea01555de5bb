-- Physicians whose tax id, as exact text, is on some roster delivery.
WITH parsed AS (
    SELECT CASE WHEN starts_with(ltrim(payload), '[') THEN CAST(payload AS JSON)
                ELSE json_extract(CAST(payload AS JSON), '$.data') END AS entries
    FROM roster_feed WHERE json_valid(payload)
), positions AS (
    SELECT entries, unnest(range(CAST(json_array_length(entries) AS BIGINT))) AS position
    FROM parsed WHERE json_type(entries) = 'ARRAY'
), ids AS (
    SELECT DISTINCT nullif(json_extract_string(entries, '$[' || position || '].cpf'), '') AS tax_id FROM positions
)
SELECT DISTINCT person_id, full_name, tax_id FROM people
WHERE is_physician = 'S' AND tax_id IN (SELECT tax_id FROM ids WHERE tax_id IS NOT NULL)
