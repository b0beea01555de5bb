-- The first ten professionals of every roster delivery.
WITH parsed AS (
    SELECT delivery_id,
           CASE WHEN starts_with(ltrim(payload), '[') THEN CAST(payload AS JSON)
                ELSE json_extract(CAST(payload AS JSON), '$.data') END AS entries
    FROM roster_feed WHERE json_valid(payload)
), positions AS (
    SELECT delivery_id, entries, unnest(range(CAST(json_array_length(entries) AS BIGINT))) AS position
    FROM parsed WHERE json_type(entries) = 'ARRAY'
)
SELECT delivery_id, CAST(position AS INTEGER) AS position,
       nullif(json_extract_string(entries, '$[' || position || '].cpf'), '') AS tax_id
FROM positions WHERE position < 10
