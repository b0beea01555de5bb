-- Stored tax ids classified missing, valid, short, formatted or other, with their usable digits.
WITH k AS (
    SELECT person_id, tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS only_digits,
           CASE
               WHEN tax_id IS NULL OR trim(tax_id) = '' THEN 'missing'
               WHEN regexp_full_match(tax_id, '[0-9]{11}') THEN 'valid'
               WHEN regexp_full_match(tax_id, '[0-9]+') AND length(tax_id) < 11 THEN 'short'
               WHEN regexp_full_match(tax_id, '[0-9. -]+')
                    AND length(regexp_replace(tax_id, '[^0-9]', '', 'g')) = 11 THEN 'formatted'
               ELSE 'other'
           END AS kind
    FROM people
)
SELECT person_id, kind,
       CASE WHEN kind IN ('short', 'formatted') THEN lpad(only_digits, 11, '0')
            WHEN kind = 'valid' THEN tax_id END AS digits
FROM k
