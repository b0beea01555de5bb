-- Tax ids left-padded with zeros to 11 characters, never shortened.
SELECT person_id, CASE WHEN length(tax_id) >= 11 THEN tax_id ELSE lpad(tax_id, 11, '0') END AS tax_id_padded
FROM people
