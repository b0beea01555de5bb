-- Distinct physicians with name and tax id.
SELECT DISTINCT person_id, full_name, tax_id FROM people WHERE is_physician = 'S'
