-- Insurer denial lines without whole-row repeats.
SELECT return_id, return_item_id, line_id, returned_at, billed_value, denied_value, reason_code
FROM (SELECT DISTINCT * FROM return_denials)
