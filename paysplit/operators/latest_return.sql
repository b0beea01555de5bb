-- Denial lines of each line's latest standing return since 2024, then limited to the default window.
WITH standing AS (
    SELECT DISTINCT r.return_id FROM return_denials r
    WHERE r.return_status = 'F' AND r.reverses_return_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM return_denials x WHERE x.reverses_return_id = r.return_id)
), cand AS (
    SELECT d.* FROM return_denials d JOIN standing s ON s.return_id = d.return_id
    WHERE d.proc_code IS NOT NULL AND d.denied_value > 0
)
SELECT c.line_id, c.return_id, c.return_item_id, c.partic_seq, c.account_id, c.returned_at, c.billed_value,
       c.denied_value, c.reason_code
FROM cand c
WHERE c.returned_at = (SELECT max(x.returned_at) FROM cand x
                       WHERE x.line_id = c.line_id AND x.returned_at >= TIMESTAMP '2024-01-01 00:00:00')
  AND c.returned_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
