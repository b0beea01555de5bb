-- Root and depth of every payout's chain of existing origin payouts; NULL when the chain reaches a cycle.
WITH RECURSIVE links AS (
    SELECT p.payout_id, o.payout_id AS next_id
    FROM payouts p LEFT JOIN payouts o ON o.payout_id = p.origin_payout_id
), walk(payout_id, at_id, depth) AS (
    SELECT payout_id, payout_id, 0 FROM links
    UNION ALL
    SELECT w.payout_id, l.next_id, w.depth + 1
    FROM walk w JOIN links l ON l.payout_id = w.at_id
    WHERE l.next_id IS NOT NULL AND w.depth <= (SELECT count(*) FROM payouts)
), ends AS (
    SELECT w.payout_id, w.at_id, w.depth FROM walk w JOIN links l ON l.payout_id = w.at_id
    WHERE l.next_id IS NULL
)
SELECT p.payout_id, e.at_id AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM (SELECT DISTINCT payout_id FROM payouts) p LEFT JOIN ends e ON e.payout_id = p.payout_id
