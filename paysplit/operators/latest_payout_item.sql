-- Each line's payouts in its highest batch, with that batch's highest item.
WITH items AS (SELECT batch_id, unnest(items) AS it FROM payout_batches),
top_item AS (
    SELECT i.batch_id, i.it.item_seq AS item_seq, i.it.type_id AS type_id FROM items i
    WHERE i.it.item_seq = (SELECT max(j.it.item_seq) FROM items j WHERE j.batch_id = i.batch_id)
)
SELECT p.payout_id, p.line_id, p.batch_id, t.item_seq, t.type_id, p.performed_at, p.account_id
FROM payouts p JOIN top_item t ON t.batch_id = p.batch_id
WHERE p.batch_id = (SELECT max(q.batch_id) FROM payouts q WHERE q.line_id = p.line_id)
