-- Latest settlement time of each payout batch.
SELECT batch_id, list_max(settlements) AS settled_at FROM payout_batches
