-- Lines paid twice or more to one performer within one batch by released non-reversal payouts.
WITH p AS (
    SELECT *, coalesce(physician_id, CAST(partic_seq AS VARCHAR)) AS performer FROM payouts
    WHERE released_at IS NOT NULL AND (status IS NULL OR status <> 'E') AND batch_id IS NOT NULL
)
SELECT batch_id, line_id, performer, count(*) AS payouts,
       CAST(sum(released_value) AS DECIMAL(25,2)) AS total_released, min(payout_id) AS first_payout_id
FROM p WHERE performer IS NOT NULL
GROUP BY batch_id, line_id, performer HAVING count(*) >= 2
