-- Rules whose shares active on 2026-01-01 do not sum to exactly 100, or have a NULL percentage.
WITH rules AS (SELECT DISTINCT rule_id FROM payout_criteria),
act AS (
    SELECT rule_id, count(*) AS active_shares, CAST(sum(share_pct) AS DECIMAL(15,2)) AS total_pct,
           count(*) FILTER (WHERE share_pct IS NULL) AS null_pct
    FROM (SELECT DISTINCT * FROM rule_shares) WHERE ends_at IS NULL OR ends_at >= TIMESTAMP '2026-01-01 00:00:00'
    GROUP BY rule_id
)
SELECT r.rule_id, coalesce(a.active_shares, 0) AS active_shares, a.total_pct, coalesce(a.null_pct, 0) AS null_pct
FROM rules r LEFT JOIN act a ON a.rule_id = r.rule_id
WHERE a.total_pct IS NULL OR a.total_pct <> 100 OR coalesce(a.null_pct, 0) > 0
