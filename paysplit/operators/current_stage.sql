-- Highest open stage of each account; NULLs when it has no class.
WITH s AS (SELECT account_id, unnest(stages) AS st FROM accounts),
open_stages AS (
    SELECT account_id, st.stage_seq AS seq, st.class_id, st.class_label, st.started_at
    FROM s WHERE st.ended_at IS NULL
),
top AS (
    SELECT o.* FROM open_stages o
    WHERE o.seq = (SELECT max(x.seq) FROM open_stages x WHERE x.account_id = o.account_id)
)
SELECT a.account_id,
       CASE WHEN t.class_id IS NOT NULL THEN t.class_id END AS stage_class_id,
       CASE WHEN t.class_id IS NOT NULL THEN t.class_label END AS stage_label,
       CASE WHEN t.class_id IS NOT NULL THEN t.started_at END AS stage_started_at
FROM accounts a LEFT JOIN top t ON t.account_id = a.account_id
