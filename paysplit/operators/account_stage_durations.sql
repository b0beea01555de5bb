-- Hours spent in closed, classified stages per establishment and class.
WITH s AS (SELECT establishment_id, unnest(stages) AS st FROM accounts)
SELECT establishment_id, st.class_id AS class_id, count(*) AS stages,
       avg((epoch_us(st.ended_at) - epoch_us(st.started_at)) / 3600000000.0) AS mean_hours,
       max((epoch_us(st.ended_at) - epoch_us(st.started_at)) / 3600000000.0) AS max_hours
FROM s
WHERE st.started_at IS NOT NULL AND st.ended_at IS NOT NULL AND st.class_id IS NOT NULL
GROUP BY establishment_id, st.class_id
