-- Each executor's ten most frequent procedures.
WITH c AS (
    SELECT executor_id, proc_code, proc_origin, count(*) AS lines,
           CAST(sum(proc_value) AS DECIMAL(25,2)) AS total_value
    FROM procedure_lines WHERE executor_id IS NOT NULL
    GROUP BY executor_id, proc_code, proc_origin
), r AS (
    SELECT *, row_number() OVER (PARTITION BY executor_id
                                 ORDER BY lines DESC, proc_code ASC NULLS FIRST, proc_origin ASC NULLS FIRST) AS rank
    FROM c
)
SELECT executor_id, CAST(rank AS INTEGER) AS rank, proc_code, proc_origin, lines, total_value FROM r WHERE rank <= 10
