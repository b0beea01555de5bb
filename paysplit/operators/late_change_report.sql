-- Lines per month performed and calendar months until the last update.
SELECT CAST(date_trunc('month', performed_at) AS DATE) AS month,
       CAST((year(updated_at) - year(performed_at)) * 12 + month(updated_at) - month(performed_at) AS INTEGER)
           AS lag_months,
       count(*) AS lines
FROM procedure_lines WHERE updated_at IS NOT NULL
GROUP BY 1, 2
