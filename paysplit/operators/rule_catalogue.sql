-- Priced criteria with defaults filled and descriptions reduced to ASCII letters, digits and spaces.
SELECT criterion_id, rule_id, calc_mode,
       coalesce(rate_procedure, 0) AS rate_procedure, coalesce(rate_physician, 0) AS rate_physician,
       rate_anaesthetist, rate_materials, rate_assistants, rate_operating_cost, fixed_value,
       coalesce(limit_value, 0) AS limit_value,
       coalesce(fee_flag, 'N') AS fee_flag, coalesce(package_percent_flag, 'N') AS package_percent_flag,
       coalesce(calc_flag, 'S') AS calc_flag, coalesce(quantity_limit_flag, 'N') AS quantity_limit_flag,
       coalesce(report_release_flag, 'N') AS report_release_flag,
       nullif(regexp_replace(rule_description, '[^A-Za-z0-9 ]', '', 'g'), '') AS rule_description,
       nullif(regexp_replace(observation, '[^A-Za-z0-9 ]', '', 'g'), '') AS observation
FROM payout_criteria
